"""Monthly loads, backfills and the insert-only merge on small files."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripyard.operators.feed import parse_feed_lines
from tripyard.plans import history as H
from tripyard.plans.history_queries import rows_for_file
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources import history_store as store
from tripyard.sources.files import read_feed_lines
from tripyard.sources.tables import replace_table


def y(vendor="1", pu="2021-01-05 10:00:00", do="2021-01-05 10:10:00", pax="1", dist="2.10",
      puz="142", doz="43", fare="8.00", tip="1.00"):
    """A yellow line with 18 fields."""
    return ",".join([vendor, pu, do, pax, dist, "1", "N", puz, doz, "1", fare, "0.50", "0.50",
                     tip, "0.00", "0.30", "10.30", "2.50"])


def write_month(root, service, month, lines):
    layout = YELLOW if service == "yellow" else GREEN
    path = os.path.join(root, service, f"{service}_tripdata_{month}.csv.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(layout.header + "\n")
        for line in lines:
            fh.write(line + "\n")
    return path


def history_rows(spark, db, service="yellow"):
    return [(r.filename, r.unique_row_id) for r in
            spark.table(f"{db}.{service}_tripdata").select("filename", "unique_row_id").collect()]


def test_parse_values_and_validation(spark, tmp_dir):
    quoted = y().split(",")
    quoted[6] = '""'
    comma = y().split(",")
    comma[6] = '"a,b"'
    lines = [y(), ",".join(quoted), y(pax=""), y(pax="xx"), y(pu="junk"), y()[:-5],
             y() + ",9", ",".join(comma), y(pu="2021-02-30 10:00:00")]
    path = write_month(tmp_dir, "yellow", "2021-01", lines)
    parsed = parse_feed_lines(read_feed_lines(spark, [path]), YELLOW).orderBy("line_number").collect()
    assert [r.line_number for r in parsed] == list(range(1, 10))
    assert parsed[0].reason is None and parsed[0].trip_distance == 2.1 and parsed[0].VendorID == "1"
    assert parsed[1].store_and_fwd_flag == "" and parsed[1].reason is None
    assert parsed[2].passenger_count is None and parsed[2].reason is None
    assert (parsed[3].reason, parsed[3].bad_column) == ("bad_value", "passenger_count")
    assert (parsed[4].reason, parsed[4].bad_column) == ("bad_value", "tpep_pickup_datetime")
    assert (parsed[5].reason, parsed[6].reason) == ("field_count", "field_count")
    assert parsed[7].reason is None and parsed[7].store_and_fwd_flag == "a,b"
    assert (parsed[8].reason, parsed[8].bad_column) == ("bad_value", "tpep_pickup_datetime")


def test_earliest_file_wins_and_reload_adds_nothing(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(), y(tip="2.00", fare="9.00")])
    write_month(tmp_dir, "yellow", "2021-02", [y(), y(pu="2021-02-01 08:00:00")])
    db = "hist_earliest"
    for _ in range(2):
        report = H.backfill(spark, tmp_dir, ["yellow"], ["2021-01", "2021-02"], history_db=db)
    rows = history_rows(spark, db)
    jan = [r for r in rows if r[0].endswith("2021-01.csv")]
    feb = [r for r in rows if r[0].endswith("2021-02.csv")]
    assert len(jan) == 3 and len(feb) == 1
    assert {r.filename: r.rows_inserted for r in report.collect()} == {
        "yellow_tripdata_2021-01.csv": 0, "yellow_tripdata_2021-02.csv": 0}


def test_backfill_equals_month_by_month(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(puz="1", doz="23"), y(vendor="")])
    write_month(tmp_dir, "yellow", "2021-02", [y(puz="12", doz="3"), y(), y(vendor="2")])
    write_month(tmp_dir, "yellow", "2021-03", [y(vendor="2"), y(pax="xx")])
    write_month(tmp_dir, "yellow", "2021-04", [y(vendor="2"), y(vendor="3"), y(vendor="3")])
    months = ["2021-01", "2021-02", "2021-03", "2021-04"]
    H.backfill(spark, tmp_dir, ["yellow"], months, history_db="hist_set")
    for m in months:
        try:
            H.load_month(spark, tmp_dir, "yellow", m, history_db="hist_loop", staging_db="stag_loop")
        except ValueError:
            assert m == "2021-03"
    assert sorted(history_rows(spark, "hist_set")) == sorted(history_rows(spark, "hist_loop"))
    names = [r[0] for r in history_rows(spark, "hist_set")]
    assert "yellow_tripdata_2021-03.csv" not in names
    # vendor 2 first seen in February; both vendor 3 copies enter from April
    assert names.count("yellow_tripdata_2021-04.csv") == 2


def test_malformed_file_leaves_staging_empty_and_history_unchanged(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y()])
    write_month(tmp_dir, "yellow", "2021-02", [y(vendor="2"), y()[:-5]])
    H.load_month(spark, tmp_dir, "yellow", "2021-01", history_db="hist_bad", staging_db="stag_bad")
    before = history_rows(spark, "hist_bad")
    with pytest.raises(ValueError):
        H.load_month(spark, tmp_dir, "yellow", "2021-02", history_db="hist_bad", staging_db="stag_bad")
    assert history_rows(spark, "hist_bad") == before
    assert spark.table("stag_bad.yellow_tripdata").count() == 0


def test_staging_holds_only_the_current_file(spark, tmp_dir):
    write_month(tmp_dir, "green", "2021-01", [",".join(["2", "2021-01-01 00:00:00", "2021-01-01 00:05:00", "N",
                                                        "1", "74", "75", "1", "1.00", "5.00", "0", "0.5",
                                                        "0", "0", "", "0.3", "5.80", "2", "1", "0"])] * 2)
    write_month(tmp_dir, "green", "2021-02", [",".join(["1", "2021-02-01 00:00:00", "2021-02-01 00:05:00", '""',
                                                        "1", "74", "75", "1", "1.00", "5.00", "0", "0.5",
                                                        "0", "0", "", "0.3", "5.80", "2", "1", "0"])])
    H.stage_month_file(spark, tmp_dir, "green", "2021-01", staging_db="stag_g", history_db="hist_g")
    staged = H.stage_month_file(spark, tmp_dir, "green", "2021-02", staging_db="stag_g",
                                history_db="hist_g").collect()
    assert len(staged) == 1 and staged[0].filename == "green_tripdata_2021-02.csv"
    assert staged[0].store_and_fwd_flag == "" and staged[0].ehail_fee is None
    assert spark.table("hist_g.green_tripdata").count() == 0


def test_another_delivery_keeps_the_rows_of_the_first(spark, tmp_dir):
    db = "hist_again"
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(vendor="2")])
    H.backfill(spark, tmp_dir, ["yellow"], ["2021-01"], history_db=db)
    old = history_rows(spark, db)
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(vendor="3"), y(vendor="3"), y(vendor="4", pax="")])
    for added in (3, 0):
        report = H.backfill(spark, tmp_dir, ["yellow"], ["2021-01"], history_db=db).first()
        rows = history_rows(spark, db)
        assert report["rows_inserted"] == added and len(rows) == 5 and set(old) < set(rows)


def test_report_names_the_reason_of_a_rejection(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(pax="xx"), y()[:-5]])
    write_month(tmp_dir, "yellow", "2021-02", [])
    for _ in range(2):
        report = H.backfill(spark, tmp_dir, ["yellow"], ["2021-03", "2021-02", "2021-01"], history_db="hist_reason").collect()
        assert [tuple(r)[2:] for r in report] == [
            (3, 0, "rejected", "2 malformed lines, the first is line 2: bad_value in passenger_count"),
            (0, 0, "loaded", None), (0, 0, "absent", None)]


@pytest.mark.parametrize("step", ["parsing", "before the commit", "before rows are registered", "after rows are registered"])
def test_a_stopped_backfill_goes_on_where_it_was(spark, tmp_dir, monkeypatch, step):
    db, months = f"hist_{step.replace(' ', '_')}", ["2021-01", "2021-02", "2021-03"]
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(), y(vendor="2")])
    write_month(tmp_dir, "yellow", "2021-02", [y(), y(vendor="3"), y(vendor="3")])
    write_month(tmp_dir, "yellow", "2021-03", [y(vendor="3"), y(vendor="4")])
    stop, parsed = [True], []
    parse, write, register = H._parse_to_work, store.write_text, store.register

    def stops(name, at):
        if stop[0] and name == step and "2021-02" in at:
            raise RuntimeError("stopped")

    def parsing(spark, paths, *rest):
        parsed.extend(H.source_name(p)[-11:-4] for p in paths)
        stops("parsing", paths[0])
        return parse(spark, paths, *rest)

    def writing(spark, path, text):
        folder = path.rpartition("/")[0]
        own = " ".join(store.children(spark, f"{folder}/rows"))
        stops("before the commit" if path.endswith(store.COMMIT) else "after rows are registered", own)
        write(spark, path, text)

    def registering(spark, table, folder):
        stops("before rows are registered", " ".join(store.children(spark, f"{folder}/rows")))
        register(spark, table, folder)

    monkeypatch.setattr(H, "_parse_to_work", parsing)
    monkeypatch.setattr(store, "write_text", writing)
    monkeypatch.setattr(store, "register", registering)
    with pytest.raises(RuntimeError, match="stopped"):
        H.backfill(spark, tmp_dir, ["yellow"], months, history_db=db, files_at_once=1)
    seen = Counter(name[-11:-4] for name, _ in history_rows(spark, db))
    assert seen == ({"2021-01": 3, "2021-02": 2} if step.startswith("after") else {"2021-01": 3})
    stop[0] = False
    report = H.backfill(spark, tmp_dir, ["yellow"], months, history_db=db, files_at_once=1).collect()
    committed = step.endswith("registered")
    assert parsed == ["2021-01", "2021-02", *([] if committed else ["2021-02"]), "2021-03"]
    assert [r["rows_inserted"] for r in report] == [0, 0 if committed else 2, 1]
    assert Counter(name[-11:-4] for name, _ in history_rows(spark, db)) == {"2021-01": 3, "2021-02": 2, "2021-03": 1}


def test_loads_shuffle_no_stored_fingerprints(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y(vendor=str(i)) for i in range(50)])
    write_month(tmp_dir, "yellow", "2021-02", [y(vendor="7"), y(vendor="99")])
    H.backfill(spark, tmp_dir, ["yellow"], ["2021-01"], history_db="hist_ids")
    ids = H._stored_ids("hist_ids.yellow_tripdata", spark.createDataFrame([(r[1],) for r in history_rows(
        spark, "hist_ids")][:9], "unique_row_id string"), 9)
    plan = ids._jdf.queryExecution().executedPlan().toString()
    stored = plan.index("FileScan parquet")
    assert "Bucketed: true" in plan[stored:] and plan[:stored].count("Exchange") == plan[:stored].count("ENSURE_REQUIREMENTS")
    above = plan[plan.index("ShuffledHashJoin"):stored]
    assert "Exchange" not in above and ids.count() == 9


def test_a_question_about_a_file_reads_only_its_partition(spark, tmp_dir):
    write_month(tmp_dir, "yellow", "2021-01", [y()])
    write_month(tmp_dir, "yellow", "2021-02", [y(vendor="2"), y(vendor="2")])
    H.backfill(spark, tmp_dir, ["yellow"], ["2021-01", "2021-02"], history_db="hist_pruned")
    df = rows_for_file(spark.table("hist_pruned.yellow_tripdata"), "yellow_tripdata_2021-02.csv")
    assert df.first()["count"] == 2
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryFileIndex(1 paths)" in scan


def test_file_report(spark, tmp_dir):
    lines = [y(), y(pax="xx")]
    path = write_month(tmp_dir, "yellow", "2021-01", lines)
    with gzip.open(path, "rb") as fh:
        size = len(fh.read())
    got = H.file_report(spark, tmp_dir, ["yellow", "green"], ["2021-01"]).collect()
    assert [tuple(r) for r in got] == [("yellow_tripdata_2021-01.csv", 2, size)]


def test_replace_table_keeps_old_table_on_failure(spark):
    replace_table(spark.createDataFrame([(1,)], "a int"), "replace_check")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("a"))
    with pytest.raises(Exception):
        replace_table(bad, "replace_check")
    assert [r.a for r in spark.table("replace_check").collect()] == [1]
    replace_table(spark.createDataFrame([(5,), (5,)], "a int"), "replace_check")
    assert [r.a for r in spark.table("replace_check").collect()] == [5, 5]
