"""Last deliveries and salvaged files, on small files made for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from test_history import history_rows, write_month, y
from tripyard.plans import history as H
from tripyard.plans.salvage import quarantine_table, salvage_rejected_files
from tripyard.plans.trip_versions import latest_trip_versions
from tripyard.schemas import YELLOW
from tripyard.sources.files import read_feed_lines


def test_last_delivery_wins_with_all_its_values(spark, tmp_dir):
    files = {"2020-12": [y(tip="9.00")], "2021-01": [y(), y(tip="2.00"), y(vendor="2"), y(vendor="2")],
             "2021-02": [y(tip="")], "2021-03": [y(tip="7.00"), y(pax="xx")]}
    paths = [write_month(tmp_dir, "yellow", month, lines) for month, lines in files.items()]
    parsed = H.parse_service_lines(read_feed_lines(spark, paths), YELLOW).repartition(7, F.rand(1))
    found = {(r.deliveries, r.filename[-11:-4], r.line_number, r.tip_amount, r.total_amount, r.service)
             for r in latest_trip_versions(parsed, YELLOW).collect()}
    assert found == {(4, "2021-02", 1, None, 10.3, "yellow"), (2, "2021-01", 4, 1.0, 10.3, "yellow")}
    assert latest_trip_versions(parsed.where("false"), YELLOW).count() == 0


def test_a_hot_trip_is_reduced_before_the_shuffle(spark, tmp_dir):
    path = write_month(tmp_dir, "yellow", "2021-01", [y()])
    df = latest_trip_versions(H.parse_service_lines(read_feed_lines(spark, [path]), YELLOW), YELLOW)
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffle = plan.index("Exchange hashpartitioning(unique_row_id")
    assert "partial_max" in plan[shuffle:] and "partial" not in plan[:shuffle]


def test_salvage(spark, tmp_dir):
    db, months = "hist_salvage", ["2021-01", "2021-02", "2021-03", "2021-04"]
    write_month(tmp_dir, "yellow", "2021-01", [y(), y(vendor="2")])
    write_month(tmp_dir, "yellow", "2021-02", [y(), y(vendor="3"), y(vendor="3"), y(pax="xx"), y()[:-5], y() + ",1"])
    write_month(tmp_dir, "yellow", "2021-03", [y(vendor="3"), y(vendor="4"), y(pu="junk")])
    write_month(tmp_dir, "yellow", "2021-04", [y(vendor="4")])
    H.backfill(spark, tmp_dir, months=months, history_db=db)
    stored = set(history_rows(spark, db))
    for inserted in ((2, 0), (0, 0)):  # vendor 4 came in with April's file
        report = sorted(tuple(r)[1:] for r in salvage_rejected_files(spark, tmp_dir, months=months, history_db=db).collect())
        assert report == [("yellow_tripdata_2021-02.csv", 6, 2, 1, inserted[0], 3 - inserted[0]),
                          ("yellow_tripdata_2021-03.csv", 3, 0, 1, inserted[1], 2 - inserted[1])]
        rows = history_rows(spark, db)
        assert len(rows) == 5 and stored < set(rows)
        lines = spark.table(quarantine_table(db)).select("filename", "line_number", "line", "reason", "bad_column").collect()
        assert sorted((r[0][-11:-4], *r[1:]) for r in lines) == [
            ("2021-02", 4, y(pax="xx"), "bad_value", "passenger_count"), ("2021-02", 5, y()[:-5], "field_count", None),
            ("2021-02", 6, y() + ",1", "field_count", None), ("2021-03", 3, y(pu="junk"), "bad_value", "tpep_pickup_datetime")]
    again = H.backfill(spark, tmp_dir, ["yellow"], months, history_db=db).collect()
    assert [r.status for r in again] == ["loaded", "salvaged", "salvaged", "loaded"]
    assert salvage_rejected_files(spark, tmp_dir, ["green"], months, db).count() == 0
