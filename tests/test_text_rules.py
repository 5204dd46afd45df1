"""Quotes, fractions, time zones and files that arrive later."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tripyard.functions.casts import cast_columns, lossy_cast_count
from tripyard.operators import feed
from tripyard.operators.feed import parse_feed_lines
from tripyard.plans import quality, trip_queries
from tripyard.plans.feed_batch import feed_batch
from tripyard.schemas import layout_for
from tripyard.sources.files import read_csv_inferred

GOOD = "1,2021-01-01 00:30:10,2021-01-01 00:36:12,1,2.10,1,{},142,43,2,8.00,3.00,0.50,0.00,0.00,0.30,11.80,2.50"


def parsed(spark, *flags):
    lines = spark.createDataFrame([(i, GOOD.format(f)) for i, f in enumerate(flags)], "i int, line string")
    return parse_feed_lines(lines, layout_for("yellow")).orderBy("i").collect()


def test_quotes_in_feed_lines(spark):
    long = "x, " * 40_000
    rows = parsed(spark, f'"{long}"', '"' + '""' * 50_000 + '"', 'a"b"c', 'a"b', '"a"b"', '""', "", '"say ""hi"", now"')
    assert [r["reason"] for r in rows] == [None] * 8
    assert [r["store_and_fwd_flag"] for r in rows] == [
        long, '"' * 50_000, 'a"b"c', 'a"b', '"a"b"', "", None, 'say "hi", now']


def test_bad_values_name_their_column(spark):
    lines = [(0, GOOD.format("N").replace("142", '1"4', 1)), (1, GOOD.format('x"').replace(",2.10,", ',2"1,')),
             (2, GOOD.format("N") + ',"'), (3, GOOD.format("N").replace(",1,2.10", ',"x",2.10'))]
    rows = parse_feed_lines(spark.createDataFrame(lines, "i int, line string"), layout_for("yellow")).orderBy("i").collect()
    assert [(r["reason"], r["bad_column"]) for r in rows] == [
        (None, None), ("bad_value", "trip_distance"), ("field_count", None), ("bad_value", "passenger_count")]


def test_standard_csv_quotes(spark, tmp_dir):
    with open(f"{tmp_dir}/zones.csv", "w") as f:
        f.write('LocationID,Zone,Borough\n1,"The ""Old"" Dock, North",A\n2,"back\\",B\n')
    rows = read_csv_inferred(spark, f"{tmp_dir}/zones.csv").orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, 'The "Old" Dock, North', "A"), (2, "back\\", "B")]


def test_fractions_in_text(spark):
    df = spark.createDataFrame([("9007199254740993",), ("2.0",), (None,), ("nan",)], "id string")
    assert [r["id"] for r in cast_columns(df, {"id": "bigint"}).collect()] == [9007199254740993, 2, None, None]
    bad = spark.createDataFrame([("1.5",), ("2",)], "id string")
    assert bad.agg(lossy_cast_count(bad, {"id": "bigint"})).first()[0] == 1
    with pytest.raises(Exception, match="lossy cast"):
        cast_columns(bad, {"id": "bigint"}).collect()


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 45)),
            (dt.datetime(2021, 3, 16), dt.datetime(2021, 3, 14, 23, 59, 59, 500000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in df.select(trip_queries.duration_seconds("a", "b")).collect()] == [4500, -86401]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_that_end_in_a_tab(spark):
    zones = spark.createDataFrame([(1, "A\t"), (2, "B")], "LocationID long, Zone string")
    assert [(r["kind"], r["LocationID"]) for r in quality.zone_lookup_quality(zones).collect()] == [("padded_name", 1)]


def test_files_added_to_a_folder_are_seen(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "yellow_tripdata_2021-01.csv", GOOD.format("N"))],
                                 "line_id long, filename string, line string")
    path = f"{tmp_dir}/trip_feed.parquet"
    rows.write.parquet(f"{path}/day=1")
    assert feed_batch(spark, tmp_dir)["yellow"].count() == 1
    rows.withColumn("line_id", F.lit(2).cast("long")).write.parquet(f"{path}/day=2")
    assert feed_batch(spark, tmp_dir)["yellow"].count() == 2


def test_usual_lines_do_not_need_the_full_pattern(spark, monkeypatch):
    monkeypatch.setattr(feed, "line_pattern", lambda kinds: "(?!)")  # matches nothing
    assert [r["reason"] for r in parsed(spark, "N", "", '"N"')] == [None, None, "bad_value"]


def test_usual_fields_are_well_formed():
    texts = ["", "0", "+1", "-", "1.", "-1.5", ".5", "1.5.", "1e5", " 1", "1,", '"', '""', "a b", "2021-01-05 10:00:00",
             "2021-01-05 10:00:00.", "2021-01-05 10:00:00.123456", "2021-01-05 10:00:00.1234567", "2021-01-05", "1\n", "\u2028"]
    for kind in ("int", "double", "timestamp_ntz", "string"):
        usual, full = (re.compile(p([kind]).replace(r"\z", r"\Z")) for p in (feed.usual_line_pattern, feed.line_pattern))
        assert {t for t in texts if usual.match(t)} <= {t for t in texts if full.match(t)}


def test_file_status_sorts_no_good_lines(spark):
    lines = spark.createDataFrame([("a", 1, None, None), ("a", 3, "bad_value", "extra"), ("a", 2, "field_count", None), ("b", 1, None, None)],
                                  "filename string, line_number long, reason string, bad_column string")
    status = feed.file_status(lines)
    assert "HashAggregate" in status._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["filename"], r["data_lines"], r["malformed_lines"], r["first_malformed"] and tuple(r["first_malformed"]), r["status"])
                  for r in status.collect()) == [("a", 3, 2, (2, "field_count", None), "rejected"), ("b", 1, 0, None, "loaded")]
