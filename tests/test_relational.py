"""Filters, joins, aggregates and sorts on small hand-built trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard.operators.relational import filter_like, filter_time_range, sort_desc
from tripyard.plans import trip_queries as tq

TRIPS = ("lpep_pickup_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
         "trip_distance double, tip_amount double, total_amount double")
ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"
D = dt.datetime(2025, 11, 5, 12)


def test_short_trip_count_distances_and_empty(spark):
    rows = [(D, 1, 2, d, 0.0, 1.0) for d in (-1.0, 0.0, 1.0, 1.01, None)]
    trips = spark.createDataFrame(rows, TRIPS)
    assert tq.short_trip_count(trips).first()["total_trips"] == 3
    assert tq.short_trip_count(spark.createDataFrame([], TRIPS)).first()["total_trips"] == 0


def test_time_range_excludes_end(spark):
    rows = [(dt.datetime(2025, 11, 1), 1, 2, 1.0, 0.0, 1.0), (dt.datetime(2025, 12, 1), 1, 2, 1.0, 0.0, 1.0)]
    trips = spark.createDataFrame(rows, TRIPS)
    kept = filter_time_range(trips, "lpep_pickup_datetime", "2025-11-01", "2025-12-01").collect()
    assert [r[0] for r in kept] == [dt.datetime(2025, 11, 1)]


def test_longest_trip_keeps_ties(spark):
    rows = [(D, 1, 2, d, 0.0, 1.0) for d in (100.0, 100.0, 100.01)]
    trips = spark.createDataFrame(rows, TRIPS)
    assert tq.longest_trip_pickups(trips).count() == 2
    assert tq.longest_trip_pickups(spark.createDataFrame([], TRIPS)).count() == 0


def test_top_pickup_zone_skips_ids_without_zone(spark):
    day = dt.datetime(2025, 11, 18, 9)
    trips = spark.createDataFrame([(day, 99, 1, 1.0, 0.0, 500.0), (day, 1, 1, 1.0, 0.0, 10.0),
                                   (day, 2, 1, 1.0, 0.0, 5.0)], TRIPS)
    zones = spark.createDataFrame([(1, "B", "One", "Core Zone"), (2, "B", "Two", "Core Zone")], ZONES)
    assert tuple(tq.top_pickup_zone(trips, zones).first()) == ("One", 10.0)


def test_sort_desc_puts_nulls_first(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "v double")
    assert [r[0] for r in sort_desc(df, "v").collect()] == [None, 3.0, 1.0]


def test_tips_sum_versus_max(spark):
    trips = spark.createDataFrame([(D, 1, 10, 1.0, 6.0, 1.0), (D, 1, 10, 1.0, 6.0, 1.0),
                                   (D, 1, 20, 1.0, 10.0, 1.0), (D, 1, 30, 1.0, None, 1.0)], TRIPS)
    zones = spark.createDataFrame([(1, "B", "Home", "x"), (10, "B", "A", "x"), (20, "B", "B", "x"),
                                   (30, "B", "C", "x")], ZONES)
    by_sum = [tuple(r) for r in tq.tips_by_dropoff_zone(trips, zones, "Home").collect()]
    by_max = [tuple(r) for r in tq.largest_tip_by_dropoff_zone(trips, zones, "Home").collect()]
    assert by_sum == [("C", "Home", None), ("A", "Home", 12.0), ("B", "Home", 10.0)]
    assert by_max == [("C", "Home", None), ("B", "Home", 10.0), ("A", "Home", 6.0)]


def test_repeated_lookup_row_multiplies_pooled_trips(spark):
    trips = spark.createDataFrame([(D, 1, 10, 1.0, 2.0, 1.0), (D, 2, 10, 1.0, 3.0, 1.0)], TRIPS)
    zones = spark.createDataFrame([(1, "B", "Home", "x"), (1, "B", "Home", "x"), (2, "B", "Home", "x"),
                                   (10, "B", "A", "x")], ZONES)
    assert tq.tips_by_dropoff_zone(trips, zones, "Home").first()["tip_amount"] == 7.0


def test_like_underscore_is_a_wildcard(spark):
    df = spark.createDataFrame([("yellow_tripdata_2020-01.csv",), ("yellowXtripdataX2020.csv",),
                                ("yellow_tripdata_2021-01.csv",)], "filename string")
    assert filter_like(df, "filename", "yellow_tripdata_2020%").count() == 2


def test_rollup_levels_keep_null_borough(spark):
    trips = spark.createDataFrame([(D, 1, 1, 1.0, 0.0, 2.0), (D, 9, 1, 1.0, 0.0, 3.0)], TRIPS)
    zones = spark.createDataFrame([(1, "B", "One", "x")], ZONES)
    out = {(r.level, r.borough, r.PULocationID): r.total_amount
           for r in tq.revenue_rollup_by_borough_zone(trips, zones).collect()}
    assert out == {("zone", "B", 1): 2.0, ("zone", None, 9): 3.0, ("borough", "B", None): 2.0,
                   ("borough", None, None): 3.0, ("all", None, None): 5.0}


def test_quarantine_reasons_in_order(spark):
    rows = [(None, D, 1.0, 1.0), (dt.datetime(2025, 12, 2), dt.datetime(2025, 12, 1), -1.0, -5.0),
            (D, D, 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                                        "trip_distance double, total_amount double")
    out = [r.reasons for r in tq.invalid_trip_quarantine(trips).collect()]
    assert out == [["missing_time", "outside_range"],
                   ["dropoff_before_pickup", "outside_range", "bad_distance", "negative_total"]]


def test_quarantine_is_written_beside_the_valid_rows(spark):
    """Made-up trips: one good, one with a negative total, and without times."""
    schema = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, trip_distance double, total_amount double"
    time = dt.datetime(2025, 11, 2)
    trips = spark.createDataFrame([(time, time, 1.0, 5.0), (time, time, 1.0, -5.0), (None, None, 1.0, 5.0)], schema)
    for _ in range(2):
        bad = tq.write_quarantine(trips, "valid_check", "quarantine_check")
        assert sorted(r["reasons"] for r in bad.collect()) == [["missing_time", "outside_range"], ["negative_total"]]
        assert [r["total_amount"] for r in spark.table("valid_check").collect()] == [5.0]


def test_speed_uses_wall_clock_in_any_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(dt.datetime(2021, 3, 14, 1, 59), dt.datetime(2021, 3, 14, 3, 1), 100.0)]
        trips = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, "
                                            "lpep_dropoff_datetime timestamp_ntz, trip_distance double")
        assert tq.trip_speed_outliers(trips).first()["duration_seconds"] == 62 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
