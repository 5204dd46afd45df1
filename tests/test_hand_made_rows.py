"""Queries on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from test_history import write_month, y
from tripyard.plans import feed_queries as fq
from tripyard.plans import history_queries as hq
from tripyard.plans import quality as qa
from tripyard.plans import trip_queries as tq
from tripyard.schemas import GREEN, SNAPSHOT_CASTS, YELLOW
from tripyard.sources.files import read_feed_lines


def frame(spark, schema, rows):
    """Rows given by some of their columns; the others are NULL."""
    names = schema.fieldNames() if hasattr(schema, "fieldNames") else [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def at(text):
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def history(spark):
    jan, feb, apr = (f"yellow_tripdata_2021-{m}.csv" for m in ("01", "02", "04"))

    def row(filename, **values):
        return {"filename": filename, **values}

    yellow = [
        row(jan, VendorID="1", tpep_pickup_datetime=at("2021-01-05 10:00"), PULocationID="1", DOLocationID="2", trip_distance=2.0,
            total_amount=10.0, tip_amount=1.0, congestion_surcharge=2.5, passenger_count=1, fare_amount=8.0),
        row(jan, VendorID="1", tpep_pickup_datetime=at("2021-01-05 23:59"), PULocationID="2", DOLocationID="1", trip_distance=None,
            total_amount=10.0, tip_amount=None, congestion_surcharge=-2.5, passenger_count=1, fare_amount=-4.0),
        row(jan, VendorID=None, PULocationID=None, DOLocationID="9", trip_distance=-1.0, total_amount=-3.0, tip_amount=2.0),
        row(feb, VendorID="2", tpep_pickup_datetime=at("2021-01-05 00:00"), PULocationID="1", DOLocationID="2", trip_distance=100.0,
            total_amount=None, tip_amount=3.0, congestion_surcharge=0.0),
        row(apr, VendorID="2", tpep_pickup_datetime=at("2009-01-01 00:00"), PULocationID="1", DOLocationID="3", trip_distance=0.0,
            total_amount=5.5, tip_amount=4.0, fare_amount=2.0)]
    green = [row("green_tripdata_2021-01.csv", VendorID="2", lpep_pickup_datetime=at("2021-01-05 12:00"), PULocationID="3",
                 DOLocationID="3", trip_distance=1.0, total_amount=7.0, tip_amount=0.0, passenger_count=0, fare_amount=6.0)]
    return {"yellow": frame(spark, YELLOW.table_schema, yellow), "green": frame(spark, GREEN.table_schema, green)}


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "North", "Field", "Airports"), (1, "North", "Acre", "Airports"), (2, None, None, "Core Zone"),
                                  (3, "South", "Pier", "Core Zone")], "LocationID long, Borough string, Zone string, service_zone string")


@pytest.fixture(scope="module")
def trips(spark):
    schema = ", ".join(f"{c} {'string' if t == 'code' else t}" for c, t in SNAPSHOT_CASTS.items())
    rows = [dict(lpep_pickup_datetime=at("2025-11-01 10:00"), PULocationID=1, DOLocationID=2, trip_distance=float(i), total_amount=9.0,
                 fare_amount=5.0, passenger_count=1) for i in range(1, 101)]
    rows += [dict(lpep_pickup_datetime=at("2025-11-02 10:00"), PULocationID=None, DOLocationID=7, total_amount=-4.0),
             dict(lpep_pickup_datetime=None, PULocationID=1, DOLocationID=3, trip_distance=200.5, fare_amount=-1.0)]
    return frame(spark, schema + ", lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz", rows)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def check(df, *expected):
    assert rows_of(df) == sorted(expected, key=repr)


def test_daily_trip_counts(history):
    check(hq.daily_trip_counts(history), ("yellow", date(2021, 1, 5), 3, 102.0, 20.0), ("yellow", None, 1, -1.0, -3.0),
          ("yellow", date(2009, 1, 1), 1, 0.0, 5.5), ("green", date(2021, 1, 5), 1, 1.0, 7.0))


def test_borough_revenue_summary(history, zones):
    check(hq.borough_revenue_summary(history, zones), ("yellow", "2021-01", "North", 1, 10.0), ("yellow", "2021-01", None, 2, 7.0),
          ("yellow", "2021-02", "North", 1, None), ("yellow", "2021-04", "North", 1, 5.5), ("green", "2021-01", "South", 1, 7.0))


def test_vendor_monthly_share(history):
    check(hq.vendor_monthly_share(history), ("yellow", "2021-01", "1", 2, 2 / 3), ("yellow", "2021-01", None, 1, 1 / 3),
          ("yellow", "2021-02", "2", 1, 1.0), ("yellow", "2021-04", "2", 1, 1.0), ("green", "2021-01", "2", 1, 1.0))


def test_top_pickup_zone_by_month(history, zones):
    check(hq.top_pickup_zone_by_month(history, zones), ("yellow", "2021-01", "1", "Acre", 10.0), ("yellow", "2021-01", "2", None, 10.0),
          ("yellow", "2021-04", "1", "Acre", 5.5), ("green", "2021-01", "3", "Pier", 7.0))


def test_congestion_surcharge_by_month(history):
    check(hq.congestion_surcharge_by_month(history), ("yellow", "2021-01", 3, 1, 1, 1, 0.0), ("yellow", "2021-02", 1, 0, 0, 0, 0.0),
          ("yellow", "2021-04", 1, 0, 0, 1, None), ("green", "2021-01", 1, 0, 0, 1, None))


def test_history_tip_leaders(history):
    check(hq.history_tip_leaders(history), ("yellow", "1", "2", 4.0), ("yellow", "1", "3", 4.0), ("yellow", None, "9", 2.0),
          ("green", "3", "3", 0.0))


def test_month_over_month_trips(history):
    check(hq.month_over_month_trips(history), ("yellow", "2021-01", 3, None, None), ("yellow", "2021-02", 1, 3, 1 / 3 - 1),
          ("yellow", "2021-04", 1, None, None), ("green", "2021-01", 1, None, None))


def test_airport_trip_summary(history, zones):
    check(hq.airport_trip_summary(history, zones), ("yellow", "2021-01", 1, 1, 2, 2.0), ("yellow", "2021-02", 1, 0, 1, None),
          ("yellow", "2021-04", 1, 0, 1, 2.0))


def test_top_dropoff_zones(history):
    check(hq.approx_top_dropoff_zones(history, 0.3), ("yellow", "2", 2), ("green", "3", 1))


def test_stored_row_counts(history):
    check(hq.stored_row_counts(history, 2021, "yellow_tripdata_2021-01.csv"), ("yellow_rows_for_year", 5), ("green_rows_for_year", 1),
          ("rows_for_file", 3))


def test_null_profile(history):
    found = {r[1]: r[2:] for r in rows_of(qa.null_profile({"t": history["yellow"].select("VendorID", "filename")}))}
    assert found == {"VendorID": (5, 1), "filename": (5, 0)}


def test_passenger_count_distribution(trips, history):
    check(qa.passenger_count_distribution(trips, history), ("snapshot", 1, 100, 100 / 102), ("snapshot", None, 2, 2 / 102),
          ("yellow", 1, 2, 0.4), ("yellow", None, 3, 0.6), ("green", 0, 1, 1.0))


def test_trip_distance_histogram(trips, history):
    check(qa.trip_distance_histogram(trips, history), *[("snapshot", band, n) for band, n in (
        ("(0,1]", 1), ("(1,2]", 1), ("(2,5]", 3), ("(5,10]", 5), ("(10,20]", 10), ("(20,50]", 30), ("(50,100]", 50), (">100", 1), ("null", 1))],
        *[("yellow", band, 1) for band in ("(1,2]", "null", "negative", "(50,100]", "0")], ("green", "(0,1]", 1))


def test_negative_amount_trips(trips, history):
    check(qa.negative_amount_trips(trips, history), ("snapshot", "2025-11", 1, -4.0), ("snapshot", None, 1, 0.0), ("yellow", "2021-01", 2, -3.0))


def test_unmatched_zone_ids(trips, history, zones):
    check(qa.unmatched_zone_ids(trips, history, zones), ("snapshot", "pickup", None, 1, "no_lookup_row"), ("snapshot", "dropoff", "2", 100, "null_name"),
          ("snapshot", "dropoff", "7", 1, "no_lookup_row"), ("yellow", "pickup", "2", 1, "null_name"), ("yellow", "pickup", None, 1, "no_lookup_row"),
          ("yellow", "dropoff", "2", 2, "null_name"), ("yellow", "dropoff", "9", 1, "no_lookup_row"))


def test_distance_quantiles(trips):
    first, second = rows_of(tq.approx_distance_quantiles(trips))
    assert first[:2] == (date(2025, 11, 1), 100) and second == (date(2025, 11, 2), 0, None, None, None)
    assert all(abs(found - wanted) <= 1 for found, wanted in zip(first[2:], (50, 90, 99)))


def test_distinct_zone_pairs(trips):
    check(tq.approx_daily_distinct_zone_pairs(trips), (date(2025, 11, 1), 100, 1), (date(2025, 11, 2), 1, 1))


def test_export_by_date_replaces(trips, tmp_dir):
    for _ in range(2):
        exported = tq.export_by_pickup_date(trips, f"{tmp_dir}/out")
        assert exported.drop("pickup_date").schema == trips.schema
        assert rows_of(exported.drop("pickup_date")) == rows_of(trips)
        assert {(r[0], r[1]) for r in exported.groupBy("pickup_date").count().collect()} == {
            (date(2025, 11, 1), 100), (date(2025, 11, 2), 1), (None, 1)}


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """The third file is rejected, and the last belongs to no service."""
    root = str(tmp_path_factory.mktemp("feed"))
    paths = [write_month(root, "yellow", "2021-01", [y(), y(tip="2.00"), y(), y(vendor="2"), y(vendor="2"), y(pu="")]),
             write_month(root, "yellow", "2021-02", [y(tip=""), y(pu="2021-02-01 00:00:00"), y(pu="2021-03-01 00:00:00")]),
             write_month(root, "yellow", "2021-03", [y(), y(pax="1\u2028"), y(pax="7D")])]
    feed = read_feed_lines(spark, paths).select("filename", "line_number", "line")
    return feed.unionByName(spark.createDataFrame([("trips.csv", 1, "a,b")], feed.schema))


def test_late_rows_by_file(lines):
    check(fq.late_rows_by_file(lines), ("yellow_tripdata_2021-01.csv", 6, 0, 0, 1, at("2021-01-05 10:00"), at("2021-01-05 10:00")),
          ("yellow_tripdata_2021-02.csv", 3, 1, 1, 0, at("2021-01-05 10:00"), at("2021-03-01 00:00")))


def test_fingerprints_and_what_shares_them(lines):
    ids = {(r[0][-6:-4], r[1]): r[2] for r in rows_of(fq.feed_row_fingerprints(lines))}
    assert len(ids) == 9 and ids["01", 1] == ids["01", 2] == ids["02", 1] != ids["01", 4]
    check(fq.fingerprint_collisions(lines), ("yellow", ids["01", 1], 4, 3, 2))
    jan = "yellow_tripdata_2021-01.csv"
    check(fq.duplicate_rows_within_file(lines), (jan, ids["01", 1], 3, False), (jan, ids["01", 4], 2, True))
    check(fq.approx_distinct_ids_per_file(lines), (jan, 6, 3), ("yellow_tripdata_2021-02.csv", 3, 3))


def test_every_file_has_a_status(lines):
    check(fq.validate_feed_files(lines), ("yellow_tripdata_2021-03.csv", 2, "bad_value", "passenger_count"),
          ("yellow_tripdata_2021-03.csv", 3, "bad_value", "passenger_count"), ("trips.csv", 1, "misnamed_file", None))
    found = {r[0]: r[1:] for r in rows_of(fq.file_load_reconciliation(lines))}
    assert found == {"yellow_tripdata_2021-01.csv": ("loaded", 6, 0, 3, 0, 6), "yellow_tripdata_2021-02.csv": ("loaded", 3, 0, 3, 1, 2),
                     "yellow_tripdata_2021-03.csv": ("rejected", 3, 2, None, None, 0), "trips.csv": ("misnamed", 1, 0, None, None, 0)}


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\r", "\n"])
def test_a_line_end_in_the_last_field_is_a_bad_value(spark, end):
    lines = spark.createDataFrame([("yellow_tripdata_2021-01.csv", 1, y() + end)], "filename string, line_number long, line string")
    check(fq.validate_feed_files(lines), ("yellow_tripdata_2021-01.csv", 1, "bad_value", "congestion_surcharge"))
