"""Snapshot queries against their reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from tripyard.plans import trip_queries as tq
from tripyard.plans.publication import publish_anonymous_trips_job
from tripyard.plans.reference_sql import reference_sql, reference_sql_names
from tripyard.plans.sharing import count_shareable_trips_job
from tripyard.plans.snapshot import load_green_snapshot_job

from conftest import data_dir

JOBS = {
    "short_trip_count": tq.short_trip_count_job,
    "longest_trip_pickups": tq.longest_trip_pickups_job,
    "top_pickup_zone": tq.top_pickup_zone_job,
    "tips_by_dropoff_zone": tq.tips_by_dropoff_zone_job,
    "largest_tip_by_dropoff_zone": tq.largest_tip_by_dropoff_zone_job,
    "revenue_by_pickup_zone": tq.revenue_by_pickup_zone_job,
    "daily_longest_trip": tq.daily_longest_trip_job,
    "revenue_by_zone_and_day": tq.revenue_by_zone_and_day_job,
    "zone_pair_flows": tq.zone_pair_flows_job,
    "tip_rate_by_payment_type": tq.tip_rate_by_payment_type_job,
    "hourly_pickup_profile": tq.hourly_pickup_profile_job,
    "ratecode_summary": tq.ratecode_summary_job,
    "trips_with_zone_names": tq.trips_with_zone_names_job,
    "fare_total_mismatches": tq.fare_total_mismatches_job,
    "trip_speed_outliers": tq.trip_speed_outliers_job,
    "trip_duration_stats": tq.trip_duration_stats_job,
    "revenue_rollup_by_borough_zone": tq.revenue_rollup_by_borough_zone_job,
    "busiest_zone_per_day": tq.busiest_zone_per_day_job,
    "zone_revenue_rank_in_borough": tq.zone_revenue_rank_in_borough_job,
    "short_trip_share_by_zone": tq.short_trip_share_by_zone_job,
    "cbd_fee_daily": tq.cbd_fee_daily_job,
    "invalid_trip_quarantine": tq.invalid_trip_quarantine_job,
    "count_shareable_trips": count_shareable_trips_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("green_trips", "taxi_zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_every_sql_file_has_a_query():
    assert set(reference_sql_names()) - set(JOBS) <= {"load_green_snapshot", "publish_anonymous_trips", "zone_lookup_quality"}


def test_zone_lookup_quality_matches_sql(spark):
    from tripyard.plans.quality import zone_lookup_quality_job
    for sf in ("sf0.01", "odd"):
        sf_dir = data_dir(sf)
        got = _bag(zone_lookup_quality_job(spark, sf_dir).collect())
        assert got == _bag(_duck(sf_dir, reference_sql("zone_lookup_quality")))


def test_snapshot_load_matches_sql(spark):
    sf_dir = data_dir("sf0.001")
    got = _bag(load_green_snapshot_job(spark, sf_dir, table="snapshot_load_check").collect())
    assert got == _bag(_duck(sf_dir, reference_sql("load_green_snapshot")))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_groups_match_sql(spark, sf):
    """Means may differ in their last digits, as sums depend on the order of rows."""
    sf_dir = data_dir(sf)
    got, want = ({tuple(r[:5]): tuple(r[5:]) for r in rows} for rows in (
        publish_anonymous_trips_job(spark, sf_dir).collect(), _duck(sf_dir, reference_sql("publish_anonymous_trips"))))
    assert got.keys() == want.keys() and {key[0] for key in got} >= {2, 3}
    for key, means in got.items():
        assert list(means) == [mean if mean is None else pytest.approx(mean, rel=1e-9) for mean in want[key]]
