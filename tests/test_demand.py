"""Trips in progress and the demand forecast against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tripyard.plans.demand import forecast_zone_demand, peak_trips_in_progress

SCHEMA = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID long"
FIRST = datetime(2025, 11, 1)


def plain_peaks(trips, start, hours):
    trips = [(a, b) for a, b, _ in trips if a and b and b > a]
    for h in range(hours):
        at = start + timedelta(hours=h)
        moments = {at} | {a for a, _ in trips if at <= a < at + timedelta(hours=1)}
        most = max(sum(a <= m < b for a, b in trips) for m in moments)
        yield at, most, min(m for m in moments if sum(a <= m < b for a, b in trips) == most)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_peaks(spark, zone):
    """Made-up trips: touching ones, some of several days, repeats, NULLs and
    hours without any; clocks in the session's zone change during the range."""
    rng = random.Random(6)
    trips = []
    for _ in range(150):
        a = FIRST + timedelta(minutes=15 * rng.randint(-300, 300), seconds=rng.choice([0, 0, 1]))
        trips.append((a, a + timedelta(minutes=rng.choice([0, -5, 15, 15, 30, 61, 1500, 4000])), 1))
    trips += trips[:9] + [(None, FIRST, 1), (FIRST, None, 1), (FIRST, FIRST + timedelta(microseconds=1), 1),
                          (datetime(2002, 1, 1), datetime(2002, 1, 2), 1), (datetime(2002, 1, 1), datetime(2088, 1, 2), 1)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = peak_trips_in_progress(spark.createDataFrame(trips, SCHEMA), "2025-11-01", "2025-11-05")
        found = sorted(tuple(r) for r in df.collect())
        none = peak_trips_in_progress(spark.createDataFrame([], SCHEMA), "2025-11-02", "2025-11-03").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert found == list(plain_peaks(trips, FIRST, 96))
    assert len(none) == 24 and all(r.peak_trips == 0 and r.peak_at == r.hour_start for r in none)


def test_forecast_beats_last_week_and_ignores_later_trips(spark):
    """Made-up demand with a daily rhythm; zone 3 is busy at night, zone 4 rare."""
    rng = random.Random(2)
    trips = []
    for hour in range(30 * 24):
        at = FIRST + timedelta(hours=hour)
        day = 7 <= at.hour < 20
        for zone, mean in ((1, 9 if day else 2), (2, 4 if day else 1), (3, 1 if day else 8), (4, 0.05), (None, 0.2)):
            n = sum(rng.random() < mean / 30 for _ in range(30))
            trips += [(at + timedelta(minutes=rng.randint(0, 59)), None, zone)] * n
    trips.append((datetime(2025, 11, 25), None, 9))
    cutoff = datetime(2025, 11, 24)
    found = {(r[0], r[1]): r[2] for r in forecast_zone_demand(spark.createDataFrame(trips, SCHEMA)).collect()}
    before = {(r[0], r[1]): r[2] for r in forecast_zone_demand(
        spark.createDataFrame([t for t in trips if t[0] < cutoff], SCHEMA)).collect()}
    assert found == pytest.approx(before) and len(found) == 5 * 7 * 24 and min(found.values()) >= 0
    actual = Counter((z, t.replace(minute=0)) for t, _, z in trips)
    error = sum((f - actual[key]) ** 2 for key, f in found.items())
    naive = sum((actual[z, t - timedelta(days=7)] - actual[z, t]) ** 2 for z, t in found)
    assert error < 0.75 * naive
    nights = [f for (z, t), f in found.items() if z == 3 and t.hour < 6]
    assert sum(nights) / len(nights) > 6
    assert forecast_zone_demand(spark.createDataFrame([], SCHEMA)).count() == 0
