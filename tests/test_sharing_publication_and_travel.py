"""Shared rides, published groups and travel times against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

from tripyard.plans.publication import publish_anonymous_trips
from tripyard.plans.sharing import count_shareable_trips
from tripyard.plans.travel_times import zone_travel_times
from tripyard.schemas import GREEN, YELLOW

TRIP = ("lpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, fare_amount double")
ZONES = "LocationID long, Borough string, Zone string, service_zone string"
FIRST = datetime(2025, 11, 1)


def most_pairs(moments, gap):
    """Largest number of pairs, by trying for each trip to stay alone or to pair."""
    best = [0, 0]
    for i in range(1, len(moments)):
        best.append(max(best[-1], best[-2] + 1 if moments[i] - moments[i - 1] <= gap else 0))
    return best[-1]


def test_shareable_trips(spark):
    """Made-up trips, also around midnight, with exact gaps and repeated rows."""
    rng = random.Random(4)
    trips = [(FIRST + timedelta(minutes=m), 1, 2, 1.0, 5.0) for m in (600, 604, 608, 612)]
    trips += [(FIRST + timedelta(minutes=m), 1, 3, 1.0, 5.0) for m in (1438, 1443, 1449)]
    trips += [(FIRST + timedelta(seconds=20 * rng.randint(-900, 13000)), rng.randint(4, 5), None, float(i), 5.0) for i in range(900)]
    trips += trips[:3] + [(FIRST, 9, 9, 1.0, 5.0), (FIRST, 9, 9, 2.0, 5.0), (FIRST, 9, 9, 2.0, None)]
    by_route = defaultdict(list)
    for at, pu, do, *_ in sorted(set(trips), key=lambda t: t[0]):
        if at >= FIRST:
            by_route[pu, do].append(at)
    frame = spark.createDataFrame(trips, TRIP)
    for minutes in (0, 5, 30):
        found = {(r.PULocationID, r.DOLocationID): (r.trips, r.rides_saved)
                 for r in count_shareable_trips(frame, max_gap_minutes=minutes).collect()}
        assert found == {route: (len(at), most_pairs(at, timedelta(minutes=minutes))) for route, at in by_route.items()}
    assert count_shareable_trips(frame.where("false")).count() == 0


def test_published_groups(spark):
    """Made-up trips; with k = 3, each level takes what the one before left."""
    zones = spark.createDataFrame([(1, "North", "a", None), (2, "North", "b", None), (3, None, "c", None)], ZONES)

    def ride(day, hour, pu, do, fare=4.0, n=[0]):
        n[0] += 1  # tells the trips apart
        return datetime(2025, 11, day, hour, n[0] % 60), pu, do, float(n[0]), fare

    trips = [ride(1, 8, 1, 2), ride(1, 8, 1, 2), ride(1, 8, 1, 2, None)]  # one hour
    trips += [ride(1, 9, 1, 2), ride(1, 10, 1, 2), ride(1, 11, 1, 2)]  # one day
    trips += [ride(2, 9, 1, 2), ride(2, 9, 2, 1), ride(2, 9, 2, 2)]  # boroughs in one day
    trips += [ride(3, 9, 1, 3), ride(4, 9, 2, 3), ride(5, 9, 1, 77)]  # boroughs in one month
    trips += [ride(6, 9, 3, 1), ride(7, 9, 3, 1)]  # too rare
    frame = spark.createDataFrame(trips + trips[-1:], TRIP)
    found = {(r.level, r.period_start, r.pickup_area, r.dropoff_area, r.trips, r.avg_fare)
             for r in publish_anonymous_trips(frame, zones, k=3).collect()}
    assert found == {(1, datetime(2025, 11, 1, 8), "1", "2", 3, None), (2, FIRST, "1", "2", 3, 4.0),
                     (3, datetime(2025, 11, 2), "North", "North", 3, 4.0), (4, FIRST, "North", None, 3, 4.0)}
    assert publish_anonymous_trips(frame.where("false"), zones).count() == 0


def test_levels_do_not_read_the_trips_again(spark):
    """Every level starts from the same shuffled groups."""
    hours = [FIRST + timedelta(hours=h) for h in (0, 0, 1, 30)]
    frame = spark.createDataFrame([(at, 1, 2, float(i), 1.0) for i, at in enumerate(hours)], TRIP)
    df = publish_anonymous_trips(frame, spark.createDataFrame([(1, "North", "a", None)], ZONES), k=2)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_travel_times(spark):
    """Made-up trips on few links, so most pairs need a chain, and some have none."""
    rng = random.Random(8)
    links = [(str(a), str(a + 1)) for a in range(1, 9)] + [("3", "1"), ("9", "5"), ("1", "4"), ("20", "21"), ("4", "4")]
    yellow, green, lasted = [], [], defaultdict(list)
    for a, b in links:
        for _ in range(rng.randint(5, 8)):
            seconds = rng.randint(60, 3000)
            rng.choice((yellow, green)).append((a, b, FIRST, FIRST + timedelta(seconds=seconds)))
            lasted[a, b].append(seconds)
    yellow += [("9", "1", FIRST, FIRST + timedelta(minutes=1))] * 4  # too few
    yellow += [("9", "2", FIRST, FIRST + timedelta(hours=3, seconds=1)), ("9", "2", FIRST, FIRST), (None, "2", FIRST, FIRST)] * 5
    yellow += [("30", "31", FIRST, FIRST + timedelta(hours=3))] * 5
    lasted["30", "31"] = [10800]

    def frame(layout, rows):
        names = ["PULocationID", "DOLocationID", layout.pickup, layout.dropoff]
        return spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in layout.table_columns) for r in rows], layout.table_schema)

    direct = {pair: float(median(s)) for pair, s in lasted.items() if pair[0] != pair[1]}
    times, zones = dict(direct), {z for pair in direct for z in pair}
    for via in zones:
        for a in zones:
            for b in zones - {a}:
                if (a, via) in times and (via, b) in times:
                    times[a, b] = min(times.get((a, b), 1e9), times[a, via] + times[via, b])
    history = {"yellow": frame(YELLOW, yellow), "green": frame(GREEN, green)}
    found = {(r.from_zone, r.to_zone): (r.travel_time_s, r.direct_time_s) for r in zone_travel_times(history).collect()}
    assert found == {pair: (t, direct.get(pair)) for pair, t in times.items()}
    assert zone_travel_times({s: df.where("false") for s, df in history.items()}).count() == 0
