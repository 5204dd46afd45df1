"""Trips for publication: groups in which no single trip stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.relational import time_range, with_zone_attributes
from tripyard.plans.demand import PICKUP, truncated
from tripyard.plans.sources import snapshot, zones

MEASURES = {"distance": "trip_distance", "fare": "fare_amount"}
GROUP = ("period_start", "pickup_area", "dropoff_area")


def _regrouped(groups: DataFrame, period: Column, pickup_area: str = "pickup_area",
               dropoff_area: str = "dropoff_area") -> DataFrame:
    """Merge groups into coarser ones; their counts and sums add up."""
    totals = ["trips", *(f"{m}_{part}" for m in MEASURES for part in ("known", "sum"))]
    return groups.groupBy(period.alias("period_start"), F.col(pickup_area).alias("pickup_area"),
                          F.col(dropoff_area).alias("dropoff_area")).agg(*[F.sum(t).alias(t) for t in totals])


def publish_anonymous_trips(trips: DataFrame, zone_lookup: DataFrame, start: str = "2025-11-01",
                            end: str = "2025-12-01", k: int = 10) -> DataFrame:
    """Groups of at least ``k`` trips picked up in [start, end), told as finely
    as that allows: level, period_start, pickup_area, dropoff_area, trips,
    avg_distance, avg_fare.

    Trips are grouped by hour and zones (level 1). Those in smaller groups are
    grouped again by day and zones (2), by day and boroughs (3), and by month and
    boroughs (4); what is still rare then is withheld. A mean over fewer than
    ``k`` known values would tell on single trips, so it is NULL. Equal rows are
    one trip. A zone without a borough belongs to the borough NULL.

    Trips are read and grouped once. Each further level merges the counts and
    sums of the groups that the one before left over, not their trips.
    """
    rides = trips.where(time_range(PICKUP, start, end)).distinct()
    sums = [a for m, c in MEASURES.items() for a in (F.count(c).alias(f"{m}_known"), F.sum(c).alias(f"{m}_sum"))]
    by_hour = rides.groupBy(truncated(F.col(PICKUP)).alias("period_start"),
                            F.col("PULocationID").cast("string").alias("pickup_area"),
                            F.col("DOLocationID").cast("string").alias("dropoff_area")).agg(
        F.count(F.lit(1)).alias("trips"), *sums)
    rare = F.col("trips") < k
    by_day = _regrouped(by_hour.where(rare), F.to_date("period_start").cast("timestamp_ntz"))
    placed = by_day.where(rare)
    for role in ("pickup", "dropoff"):
        placed = with_zone_attributes(placed, zone_lookup, f"{role}_area", prefix=f"{role}_", key_is_text=True)
    by_borough = _regrouped(placed, F.col("period_start"), "pickup_borough", "dropoff_borough")
    by_month = _regrouped(by_borough.where(rare), F.trunc(F.to_date("period_start"), "month").cast("timestamp_ntz"))
    means = [F.when(F.col(f"{m}_known") >= k, F.col(f"{m}_sum") / F.col(f"{m}_known")).alias(f"avg_{m}") for m in MEASURES]
    return reduce(DataFrame.unionByName, [groups.where(~rare).select(F.lit(level).alias("level"), *GROUP, "trips", *means)
                                          for level, groups in enumerate((by_hour, by_day, by_borough, by_month), 1)])


def publish_anonymous_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_anonymous_trips(snapshot(spark, source_dir), zones(spark, source_dir))
