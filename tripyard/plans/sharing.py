"""How many taxi rides could be saved if two trips shared a taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.relational import time_range
from tripyard.plans.sources import snapshot

PICKUP = "lpep_pickup_datetime"
ROUTE = ("PULocationID", "DOLocationID")


def count_shareable_trips(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01",
                          max_gap_minutes: int = 5) -> DataFrame:
    """Per route, the trips picked up in [start, end) and the most pairs of them
    that could share a taxi: PULocationID, DOLocationID, trips, rides_saved.

    Two trips can share when they have the same route and their pickups are at
    most ``max_gap_minutes`` apart; each trip shares at most once. Equal rows are
    one trip.

    Pickups that follow each other without a longer gap form a run. Pairing
    neighbours within a run is the best that can be done, so a run of n trips
    saves n div 2 rides. Runs are found within each day of a route first, then
    joined across midnight; there are never more of them than gaps fit into the
    time range, so a busy route is not one large task.
    """
    gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    rides = trips.where(time_range(PICKUP, start, end)).distinct()
    moments = rides.groupBy(*ROUTE, F.col(PICKUP).alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    moments = moments.withColumn("last", F.col("first")).withColumn("day", F.to_date("first"))
    days = _joined_runs(moments, [*ROUTE, "day"], gap)
    runs = _joined_runs(days.drop("day"), list(ROUTE), gap)
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("rides_saved"))


def _joined_runs(runs: DataFrame, keys: list[str], gap) -> DataFrame:
    """Join runs of the same keys that lie at most ``gap`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    near = F.coalesce(F.col("first") <= F.lag("last").over(in_order) + gap, F.lit(False))
    numbered = runs.withColumn("near", near).withColumn("run", F.count_if(~F.col("near")).over(in_order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def count_shareable_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_shareable_trips(snapshot(spark, source_dir))
