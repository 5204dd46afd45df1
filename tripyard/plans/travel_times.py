"""Typical travel times between all zones, for trip planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.history_queries import History, history_frames, unified
from tripyard.session import new_work_dir, remove_own_dir

PAIR = ("from_zone", "to_zone")


def direct_times(history: History, min_trips: int = 5, max_hours: int = 3) -> DataFrame:
    """Median duration in seconds of the trips from one zone to another, where
    there are at least ``min_trips``: from_zone, to_zone, direct_time_s.

    Trips of no or negative duration, or of over ``max_hours``, don't count. That
    also bounds what a median keeps: a count per distinct duration, added up in
    every task before the shuffle.
    """
    lasted = F.col("dropoff") - F.col("pickup")
    parts = (F.extract(F.lit(unit), lasted) * seconds for unit, seconds in (("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    seconds = sum(parts, F.lit(0)).cast("double")
    rides = unified(history).where((F.col("PULocationID") != F.col("DOLocationID")) & (F.col("dropoff") > F.col("pickup"))
                                   & (F.col("dropoff") <= F.col("pickup") + F.make_dt_interval(hours=F.lit(max_hours))))
    return (rides.groupBy(F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone"))
            .agg(F.count(F.lit(1)).alias("trips"), F.median(seconds).alias("direct_time_s"))
            .where(F.col("trips") >= min_trips).drop("trips"))


def zone_travel_times(history: History, min_trips: int = 5) -> DataFrame:
    """The shortest travel time for every ordered pair of zones that a chain of
    direct times links: from_zone, to_zone, travel_time_s, and direct_time_s
    (NULL where too few taxis drove directly).

    Each round joins the chains found so far end to end, so chains double their
    length and few rounds are needed. All work after the medians is on pairs of
    zones, whose number does not grow with the trips; each round is written to the
    work folder, from where the next one starts.
    """
    spark = next(iter(history.values())).sparkSession
    found = _written(direct_times(history, min_trips).select("*", F.col("direct_time_s").alias("travel_time_s")))
    while True:
        chains = spark.read.parquet(found)
        onward = chains.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("travel_time_s").alias("rest"))
        linked = chains.join(onward, (F.col("to_zone") == F.col("via")) & (F.col("from_zone") != F.col("end"))).select(
            "from_zone", F.col("end").alias("to_zone"), (F.col("travel_time_s") + F.col("rest")).alias("travel_time_s"))
        known = chains.withColumn("before", F.col("travel_time_s"))
        best = known.unionByName(linked, allowMissingColumns=True).groupBy(*PAIR).agg(
            *[F.min(c).alias(c) for c in ("direct_time_s", "travel_time_s", "before")])
        longer = _written(best)
        remove_own_dir(spark, found)
        found = longer
        better = F.col("before").isNull() | (F.col("travel_time_s") < F.col("before"))
        if spark.read.parquet(found).where(better).isEmpty():
            return spark.read.parquet(found).select(*PAIR, "travel_time_s", "direct_time_s")


def _written(df: DataFrame) -> str:
    folder = new_work_dir(df.sparkSession, "travel-times")
    df.write.parquet(folder)
    return folder


def zone_travel_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_travel_times(history_frames(spark, source_dir))
