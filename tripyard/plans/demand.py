"""How many taxis are needed: trips in progress, and a forecast of pickups.

Times are wall-clock times without a zone; every step keeps them so, and the
session's time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.relational import time_range
from tripyard.plans.sources import snapshot

PICKUP, DROPOFF = "lpep_pickup_datetime", "lpep_dropoff_datetime"


def truncated(moment: Column, minutes: bool = False) -> Column:
    """The start of a moment's hour, or minute."""
    minute = F.minute(moment) if minutes else F.lit(0)
    return F.make_timestamp_ntz(F.year(moment), F.month(moment), F.day(moment), F.hour(moment), minute, F.lit(0))


def whole_hours(spark: SparkSession, start: str, end: str) -> DataFrame:
    """``hour_start`` of every whole hour in [start, end)."""
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    hours = F.sequence(truncated(first), last, F.expr("interval 1 hour"))
    return spark.range(1).select(F.explode(hours).alias("hour_start")).where(time_range("hour_start", start, end))


def peak_trips_in_progress(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01") -> DataFrame:
    """For every whole hour in [start, end), the most trips under way at one
    moment, and the earliest such moment: hour_start, peak_trips, peak_at.

    A trip is under way from its pickup until just before its drop-off; one with
    a NULL time, or that ends no later than it starts, never is. Repeated rows
    each count, and trips may last for days.

    Pickups and drop-offs are steps up and down, summed per moment before any
    shuffle. Running sums start anew in each minute; what minutes and hours add
    up to is carried over from small tables, so no task sees all trips.
    """
    hours = whole_hours(trips.sparkSession, start, end)
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    under_way = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col(DROPOFF) > first) & (F.col(PICKUP) < last))
    steps = under_way.select(F.inline(F.array(
        F.struct(F.greatest(PICKUP, first).alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("step"))))).where(F.col("moment") < last)
    # every hour has a moment at its start, where what came before goes on
    moments = steps.unionByName(hours.select(F.col("hour_start").alias("moment"), F.lit(0).alias("step"))).groupBy(
        "moment").agg(F.sum("step").alias("step"))
    placed = moments.withColumn("minute", truncated(F.col("moment"), minutes=True))
    running = F.sum("step").over(Window.partitionBy("minute").orderBy("moment"))
    minutes = placed.withColumn("level", running).groupBy("minute").agg(
        F.sum("step").alias("change"), F.min(F.struct((-F.col("level")).alias("down"), "moment")).alias("top"))
    minutes = minutes.withColumn("hour_start", truncated(F.col("minute")))
    before = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = minutes.withColumn("down", F.col("top.down") - carried).groupBy("hour_start").agg(
        F.sum("change").alias("change"), F.min(F.struct("down", "top.moment")).alias("top"))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    level = F.coalesce(F.sum("change").over(earlier), F.lit(0)) - F.col("top.down")
    found = peaks.select("hour_start", level.cast("bigint").alias("peak_trips"), F.col("top.moment").alias("peak_at"))
    return found.where(time_range("hour_start", start, end))


def forecast_zone_demand(trips: DataFrame, start: str = "2025-11-01", cutoff: str = "2025-11-24",
                         end: str = "2025-12-01") -> DataFrame:
    """Expected pickups per zone and whole hour in [cutoff, end), learned from
    pickups in [start, cutoff) alone: PULocationID, hour_start, forecast_trips.

    A zone's demand is expected to follow the week that all zones share, at the
    zone's own level. Where a zone has shown another rhythm, its own counts of
    that hour of the week take over, the more so the more pickups it has. How far
    zones differ from the shared week, and so how much its own counts weigh, is
    itself estimated (a gamma prior on Poisson counts, fitted by its moments).
    """
    spark = trips.sparkSession
    slot = [F.dayofweek("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")]
    past = trips.where(time_range(PICKUP, start, cutoff)).select("PULocationID", truncated(F.col(PICKUP)).alias("hour_start"))
    counted = past.groupBy("PULocationID", *slot).agg(F.count(F.lit(1)).alias("pickups"))
    zones = counted.groupBy(F.col("PULocationID").alias("zone")).agg(F.sum("pickups").alias("zone_pickups"))
    # hours of the week: how often they occurred, and their share of all pickups
    occurred = whole_hours(spark, start, cutoff).groupBy(*slot).agg(F.count(F.lit(1)).alias("times"))
    shared = occurred.join(counted.groupBy("weekday", "hour").agg(F.sum("pickups").alias("pickups")), ["weekday", "hour"], "left")
    everything = Window.partitionBy()  # over the 168 hours of a week
    share = F.coalesce("pickups", F.lit(0)) / F.sum("pickups").over(everything)
    week = shared.select(F.struct(F.col("weekday").alias("on"), F.col("hour").alias("at"), "times", share.alias("share")).alias("slot"))
    grid = zones.select("zone", "zone_pickups", F.inline(week.agg(F.collect_list("slot")).scalar()))
    same = F.col("PULocationID").eqNullSafe(F.col("zone")) & (F.col("weekday") == F.col("on")) & (F.col("hour") == F.col("at"))
    known = grid.join(counted, same, "left").select(
        "zone", "on", "at", "times", F.coalesce("pickups", F.lit(0)).alias("pickups"),
        (F.col("zone_pickups") * F.col("share")).alias("expected"))
    spread = F.sum(F.pow(F.col("pickups") - F.col("expected"), 2) - F.col("expected"))
    weight = known.agg((F.sum(F.pow("expected", 2)) / F.greatest(spread, F.lit(1e-9))).alias("weight"))
    weight = F.coalesce(weight.scalar(), F.lit(1.0))
    rate = F.col("expected") / F.col("times") * (weight + F.col("pickups")) / (weight + F.col("expected"))
    rates = known.select("zone", "on", "at", rate.alias("forecast_trips"))
    coming = whole_hours(spark, cutoff, end).select("hour_start", *slot)
    return (coming.join(rates, (F.col("weekday") == F.col("on")) & (F.col("hour") == F.col("at")))
            .select(F.col("zone").alias("PULocationID"), "hour_start", "forecast_trips"))


def peak_trips_in_progress_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_trips_in_progress(snapshot(spark, source_dir))


def forecast_zone_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_zone_demand(snapshot(spark, source_dir))
