"""Questions about the green trip snapshot and its zones.

Each query is a function of DataFrames with its parameters, plus a job
``<name>_job(spark, source_dir)`` that reads a source folder (see
``plans.sources``) and runs it with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.relational import (count_rows, join_pickup_dropoff, rows_at_max,
                                           time_range, top_k, with_zone_attributes)
from tripyard.plans.sources import snapshot, zones
from tripyard.sources.tables import replace_table

MONTH_START = "2025-11-01"
MONTH_END = "2025-12-01"
PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def short_trip_count(trips: DataFrame, start=MONTH_START, end=MONTH_END,
                     max_miles: float = 1) -> DataFrame:
    """Trips picked up in [start, end) with a distance of at most max_miles.

    Zero and negative distances count; NULL distances and pickups do not.
    One row, ``total_trips``, 0 when nothing matches.
    """
    hits = trips.where(time_range(PICKUP, start, end) & (F.col("trip_distance") <= max_miles))
    return count_rows(hits, "total_trips")


def longest_trip_pickups(trips: DataFrame, max_miles: float = 100) -> DataFrame:
    """Pickup time of every trip at the largest distance not above max_miles.

    One overall maximum over the whole snapshot; ties and repeats all kept.
    """
    return rows_at_max(trips, "trip_distance", max_miles).select(PICKUP)


def top_pickup_zone(trips: DataFrame, zone_lookup: DataFrame, start="2025-11-18",
                    end="2025-11-19", k: int = 1) -> DataFrame:
    """The k pickup zones with the largest summed total amount in [start, end).

    Sums per pickup ID before the join (the lookup never enters the
    aggregate), joins every lookup row of the ID, sorts NULL first.
    """
    sums = (trips.where(time_range(PICKUP, start, end))
            .groupBy("PULocationID").agg(F.sum("total_amount").alias("total_amount")))
    named = sums.join(zone_lookup, sums["PULocationID"] == zone_lookup["LocationID"], "inner")
    return top_k(named.select("Zone", "total_amount"), "total_amount", k)


def revenue_by_pickup_zone(trips: DataFrame, zone_lookup: DataFrame, start=MONTH_START,
                           end=MONTH_END) -> DataFrame:
    """All pickup zones by summed total amount in [start, end), largest first."""
    sums = (trips.where(time_range(PICKUP, start, end)).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))
    named = sums.join(zone_lookup, sums["PULocationID"] == zone_lookup["LocationID"], "inner")
    return (named.select("PULocationID", "Zone", "trips", "total_amount")
            .orderBy(F.desc_nulls_first("total_amount")))


def _tips_by_dropoff(trips: DataFrame, zone_lookup: DataFrame, pickup_zone: str,
                     start, end, agg) -> DataFrame:
    picked = (zone_lookup.where(F.col("Zone") == F.lit(pickup_zone))
              .select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("zone_pu")))
    rows = (trips.where(time_range(PICKUP, start, end))
            .select("PULocationID", "DOLocationID", "tip_amount"))
    grouped = (rows.join(picked, rows["PULocationID"] == picked["_pu"], "inner")
               .groupBy("zone_pu", "DOLocationID").agg(agg(F.col("tip_amount")).alias("tip_amount")))
    dz = zone_lookup.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("zone_do"))
    return (grouped.join(dz, grouped["DOLocationID"] == dz["_do"], "inner")
            .select("zone_do", "zone_pu", "tip_amount")
            .orderBy(F.desc_nulls_first("tip_amount")))


def tips_by_dropoff_zone(trips: DataFrame, zone_lookup: DataFrame,
                         pickup_zone: str = "Harlow Basin North", start=MONTH_START,
                         end=MONTH_END) -> DataFrame:
    """Summed tips per drop-off zone for pickups in one named zone.

    Pickup IDs sharing the name pool; a repeated lookup row counts its trips
    twice. Ordered by tips descending, NULL first.
    """
    return _tips_by_dropoff(trips, zone_lookup, pickup_zone, start, end, F.sum)


def largest_tip_by_dropoff_zone(trips: DataFrame, zone_lookup: DataFrame,
                                pickup_zone: str = "Harlow Basin North", start=MONTH_START,
                                end=MONTH_END) -> DataFrame:
    """As ``tips_by_dropoff_zone`` with the largest single tip per group."""
    return _tips_by_dropoff(trips, zone_lookup, pickup_zone, start, end, F.max)


def daily_longest_trip(trips: DataFrame, max_miles: float = 100) -> DataFrame:
    """Per pickup date, every trip at that date's largest distance <= max_miles.

    The per-date maximum is an aggregate (one row per date) joined back, so
    a date holding most of the rows is still combined map-side.
    """
    base = (trips.where(F.col(PICKUP).isNotNull() & (F.col("trip_distance") <= max_miles))
            .select(F.to_date(PICKUP).alias("pickup_date"), PICKUP, "trip_distance"))
    tops = base.groupBy(F.col("pickup_date").alias("_d")).agg(
        F.max("trip_distance").alias("max_distance"))
    return (base.join(tops, (F.col("pickup_date") == F.col("_d"))
                      & (F.col("trip_distance") == F.col("max_distance")), "inner")
            .select("pickup_date", "max_distance", PICKUP))


def revenue_by_zone_and_day(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup date and pickup ID, with its zone."""
    agg = (trips.where(F.col(PICKUP).isNotNull())
           .groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"),
                F.sum("tip_amount").alias("tip_amount")))
    return (with_zone_attributes(agg, zone_lookup, "PULocationID")
            .select("pickup_date", "PULocationID", "zone", "trips", "total_amount", "tip_amount"))


def zone_pair_flows(trips: DataFrame, zone_lookup: DataFrame, start=MONTH_START,
                    end=MONTH_END) -> DataFrame:
    """Trips and averages per (pickup, drop-off) ID pair in [start, end)."""
    agg = (trips.where(time_range(PICKUP, start, end))
           .groupBy("PULocationID", "DOLocationID")
           .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
                F.avg("total_amount").alias("avg_total")))
    named = with_zone_attributes(agg, zone_lookup, "PULocationID", prefix="pu_")
    named = with_zone_attributes(named, zone_lookup, "DOLocationID", prefix="do_")
    return named.select("PULocationID", "DOLocationID", F.col("pu_zone").alias("zone_pu"),
                        F.col("do_zone").alias("zone_do"), "trips", "avg_distance", "avg_total")


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Trips, tipped trips, tip and fare sums and tip rate per payment type."""
    agg = trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum("tip_amount").alias("tip_sum"), F.sum("fare_amount").alias("fare_sum"))
    rate = F.when((F.col("fare_sum") == 0) | F.col("fare_sum").isNull(), F.lit(None)) \
        .otherwise(F.col("tip_sum") / F.col("fare_sum"))
    return agg.withColumn("tip_rate", rate.cast("double"))


def hourly_pickup_profile(trips: DataFrame, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Trips and mean distance per weekday (1 Monday .. 7 Sunday) and hour."""
    ts = F.col(PICKUP)
    dow = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return (trips.where(time_range(PICKUP, start, end))
            .groupBy(dow.alias("day_of_week"), F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance")))


def ratecode_summary(trips: DataFrame) -> DataFrame:
    """Trips, share of all rows, mean distance and fare per rate code."""
    agg = trips.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"))
    total = trips.agg(F.count(F.lit(1))).scalar()
    return agg.select("RatecodeID", "trips", (F.col("trips") / total).alias("share"),
                      "avg_distance", "avg_fare")


# Quarantine reasons, in the order they are listed on a row.
QUARANTINE_REASONS = ("missing_time", "dropoff_before_pickup", "outside_range",
                      "bad_distance", "negative_total")


def quarantine_reasons(start=MONTH_START, end=MONTH_END):
    """Array of the trip rules a snapshot row breaks, in the listed order."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    checks = [
        p.isNull() | d.isNull(),
        F.coalesce(d < p, F.lit(False)),
        F.coalesce(~time_range(p, start, end), F.lit(True)),
        F.col("trip_distance").isNull() | (F.col("trip_distance") < 0),
        F.coalesce(F.col("total_amount") < 0, F.lit(False)),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)]),
                    lambda x: x.isNotNull())


def invalid_trip_quarantine(trips: DataFrame, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Rows breaking a basic trip rule, all columns kept, plus ``reasons``."""
    tagged = trips.withColumn("reasons", quarantine_reasons(start, end))
    return tagged.where(F.size("reasons") > 0)


def split_valid_and_quarantine(trips: DataFrame, start=MONTH_START, end=MONTH_END):
    """(valid rows, quarantined rows with reasons) of the snapshot."""
    tagged = trips.withColumn("reasons", quarantine_reasons(start, end))
    return (tagged.where(F.size("reasons") == 0).drop("reasons"),
            tagged.where(F.size("reasons") > 0))


def write_quarantine(trips: DataFrame, clean_table: str, quarantine_table: str,
                     start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Write valid rows to a clean table and the rest, with reasons, to a
    quarantine table (both full refreshes); returns the quarantine table."""
    valid, bad = split_valid_and_quarantine(trips, start, end)
    replace_table(valid, clean_table)
    return replace_table(bad, quarantine_table)


def trips_with_zone_names(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Each trip with its pickup and drop-off zone and borough names."""
    return join_pickup_dropoff(
        trips.select(PICKUP, "PULocationID", "DOLocationID", "trip_distance", "total_amount"),
        zone_lookup).select(PICKUP, "PULocationID", "DOLocationID", "trip_distance",
                            "total_amount", "zone_pu", "borough_pu", "zone_do", "borough_do")


# Charge components that make up a trip's total amount.
CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee")


def fare_total_mismatches(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Trips whose total differs from the sum of its charges by > tolerance."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS if c in trips.columns),
                F.lit(0.0))
    t = trips.select(PICKUP, "PULocationID", "DOLocationID", "total_amount", parts.alias("parts"))
    diff = F.col("total_amount") - F.col("parts")
    return (t.where(F.col("total_amount").isNull() | (F.abs(diff) > tolerance))
            .withColumn("difference", diff))


def trip_speed_outliers(trips: DataFrame, max_mph: float = 80) -> DataFrame:
    """Trips whose distance and duration imply more than max_mph."""
    t = trips.select(PICKUP, DROPOFF, "trip_distance", duration_seconds().alias("duration_seconds"))
    mph = F.when(F.col("duration_seconds") > 0,
                 F.col("trip_distance") / F.col("duration_seconds") * 3600)
    return (t.where((F.col("trip_distance") > 0)
                    & ((F.col("duration_seconds") <= 0) | (mph > max_mph)))
            .withColumn("mph", mph.cast("double")))


def duration_seconds(pickup=PICKUP, dropoff=DROPOFF):
    """Whole seconds from pickup to drop-off (NULL if either is NULL).

    Computed on the zone-less wall-clock values, so no session time zone or
    daylight-saving change enters the difference.
    """
    span = F.col(dropoff).cast("timestamp_ntz") - F.col(pickup).cast("timestamp_ntz")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return F.floor(sum(F.extract(F.lit(part), span) * seconds for part, seconds in parts.items())).cast("bigint")


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, negative and over-a-day durations, mean, max."""
    d = duration_seconds()
    return (trips.select(F.to_date(PICKUP).alias("pickup_date"), d.alias("_d"))
            .groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("_d") < 0).alias("negative_durations"),
                 F.count_if(F.col("_d") > 86400).alias("over_day"),
                 F.avg("_d").alias("avg_duration_s"), F.max("_d").alias("max_duration_s")))


def revenue_rollup_by_borough_zone(trips: DataFrame, zone_lookup: DataFrame, start=MONTH_START,
                                   end=MONTH_END) -> DataFrame:
    """Revenue by pickup borough and ID with borough subtotals and a total.

    A ROLLUP: ``grouping_id`` tells detail rows ('zone') from subtotals
    ('borough') and the grand total ('all'), so a NULL borough stays a group.
    """
    t = with_zone_attributes(trips.where(time_range(PICKUP, start, end))
                             .select("PULocationID", "total_amount"), zone_lookup, "PULocationID")
    r = (t.rollup("borough", "PULocationID")
         .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"),
              F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("zone")).when(F.col("_g") == 1, F.lit("borough"))
             .otherwise(F.lit("all")))
    return r.select(level.alias("level"), "borough", "PULocationID", "trips", "total_amount")


def busiest_zone_per_day(trips: DataFrame, zone_lookup: DataFrame, start=MONTH_START,
                         end=MONTH_END) -> DataFrame:
    """Per pickup date, the pickup ID(s) with the most trips, ties all kept."""
    counts = (trips.where(time_range(PICKUP, start, end))
              .groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("trips")))
    best = counts.groupBy("pickup_date").agg(F.max("trips").alias("_best"))
    top = (counts.join(best, "pickup_date").where(F.col("trips") == F.col("_best"))
           .drop("_best"))
    return (with_zone_attributes(top, zone_lookup, "PULocationID")
            .select("pickup_date", "PULocationID", "zone", "trips"))


def zone_revenue_rank_in_borough(trips: DataFrame, zone_lookup: DataFrame, start=MONTH_START,
                                 end=MONTH_END) -> DataFrame:
    """Rank pickup IDs by revenue within their borough (ties share a rank).

    One row per ID with a lookup row and trips in range; the window runs over
    one row per ID, never over trips.
    """
    sums = (trips.where(time_range(PICKUP, start, end)).groupBy("PULocationID")
            .agg(F.sum("total_amount").alias("total_amount")))
    attrs = (zone_lookup.groupBy("LocationID")
             .agg(F.min("Zone").alias("zone"), F.min("Borough").alias("borough")))
    named = sums.join(attrs, sums["PULocationID"] == attrs["LocationID"], "inner")
    w = Window.partitionBy("borough").orderBy(F.desc_nulls_last("total_amount"))
    return named.select("borough", "PULocationID", "zone", "total_amount",
                        F.rank().over(w).cast("int").alias("rank"))


def short_trip_share_by_zone(trips: DataFrame, start=MONTH_START, end=MONTH_END,
                             max_miles: float = 1) -> DataFrame:
    """Per pickup ID: trips, trips of at most max_miles, and their share."""
    return (trips.where(time_range(PICKUP, start, end)).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("trip_distance") <= max_miles).alias("short_trips"))
            .withColumn("share", F.col("short_trips") / F.col("trips")))


def cbd_fee_daily(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, trips with a CBD fee, unknown fees, fee sum."""
    fee = F.col("cbd_congestion_fee")
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(fee > 0).alias("fee_trips"),
                 F.count_if(fee.isNull()).alias("fee_unknown"), F.sum(fee).alias("fee_sum")))


def approx_distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup date: n and approximate p50, p90 and p99 of distance.

    ``percentile_approx`` keeps a mergeable sketch per group: rank error at
    most 1/accuracy, computed map-side and merged after the shuffle.
    """
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count("trip_distance").alias("n"), q.alias("_q"))
            .select("pickup_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_distinct_zone_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: trips and an HyperLogLog++ estimate of distinct ID
    pairs (a NULL ID counts as a value)."""
    pair = F.struct(F.col("PULocationID"), F.col("DOLocationID"))
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(pair, rsd).alias("approx_pairs")))


def export_by_pickup_date(trips: DataFrame, target: str) -> DataFrame:
    """Write the snapshot as Parquet, one folder per pickup date; returns
    the folder read back. A second run replaces the data."""
    (trips.withColumn("pickup_date", F.to_date(PICKUP))
     .write.mode("overwrite").partitionBy("pickup_date").parquet(target))
    spark = trips.sparkSession
    back = spark.read.parquet(target)
    return back.select(*[c for c in trips.columns], F.col("pickup_date").cast("date"))


# Jobs over a source folder, with the default parameters.

def short_trip_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return short_trip_count(snapshot(spark, source_dir))


def longest_trip_pickups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_trip_pickups(snapshot(spark, source_dir))


def top_pickup_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_pickup_zone(snapshot(spark, source_dir), zones(spark, source_dir))


def revenue_by_pickup_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_pickup_zone(snapshot(spark, source_dir), zones(spark, source_dir))


def tips_by_dropoff_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tips_by_dropoff_zone(snapshot(spark, source_dir), zones(spark, source_dir))


def largest_tip_by_dropoff_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return largest_tip_by_dropoff_zone(snapshot(spark, source_dir), zones(spark, source_dir))


def daily_longest_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_longest_trip(snapshot(spark, source_dir))


def revenue_by_zone_and_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_zone_and_day(snapshot(spark, source_dir), zones(spark, source_dir))


def zone_pair_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_pair_flows(snapshot(spark, source_dir), zones(spark, source_dir))


def tip_rate_by_payment_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tip_rate_by_payment_type(snapshot(spark, source_dir))


def hourly_pickup_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_pickup_profile(snapshot(spark, source_dir))


def ratecode_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratecode_summary(snapshot(spark, source_dir))


def invalid_trip_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the valid rows to the table ``valid_trips`` and the others, with
    their reasons, to ``quarantined_trips``; returns the latter."""
    return write_quarantine(snapshot(spark, source_dir), "valid_trips", "quarantined_trips")


def trips_with_zone_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips_with_zone_names(snapshot(spark, source_dir), zones(spark, source_dir))


def fare_total_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_total_mismatches(snapshot(spark, source_dir))


def trip_speed_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_speed_outliers(snapshot(spark, source_dir))


def trip_duration_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_duration_stats(snapshot(spark, source_dir))


def revenue_rollup_by_borough_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_rollup_by_borough_zone(snapshot(spark, source_dir), zones(spark, source_dir))


def busiest_zone_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_zone_per_day(snapshot(spark, source_dir), zones(spark, source_dir))


def zone_revenue_rank_in_borough_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_revenue_rank_in_borough(snapshot(spark, source_dir), zones(spark, source_dir))


def short_trip_share_by_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return short_trip_share_by_zone(snapshot(spark, source_dir))


def cbd_fee_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cbd_fee_daily(snapshot(spark, source_dir))


def approx_distance_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distance_quantiles(snapshot(spark, source_dir))


def approx_daily_distinct_zone_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_distinct_zone_pairs(snapshot(spark, source_dir))


def export_snapshot_by_date_job(spark: SparkSession, source_dir: str,
                                target: str | None = None) -> DataFrame:
    """Export the snapshot split by pickup date (default target: a new work
    folder under the checkpoint root)."""
    from tripyard.session import new_work_dir
    return export_by_pickup_date(snapshot(spark, source_dir),
                                 target or new_work_dir(spark, "export-by-date"))
