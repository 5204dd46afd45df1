"""Questions about the insert-only trip history of both services.

Queries take the history tables as frames (``{"yellow": df, "green": df}``).
Each has a job ``<name>_job(spark, source_dir)`` that runs it on the stored
history of a source folder's feed, which is loaded once (see ``plans.feed_batch``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.text import file_month
from tripyard.operators.relational import with_zone_attributes
from tripyard.plans.feed_batch import feed_history
from tripyard.plans.sources import zones
from tripyard.schemas import SERVICES, layout_for
from tripyard.sources.tables import scan_table

History = Mapping[str, DataFrame]

# Columns every history table has, with the pickup time under one name.
COMMON = ("unique_row_id", "filename", "VendorID", "passenger_count", "trip_distance",
          "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
          "tip_amount", "total_amount", "congestion_surcharge")


def history_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The stored history of a source folder's feed, per service."""
    return stored_history(spark, feed_history(spark, source_dir))


def stored_history(spark: SparkSession, history_db: str = "nyc_taxi") -> dict[str, DataFrame]:
    """The stored history tables, per service."""
    return {s: scan_table(spark, layout_for(s).history_table(history_db)) for s in SERVICES}


def unified(history: History) -> DataFrame:
    """Both services in one frame: ``service``, ``pickup``, ``dropoff``,
    ``file_month`` and the common columns."""
    parts = []
    for service, df in history.items():
        lay = layout_for(service)
        parts.append(df.select(F.lit(service).alias("service"), *COMMON,
                               F.col(lay.pickup).alias("pickup"),
                               F.col(lay.dropoff).alias("dropoff"),
                               file_month(F.col("filename")).alias("file_month")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_for_year(history: DataFrame, service: str, year: int = 2020) -> DataFrame:
    """History rows whose file name matches ``<service>_tripdata_<year>%``.

    A SQL LIKE, so ``_`` matches any one character; the year comes from the
    file name, not the pickup time. On a stored table partitioned by file
    name, Spark prunes partitions with this predicate.
    """
    return history.where(F.col("filename").like(f"{service}_tripdata_{year}%")) \
        .agg(F.count(F.lit(1)).alias("count"))


def rows_for_file(history: DataFrame, filename: str = "yellow_tripdata_2021-03.csv") -> DataFrame:
    """History rows kept from one source file (0 when absent)."""
    return history.where(F.col("filename") == filename).agg(F.count(F.lit(1)).alias("count"))


def stored_row_counts(history: History, year: int = 2020, filename: str = "yellow_tripdata_2021-03.csv") -> DataFrame:
    """The three row counts by source file in one table: query, count."""
    counts = {"yellow_rows_for_year": rows_for_year(history["yellow"], "yellow", year),
              "green_rows_for_year": rows_for_year(history["green"], "green", year),
              "rows_for_file": rows_for_file(history["yellow"], filename)}
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("query"), "count") for name, df in counts.items()])


def daily_trip_counts(history: History) -> DataFrame:
    """Trips, distance and revenue per service and pickup date."""
    return (unified(history).groupBy("service", F.to_date("pickup").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("total_distance"),
                 F.sum("total_amount").alias("total_amount")))


def borough_revenue_summary(history: History, zone_lookup: DataFrame) -> DataFrame:
    """Trips and revenue per service, file month and pickup borough."""
    t = with_zone_attributes(unified(history), zone_lookup, "PULocationID", key_is_text=True)
    return (t.groupBy("service", "file_month", "borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))


def monthly_service_summary(history: History) -> DataFrame:
    """Monthly trips, distance, revenue, tips and card trips per service."""
    return (unified(history).groupBy("service", "file_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("total_distance"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("tip_amount").alias("tip_amount"),
                 F.count_if(F.col("payment_type") == 1).alias("card_trips")))


def vendor_monthly_share(history: History) -> DataFrame:
    """Each vendor's share of a service's trips per file month.

    The share's window runs over the aggregated rows (one per vendor), not
    over trips.
    """
    agg = (unified(history).groupBy("service", "file_month", "VendorID")
           .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("service", "file_month"))
    return agg.withColumn("share", F.col("trips") / total)


def file_row_counts(history: History) -> DataFrame:
    """Rows and pickup span per service and file name."""
    return (unified(history).groupBy("service", "filename")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pickup").alias("min_pickup"),
                 F.max("pickup").alias("max_pickup")))


def top_pickup_zone_by_month(history: History, zone_lookup: DataFrame) -> DataFrame:
    """Per service and file month, the pickup ID(s) with the largest summed
    total amount, ties all listed, with the zone name."""
    sums = (unified(history).groupBy("service", "file_month", "PULocationID")
            .agg(F.sum("total_amount").alias("total_amount"))
            .where(F.col("total_amount").isNotNull()))
    place = F.rank().over(Window.partitionBy("service", "file_month").orderBy(F.desc("total_amount")))
    top = sums.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")
    return (with_zone_attributes(top, zone_lookup, "PULocationID", key_is_text=True)
            .select("service", "file_month", "PULocationID", "zone", "total_amount"))


def congestion_surcharge_by_month(history: History) -> DataFrame:
    """Congestion surcharge counts and sums per service and file month."""
    c = F.col("congestion_surcharge")
    return (unified(history).groupBy("service", "file_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(c > 0).alias("surcharge_trips"),
                 F.count_if(c < 0).alias("refund_trips"),
                 F.count_if(c.isNull()).alias("surcharge_unknown"),
                 F.sum(c).alias("surcharge_sum")))


def history_tip_leaders(history: History) -> DataFrame:
    """Per service and pickup ID, the drop-off ID(s) with the largest summed
    tips (groups with only NULL tips left out), ties all listed."""
    sums = (unified(history).groupBy("service", "PULocationID", "DOLocationID")
            .agg(F.sum("tip_amount").alias("tip_amount"))
            .where(F.col("tip_amount").isNotNull()))
    place = F.rank().over(Window.partitionBy("service", "PULocationID").orderBy(F.desc("tip_amount")))
    return (sums.withColumn("_place", place).where(F.col("_place") == 1)
            .select("service", "PULocationID", "DOLocationID", "tip_amount"))


def month_over_month_trips(history: History) -> DataFrame:
    """Monthly trips per service with the change from the calendar month
    before (NULL when that month has no rows)."""
    m = unified(history).groupBy("service", "file_month").agg(F.count(F.lit(1)).alias("trips"))
    prev = m.select("service",
                    F.date_format(F.add_months(F.to_date(F.concat("file_month", F.lit("-01"))), 1),
                                  "yyyy-MM").alias("file_month"),
                    F.col("trips").alias("prev_trips"))
    out = m.join(prev, ["service", "file_month"], "left")
    return out.withColumn("change", F.col("trips") / F.col("prev_trips") - 1)


def airport_trip_summary(history: History, zone_lookup: DataFrame) -> DataFrame:
    """Trips from or to an airport zone per service and file month."""
    t = with_zone_attributes(unified(history), zone_lookup, "PULocationID", prefix="pu_",
                             key_is_text=True)
    t = with_zone_attributes(t, zone_lookup, "DOLocationID", prefix="do_", key_is_text=True)
    from_ap = F.coalesce(F.col("pu_service_zone") == "Airports", F.lit(False))
    to_ap = F.coalesce(F.col("do_service_zone") == "Airports", F.lit(False))
    return (t.where(from_ap | to_ap).groupBy("service", "file_month")
            .agg(F.count_if(from_ap).alias("from_airport"), F.count_if(to_ap).alias("to_airport"),
                 F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")))


def approx_top_dropoff_zones(history: History, min_share: float = 0.01) -> DataFrame:
    """Drop-off IDs holding at least ``min_share`` of a service's rows.

    The counts are exact: a grouped count combines map-side, so its shuffle
    carries one row per ID and task, far below any sketch's error budget.
    """
    u = unified(history)
    counts = u.groupBy("service", "DOLocationID").agg(F.count(F.lit(1)).alias("approx_trips"))
    totals = u.groupBy("service").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(totals, "service")
            .where(F.col("approx_trips") >= F.lit(min_share) * F.col("_n"))
            .select("service", "DOLocationID", "approx_trips"))


# Jobs over a source folder.

def yellow_rows_for_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rows_for_year(history_frames(spark, source_dir)["yellow"], "yellow", 2020)


def green_rows_for_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rows_for_year(history_frames(spark, source_dir)["green"], "green", 2020)


def rows_for_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rows_for_file(history_frames(spark, source_dir)["yellow"], "yellow_tripdata_2021-03.csv")


def stored_history_queries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_row_counts(history_frames(spark, source_dir))


def daily_trip_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_trip_counts(history_frames(spark, source_dir))


def borough_revenue_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return borough_revenue_summary(history_frames(spark, source_dir), zones(spark, source_dir))


def monthly_service_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_service_summary(history_frames(spark, source_dir))


def vendor_monthly_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_monthly_share(history_frames(spark, source_dir))


def file_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_row_counts(history_frames(spark, source_dir))


def top_pickup_zone_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_pickup_zone_by_month(history_frames(spark, source_dir), zones(spark, source_dir))


def congestion_surcharge_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return congestion_surcharge_by_month(history_frames(spark, source_dir))


def history_tip_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_tip_leaders(history_frames(spark, source_dir))


def month_over_month_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_over_month_trips(history_frames(spark, source_dir))


def airport_trip_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return airport_trip_summary(history_frames(spark, source_dir), zones(spark, source_dir))


def approx_top_dropoff_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_dropoff_zones(history_frames(spark, source_dir))
