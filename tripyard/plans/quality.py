"""Data-quality profiles across the snapshot, the history and the lookup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.history_queries import History, history_frames, unified
from tripyard.plans.sources import snapshot, zones
from tripyard.schemas import SNAPSHOT_TABLE, layout_for

PICKUP = "lpep_pickup_datetime"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sources(trips: DataFrame, history: History) -> DataFrame:
    """Snapshot and history rows in one frame with a ``source`` column."""
    snap = trips.select(F.lit("snapshot").alias("source"),
                        F.col("passenger_count").cast("bigint").alias("passenger_count"),
                        "trip_distance", "fare_amount", "total_amount",
                        F.col("PULocationID").cast("string").alias("PULocationID"),
                        F.col("DOLocationID").cast("string").alias("DOLocationID"),
                        F.date_format(PICKUP, "yyyy-MM").alias("month"))
    hist = unified(history).select(F.col("service").alias("source"),
                                   F.col("passenger_count").cast("bigint").alias("passenger_count"),
                                   "trip_distance", "fare_amount", "total_amount",
                                   "PULocationID", "DOLocationID",
                                   F.col("file_month").alias("month"))
    return snap.unionByName(hist)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """rows and NULL counts per table and column, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(f"_n{i}").alias("nulls"))
                                    for i, c in enumerate(df.columns)]))
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                 stack.alias("_s"))
                     .select("table_name", "_s.column_name", "rows", "_s.nulls"))
    return _union(parts)


def passenger_count_distribution(trips: DataFrame, history: History) -> DataFrame:
    """Trips and share per source and passenger count (NULL its own group)."""
    s = _sources(trips, history)
    counts = s.groupBy("source", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    totals = s.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(totals, "source")
            .select("source", "passenger_count", "trips", (F.col("trips") / F.col("_n")).alias("share")))


# Distance bands: label and upper bound (inclusive) of each positive band.
DISTANCE_BANDS = (("(0,1]", 1), ("(1,2]", 2), ("(2,5]", 5), ("(5,10]", 10), ("(10,20]", 20),
                  ("(20,50]", 50), ("(50,100]", 100))


def distance_band(col: str = "trip_distance"):
    d = F.col(col)
    expr = F.when(d.isNull(), F.lit("null")).when(d < 0, F.lit("negative")).when(d == 0, F.lit("0"))
    for label, upper in DISTANCE_BANDS:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(">100"))


def trip_distance_histogram(trips: DataFrame, history: History) -> DataFrame:
    """Trips per source and distance band."""
    return (_sources(trips, history).groupBy("source", distance_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("trips")))


def negative_amount_trips(trips: DataFrame, history: History) -> DataFrame:
    """Rows with a negative fare or total per source and month."""
    neg = (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)
    return (_sources(trips, history).where(neg).groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("negative_rows"),
                 F.coalesce(F.sum(F.when(F.col("total_amount") < 0, F.col("total_amount"))),
                            F.lit(0.0)).alias("negative_total")))


def unmatched_zone_ids(trips: DataFrame, history: History, zone_lookup: DataFrame) -> DataFrame:
    """Location IDs used by trips that are NULL, have no lookup row, or only
    lookup rows with a NULL name, per source and role."""
    s = _sources(trips, history)
    used = (s.select("source", F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id"))
            .unionByName(s.select("source", F.lit("dropoff").alias("role"),
                                  F.col("DOLocationID").alias("location_id")))
            .groupBy("source", "role", "location_id").agg(F.count(F.lit(1)).alias("trips")))
    names = (zone_lookup.groupBy(F.col("LocationID").cast("string").alias("_id"))
             .agg(F.count("Zone").alias("_named")))
    j = used.join(names, used["location_id"] == names["_id"], "left")
    reason = (F.when(F.col("_id").isNull(), F.lit("no_lookup_row"))
              .when(F.col("_named") == 0, F.lit("null_name")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source", "role", "location_id", "trips", "reason"))


def zone_lookup_quality(zone_lookup: DataFrame) -> DataFrame:
    """Repeated IDs, names shared by IDs, missing names and padded names."""
    per_id = zone_lookup.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("rows"), F.min("Zone").alias("zone"),
        F.count_if(F.col("Zone").isNull()).alias("_missing"),
        F.count_if(F.col("Zone").rlike(r"(?U)^\s|\s$")).alias("_padded"))
    name_ids = (zone_lookup.where(F.col("Zone").isNotNull()).groupBy("Zone")
                .agg(F.count_distinct("LocationID").alias("_ids")).where(F.col("_ids") > 1))
    shared = (zone_lookup.join(name_ids, "Zone", "left_semi").select("LocationID").distinct()
              .withColumn("kind", F.lit("shared_name")))
    flags = (per_id.select("LocationID", F.explode(F.array(
        F.when(F.col("rows") > 1, F.lit("repeated_id")),
        F.when(F.col("_missing") > 0, F.lit("missing_name")),
        F.when(F.col("_padded") > 0, F.lit("padded_name")))).alias("kind"))
        .where(F.col("kind").isNotNull()))
    kinds = flags.unionByName(shared)
    return (kinds.join(per_id.select("LocationID", "zone", "rows"), "LocationID")
            .select("kind", "LocationID", "zone", "rows"))


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    h = history_frames(spark, source_dir)
    return null_profile({SNAPSHOT_TABLE: snapshot(spark, source_dir),
                         layout_for("yellow").history_table(): h["yellow"],
                         layout_for("green").history_table(): h["green"]})


def passenger_count_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_count_distribution(snapshot(spark, source_dir), history_frames(spark, source_dir))


def trip_distance_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_distance_histogram(snapshot(spark, source_dir), history_frames(spark, source_dir))


def negative_amount_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_amount_trips(snapshot(spark, source_dir), history_frames(spark, source_dir))


def unmatched_zone_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_zone_ids(snapshot(spark, source_dir), history_frames(spark, source_dir),
                              zones(spark, source_dir))


def zone_lookup_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_lookup_quality(zones(spark, source_dir))
