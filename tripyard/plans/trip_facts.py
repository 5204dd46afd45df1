"""One fact table of both services' trips, with named zones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.relational import with_zone_attributes
from tripyard.plans.feed_batch import feed_history
from tripyard.plans.history_queries import History, stored_history
from tripyard.plans.sources import zones
from tripyard.schemas import GREEN, layout_for
from tripyard.sources.tables import replace_table

FACT_COLUMNS = (
    "service", "unique_row_id", "filename", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "pickup_zone", "pickup_borough", "DOLocationID",
    "dropoff_zone", "dropoff_borough", "payment_type", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge")


def trip_facts(history: History, zone_lookup: DataFrame) -> DataFrame:
    """One row per history row of either service, values unchanged.

    Columns that a service lacks are NULL. An ID that the lookup lists more than
    once gets its smallest name and its smallest borough, so no trip is multiplied;
    one that it lacks gets NULL, so none is lost.
    """
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        rows.withColumnsRenamed({layout_for(service).pickup: "pickup_datetime", layout_for(service).dropoff: "dropoff_datetime"})
        .withColumn("service", F.lit(service)) for service, rows in history.items()])
    for column in ("ehail_fee", "trip_type"):
        if column not in both.columns:
            both = both.withColumn(column, F.lit(None).cast(GREEN.table_schema[column].dataType))
    for role, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        both = with_zone_attributes(both, zone_lookup, key, prefix=f"{role}_", key_is_text=True)
    return both.select(*FACT_COLUMNS)


def build_trip_facts(history: History, zone_lookup: DataFrame, table: str = "nyc_taxi.trip_facts") -> DataFrame:
    """Write the fact table, replacing the one before; returns it as stored."""
    return replace_table(trip_facts(history, zone_lookup), table)


def build_trip_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = feed_history(spark, source_dir)
    return build_trip_facts(stored_history(spark, database), zones(spark, source_dir), f"{database}.trip_facts")
