"""Monthly revenue per pickup zone, kept up to date with every load.

``<history>.zone_revenue_by_file`` holds what each source file contributes, one
partition a file, marked with the load it was taken from. An update reads only the
files that have a newer load than their mark, replaces their partitions, and sums
all contributions up to the small table ``<history>.zone_revenue``. Since a
partition is replaced whole and the mark comes with it, an update that was
stopped is completed by the next one, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import SERVICES, layout_for
from tripyard.session import dynamic_overwrite_session, new_work_dir, remove_own_dir
from tripyard.sources.history_store import ensure_history, ledger, stored_files
from tripyard.sources.tables import ensure_table, replace_table

AMOUNTS = ("fare_amount", "tip_amount", "total_amount")
KEY = ("service", "pickup_month", "PULocationID")
BY_FILE = T.StructType().add("service", "string").add("pickup_month", "string").add("PULocationID", "string").add(
    "trips", "long").add("fare_amount", "double").add("tip_amount", "double").add("total_amount", "double").add(
    "committed_at", "string").add("filename", "string")


def update_zone_revenue(spark: SparkSession, history_db: str = "nyc_taxi") -> DataFrame:
    """Take the rows of new loads into the revenue table; returns the table.

    One row per service, month of the pickup (yyyy-MM, whatever file the trip came
    in) and PULocationID, NULL being a value of its own: trips, the summed amounts
    (NULL if all are), and last_filename, the latest file with such a trip.
    """
    by_file = f"{history_db}.zone_revenue_by_file"
    ensure_table(spark, by_file, BY_FILE, ["filename"])
    taken = {r["filename"]: r["at"] for r in spark.table(by_file).groupBy("filename").agg(F.max("committed_at").alias("at")).collect()}
    present = []
    for service in SERVICES:
        table = ensure_history(spark, layout_for(service), history_db)
        stored = stored_files(spark, table)
        present += stored
        loads = ledger(spark, table).where("rows_inserted > 0").groupBy("filename").agg(F.max("committed_at").alias("at"))
        waiting = {r["filename"]: r["at"] for r in loads.collect() if r["filename"] in stored and taken.get(r["filename"]) != r["at"]}
        if waiting:
            _take_files(spark, service, table, waiting, by_file)
    revenue = spark.table(by_file).where(F.col("filename").isin(present)).groupBy(*KEY).agg(
        F.sum("trips").alias("trips"), *[F.sum(c).alias(c) for c in AMOUNTS], F.max("filename").alias("last_filename"))
    return replace_table(revenue, f"{history_db}.zone_revenue")


def _take_files(spark: SparkSession, service: str, table: str, loads: dict[str, str], by_file: str) -> None:
    """Replace the contributions of some files by what they hold now."""
    marks = spark.createDataFrame(list(loads.items()), "filename string, committed_at string")
    month = F.substring(F.to_date(layout_for(service).pickup).cast("string"), 1, 7)
    sums = spark.table(table).where(F.col("filename").isin(list(loads))).groupBy(
        "filename", month.alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in AMOUNTS])
    rows = sums.join(F.broadcast(marks), "filename").withColumn("service", F.lit(service)).select(*BY_FILE.names)
    work = new_work_dir(spark, "zone-revenue")
    try:
        rows.repartition("filename").write.parquet(work)
        dynamic_overwrite_session(spark).read.schema(BY_FILE).parquet(work).write.insertInto(by_file, overwrite=True)
    finally:
        remove_own_dir(spark, work)
    spark.catalog.refreshTable(by_file)
