"""Where jobs find their inputs: a folder of source tables.

A source folder holds ``green_trips.parquet`` (the snapshot as delivered),
``taxi_zones.parquet`` (the zone lookup) and ``trip_feed.parquet`` (raw
lines of the monthly files as they landed: ``line_id``, ``filename``,
``line``). Jobs read only the columns they use; Spark prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans.snapshot import snapshot_from_parquet, zones_from_parquet
from tripyard.sources.files import read_parquet


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed green snapshot, as the snapshot load gives it."""
    return snapshot_from_parquet(spark, table_path(source_dir, "green_trips"))


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup, as the lookup load gives it."""
    return zones_from_parquet(spark, table_path(source_dir, "taxi_zones"))


def feed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the monthly files."""
    return read_parquet(spark, table_path(source_dir, "trip_feed"))
