"""The last delivery of every trip.

A trip can be delivered again: repeated within its file, in a later month's file,
or with a corrected tip and total. All its deliveries have one fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.text import file_month
from tripyard.operators.feed import accepted_rows
from tripyard.plans.feed_batch import feed_batch
from tripyard.schemas import FeedLayout, layout_for

SHOWN = ("PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount")


def delivery_order(filename: Column, line_number: Column) -> Column:
    """A struct that rises with a file's month and then with the line."""
    return F.struct(file_month(filename).alias("month"), filename.alias("filename"), line_number.alias("line_number"))


def latest_trip_versions(parsed: DataFrame, layout: FeedLayout) -> DataFrame:
    """One row per fingerprint of a service's accepted files: its number of
    deliveries, and file, line number and values of the last one.

    All values come from that one line, NULLs included. Each task first reduces
    its own rows to the last per fingerprint, so one that occurs on many lines
    is never gathered in one place, and rows are shuffled only once.
    """
    values = F.struct(F.col(layout.pickup).alias("pickup_datetime"), F.col(layout.dropoff).alias("dropoff_datetime"), *SHOWN)
    last = accepted_rows(parsed).groupBy("unique_row_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.struct(delivery_order(F.col("filename"), F.col("line_number")).alias("at"), values.alias("values"))).alias("last"))
    return last.select(F.lit(layout.service).alias("service"), "unique_row_id", "deliveries",
                       "last.at.filename", "last.at.line_number", "last.values.*")


def latest_trip_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both services' trips as last delivered in the feed of a source folder."""
    return reduce(DataFrame.unionByName, [latest_trip_versions(parsed, layout_for(service))
                                          for service, parsed in feed_batch(spark, source_dir).items()])
