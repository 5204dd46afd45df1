"""Checks and reconciliations over the raw lines of the monthly files.

Input is a frame of lines (``filename``, ``line_number``, ``line``), from
gzipped files (``sources.files.read_feed_lines``) or from a table of landed
lines (``sources.files.feed_lines_from_table``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.text import file_month, file_order_key
from tripyard.operators.feed import accepted_rows, malformed_lines
from tripyard.plans.feed_batch import feed_batch, misnamed_feed_lines
from tripyard.plans.history import misnamed_lines, parse_service_lines, service_lines
from tripyard.schemas import SERVICES, layout_for


def parsed_by_service(lines) -> dict[str, DataFrame]:
    """Parsed, validated and fingerprinted lines per service; ``lines`` is a
    frame of raw lines or an already parsed mapping of service to frame."""
    if isinstance(lines, dict):
        return lines
    return {s: parse_service_lines(service_lines(lines, s), layout_for(s)) for s in SERVICES}


def validate_feed_files(lines: DataFrame | dict, misnamed: DataFrame | None = None) -> DataFrame:
    """One row per malformed line: filename, line_number, reason, bad_column.

    Every line of a file that belongs to no service has the reason
    ``misnamed_file``. Lines that are parsed already hold none of them; they
    come as ``misnamed`` (filename and line_number).
    """
    parts = [malformed_lines(p) for p in parsed_by_service(lines).values()]
    other = _misnamed(lines, misnamed)
    if other is not None:
        none = F.lit(None).cast("string")
        parts.append(other.select("filename", "line_number", F.lit("misnamed_file").alias("reason"), none.alias("bad_column")))
    return reduce(DataFrame.unionByName, parts)


def _misnamed(lines: DataFrame | dict, given: DataFrame | None) -> DataFrame | None:
    return given if isinstance(lines, dict) else misnamed_lines(lines)


def feed_row_fingerprints(lines: DataFrame) -> DataFrame:
    """filename, line_number and unique_row_id of every line of good files."""
    parts = [accepted_rows(p).select("filename", "line_number", "unique_row_id")
             for p in parsed_by_service(lines).values()]
    return parts[0].unionByName(parts[1])


def _first_key():
    return file_order_key(F.col("filename"))


def file_load_reconciliation(lines: DataFrame | dict, misnamed: DataFrame | None = None) -> DataFrame:
    """Per file: status, lines, malformed lines, distinct IDs, IDs seen in an
    earlier accepted file of the service, and rows a backfill keeps. A file that
    belongs to no service has the status ``misnamed`` (see ``validate_feed_files``).

    Works on one row per (ID, file) pair, so a fingerprint repeated on many
    lines is combined map-side before any shuffle.
    """
    out = []
    for parsed in parsed_by_service(lines).values():
        status = (parsed.groupBy("filename")
                  .agg(F.count(F.lit(1)).alias("data_lines"),
                       F.count_if(F.col("reason").isNotNull()).alias("malformed_lines")))
        pairs = (accepted_rows(parsed).groupBy("unique_row_id", "filename")
                 .agg(F.count(F.lit(1)).alias("_lines")).withColumn("_key", _first_key()))
        first = pairs.groupBy("unique_row_id").agg(F.min("_key").alias("_first"))
        per_file = (pairs.join(first, "unique_row_id")
                    .groupBy("filename")
                    .agg(F.count(F.lit(1)).alias("distinct_ids"),
                         F.count_if(F.col("_first") < F.col("_key")).alias("ids_seen_earlier"),
                         F.sum(F.when(F.col("_first") == F.col("_key"), F.col("_lines"))
                               .otherwise(F.lit(0))).alias("rows_kept")))
        joined = status.join(per_file, "filename", "left")
        out.append(joined.select(
            "filename",
            F.when(F.col("malformed_lines") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
            .alias("status"),
            "data_lines", "malformed_lines", "distinct_ids", "ids_seen_earlier",
            F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept")))
    other = _misnamed(lines, misnamed)
    if other is not None:
        counted = other.groupBy("filename").agg(F.count(F.lit(1)).alias("data_lines"))
        none = F.lit(None).cast("bigint")
        out.append(counted.select("filename", F.lit("misnamed").alias("status"), "data_lines", F.lit(0).cast("bigint").alias(
            "malformed_lines"), none.alias("distinct_ids"), none.alias("ids_seen_earlier"), F.lit(0).cast("bigint").alias("rows_kept")))
    return reduce(DataFrame.unionByName, out)


def late_rows_by_file(lines: DataFrame) -> DataFrame:
    """Per accepted file: lines, pickups before or after the file's month,
    NULL pickups and the pickup span."""
    out = []
    for service, parsed in parsed_by_service(lines).items():
        pickup = F.col(layout_for(service).pickup)
        start = F.to_timestamp_ntz(F.concat(file_month(F.col("filename")), F.lit("-01 00:00:00")))
        nxt = F.to_timestamp_ntz(F.concat(
            F.date_format(F.add_months(F.to_date(F.concat(file_month(F.col("filename")),
                                                           F.lit("-01"))), 1), "yyyy-MM"),
            F.lit("-01 00:00:00")))
        t = accepted_rows(parsed).select("filename", pickup.alias("p"), start.alias("s"),
                                         nxt.alias("e"))
        out.append(t.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("p") < F.col("s")).alias("before_month"),
            F.count_if(F.col("p") >= F.col("e")).alias("after_month"),
            F.count_if(F.col("p").isNull()).alias("null_pickup"),
            F.min("p").alias("min_pickup"), F.max("p").alias("max_pickup")))
    return out[0].unionByName(out[1])


def _values_digest(names: list[str]) -> Column:
    """Two 64-bit hashes of all parsed values, NULLs told apart from texts:
    rows differ in it exactly if they differ in a value, but for odds of 2**-128
    a pair."""
    known = [F.col(c).isNotNull() for c in names]
    return F.struct(F.xxhash64(*names, *known).alias("a"), F.xxhash64(F.lit(1), *names, *known).alias("b"))


def fingerprint_collisions(lines: DataFrame) -> DataFrame:
    """Fingerprints shared by lines whose parsed values differ, per service.

    Values are compared by digest, so only short rows are shuffled, and equal
    ones are combined before.
    """
    out = []
    for service, parsed in parsed_by_service(lines).items():
        digest = _values_digest(layout_for(service).names)
        out.append(accepted_rows(parsed).select("unique_row_id", "filename", digest.alias("values")).groupBy("unique_row_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("values").alias("variants"),
                        F.count_distinct("filename").alias("files"))
                   .where("variants > 1").select(F.lit(service).alias("service"), "unique_row_id", "lines", "variants", "files"))
    return reduce(DataFrame.unionByName, out)


def duplicate_rows_within_file(lines: DataFrame) -> DataFrame:
    """(filename, fingerprint) pairs on two or more lines of the file, and
    whether all those lines have equal parsed values (compared by digest)."""
    out = []
    for service, parsed in parsed_by_service(lines).items():
        digest = _values_digest(layout_for(service).names)
        out.append(accepted_rows(parsed).select("filename", "unique_row_id", digest.alias("values"))
                   .groupBy("filename", "unique_row_id")
                   .agg(F.count(F.lit(1)).alias("copies"), (
                       (F.min("values.a") == F.max("values.a")) & (F.min("values.b") == F.max("values.b"))).alias("identical"))
                   .where("copies >= 2"))
    return reduce(DataFrame.unionByName, out)


def approx_distinct_ids_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per accepted file: exact lines and a HyperLogLog++ estimate of
    distinct fingerprints (relative standard deviation ``rsd``)."""
    out = [accepted_rows(p).groupBy("filename")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.approx_count_distinct("unique_row_id", rsd).alias("approx_distinct_ids"))
           for p in parsed_by_service(lines).values()]
    return out[0].unionByName(out[1])


def validate_feed_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_feed_files(feed_batch(spark, source_dir), misnamed_feed_lines(spark, source_dir))


def feed_row_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_row_fingerprints(feed_batch(spark, source_dir))


def file_load_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_load_reconciliation(feed_batch(spark, source_dir), misnamed_feed_lines(spark, source_dir))


def late_rows_by_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows_by_file(feed_batch(spark, source_dir))


def fingerprint_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fingerprint_collisions(feed_batch(spark, source_dir))


def duplicate_rows_within_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rows_within_file(feed_batch(spark, source_dir))


def approx_distinct_ids_per_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_ids_per_file(feed_batch(spark, source_dir))
