"""File scans: Parquet snapshots, CSV lookups and gzipped monthly CSV feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.casts import infer_text_types, null_missing_tokens
from tripyard.functions.text import source_file_name
from tripyard.schemas import MISSING_TOKENS, layout_for


def read_parquet(spark: SparkSession, uri: str | Sequence[str]) -> DataFrame:
    """All rows and columns of one or more Parquet files or folders."""
    paths = [uri] if isinstance(uri, str) else list(uri)
    return spark.read.parquet(*paths)


def read_csv_inferred(spark: SparkSession, uri: str,
                      tokens: Iterable[str] = MISSING_TOKENS, as_text: Iterable[str] = ()) -> DataFrame:
    """CSV with a header, missing-value tokens nulled, types inferred.

    Every field is read as text first, with surrounding blanks kept, so that
    a token is matched against the whole field. Tokens become NULL even when
    quoted. Then a column whose every non-NULL value is a whole number
    becomes bigint, and one whose values are all decimals becomes double,
    judged over the whole file. Columns in ``as_text`` stay text.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", "\u0001").option("emptyValue", "").option("escape", '"')
          .option("multiLine", False).csv(uri))
    df = null_missing_tokens(df, tokens=tokens)
    return infer_text_types(df, as_text)


def read_csv_typed(spark: SparkSession, uri: str | Sequence[str], schema: T.StructType,
                   header: bool = True) -> DataFrame:
    """Bulk CSV read that binds fields by position to ``schema``.

    An empty field is NULL and a quoted empty field ``""`` is the empty
    string. The read is FAILFAST: a malformed row fails the query, but Spark
    only checks the columns a query reads, so callers that must reject bad
    files validate the lines first (see ``operators.feed``).
    """
    paths = [uri] if isinstance(uri, str) else list(uri)
    return (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
            .option("enforceSchema", True).option("nullValue", "\u0001")
            .option("emptyValue", "").option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(paths))


def monthly_paths(root: str, service: str, months: Iterable[str]) -> list[str]:
    """Paths ``<root>/<service>/<service>_tripdata_<yyyy-MM>.csv.gz``."""
    layout = layout_for(service)
    return [f"{root.rstrip('/')}/{service}/{layout.filename(m)}.gz" for m in months]


def scan_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All lines of whole, unsplit files such as gzip files, headers included:
    ``filename``, ``row`` and ``line``. One task reads a file in order, so
    ``row`` rises by 1 from line to line of a file."""
    if not paths:
        return spark.createDataFrame([], "filename string, row bigint, line string")
    return file_lines(spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("path")))


def file_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """``scan_file_lines`` for a text scan with the columns value and path."""
    return raw.select(*keep, source_file_name(F.col("path")).alias("filename"), F.monotonically_increasing_id().alias("row"),
                      F.regexp_replace("value", "\r\\z", "").alias("line"))


def number_file_lines(rows: DataFrame) -> DataFrame:
    """Turn ``row`` into ``line_number``: 1 for the line after a file's first
    one, the header, which is left out. Other columns pass through.

    It finds each file's first row (one small row a file, broadcast), so
    ``rows`` is read twice: store it first if reading it is costly.
    """
    firsts = rows.groupBy("filename").agg(F.min("row").alias("_first"))
    return (rows.join(F.broadcast(firsts), "filename").withColumn("line_number", F.col("row") - F.col("_first"))
            .where("line_number > 0").drop("row", "_first"))


def read_feed_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Data lines of monthly files: ``filename``, ``line_number`` and ``line``.
    Every file is read twice; loads store the scan first and number it then."""
    return number_file_lines(scan_file_lines(spark, paths))


def ordinal_within_group(df: DataFrame, group: str, order: str, out: str,
                         block: int = 1 << 20) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` (unique per group).

    Built for skewed groups: rows are cut into blocks of ``block`` consecutive
    order values, block sizes are summed per group into offsets (a small
    table), and the final ``row_number`` runs per (group, block), so no task
    ever holds more than one block of a group however large the group is.
    """
    keyed = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    sizes = keyed.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_blk",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(group, "_blk").orderBy(order)
    return (keyed.join(offsets, [group, "_blk"])
            .withColumn(out, F.row_number().over(within) + F.col("_off"))
            .drop("_blk", "_off"))


def feed_lines_from_table(lines: DataFrame) -> DataFrame:
    """Feed lines landed as a table (``line_id``, ``filename``, ``line``).

    A file is its header followed by its lines in ``line_id`` order, so the
    line number is the rank of ``line_id`` within the file.
    """
    return ordinal_within_group(lines.select("line_id", "filename", "line"),
                                "filename", "line_id", "line_number").drop("line_id")
