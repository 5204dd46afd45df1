"""Fixity audit of replicated WARC files by Merkle trees.

Every record of a file is hashed. Records are gathered into ranges of file
offsets, ranges into larger ones, and each gets a hash of what is in it, in
order, up to one root per file. Replicas with equal roots are equal. Where roots
differ, only the children of differing ranges are compared, down to the records.
A record that is missing, added or of another length moves all later ones, so
records below differing ranges are matched by their hashes, wherever they lie;
only those without a partner are damaged, missing or added.

Files are read as text that is cut where a record begins, so no file has to fit
into memory, and damage to a length field or a record's start can't throw the
reader off. A record whose payload holds such a start is hashed in two parts.
Bytes are never decoded: any encoding gives the right hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table

RECORD_START = "\r\n\r\nWARC/1."  # the end of one record and the start of the next
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def response_record(record_id: Column, url: Column, html: Column, date: Column) -> Column:
    """One WARC response record without the two line ends that close it. ``date``
    is a text such as ``2025-11-01T00:00:00Z``. NULL counts as empty text."""
    text = [F.coalesce(c.cast("string"), F.lit("")) for c in (record_id, url, html, date)]
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"), text[2])
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:"), text[0],
        F.lit(">\r\nWARC-Date: "), text[3], F.lit("\r\nWARC-Target-URI: "), text[1],
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)


def write_warc(records: DataFrame, path: str) -> None:
    """Write a table of one text column as WARC files, one a partition. Each is
    one gzip stream, for readers that take a file as a whole."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def record_hashes(spark: SparkSession, path: str, file_key: str) -> DataFrame:
    """file, offset, length and digest of every record below ``path``.

    ``file_key`` is a regular expression whose first group, taken from a file's
    name, names the file in every replica. Offsets are those of the
    uncompressed file.
    """
    raw = spark.read.option("lineSep", RECORD_START).text(path).select(
        F.regexp_extract("_metadata.file_name", file_key, 1).alias("file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").cast("long").alias("length"), F.sha2(F.col("value").cast("binary"), 256).alias("digest"))
    hashed = kept_table(raw, "warc-records")
    width = F.col("length") + len(RECORD_START)
    splits = hashed.groupBy("file", "split").agg(F.sum(width).alias("bytes"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("offset", F.coalesce(F.sum(width).over(within), F.lit(0))).join(
        splits, ["file", "split"]).withColumn("offset", F.col("offset") + F.col("start"))
    # all but a file's first record were cut within their own first line
    cut = F.when(F.col("offset") > 0, len("WARC/1.")).otherwise(0)
    return placed.select("file", (F.col("offset") - cut).alias("offset"), (F.col("length") + cut).alias("length"), "digest")


def _parents(children: DataFrame, place: str, span: int) -> DataFrame:
    """Hash each run of ``span`` places with all that is in it, in order."""
    inside = F.sort_array(F.collect_list(F.struct(place, "digest")))
    return children.groupBy("file", F.floor(F.col(place) / span).alias("node")).agg(
        F.sha2(F.to_json(inside), 256).alias("digest"))


def merkle_levels(records: DataFrame, levels: int) -> list[DataFrame]:
    """The tree above the records, lowest ranges first, each level a table."""
    tree = [kept_table(_parents(records, "offset", RANGE_BYTES), "warc-ranges")]
    for _ in range(levels - 1):
        tree.append(kept_table(_parents(tree[-1], "node", FAN_OUT), "warc-ranges"))
    return tree


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    a, b = left.alias("a"), right.alias("b")
    same = reduce(Column.__and__, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
    return a.join(b, same, "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))


def _below(children: DataFrame, place: str, span: int, parents: DataFrame) -> DataFrame:
    """The children of the given ranges."""
    return children.withColumn("parent", F.floor(F.col(place) / span)).join(
        parents.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi").drop("parent")


def _without_partner(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """The records of each side that the other one lacks. Of equal records in a
    file, the last ones are those too many."""
    counts = [r.groupBy("file", "digest").agg(F.count(F.lit(1)).alias(n)) for r, n in ((left, "a"), (right, "b"))]
    uneven = kept_table(counts[0].join(counts[1], ["file", "digest"], "full").select(
        "file", "digest", F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b")).where("a != b"), "warc-uneven")
    number = F.row_number().over(Window.partitionBy("file", "digest").orderBy("offset"))
    return [r.join(uneven.where(F.col(own) > F.col(other)), ["file", "digest"]).withColumn("number", number)
            .where(F.col("number") > F.col(other)).select("file", "offset", "length", "digest")
            for r, own, other in ((left, "a", "b"), (right, "b", "a"))]


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare the record hashes of two replicas.

    Returns file, offset (in the replica that has the record), left_length,
    right_length and finding: ``changed`` (two records without a partner start at
    the same offset), ``only_left`` or ``only_right``. Equal replicas, also two
    empty ones, give no rows; a file that one replica lacks is reported record by
    record.
    """
    left, right = kept_table(left, "warc-leaves"), kept_table(right, "warc-leaves")
    last = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, nodes = 1, last // RANGE_BYTES
    while nodes:
        levels, nodes = levels + 1, nodes // FAN_OUT
    trees = merkle_levels(left, levels), merkle_levels(right, levels)
    place = [F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in ("file", "node")]
    suspect = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select(*place)
    for level in range(levels - 2, -1, -1):
        suspect = kept_table(suspect, "warc-suspects")
        suspect = _differing(*[_below(t[level], "node", FAN_OUT, suspect) for t in trees], ["file", "node"]).select(*place)
    suspect = kept_table(suspect, "warc-suspects")
    found = _differing(*_without_partner(*[_below(r, "offset", RANGE_BYTES, suspect) for r in (left, right)]), ["file", "offset"])
    return found.select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in ("file", "offset")],
        F.col("a.length").alias("left_length"), F.col("b.length").alias("right_length"),
        F.when(F.col("b.digest").isNull(), "only_left").when(F.col("a.digest").isNull(), "only_right")
        .otherwise("changed").alias("finding"))


def audit_replicas(spark: SparkSession, left: str, right: str, file_key: str = "(.*)") -> DataFrame:
    """Audit two folders of WARC files (see ``record_hashes`` and ``audit``)."""
    return audit(record_hashes(spark, left, file_key), record_hashes(spark, right, file_key))
