"""Near-duplicate documents by SimHash and ball hashing.

Fingerprints of near copies differ in few bits. To find all pairs within
``MAX_BITS`` without comparing everything, two fingerprints meet half-way:
each emits all variants within half the distance, and colliding variants are
candidates.

* Every variant with up to one changed bit (half of two) of the whole
  fingerprint: members of a collision differ in two bits at most, so they are
  linked to its smallest member without a check.
* Three is odd. Leaving out one of ``BLOCKS`` bit blocks leaves at most two of
  three differing bits, so the same variants of what remains collide. Such
  pairs are verified on all 64 bits. Only pairs of fingerprints that the first
  step has not connected are compared, so dense groups of near copies, however
  many rows they have, are never paired up.

Equal fingerprints are one row from the start, and components are found by
distributed contraction (see ``components``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import kept_table, read_table
from tripyard.llm.text_stats import text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = (0x1FFFFF, 0x1FFFFF << 21, 0x3FFFFF << 42)
_SUM_ROWS = 255  # as many bits fit into one byte's sum
_SLICE = _SUM_ROWS * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the text's word shingles, repeats included.

    A-Z are lower-cased; words end at ASCII white space; shingles are joined
    by one space and hashed by XXH64 with seed 42. A bit is set if over half
    the hashes have it. A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    lasts = (ends[len(words) - n:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, n, _SLICE):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + _SLICE], lasts[at:at + _SLICE])])
        hashes += bytes(-len(hashes) % (8 * _SUM_ROWS))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _SUM_ROWS, 64)
        counts += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number; NULL is empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in text_bytes(texts)],
                                 np.uint64).view(np.int64))

    return hashed(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _variants(keep: int) -> Column:
    """Changes within one bit of the bits ``keep``, one row each."""
    return F.explode(F.lit([0] + [_signed(1 << i) for i in range(64) if keep >> i & 1]))


def _close_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits of each other."""
    variants = prints.select("print", _variants((1 << 64) - 1).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    hub = F.min("print").over(Window.partitionBy("variant"))
    return variants.select(F.col("print").alias("a"), hub.alias("b")).where("a != b")


def _far_links(prints: DataFrame) -> DataFrame:
    """Verified links within three bits between different ``root``s."""
    parts = []
    for number, block in enumerate(BLOCKS):
        keep = ((1 << 64) - 1) ^ block
        parts.append(prints.select("print", "root", _variants(keep).alias("flip")).select(
            "print", "root", F.lit(number).alias("block"),
            F.col("print").bitwiseAND(F.lit(_signed(keep))).bitwiseXOR(F.col("flip")).alias("variant")))
    variants = parts[0].unionByName(parts[1]).unionByName(parts[2])
    meeting = Window.partitionBy("block", "variant")
    mixed = kept_table(
        variants.withColumn("low", F.min("root").over(meeting)).withColumn("high", F.max("root").over(meeting))
        .where("low != high").select("block", "variant", "print", "root"), "simhash-meetings")
    x, y = mixed.alias("x"), mixed.alias("y")
    near = F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= MAX_BITS
    return x.join(y, (F.col("x.block") == F.col("y.block")) & (F.col("x.variant") == F.col("y.variant"))
                  & (F.col("x.root") < F.col("y.root")) & near).select(
        F.col("x.root").alias("a"), F.col("y.root").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id for every document.

    component_id is the smallest doc_id reachable over links of at most
    ``MAX_BITS`` differing bits, the document's own included. NULL and empty
    texts have fingerprint 0 and are linked like any other; repeated rows get
    a row each; a NULL doc_id never becomes a component_id.
    """
    hashed = kept_table(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")),
                        "simhash-documents")
    prints = kept_table(hashed.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "simhash-prints")

    def with_root(known: DataFrame, column: str) -> DataFrame:
        return known.join(roots.select(F.col("node").alias(column), F.col("root").alias("found")),
                          column, "left").withColumn("root", F.coalesce("found", column)).drop("found")

    roots = connected_components(_close_links(prints.select("print")))
    rooted = kept_table(with_root(prints, "print"), "simhash-close")
    roots = connected_components(_far_links(rooted))
    rooted = with_root(rooted.withColumnRenamed("root", "near_root"), "near_root")
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id")
    return hashed.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows
    without a doc_id can't be told apart and stay.
    """
    gone = near_duplicate_groups(docs, shingle_words).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
