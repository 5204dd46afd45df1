"""Shards of nearly equal size by minimax contiguous partition.

Documents with equal texts are one atomic group. Groups are ordered by the
hash of their text, and that order is cut into ``shards`` runs such that the
largest run is as small as it can be: the smallest capacity for which filling
shard after shard greedily suffices is found by binary search.

The search needs no list of all groups. It starts from sums over a fixed
number of hash ranges, which bound the capacity from both sides: it is enough if
every range stays whole, and needed even if ranges of several groups could be
cut anywhere. Ranges in which a cut can fall are divided further, at most
``MOST_OPEN`` by one aggregation per round, until both bounds meet. The result is
the exact optimum, and what reaches the driver stays small at any scale, also
with a group that is larger than an even share.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table, read_table

SHARDS = 40
ROW_BYTES = 16
FIRST_BITS = 12
MORE_BITS = 8
MOST_OPEN = 1024
CELL_ROWS = 100_000


@dataclass(frozen=True)
class Range:
    """Groups whose hash starts with ``prefix`` (``bits`` long)."""

    bits: int
    prefix: int
    size: int
    largest: int
    groups: int


def _fits(ends: list[int], capacity: int, shards: int) -> bool:
    """Greedy filling: do ``shards`` runs of ``capacity`` hold all items?
    ``ends`` has the running sums of their sizes."""
    at = 0
    for _ in range(shards):
        at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity, lo=at)
    return at == len(ends)


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` greedy runs hold all items."""
    ends = list(accumulate(sizes))
    low = max([-(-sum(sizes) // shards), *sizes])
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """How many items lie before each inner cut. No run exceeds ``capacity``;
    within that, each cut is where the rest would be shared most evenly."""
    ends = [0, *accumulate(sizes)]
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    at, cuts = 0, []
    for left in range(shards, 1, -1):
        target = ends[at] + (ends[-1] - ends[at]) / left
        last = bisect_right(ends, ends[at] + capacity) - 1
        near = bisect_left(ends, target)
        if near > at and target - ends[near - 1] < ends[min(near, len(sizes))] - target:
            near -= 1
        at = min(max(near, earliest[left - 1], at), last)
        cuts.append(at)
    return cuts


def _fluid_cuts(ranges: list[Range], ends: list[int], capacity: int, shards: int) -> list[tuple[int, int]]:
    """Greedy filling if ranges of several groups can be cut anywhere: for each
    run the range in which it ends and the bytes up to there."""
    at, cuts = 0, []
    for _ in range(shards):
        at += capacity
        i = bisect_right(ends, at)
        if i == len(ends):
            return [*cuts, (i, ends[-1])]
        if ranges[i].groups == 1:
            at = ends[i] - ranges[i].size
        cuts.append((i, at))
    return cuts


def _open_ranges(ranges: list[Range], shards: int) -> tuple[list[Range], int]:
    """Ranges to divide next, none if the optimum is known, and the capacity
    needed if every range is one item."""
    sizes = [r.size for r in ranges]
    ends = list(accumulate(sizes))
    high = smallest_capacity(sizes, shards)
    low, top = max(-(-ends[-1] // shards), max(r.largest for r in ranges)), high
    while low < top:
        middle = (low + top) // 2
        if _fluid_cuts(ranges, ends, middle, shards)[-1][1] == ends[-1]:
            top = middle
        else:
            low = middle + 1
    if high == low:
        return [], high
    may_hold, early = set(), 0
    for late, _ in _fluid_cuts(ranges, ends, high, shards):
        # whole ranges at the least capacity end before any true cut, and none lies beyond the fluid one
        early = bisect_right(ends, (ends[early - 1] if early else 0) + low, lo=early)
        may_hold.update(range(early, min(late + 1, len(ranges))))
    divided = [i for i in may_hold if ranges[i].groups > 1]
    # Without a cut inside one of these, or one too large, whole ranges would do at the lower bound.
    needed = {i for i, _ in _fluid_cuts(ranges, ends, low, shards) if i < len(ranges) and ranges[i].groups > 1}
    needed.update(i for i, r in enumerate(ranges) if r.size > low)
    if len(needed.union(divided)) <= MOST_OPEN:
        needed.update(divided)
    return [ranges[i] for i in sorted(needed)], high


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as an unsigned number."""
    return F.shiftrightunsigned(key, 64 - bits)


def _summed(groups: DataFrame, bits: int, inside: list[Range] | None = None) -> list[Range]:
    """Sums over the ranges of ``bits`` bits, all or those inside others."""
    if inside is not None:
        wanted = F.lit(False)
        for b in {r.bits for r in inside}:
            wanted |= _prefix(F.col("key"), b).isin([
                r.prefix - (1 << 64 if r.prefix >> 63 else 0) for r in inside if r.bits == b])
        groups = groups.where(wanted)
    rows = groups.groupBy(_prefix(F.col("key"), bits).alias("prefix")).agg(
        F.sum("size").alias("size"), F.max("size").alias("largest"), F.count(F.lit(1)).alias("groups")).collect()
    return [Range(bits, r["prefix"] & ((1 << 64) - 1), r["size"], r["largest"], r["groups"]) for r in rows]


def boundaries(groups: DataFrame, shards: int) -> list[int]:
    """First hash (unsigned) of each shard but the first, for a table of
    ``key`` (64-bit hash, unique) and ``size``; 2**64 for shards that stay
    empty at the end, because there are fewer groups than shards."""
    ranges = _summed(groups, FIRST_BITS)
    while ranges:
        ranges.sort(key=lambda r: r.prefix << (64 - r.bits))
        divided, capacity = _open_ranges(ranges, shards)
        if not divided:
            cuts = even_cuts([r.size for r in ranges], capacity, shards)
            return [ranges[c].prefix << (64 - ranges[c].bits) if c < len(ranges) else 1 << 64 for c in cuts]
        gone = set(divided)
        ranges = [r for r in ranges if r not in gone]
        for bits in sorted({r.bits for r in divided}):
            ranges += _summed(groups, min(64, bits + MORE_BITS), [r for r in divided if r.bits == bits])
    return []


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``bytes``: sizes are as equal as whole groups allow), shard, slot (places
    from 0 without gaps, in an order that mixes the shard's documents) and
    grown_shard (NULL: another number of shards means new cuts). A NULL text
    counts as an empty one; repeated rows get a place each.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = kept_table(docs.select(
        "doc_id", (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("key")), "shard-sizes")
    groups = kept_table(sized.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")),
                        "shard-groups")
    # with the top bit flipped, signed comparison follows the unsigned order
    ordered = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    place = F.lit(0)
    for b in boundaries(groups, shards):
        if b < 1 << 64:
            place += (ordered >= F.lit(b - (1 << 63))).cast("int")
    rows = groups.agg(F.sum("n")).first()[0] or 0
    cells = max(64, -(-rows // CELL_ROWS))
    placed = sized.select("doc_id", "size", "text_crc32", place.alias("shard"),
                          F.pmod(F.xxhash64("doc_id", "key"), F.lit(cells)).alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return placed.join(starts, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of the table ``documents`` in 40 shards."""
    return shard_documents(read_table(spark, source_dir, "documents"))
