"""Exact ranked lexical search with a sparse ball tree.

A text's score for an item is an inner product: each of the item's terms adds
its weight times an impact that grows with the term's share of the text. Texts
are therefore sparse vectors over the terms that are asked for. Every task deals
its vectors into blocks of bounded size and builds a tree of balls over each:
a centroid and the distance to its farthest vector. No vector of a ball scores
more than its centroid does plus that distance times the item's length, with
rounding added on the safe side. An item visits balls from the highest such
bound down and ends when no bound reaches its tenth best score, which carries
over from block to block. Vectors in the leaves it reaches are scored in whole
numbers, so the result is exact however little the bounds prune.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table, read_table

TOP = 10
ITEMS_AT_ONCE = 2000  # items answered by one pass over the texts
BLOCK_VECTORS = 16384
BLOCK_ENTRIES = 4_000_000
LEAF_VECTORS = 48
DEEPEST = 40  # level from which balls are halved, however unlike their vectors

# ASCII letters are lower-cased; every other ASCII character but digits parts terms
_SPLIT = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, with repeats."""
    return text.translate(_SPLIT).split()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (terms with repeats), and number and count of each known
    term in the text. NULL has no terms."""

    @F.arrow_udf("struct<n: bigint, terms: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        sizes, ends, numbers, counts = [], [0], [], []
        for text in texts:
            words = terms(text.as_py() or b"")
            found = Counter(map(known.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            numbers += found.keys()
            counts += found.values()
            ends.append(len(numbers))
        at = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(at, pa.array(numbers, pa.int32())),
             pa.ListArray.from_arrays(at, pa.array(counts, pa.int32()))], names=["n", "terms", "counts"])

    return docs.select("doc_id", counted(F.col("text").cast("binary")).alias("c")).select("doc_id", "c.*")


class Vectors:
    """Sparse rows of whole numbers, none of them empty."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, value: np.ndarray):
        self.ids, self.lengths, self.term, self.value = ids, lengths, term, value
        self.starts = np.cumsum(lengths) - lengths

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.value * dense[self.term], self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        out, own = np.zeros(width), slice(self.starts[row], self.starts[row] + self.lengths[row])
        out[self.term[own]] = self.value[own]
        return out

    def where(self, mask: np.ndarray) -> Vectors:
        entries = np.repeat(mask, self.lengths)
        return Vectors(self.ids[mask], self.lengths[mask], self.term[entries], self.value[entries])


class Items:
    """The items of one pass: for each the numbers of its terms."""

    def __init__(self, ids: list, term_lists: list[list[int]], width: int):
        self.ids, self.term_lists, self.width = ids, term_lists, width
        self.flat = np.concatenate([np.array(t, np.int64) for t in term_lists])
        self.lengths = np.array([len(t) for t in term_lists])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def bounds(self, centroid: np.ndarray, radius: float) -> np.ndarray:
        """Per item, a number that no vector of the ball scores above."""
        centre = np.add.reduceat(centroid[self.flat], self.starts)
        return (centre + np.sqrt(self.lengths) * radius) * (1 + 1e-9) + 1


def ball_tree(vectors: Vectors, items: Items, depth: int = 0) -> tuple:
    """(bounds, vectors, None) for a leaf, (bounds, left, right) above."""
    n, square = len(vectors.ids), np.add.reduceat(np.square(vectors.value.astype(np.float64)), vectors.starts)
    centroid = np.bincount(vectors.term, vectors.value, items.width) / n
    length = centroid @ centroid
    distance = square - 2 * vectors.dot(centroid) + length
    # what rounding can take off a difference of squares
    slack = 1e-11 * (square.max() + length)
    bounds = items.bounds(centroid, math.sqrt(max(distance.max(), 0) + slack))
    if n <= LEAF_VECTORS or distance.max() <= slack:
        return bounds, vectors, None
    # the farthest vector and the one farthest from it each draw what is nearer
    first = vectors.dense(int(distance.argmax()), items.width)
    from_first = square - 2 * vectors.dot(first)
    second = vectors.dense(int(from_first.argmax()), items.width)
    nearer = from_first + first @ first < square - 2 * vectors.dot(second) + second @ second
    if depth > DEEPEST or nearer.all() or not nearer.any():
        nearer = np.arange(n) < n // 2
    return bounds, *[ball_tree(vectors.where(side), items, depth + 1) for side in (nearer, ~nearer)]


def improve(best: list[tuple[int, int]], tree: tuple, number: int, wanted: np.ndarray, top: int) -> list[tuple[int, int]]:
    """An item's best (-score, id) pairs after this tree; ``wanted`` is 1 for
    its terms and 0 for others."""
    queue, ties = [(-tree[0][number], 0, tree)], 1
    while queue:
        bound, _, (_, left, right) = heapq.heappop(queue)
        least = -best[-1][0] if len(best) == top else 1
        if -bound < least:
            break
        if right is not None:
            for child in (left, right):
                if child[0][number] >= least:
                    heapq.heappush(queue, (-child[0][number], ties, child))
                    ties += 1
            continue
        scores = left.dot(wanted)
        at = np.flatnonzero(scores >= least)
        if len(at):
            at = at[np.lexsort((left.ids[at], -scores[at]))[:top]]
            best = sorted(best + list(zip((-scores[at]).tolist(), left.ids[at].tolist())))[:top]
    return best


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Vectors]:
    """The rows of a task as vectors, a bounded number at a time."""
    parts, rows, entries = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            piece = batch.slice(at, 1024)
            n = np.asarray(piece.column("n"), np.int64)
            lengths = np.asarray(piece.column("terms").value_lengths(), np.int64)
            term = np.asarray(piece.column("terms").flatten(), np.int64)
            tf = np.asarray(piece.column("counts").flatten(), np.int64)
            # a text of average length has m = 100
            m = np.repeat(10 + 90 * n * n_docs // n_terms, lengths)
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            parts.append((np.asarray(piece.column("doc_id"), np.int64), lengths, term, value))
            rows, entries = rows + len(n), entries + len(term)
            if rows >= BLOCK_VECTORS or entries >= BLOCK_ENTRIES:
                yield Vectors(*map(np.concatenate, zip(*parts)))
                parts, rows, entries = [], 0, 0
    if parts:
        yield Vectors(*map(np.concatenate, zip(*parts)))


def _search(items: Items, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """For ``mapInArrow``: each item's best of a task's texts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in items.ids]
        for vectors in _blocks(batches, weights, n_docs, n_terms):
            tree = ball_tree(vectors, items)
            for number, own in enumerate(items.term_lists):
                wanted = np.zeros(items.width, np.int64)
                wanted[own] = 1
                best[number] = improve(best[number], tree, number, wanted, top)
        found = [(item, doc, -score) for item, pairs in zip(items.ids, best) for score, doc in pairs]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return search


def _rank_some(docs: DataFrame, items: list[tuple[int | None, bytes]], top: int) -> DataFrame | None:
    """The best texts for items that fit into memory."""
    asked: dict[int | None, set[bytes]] = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    known = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    asked = {item: own for item, own in asked.items() if own}
    if not asked:
        return None
    counted = kept_table(term_counts(docs, known), "term-counts")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    n_docs, n_terms = size["docs"], size["terms"] or 1
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = Items(list(asked), [sorted(known[t] for t in own) for own in asked.values()], len(known))
    return counted.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(
        _search(queries, weights, n_docs, n_terms, top), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the texts of ``docs`` that
    score highest for each text of ``items``, equal scores by doc_id.

    Terms are runs of characters other than ASCII controls, blanks and
    punctuation, with ASCII letters lower-cased. Only scores above 0 count, so
    an item can have fewer rows, or none where its text is NULL or has no term
    that occurs. Rows that share an item_id are one item with the terms of all.
    A repeated row of ``docs`` is ranked once a row; one without doc_id counts
    in the statistics but is not ranked. Other columns are ignored.
    """
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        rows = items.where(block == number).select("item_id", F.col("text").cast("binary").alias("text")).collect()
        best = _rank_some(docs, [(r["item_id"], bytes(r["text"] or b"")) for r in rows], top)
        found = found if best is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents closest to each item of the table ``benchmark``."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
