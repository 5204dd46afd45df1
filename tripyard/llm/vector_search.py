"""Exact top-k inner products by an impact-ordered, score-at-a-time index.

Vectors are made of whole numbers. They are dealt into blocks of bounded size,
and a block's components are filed in posting segments by their quantised
impact: the size of a component in steps of ``STEP``. Queries are dealt into
parts of bounded size as well, and each pair of a block and a part is one group
of a shuffle. There, queries are scored segment by segment, largest impacts first.
After each segment, what the rest can still add to a vector is bounded by the
lengths of the query and of the unprocessed part of the vector. Processing ends
when these bounds prove that few vectors can be among the best. All that can are
scored again exactly, so the result never depends on the bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table, read_table

TOP = 5
SCALE = 256
QUERY_EVERY = 50
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
QUERIES_AT_ONCE = 512
STEP = 8
SMALL_SHARE = 0.02  # of the squared length of a block's vectors, left to the second segment
FEW = 64  # possible members per query at which exact scoring is cheaper than another segment
PAIRS_AT_ONCE = 1 << 18
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column) -> Column:
    """Each component x as floor(256 x); NULL for a vector that is NULL or
    holds a NULL, NaN or infinite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(
        vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows as one matrix; missing components at the end count as 0."""
    lengths = pc.list_value_length(rows).to_numpy()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(rows).to_numpy()
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))


def posting_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per range of impacts, descending: the postings as a matrix that is 0
    elsewhere, and the length of each vector's part that is then still
    unprocessed. The first segment leaves only a small part."""
    impact = (np.abs(vectors) + STEP // 2) // STEP
    levels, level = np.unique(impact, return_inverse=True)
    below = np.cumsum(np.bincount(level.ravel(), np.square(vectors.astype(np.float64)).ravel(), len(levels)))
    least = levels[np.searchsorted(below, SMALL_SHARE * below[-1], "right")] if len(below) and below[-1] else 0
    segments, rest = [], vectors.astype(np.float64)
    for here in (impact >= max(least, 1), (impact > 0) & (impact < least)):
        if here.any():
            postings = np.where(here, np.sign(vectors) * impact * STEP, 0).astype(np.float64)
            rest = rest - postings
            segments.append((postings, _lengths(rest)))
    return segments


def _least_of_best(scores: np.ndarray, top: int) -> np.ndarray:
    """Per row a value that at least ``top`` scores reach: the last of the best
    maxima of disjoint groups of columns."""
    groups = max(min(scores.shape[1], 16 * top), 1)
    if scores.shape[1] < top:
        return np.full(len(scores), -np.inf)
    maxima = scores[:, :scores.shape[1] // groups * groups].reshape(len(scores), -1, groups).max(axis=1)
    return np.partition(maxima, groups - top, axis=1)[:, groups - top]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  segments: list, top: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The exact ``top`` of each query in this block: query ids, vector ids,
    scores. No query id comes twice."""
    lengths, sizes = _lengths(queries), _lengths(vectors)
    # sums of whole numbers are exact in single precision up to 2^24
    kind, slack = (np.float32, 1e-6) if lengths.max() * (sizes.max() + STEP * vectors.shape[1]) < 1 << 23 else (np.float64, 1e-12)
    order = np.argsort(query_ids)
    place = order[np.minimum(np.searchsorted(query_ids, ids, sorter=order), len(order) - 1)]
    own = place[query_ids[place] == ids], np.flatnonzero(query_ids[place] == ids)
    scores, possible = np.zeros((len(queries), len(vectors)), kind), np.ones((len(queries), len(vectors)), bool)
    for postings, rest in segments:
        scores += queries.astype(kind) @ postings.astype(kind).T
        margin = np.outer(lengths.astype(kind), (rest + slack * (rest + sizes)).astype(kind))
        surely = scores - margin
        surely[own] = -np.inf
        possible = scores + margin >= _least_of_best(surely, top)[:, None]
        if np.count_nonzero(possible) <= FEW * len(queries):
            break
    possible[own] = False
    query, at = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0, np.int64), *[
        np.einsum("ij,ij->i", queries[query[i:i + PAIRS_AT_ONCE]], vectors[at[i:i + PAIRS_AT_ONCE]])
        for i in range(0, len(at), PAIRS_AT_ONCE)]])
    order = np.lexsort((ids[at], -exact, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < top]  # query ascends, before and after
    return query_ids[query[order]], ids[at[order]], exact[order]


def _search(vectors: pa.Table, queries: pa.Table, top: int) -> pa.Table:
    """The best of one block of vectors for one part of the queries."""
    found = [(np.zeros(0, np.int64),) * 3]
    if len(vectors) and len(queries):
        width = max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (vectors, queries))
        block, ids = _matrix(vectors["v"], width), vectors["vec_id"].to_numpy()
        asked, query_ids, segments = _matrix(queries["v"], width), queries["vec_id"].to_numpy(), posting_segments(block)
        for i in range(0, len(asked), QUERIES_AT_ONCE):
            some = slice(i, i + QUERIES_AT_ONCE)
            found.append(best_of_block(asked[some], query_ids[some], block, ids, segments, top))
    return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])


def _dealt(vectors: DataFrame, name: str, parts: int, other: str, others: int) -> DataFrame:
    """Every vector in one of ``parts`` by its hash, once for each of ``others``."""
    return vectors.withColumn(name, F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).repartition(parts * others, "block", "part")


def top_inner_products(embeddings: DataFrame, query_every: int = QUERY_EVERY, top: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the best of all other
    vectors for every vector whose id is divisible by ``query_every``.

    Ties go to the smaller vec_id. Rows with a NULL id, or a vector that is
    NULL or holds a NULL or non-finite component, take no part. Of rows that
    share a vec_id each is a candidate for others, and none for that id, which
    asks once, with the least of its vectors.
    """
    usable = kept_table(embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
                        .where("vec_id IS NOT NULL AND v IS NOT NULL"), "search-vectors")
    asked = usable.where(F.col("vec_id") % query_every == 0).groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks, parts = -(-usable.count() // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    index = _dealt(usable, "block", blocks, "part", parts).groupBy("block", "part")
    queries = _dealt(asked, "part", parts, "block", blocks).groupBy("block", "part")
    found = index.cogroup(queries).applyInArrow(lambda left, right: _search(left, right, top), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best others for every fiftieth vector of ``embeddings``."""
    return top_inner_products(read_table(spark, source_dir, "embeddings"))
