"""Quality rules: robust multivariate outliers among documents.

Fixed base rules reject texts that are too short or repeat themselves. For the
rest, each language and source has its own minimum-covariance-determinant
estimate of a vector of transformed text statistics, and a document far from
its group by Mahalanobis distance is rejected.

The estimates are found by concentration steps from a start at the medians:
each step takes the ``CORE`` share of a group's rows with the smallest
distances and recomputes mean and covariance from them, which never raises the
determinant. A step is one grouped aggregation: rows are summed per group and
distance band, so a group of any size is pre-aggregated before the shuffle.
Vectors are whole numbers of 1/1024, so sums are exact and the outcome does not
depend on how rows are dealt out. Groups below ``MIN_ROWS`` use the estimate of
their language, and small languages that of all documents. Those estimates are
made from every row of the language or table, also rows of large groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import free_name, kept_table, read_table
from tripyard.llm.text_stats import STAT_NAMES, statistics

MIN_WORDS = 20
MAX_REPEAT_PCT = 30
CORE = 0.75
MIN_ROWS = 200
MAX_STEPS = 10
# 99.99 % point of the chi-squared distribution with 7 degrees of freedom
CUTOFF = 29.88
# makes the covariance of the core 75 % that of a whole 7-dimensional Gaussian
CONSISTENCY = 1.33

UNIT = 1024
# Least standard deviation of each value: smaller differences never count.
FEATURES = (("log_words", 0.5), ("word_chars", 0.05), ("n_symbols", 0.05), ("n_dup_lines", 0.15),
            ("n_repeat_words", 0.2), ("n_short_words", 0.05), ("n_distinct_words", 0.05))
_FLOOR = np.array([f for _, f in FEATURES]) * UNIT
_DIMS = len(FEATURES)
_PAIRS = [(i, j) for i in range(_DIMS) for j in range(i, _DIMS)]
# Typical rate per word (per line for repeated lines) that short texts are drawn to.
_TYPICAL = {"word_chars": 5.0, "n_symbols": 0.0, "n_dup_lines": 0.0, "n_repeat_words": 0.0,
            "n_short_words": 0.3, "n_distinct_words": 0.8}
_BANDS_PER_E = 32
_ESTIMATE = "centre array<double>, precision array<double>"


def _stat(stats: Column, name: str) -> Column:
    return stats[STAT_NAMES.index(name)]


def base_failed(stats: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    n = _stat(stats, "n_words")
    return (n < MIN_WORDS) | (100 * _stat(stats, "n_repeat_words") > MAX_REPEAT_PCT * n)


def vector(stats: Column) -> Column:
    """Transformed statistics as whole numbers of 1/1024: the logarithm of the
    length, and square roots of rates drawn to typical ones in short texts."""
    def root(name: str) -> Column:
        bottom, weight = ("n_lines", 5.0) if name == "n_dup_lines" else ("n_words", 40.0)
        top = _stat(stats, name) + F.lit(weight * _TYPICAL[name])
        return F.sqrt(top / (_stat(stats, bottom) + F.lit(weight)))

    values = [F.log(_stat(stats, "n_words") + F.lit(10.0))] + [root(n) for n, _ in FEATURES[1:]]
    return F.array(*[F.round(v * UNIT).cast("long") for v in values])


def _key(level: int, *columns: Column) -> Column:
    return F.concat(F.lit(f"{level}"), *[F.concat(F.lit(":"), F.coalesce(F.hex(c), F.lit("-")))
                                         for c in columns])


def assign_groups(rows: DataFrame, min_rows: int) -> DataFrame:
    """One row per language and source: its key (own), the group whose estimate
    it uses, and all groups that its rows belong to (within)."""
    sizes = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    joined = sizes.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    lang, source = F.col("s.lang"), F.col("s.source")
    return joined.select(
        _key(2, lang, source).alias("own"),
        F.when(F.col("n") >= min_rows, _key(2, lang, source))
        .when(F.col("n_lang") >= min_rows, _key(1, lang)).otherwise(_key(0)).alias("group"),
        F.array(_key(2, lang, source), _key(1, lang), _key(0)).alias("within"))


def distance(vector: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of each row to its own group's estimate."""

    @F.arrow_udf("double")
    def squared(v: pa.Array, m: pa.Array, p: pa.Array) -> pa.Array:
        d = (np.asarray(v.flatten(), np.float64) - np.asarray(m.flatten())).reshape(-1, _DIMS)
        p = np.asarray(p.flatten()).reshape(-1, _DIMS, _DIMS)
        return pa.array(np.einsum("ni,nij,nj->n", d, p, d))

    return squared(vector, centre, precision)


def _precision(cov: np.ndarray) -> np.ndarray:
    return np.linalg.inv(cov + np.diag(_FLOOR**2)).reshape(-1)


def _start(rows: DataFrame) -> DataFrame:
    """Medians and quartile widths. Values are whole numbers of small range,
    so exact percentiles need a bounded table of counts per group."""
    quartiles = rows.groupBy("group").agg(*[
        F.percentile(F.col("v")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_DIMS)])
    widths = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) + float(_FLOOR[i]**2)
              for i in range(_DIMS)]
    return quartiles.select(
        "group", F.array(*[F.col(f"q{i}")[1] for i in range(_DIMS)]).alias("centre"),
        F.array(*[1 / widths[i] if i == j else F.lit(0.0)
                  for i in range(_DIMS) for j in range(_DIMS)]).alias("precision"))


def _from_core(bands: pd.DataFrame) -> pd.DataFrame:
    """The estimate of one group from its sums per distance band: nearest
    bands first, until they hold the core share of its rows."""
    bands = bands.sort_values("band")
    inside = bands["n"].cumsum() - bands["n"] < CORE * bands["n"].sum()
    sums = bands.loc[inside]
    n = float(sums["n"].sum())
    mean = np.array([float(sums[f"s{i}"].sum()) for i in range(_DIMS)]) / n
    cov = np.empty((_DIMS, _DIMS))
    for i, j in _PAIRS:
        cov[i, j] = cov[j, i] = float(sums[f"p{i}_{j}"].sum()) / n - mean[i] * mean[j]
    return pd.DataFrame({"group": [bands["group"].iloc[0]], "centre": [mean.tolist()],
                         "precision": [_precision(CONSISTENCY * cov).tolist()]})


def _step(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    near = rows.join(estimate, "group").select(
        "group", "v", distance(F.col("v"), F.col("centre"), F.col("precision")).alias("d"))
    band = F.floor(F.log(F.col("d") + 1e-3) * _BANDS_PER_E).cast("int").alias("band")
    v = F.col("v")
    sums = near.groupBy("group", band).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v[i]).alias(f"s{i}") for i in range(_DIMS)],
        *[F.sum(v[i] * v[j]).alias(f"p{i}_{j}") for i, j in _PAIRS])
    return sums.groupBy("group").applyInPandas(_from_core, f"group string, {_ESTIMATE}")


def estimates(rows: DataFrame, min_rows: int = MIN_ROWS, max_steps: int = MAX_STEPS) -> DataFrame:
    """Estimate per language and source from every row that passes the base
    rules. ``rows`` has lang, source and stats; returns own (the key of a
    language and source), centre and precision."""
    passed = rows.where(~base_failed(F.col("stats"))).select("lang", "source", vector(F.col("stats")).alias("v"))
    groups = kept_table(assign_groups(passed, min_rows), "outlier-groups")
    named = passed.withColumn("own", _key(2, F.col("lang"), F.col("source")))
    members = groups.select("own", F.explode("within").alias("group")).join(
        groups.select("group").distinct(), "group", "left_semi")
    vectors = kept_table(named.join(members, "own").select("group", "v"), "outlier-vectors")
    estimate = kept_table(_start(vectors), "outlier-start")
    for _ in range(max_steps):
        better = kept_table(_step(vectors, estimate), "outlier-step")
        moved = F.aggregate(F.zip_with("new.centre", "old.centre", lambda a, b: F.abs(a - b)),
                            F.lit(0.0), lambda a, b: a + b)
        shift = (better.alias("new").join(estimate.alias("old"), "group")
                 .agg(F.max(moved)).first()[0])
        estimate = better
        if not shift or shift < UNIT / 100:
            break
    return groups.join(estimate, "group").select("own", "centre", "precision")


def judged(rows: DataFrame, estimate: DataFrame, stats: str, name: str = "verdict") -> DataFrame:
    """``rows`` with base_failed, distance and kept added in a struct column
    ``name``. A row that fails the base rules is never kept."""
    own, s = free_name(rows, "own_group"), F.col(stats)
    est = estimate.select(F.col("own").alias(own), F.struct("centre", "precision").alias(own + "_e"))
    joined = rows.withColumn(own, _key(2, F.col("lang"), F.col("source"))).join(est, own, "left")
    measured = joined.withColumn(own + "_d", F.when(
        F.col(own + "_e").isNotNull(),
        distance(vector(s), F.coalesce(F.col(own + "_e.centre"), F.lit([0.0] * _DIMS)),
                 F.coalesce(F.col(own + "_e.precision"), F.lit([0.0] * _DIMS**2)))))
    failed = base_failed(s)
    verdict = F.struct(failed.alias("base_failed"), F.col(own + "_d").alias("distance"),
                       (~failed & (F.coalesce(F.col(own + "_d"), F.lit(0.0)) <= CUTOFF)).alias("kept"))
    return measured.withColumn(name, verdict).drop(own, own + "_e", own + "_d")


def _with_stats(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "lang", "source", statistics(F.col("text")).alias("stats"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The base statistics and the verdict on every document.

    NULL texts count as empty and fail the base rules; NULL languages and
    sources form groups of their own; repeated rows get a row each.
    """
    rows = kept_table(_with_stats(docs), "outlier-stats")
    s = F.col("stats")
    return judged(rows, estimates(rows), "stats").select(
        "doc_id", *[_stat(s, n).alias(n) for n in STAT_NAMES[:5]],
        "verdict.base_failed", "verdict.kept", "verdict.distance")


def keep_usual_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rules and are no outliers, with all
    their columns."""
    estimate = estimates(kept_table(_with_stats(docs), "outlier-stats"))
    stats, verdict = free_name(docs, "text_stats"), free_name(docs, "text_verdict")
    rows = judged(docs.withColumn(stats, statistics(F.col("text"))), estimate, stats, verdict)
    return rows.where(F.col(verdict + ".kept")).select(*docs.columns)


def document_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base statistics and verdict for the table ``documents``."""
    return judge_documents(read_table(spark, source_dir, "documents"))
