"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is described by the mean and the covariance
of transformed text statistics. Covariances are shrunk towards a scaled
identity, so that a statistic which never varies in one class stays usable.
A document's score is the probability of class 1 from the difference of the
two Gaussian log densities, computed with Cholesky factors that are taken once
when the model is fitted.

Labels, language, source and identifiers are never inputs of a score. Empty
and NULL texts have statistics of zero and get a score like any other text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import free_name, kept_table, read_table
from tripyard.llm.text_stats import STAT_NAMES, statistics

THRESHOLD = 0.3
SHRINKAGE = 0.02
PRIOR_WORDS = 20.0

# numerator and denominator of each rate that enters the vector
_RATES = (("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_repeat_words", "n_words"),
          ("n_upper", "n_words"), ("n_digits", "n_words"), ("n_stops", "n_words"),
          ("n_commas", "n_words"), ("n_short_words", "n_words"), ("n_distinct_words", "n_words"),
          ("n_lines", "n_words"), ("n_dup_lines", "n_lines"), ("n_letters", "n_chars"))
_AT = {name: i for i, name in enumerate(STAT_NAMES)}
_TOP = [_AT[a] for a, _ in _RATES]
_BOTTOM = [_AT[b] for _, b in _RATES]
_WEIGHT = np.array([{"n_words": 1.0, "n_lines": 0.25, "n_chars": 5.0}[b] for _, b in _RATES])


def transformed(stats: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Length and square roots of rates; each rate is drawn towards its
    typical value as by ``PRIOR_WORDS`` more words, so that short texts, whose
    rates say little, are not taken for odd ones."""
    counts = stats.astype(np.float64)
    prior = PRIOR_WORDS * _WEIGHT
    rates = (counts[:, _TOP] + prior * typical) / (counts[:, _BOTTOM] + prior)
    return np.column_stack([np.log(counts[:, _AT["n_words"]] + 10.0), np.sqrt(rates)])


@dataclass(frozen=True)
class QualityModel:
    """Typical rates, the scaling, and per class (0, 1) the mean, the inverse
    Cholesky factor and the constant of the log density."""

    typical: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, ...]
    whitening: tuple[np.ndarray, ...]
    constants: tuple[float, ...]

    def scores(self, stats: np.ndarray) -> np.ndarray:
        z = (transformed(stats, self.typical) - self.centre) / self.scale
        density = [c - 0.5 * np.square((z - m) @ w.T).sum(axis=1)
                   for m, w, c in zip(self.means, self.whitening, self.constants)]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _as_matrix(stats: pa.Array) -> np.ndarray:
    return np.asarray(stats.flatten(), np.int64).reshape(len(stats), len(STAT_NAMES))


def _class_moments(labelled: DataFrame, typical: np.ndarray) -> dict[int, np.ndarray]:
    """Per class the sums of (1, x)(1, x)ᵀ: added up per batch in the workers,
    then per cell in Spark, so that two small matrices reach the driver."""
    size = len(_RATES) + 2

    def partial(batches):
        for batch in batches:
            x = transformed(_as_matrix(batch.column("stats")), typical)
            x = np.column_stack([np.ones(len(x)), x])
            label = np.asarray(batch.column("label"))
            for k in (0, 1):
                own = x[label == k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size * size, k)), pa.array(np.arange(size * size)),
                     pa.array((own.T @ own).reshape(-1))], names=["label", "cell", "value"])

    cells = (labelled.select("stats", "label")
             .mapInArrow(partial, "label long, cell long, value double")
             .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect())
    moments = {k: np.zeros(size * size) for k in (0, 1)}
    for row in cells:
        moments[row["label"]][row["cell"]] = row["value"]
    return {k: m.reshape(size, size) for k, m in moments.items()}


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the model on rows with ``stats`` (see ``statistics``) and ``label``
    (0 or 1; others are left out). Uses every row; both classes must occur."""
    labelled = labelled.where(F.col("label").isin(0, 1))
    sums = labelled.select(*[F.sum(F.col("stats")[i]).cast("double") for i in range(len(STAT_NAMES))]).first()
    totals = np.array([x or 0.0 for x in sums])
    typical = totals[_TOP] / np.maximum(totals[_BOTTOM], 1.0)
    moments = _class_moments(labelled, typical)
    counts = {k: m[0, 0] for k, m in moments.items()}
    if min(counts.values()) < 2:
        raise ValueError(f"each class needs two labelled documents at least, got {counts}")
    both = moments[0] + moments[1]
    centre = both[0, 1:] / both[0, 0]
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - centre**2, 1e-12))
    means, whitening, constants = [], [], []
    for k in (0, 1):
        n, total = counts[k], moments[k][0, 1:]
        mean = total / n
        cov = (moments[k][1:, 1:] / n - np.outer(mean, mean)) / np.outer(scale, scale)
        cov = (1 - shrinkage) * cov + (shrinkage * np.trace(cov) / len(cov) + 1e-6) * np.eye(len(cov))
        factor = np.linalg.cholesky(cov)
        means.append((mean - centre) / scale)
        whitening.append(np.linalg.inv(factor))
        constants.append(float(np.log(n / both[0, 0]) - np.log(np.diag(factor)).sum()))
    return QualityModel(typical, centre, scale, tuple(means), tuple(whitening), tuple(constants))


def score(model: QualityModel, stats: Column) -> Column:
    """Probability of class 1 for a column of text statistics."""

    @F.arrow_udf("double")
    def scores(s: pa.Array) -> pa.Array:
        return pa.array(model.scores(_as_matrix(s)))

    return scores(stats)


def training_rows(labels: DataFrame) -> DataFrame:
    """Labelled documents to learn from: those whose crc32 of the doc_id's
    text is not divisible by 5; one row per document."""
    return (labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
            .groupBy("doc_id").agg(F.max("quality").alias("label")))


def _document_stats(docs: DataFrame, purpose: str) -> DataFrame:
    return kept_table(docs.select("doc_id", statistics(F.col("text")).alias("stats")), purpose)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learn only from the training labels.

    Returns doc_id, held_out (no label of this document may be learned),
    score, and predicted (1 from a score of ``THRESHOLD``). Repeated rows get
    a row each; a NULL doc_id matches no label. Without documents there is
    nothing to learn and no row.
    """
    stats = _document_stats(docs, "quality-stats")
    if stats.isEmpty():
        scored = stats.select("doc_id", F.lit(0.0).alias("score"))
    else:
        model = fit(stats.join(training_rows(labels), "doc_id"))
        scored = stats.select("doc_id", score(model, F.col("stats")).alias("score"))
    return scored.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns; none
    if there are none."""
    if docs.isEmpty():
        return docs
    model = fit(_document_stats(docs.join(training_rows(labels).select("doc_id"), "doc_id", "left_semi"),
                                "quality-stats").join(training_rows(labels), "doc_id"))
    name = free_name(docs, "quality_score")
    return (docs.withColumn(name, score(model, statistics(F.col("text"))))
            .where(F.col(name) >= THRESHOLD).drop(name))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document of the table ``documents``."""
    return score_documents(read_table(spark, source_dir, "documents"),
                           read_table(spark, source_dir, "labels"))
