"""Mixing sources to target weights by Poisson replication.

A source that should weigh more than it does is repeated, one that should weigh
less is thinned out: every document has a mean number of copies, its source's
target share over its present share. The number of copies is drawn from a
Poisson distribution of that mean by inverting its distribution function at a
number between 0 and 1 that is hashed from the document. The draw needs no
state and no other document, so it is the same however often a task runs, and
the expected mix is exact at any size. A large mean is drawn in several parts, each
from its own hash, as a sum of Poisson numbers is one again. Copies are then
shuffled globally, which is the only time that texts move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import free_name, kept_table, read_table

FLATTENING = 0.7
SEED = 17
LARGEST_MEAN = 500.0  # of one draw; exp(-mean) has to be a normal number
BROADCAST_SUMS = 4_000_000  # numbers in the tables that every executor may hold


def target_rates(docs: DataFrame, flattening: float = FLATTENING,
                 weights: dict[str, float] | None = None) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies of its documents.

    Weights are given per source (sources left out get none), or follow the
    source's size to the power ``flattening``: below 1, small sources gain.
    The expected number of documents stays that of the input.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(flattening))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("n").alias("documents"), F.sum("weight").alias("weights")).first()
    share = F.col("weight") / F.lit(float(total["weights"] or 1.0))
    return weighed.select("source", (share * F.lit(float(total["documents"] or 0)) / F.col("n")).alias("rate"))


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_distribution(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... until the rest is below 2**-53."""
    last = (rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda s, k: F.struct(
        (s["p"] * rate / k).alias("p"),
        F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * rate / k)).alias("sums")))["sums"]


def distributions(rates: DataFrame) -> DataFrame:
    """source, draws (how many make up a document's number of copies) and sums
    (the distribution function of each)."""
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    return rates.select("source", draws.alias("draws"), poisson_distribution(F.col("rate") / draws).alias("sums"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document as often as its draw says, in a global random order, with
    the columns of ``docs`` and ``copy`` (from 1; longer if that name is taken).

    A NULL source is a source of its own. A document without doc_id draws by all
    of its columns, so only rows that are equal throughout draw alike.
    """
    source, table, identity, copies, copy = (free_name(docs, n) for n in ("mix_source", "mix_table", "mix_id", "mix_copies", "copy"))
    tables = kept_table(distributions(rates), "source-rates")
    size = tables.agg(F.sum(F.size("sums"))).first()[0] or 0
    tables = tables.select(F.col("source").alias(source), F.struct("draws", "sums").alias(table))
    whole = F.when(F.col("doc_id").isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])).otherwise(0)
    known = docs.withColumn(identity, F.struct(F.col("doc_id"), whole.alias("whole")))
    drawn = known.join(F.broadcast(tables) if size <= BROADCAST_SUMS else tables, F.col("source").eqNullSafe(F.col(source)))

    def one_draw(total: Column, number: Column) -> Column:
        u = uniform(seed, number, F.col(identity), F.col("source"))
        return total + F.size(F.filter(F.col(table)["sums"], lambda p: p <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col(table)["draws"]), F.lit(0), one_draw)
    out = drawn.withColumn(copies, count).where(F.col(copies) > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    order = F.xxhash64(F.lit(seed + 1), F.col(identity), F.col(copy))
    return out.repartition(order).sortWithinPartitions(order).select(*[F.col(f"`{c}`") for c in docs.columns], copy)


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to flattened source sizes, with its own columns."""
    mixed = replicate(docs, target_rates(docs))
    return mixed.drop(mixed.columns[-1])


def mixed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table ``documents`` mixed to flattened source sizes."""
    docs = read_table(spark, source_dir, "documents")
    return replicate(docs, target_rates(docs))
