"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: hang a node's larger neighbours (``large``), or itself
    and its smaller ones, on the smallest node that it knows."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = links.unionByName(turned) if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = seen.join(least, "a")
    if large:
        hung = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every
    node that is linked to a smaller one.

    ``links`` has two columns ``a`` and ``b``; order and repetition don't
    matter. Alternating star contractions halve the depth of long chains, so
    the number of rounds grows with the logarithm of the longest one. Each
    round is a written table, and no link ever reaches the driver.
    """
    links = kept_table(links.where(F.col("a") != F.col("b")).distinct(), "links")
    mark = None
    while True:
        before, mark = mark, links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = kept_table(_star(_star(links, large=True), large=False), "links")
