"""Relational building blocks: projections, filters, dimension joins,
aggregates and sorts, all as native DataFrame operations.

Joins against the zone lookup are left to Spark's planner: with adaptive
query execution on, the lookup side is broadcast when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise, so a
broadcast never depends on an unchecked assumption about the lookup's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _timestamp_literal(value) -> Column:
    """A bound as a zone-less timestamp; a date means its midnight."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def time_range(col: ColumnLike, start, end) -> Column:
    """``start <= col < end`` on zone-less timestamps."""
    c = _c(col)
    return (c >= _timestamp_literal(start)) & (c < _timestamp_literal(end))


def filter_time_range(df: DataFrame, col: ColumnLike, start, end) -> DataFrame:
    """Keep ``start <= col < end``; the end is excluded (unlike ``between``)."""
    return df.where(time_range(col, start, end))


def filter_like(df: DataFrame, col: ColumnLike, pattern: str) -> DataFrame:
    """SQL ``LIKE``: ``%`` matches any run and ``_`` any one character."""
    return df.where(_c(col).like(pattern))


def rows_at_max(df: DataFrame, col: str, ceiling=None) -> DataFrame:
    """Rows whose ``col`` equals the largest value not above ``ceiling``.

    The maximum is an uncorrelated scalar subquery, so Spark runs it as a
    separate aggregate over the pruned column and filters the scan with the
    result; ties all survive and repeated rows repeat.
    """
    capped = df if ceiling is None else df.where(F.col(col) <= F.lit(ceiling))
    top = capped.agg(F.max(col).alias("m")).scalar()
    return df.where(F.col(col) == top)


def join_pickup_dropoff(df: DataFrame, zones: DataFrame, pu: str = "PULocationID",
                        do: str = "DOLocationID") -> DataFrame:
    """Name pickup and drop-off zones, using the lookup in both roles.

    Inner on both sides; repeated lookup rows multiply the trip. Adds
    ``zone_pu``, ``borough_pu``, ``zone_do`` and ``borough_do``.
    """
    pz = zones.select(F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("zone_pu"),
                      F.col("Borough").alias("borough_pu"))
    dz = zones.select(F.col("LocationID").alias("_do_id"), F.col("Zone").alias("zone_do"),
                      F.col("Borough").alias("borough_do"))
    return (df.join(pz, F.col(pu) == F.col("_pu_id"), "inner")
            .join(dz, F.col(do) == F.col("_do_id"), "inner")
            .drop("_pu_id", "_do_id"))


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """One row with the number of rows; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    """Full descending sort with NULLs first."""
    return df.orderBy(F.desc_nulls_first(col))


def top_k(df: DataFrame, col: str, k: int = 1, tie_break: Sequence[ColumnLike] = ()) -> DataFrame:
    """The first ``k`` rows of ``sort_desc``; Spark plans it as a top-k."""
    return df.orderBy(F.desc_nulls_first(col), *[_c(t) for t in tie_break]).limit(k)


def zone_attributes(zones: DataFrame) -> DataFrame:
    """One row per LocationID with its smallest non-NULL name, borough and
    service zone, so joining it never multiplies trips."""
    aggs = [F.min(c).alias(c) for c in ("Zone", "Borough", "service_zone") if c in zones.columns]
    return zones.groupBy("LocationID").agg(*aggs)


def with_zone_attributes(df: DataFrame, zones: DataFrame, key: str, prefix: str = "",
                         key_is_text: bool = False) -> DataFrame:
    """Left-join each row to its ID's zone attributes (NULL when none).

    ``key_is_text``: the row's ID is text (history tables) and matches a
    LocationID whose decimal text is equal.
    """
    attrs = zone_attributes(zones)
    lid = F.col("LocationID").cast("string") if key_is_text else F.col("LocationID")
    renamed = attrs.select(lid.alias("_zid"),
                           *[F.col(c).alias(f"{prefix}{c.lower()}") for c in attrs.columns
                             if c != "LocationID"])
    return df.join(renamed, F.col(key) == F.col("_zid"), "left").drop("_zid")
