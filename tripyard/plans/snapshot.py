"""Full-refresh loads of the green trip snapshot and of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.casts import (cast_columns, coerce_timestamps, lossy_cast_count,
                                      null_missing_tokens)
from tripyard.schemas import (MISSING_TOKENS, SNAPSHOT_CASTS, SNAPSHOT_TABLE,
                              SNAPSHOT_TIMESTAMPS, ZONE_COLUMNS, ZONES_TABLE)
from tripyard.sources.files import read_csv_inferred, read_parquet
from tripyard.sources.tables import append_delivery, replace_table


def typed_snapshot(raw: DataFrame) -> DataFrame:
    """The snapshot in its loaded types.

    Pickup and drop-off become zone-less timestamps (unparseable values
    NULL); IDs and passenger counts bigint; payment and trip type the text
    of their integer code; distance and money double; NaN NULL. A fraction
    in a whole-number column fails the query. Other columns pass through.
    """
    return cast_columns(coerce_timestamps(raw, SNAPSHOT_TIMESTAMPS), SNAPSHOT_CASTS)


def snapshot_from_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Typed snapshot rows straight from the delivered Parquet file(s)."""
    return typed_snapshot(read_parquet(spark, uri))


def load_trip_snapshot(spark: SparkSession, uri: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Full refresh of ``green_taxi_data`` from Parquet; returns the table.

    A mapped column missing from the file, or a fraction in a whole-number
    column, fails the load before anything is written, so the old table stays
    as it was. The check reads only the whole-number columns.
    """
    return replace_table(_checked_snapshot(read_parquet(spark, uri), table), table)


def _checked_snapshot(raw: DataFrame, table: str) -> DataFrame:
    typed = typed_snapshot(raw)  # raises at once on a missing mapped column
    bad = raw.agg(lossy_cast_count(raw, SNAPSHOT_CASTS).alias("n")).first()["n"]
    if bad:
        raise ValueError(f"{bad} rows hold a fraction in a whole-number column; "
                         f"table {table} left unchanged")
    return typed


def append_trip_delivery(spark: SparkSession, uri: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Add a further Parquet delivery to the loaded snapshot; returns the table.

    The delivery is typed like the snapshot, and its columns are matched by
    name. Nothing is de-duplicated. A mapped column that is missing, or a
    fraction in a whole-number column, fails the append and leaves the table as
    it was; otherwise all rows appear at once.
    """
    append_delivery(_checked_snapshot(read_parquet(spark, uri), table), table)
    return spark.table(table)


def zones_frame(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """The zone lookup as loaded, from a frame that already has its types.

    Missing-value tokens become NULL exactly as the CSV loader does, and the
    ID is a whole number.
    """
    df = null_missing_tokens(raw, tokens=tokens)
    return df.withColumn("LocationID", F.col("LocationID").cast("bigint"))


def zones_from_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """The zone lookup from a Parquet copy, with the loader's NULL rules."""
    return zones_frame(read_parquet(spark, uri))


def load_zones(spark: SparkSession, uri: str, table: str = ZONES_TABLE) -> DataFrame:
    """Full refresh of the zone lookup from a CSV file with a header.

    LocationID is a whole number and the other columns of the lookup are text,
    also where every value looks like a number; further columns get their types
    from the whole file. Missing-value tokens are NULL, every other text is kept
    exactly. Returns the table as read back.
    """
    return replace_table(read_csv_inferred(spark, uri, as_text=ZONE_COLUMNS[1:]), table)


def load_green_snapshot_job(spark: SparkSession, source_dir: str,
                            table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Full-refresh load of ``green_trips.parquet`` of a source folder."""
    return load_trip_snapshot(spark, f"{source_dir.rstrip('/')}/green_trips.parquet", table)
