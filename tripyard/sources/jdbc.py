"""Relational databases over JDBC: batched writes and split reads.

Connection settings (user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def all_nullable(df: DataFrame) -> DataFrame:
    """The frame with every column nullable.

    The JDBC writer declares non-nullable fields ``NOT NULL`` when it creates
    a table, which would make a later append of a row with NULLs fail.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    return df.to(schema)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 100_000, num_partitions: int | None = None,
               **connection: str) -> None:
    """Write a frame to a database table in batches of ``batch_size`` rows.

    ``mode`` is ``overwrite`` (replace) or ``append``; ``num_partitions`` caps
    the number of concurrent connections.
    """
    writer = (all_nullable(df).write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in connection.items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, **connection: str) -> DataFrame:
    """Read a database table; zone-less timestamps stay ``timestamp_ntz``.

    With ``column``, ``lower``, ``upper`` and ``num_partitions``, the read is
    split into ranges of a numeric column read in parallel; the bounds only
    decide the split, never which rows are read.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    if column is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 1)))
    for k, v in connection.items():
        reader = reader.option(k, v)
    return reader.load()
