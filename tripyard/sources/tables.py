"""Catalog tables: scan, replace, append, create-if-absent, staging reloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard.session import new_work_dir, remove_own_dir
from tripyard.sources.paths import rename


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def scan_table(spark: SparkSession, name: str, jdbc: dict | None = None) -> DataFrame:
    """A stored table by plain or schema-qualified name.

    With ``jdbc`` (``url`` plus connection options), the table is read from a
    relational database instead of the catalog; see ``sources.jdbc``.
    """
    if jdbc is not None:
        from tripyard.sources.jdbc import read_jdbc
        opts = dict(jdbc)
        return read_jdbc(spark, opts.pop("url"), name, **opts)
    return spark.table(name)


def ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")


def database_location(spark: SparkSession, name: str) -> str:
    """Folder of the database holding table ``name``."""
    db = name.rpartition(".")[0] or spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Full refresh: the table afterwards holds exactly the frame's rows.

    The rows are written to a new, uniquely named folder beside the
    database's tables; only after that write has succeeded is the table
    pointed at it, in one step if its columns stay the same. A failing query (a
    lossy cast, a lost job) leaves the old table as it was, and a reader
    never sees a half-written table. All columns are nullable. The version before
    is kept, for readers that are still at it; older ones that this run wrote are
    deleted, and those of other runs are left to the operator.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    short = name.rpartition(".")[2]
    folder = new_work_dir(spark, short, database_location(spark, name))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    df.to(schema).write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema and _takes_deliveries(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"CREATE TABLE {_quote(name)} ({_columns(schema)}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    versions = _VERSIONS.setdefault((spark.sparkContext.applicationId, name), [])
    versions.append(folder)
    while len(versions) > 2:
        remove_own_dir(spark, versions.pop(0))
    return spark.table(name)


_VERSIONS: dict[tuple[str, str], list[str]] = {}  # folders that this run wrote, oldest first


def _takes_deliveries(spark: SparkSession, name: str) -> bool:
    """Whether the table reads all folders below its own."""
    return "recursiveFileLookup=true" in _described(spark, name).get("Storage Properties", "")


def append_delivery(df: DataFrame, name: str) -> None:
    """Append all rows by column name to a table that ``replace_table`` made:
    all at once, or none if anything fails.

    The rows are written to a hidden folder within the table's own, which then
    gets its final name. On storage that renames folders file by file, readers
    can meet a part of them for that moment.
    """
    spark = df.sparkSession
    if not _takes_deliveries(spark, name):
        raise ValueError(f"{name} reads only its own folder; load it with replace_table first")
    table = spark.table(name)
    location = _described(spark, name)["Location"].rstrip("/")
    hidden = new_work_dir(spark, "delivery", f"{location}/_arriving")
    try:
        df.select(*table.columns).to(table.schema).write.parquet(hidden)
        rename(spark, hidden, f"{location}/{hidden.rpartition('/')[2]}")
    except BaseException:
        remove_own_dir(spark, hidden)
        raise
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append all rows by column name, without de-duplication.

    ``insertInto`` binds by position, so the frame is first put in the
    table's column order (a partition column is stored last).
    """
    spark = df.sparkSession
    cols = spark.table(name).columns
    df.select(*cols).write.insertInto(name)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create the database and a typed Parquet table if absent; keep data."""
    ensure_database(spark, name)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_columns(schema)}) USING parquet{part}")


def truncate_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {_quote(name)}")


def reload_staging(df: DataFrame, name: str) -> None:
    """Empty the staging table, then fill it with the frame's rows."""
    spark = df.sparkSession
    truncate_table(spark, name)
    cols = spark.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=True)
