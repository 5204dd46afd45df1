"""Insert-only history tables: loads that become visible at once, and a ledger.

A history table is partitioned by ``filename``, so a question about some files
reads only theirs, and bucketed by ``unique_row_id``, so fingerprints of a new
file can be looked up without shuffling those that are stored.

A load writes its rows once, to a folder of its own beside the table. One small
file, ``commit.json``, then commits it: a line per source file with its version,
outcome and the reason of a rejection. After that the folder's partitions are
registered in the catalog, which moves no data. A load that is stopped before the
commit leaves an unused folder; one stopped after it is completed by the next.
The committed lines together are the ledger, from which a restarted run knows
what it need not load again.

One run at a time may write to a history table. Folders of stopped loads, and
partitions that a later delivery of a file has replaced, are left for the
operator to delete.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import FeedLayout
from tripyard.sources.paths import children, exists, write_text
from tripyard.sources.tables import database_location, ensure_database

COMMIT, REGISTERED = "commit.json", "_REGISTERED"
WITHDRAWN = "withdrawn"
LEDGER_SCHEMA = ("service string, filename string, source_bytes bigint, source_modified bigint, data_lines bigint, "
                 "rows_inserted bigint, status string, reason string, committed_at string")
BYTES_PER_BUCKET = 256 << 20
MOST_BUCKETS = 4096
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "64")  # up to so many, a task writes rows without sorting them


@dataclass(frozen=True)
class FileRecord:
    """What became of one source file. ``status`` is ``loaded``, ``rejected``,
    ``salvaged`` (loaded without its malformed lines) or ``withdrawn``."""

    service: str
    filename: str
    data_lines: int
    status: str
    reason: str | None = None
    source_bytes: int | None = None
    source_modified: int | None = None
    rows_inserted: int = 0


def bucket_count(source_bytes: int) -> int:
    """Buckets of a history that starts with so many bytes of source files: a
    power of two, as it stays for the table's life."""
    wanted = max(1, min(MOST_BUCKETS, source_bytes // BYTES_PER_BUCKET))
    return 1 << (wanted - 1).bit_length()


def ensure_history(spark: SparkSession, layout: FeedLayout, history_db: str, source_bytes: int = 0) -> str:
    """Create the database and the service's history table if absent, and
    complete a load that was stopped after its commit. Returns the table."""
    table = layout.history_table(history_db)
    ensure_database(spark, table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.table_schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (filename) "
              f"CLUSTERED BY (unique_row_id) INTO {bucket_count(source_bytes)} BUCKETS")
    for folder in _commits(spark, table):
        if not exists(spark, f"{folder}/{REGISTERED}"):
            register(spark, table, folder)
    return table


def stored_buckets(spark: SparkSession, table: str) -> int | None:
    """Number of buckets of a table, None if it has none."""
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return int(facts["Num Buckets"]) if "Num Buckets" in facts else None


def _loads(spark: SparkSession, table: str) -> str:
    return f"{database_location(spark, table)}/{table.rpartition('.')[2]}__loads"


def _commits(spark: SparkSession, table: str) -> list[str]:
    """Folders of committed loads, oldest first."""
    return [f for f in children(spark, _loads(spark, table)) if exists(spark, f"{f}/{COMMIT}")]


def ledger(spark: SparkSession, table: str) -> DataFrame:
    """Every committed line about a source file, also repeated ones."""
    files = [f"{f}/{COMMIT}" for f in _commits(spark, table)]
    return spark.read.schema(LEDGER_SCHEMA).json(files) if files else spark.createDataFrame([], LEDGER_SCHEMA)


def latest_records(spark: SparkSession, table: str) -> dict[str, FileRecord]:
    """The last word on each source file (one row per file)."""
    out = {}
    rows = ledger(spark, table).collect() if _commits(spark, table) else []
    for row in sorted(rows, key=lambda r: r["committed_at"]):
        fields = row.asDict()
        fields.pop("committed_at")
        out[row["filename"]] = FileRecord(**fields)
    return out


def stored_files(spark: SparkSession, table: str) -> set[str]:
    """Names of the source files that have rows in the table."""
    return {r["partition"].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def commit_load(spark: SparkSession, table: str, rows: DataFrame | None,
                records: list[FileRecord]) -> dict[str, int]:
    """Add rows to a history table, with a record for each source file.

    Where the table has rows of the same file already, they are kept; those of
    a file that is recorded as withdrawn leave. Returns the rows added per file.
    """
    now = datetime.now(timezone.utc).isoformat()
    folder = f"{_loads(spark, table)}/{now.replace(':', '').replace('+0000', '')}-{uuid.uuid4().hex[:8]}"
    added = {} if rows is None else _write_partitions(spark, table, rows, folder)
    for r in records:
        if r.status == WITHDRAWN:
            write_text(spark, f"{folder}/{WITHDRAWN}/{r.filename}", "")
    lines = [json.dumps(asdict(replace(r, rows_inserted=added.get(r.filename, 0))) | {"committed_at": now}) for r in records]
    write_text(spark, f"{folder}/{COMMIT}", "\n".join(lines) + "\n")
    register(spark, table, folder)
    return added


def _write_partitions(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> dict[str, int]:
    """Write rows in the table's layout below ``folder``; count them per file."""
    draft = f"{table}__{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {draft} LIKE {table} LOCATION '{_quoted(folder)}/rows'")
    before = spark.conf.get(OPEN_FILES[0])
    spark.conf.set(*OPEN_FILES)
    try:
        columns = spark.table(table).columns
        rows.select(*columns).write.insertInto(draft)
        added = {r["filename"]: r["count"] for r in spark.table(draft).groupBy("filename").count().collect()}
        again = sorted(stored_files(spark, table) & added.keys())
        if again:
            spark.table(table).where(F.col("filename").isin(again)).select(*columns).write.insertInto(draft)
    finally:
        spark.conf.set(OPEN_FILES[0], before)
        spark.sql(f"DROP TABLE {draft}")  # its files stay
    return added


def register(spark: SparkSession, table: str, folder: str) -> None:
    """Make a committed load's partitions those of the table. New ones appear
    in one step; doing it again changes nothing."""
    parts = {p.rpartition("=")[2]: p for p in children(spark, f"{folder}/rows") if "/filename=" in p}
    known = stored_files(spark, table)
    new = [f"PARTITION (filename='{_quoted(name)}') LOCATION '{_quoted(p)}'" for name, p in parts.items() if name not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    for name in parts.keys() & known:
        spark.sql(f"ALTER TABLE {table} PARTITION (filename='{_quoted(name)}') SET LOCATION '{_quoted(parts[name])}'")
    for name in {p.rpartition("/")[2] for p in children(spark, f"{folder}/{WITHDRAWN}")} & known:
        # dropping a partition deletes its folder, so it first gets one without any files
        spark.sql(f"ALTER TABLE {table} PARTITION (filename='{_quoted(name)}') SET LOCATION '{_quoted(folder)}/no-rows/{_quoted(name)}'")
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (filename='{_quoted(name)}')")
    spark.catalog.refreshTable(table)
    write_text(spark, f"{folder}/{REGISTERED}", "")


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
