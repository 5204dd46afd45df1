"""Recover the good lines of files that a backfill has rejected.

Malformed lines go to the quarantine table ``nyc_taxi.quarantined_lines``, one
partition a file, with their text and what is wrong with them. The others enter
the history by the rules of every load. The quarantine is written first and
replaces the file's partition, and the file's record then says ``salvaged``, so
a run that was stopped can be run again and a repeated run adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.plans.history import dealt_lines, merge_insert_only, parse_service_lines, source_name
from tripyard.schemas import DEFAULT_MONTHS, SERVICES, layout_for
from tripyard.session import dynamic_overwrite_session, new_work_dir, remove_own_dir
from tripyard.sources.files import monthly_paths, number_file_lines, scan_file_lines
from tripyard.sources.history_store import FileRecord, ensure_history, latest_records
from tripyard.sources.paths import existing_paths, file_version
from tripyard.sources.tables import ensure_table

QUARANTINE = T.StructType().add("line_number", "long").add("line", "string").add("reason", "string").add(
    "bad_column", "string").add("filename", "string")
REPORT_SCHEMA = ("service string, filename string, data_lines bigint, field_count_lines bigint, bad_value_lines bigint, "
                 "rows_inserted bigint, rows_skipped bigint")


def quarantine_table(history_db: str) -> str:
    return f"{history_db}.quarantined_lines"


def salvage_rejected_files(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
                           months: Iterable[str] = DEFAULT_MONTHS, history_db: str = "nyc_taxi") -> DataFrame:
    """Load the rejected files of a backfill without their malformed lines.

    Files are taken in ascending order of months; rows whose fingerprint the
    history holds already are skipped. Returns one row per rejected file:
    service, filename, data_lines, malformed lines by reason, rows_inserted and
    rows_skipped, which add up to data_lines. A file that was salvaged before is
    reported again, with nothing inserted.
    """
    months, quarantine, out = sorted(months), quarantine_table(history_db), []
    ensure_table(spark, quarantine, QUARANTINE, ["filename"])
    for service in services:
        layout = layout_for(service)
        table = ensure_history(spark, layout, history_db)
        paths = {source_name(p): p for p in existing_paths(spark, monthly_paths(root, service, months))}
        records = {name: r for name, r in latest_records(spark, table).items()
                   if name in paths and r.status in ("rejected", "salvaged")}
        waiting = [name for name, r in records.items() if r.status == "rejected"]
        added = _salvage(spark, {name: paths[name] for name in waiting}, layout, table, quarantine, records) if waiting else {}
        bad = {r["filename"]: r for r in spark.table(quarantine).where(F.col("filename").isin(list(records))).groupBy("filename").agg(
            F.count_if(F.col("reason") == "field_count").alias("count"), F.count_if(F.col("reason") == "bad_value").alias("value")).collect()}
        for name in sorted(records):
            lines, inserted, counts = records[name].data_lines, added.get(name, 0), (bad[name]["count"], bad[name]["value"])
            out.append((service, name, lines, *counts, inserted, lines - sum(counts) - inserted))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def _salvage(spark: SparkSession, paths: dict[str, str], layout, table: str, quarantine: str,
             records: dict[str, FileRecord]) -> dict[str, int]:
    """Quarantine the malformed lines of some files, then load the others."""
    work = new_work_dir(spark, f"salvage-{layout.service}")
    try:
        versions = {name: file_version(spark, path) for name, path in paths.items()}
        lines = dealt_lines(scan_file_lines(spark, list(paths.values()))).withColumn("text", F.col("line"))
        parse_service_lines(lines, layout).write.parquet(f"{work}/batch")
        parsed = number_file_lines(spark.read.parquet(f"{work}/batch"))
        malformed = parsed.where("reason IS NOT NULL").withColumnRenamed("text", "line").select(*QUARANTINE.names)
        malformed.write.parquet(f"{work}/malformed")
        child = dynamic_overwrite_session(spark)
        child.read.schema(QUARANTINE).parquet(f"{work}/malformed").write.insertInto(quarantine, overwrite=True)
        spark.catalog.refreshTable(quarantine)
        done = [FileRecord(layout.service, name, records[name].data_lines, "salvaged", records[name].reason, *versions[name])
                for name in paths]
        return merge_insert_only(parsed.where("reason IS NULL").select(*layout.table_columns), table, done,
                                 sum(r.data_lines for r in done))
    finally:
        remove_own_dir(spark, work)
