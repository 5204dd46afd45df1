"""Take a monthly file back out of the history."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.history import dealt_lines, entering_rows, parse_service_lines
from tripyard.schemas import SERVICES, FeedLayout, layout_for
from tripyard.session import new_work_dir, remove_own_dir
from tripyard.sources.files import monthly_paths, scan_file_lines
from tripyard.sources.history_store import WITHDRAWN, commit_load, ensure_history, latest_records, stored_files
from tripyard.sources.paths import exists


def rows_by_file(spark: SparkSession, history_db: str) -> DataFrame:
    """Stored rows per source file: service, filename, rows."""
    return reduce(DataFrame.unionByName, [
        spark.table(layout_for(s).history_table(history_db)).groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(s).alias("service"), "filename", "rows") for s in SERVICES])


def withdraw_month_file(spark: SparkSession, root: str, service: str = "yellow", month: str = "2020-01",
                        history_db: str = "nyc_taxi") -> DataFrame:
    """Leave the history as if one monthly file had never arrived.

    The file's rows leave. Trips that other files delivered too, and that were
    skipped there only because of it, come in from the earliest of those files,
    which are read again below ``root``. Everything changes by one commit: a
    withdrawal that is stopped before it changes nothing, and one stopped later is
    completed by the next load. A backfill does not load the file again unless it
    is delivered anew. Withdrawing a file without stored rows changes nothing.

    Returns service, filename, rows_before and rows_after of every file that has
    or had rows.
    """
    for s in SERVICES:
        ensure_history(spark, layout_for(s), history_db)
    layout, columns = layout_for(service), ("service", "filename")
    counts = rows_by_file(spark, history_db).withColumnRenamed("rows", "rows_before")
    before = spark.createDataFrame(counts.collect(), counts.schema)  # one row a file
    if layout.filename(month) in stored_files(spark, layout.history_table(history_db)):
        _withdraw(spark, root, layout, month, history_db)
    after = rows_by_file(spark, history_db).withColumnRenamed("rows", "rows_after")
    return before.join(after, list(columns), "full").select(*columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")])


def same_trips(rows: DataFrame, table: str, name: str) -> DataFrame:
    """Those of the rows whose trips the history holds from the file ``name``."""
    stored = rows.sparkSession.table(table).where(F.col("filename") == name).select("unique_row_id")
    # dealt out anew, as all rows would else be joined in as few tasks as the table has buckets
    return rows.join(stored.repartition("unique_row_id").distinct(), "unique_row_id", "left_semi")


def _withdraw(spark: SparkSession, root: str, layout: FeedLayout, month: str, history_db: str) -> None:
    table, name = layout.history_table(history_db), layout.filename(month)
    records = latest_records(spark, table)
    # an earlier file can have lost trips to this one only if it was salvaged after it
    others = {r.filename: monthly_paths(root, layout.service, [r.filename[-11:-4]])[0] for r in records.values()
              if r.status == "salvaged" and r.filename != name or r.status == "loaded" and r.filename > name}
    lost = [path for path in others.values() if not exists(spark, path)]
    if lost:
        raise FileNotFoundError(f"{name} stays: files that may hold the same trips are missing: {', '.join(lost)}")
    work = new_work_dir(spark, f"withdraw-{layout.service}")
    try:
        lines = parse_service_lines(dealt_lines(scan_file_lines(spark, list(others.values()))), layout).where("reason IS NULL")
        same_trips(lines.select(*layout.table_columns), table, name).write.parquet(f"{work}/again")
        again = spark.read.schema(layout.table_schema).parquet(f"{work}/again")
        gaining = [records[r["filename"]] for r in again.select("filename").distinct().collect()]
        commit_load(spark, table, entering_rows(again, work) if gaining else None,
                    [replace(records[name], status=WITHDRAWN, reason=None), *gaining])
    finally:
        remove_own_dir(spark, work)
