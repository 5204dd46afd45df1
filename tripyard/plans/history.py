"""The insert-only trip history: staging, monthly loads and backfills.

A history table ``nyc_taxi.<service>_tripdata`` holds typed rows of monthly
files, each with its fingerprint ``unique_row_id`` and source ``filename``.
A row enters only if its fingerprint is not stored yet; within one run, the
rows of the earliest file (by month) holding a fingerprint enter, all copies
within that file included, and copies in later files do not. That equals
loading the files one by one in ascending month order.

Files are loaded in groups of consecutive months, each one set-based plan:

1. read each file once, deal its lines out in blocks, so that a large file keeps
   many tasks busy, parse, validate and fingerprint them, and write the batch to
   the run's work folder;
2. reject files with a malformed line, keeping the first one as the reason;
3. find the few fingerprints of which not every row enters: those in several
   files of the group, from an aggregate that is combined before its shuffle,
   and those already stored. For the latter only the group's fingerprints are
   shuffled: stored ones are bucketed by fingerprint and read where they lie, as
   long as the buckets are small enough for one task each;
4. drop these rows and commit the others (see ``sources.history_store``). While
   the list is short it is broadcast, and the rows themselves are never shuffled:
   each task writes those of the file that it reads.

Every group is committed by itself with a record of each file, so a run that was
stopped goes on with the first file that has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.text import file_order_key, source_file_name
from tripyard.operators.feed import file_status, malformed_lines, parse_feed_lines, with_fingerprint
from tripyard.schemas import DEFAULT_MONTHS, SERVICES, FeedLayout, layout_for
from tripyard.session import new_work_dir, remove_own_dir
from tripyard.sources.files import monthly_paths, number_file_lines, scan_file_lines
from tripyard.sources.history_store import (FileRecord, commit_load, ensure_history, latest_records, stored_buckets,
                                            stored_files)
from tripyard.sources.paths import existing_paths, file_version
from tripyard.sources.tables import ensure_table, truncate_table

FILES_AT_ONCE = 24
LINES_TOGETHER = 1 << 17  # neighbouring lines of a file that one task parses
TASK_IDS = 1_000_000  # fingerprints, new and stored, that one task compares
BROADCAST_IDS = 1_000_000  # fingerprints that every executor may hold in memory
REPORT_SCHEMA = "service string, filename string, data_lines bigint, rows_inserted bigint, status string, reason string"


def parse_service_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Typed, validated and fingerprinted rows of one service's lines."""
    return with_fingerprint(parse_feed_lines(lines, layout), layout)


def service_lines(lines: DataFrame, service: str) -> DataFrame:
    """The lines of one service's files, told apart by file name."""
    return lines.where(F.col("filename").startswith(f"{service}_tripdata_"))


def misnamed_lines(lines: DataFrame) -> DataFrame:
    """filename and line_number of lines in files that belong to no service."""
    own = F.coalesce(F.col("filename").rlike(f"^({'|'.join(SERVICES)})_tripdata_"), F.lit(False))
    return lines.where(~own).select("filename", "line_number")


def _stored_ids(table: str, firsts: DataFrame, lines: int) -> DataFrame | None:
    """Those of the fingerprints that a history table holds."""
    spark = firsts.sparkSession
    if not stored_files(spark, table):
        return None
    ids, stored, buckets = firsts.select("unique_row_id"), spark.table(table).select("unique_row_id"), stored_buckets(spark, table)
    total = lines + stored.count()
    if buckets and total / buckets <= TASK_IDS:
        ids = ids.repartition(buckets, "unique_row_id").hint("shuffle_hash")
    else:  # a history that has outgrown its buckets
        tasks = max(total // TASK_IDS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ids, stored = (df.repartition(tasks, "unique_row_id") for df in (ids, stored))
    # not a semi-join, as Spark moves that below the repartition of its left side, back to one task per bucket
    return stored.join(ids, "unique_row_id").distinct()


def entering_rows(batch: DataFrame, work: str, table: str | None = None, lines: int = 0) -> DataFrame:
    """Rows of an accepted batch that enter the history.

    A row enters when ``table`` does not hold its ``unique_row_id`` and its file
    is the earliest file of the batch, by month, holding that ID; every copy in
    that file enters. Repeats are kept as a bag. ``lines`` is about the size of
    the batch; IDs of rows that stay out are written below ``work``.
    """
    keyed = batch.withColumn("_file", file_order_key(F.col("filename")))
    firsts = keyed.groupBy("unique_row_id").agg(F.min("_file").alias("_first"), F.max("_file").alias("_last"))
    barred = firsts.where("_first < _last").select("unique_row_id", "_first")
    stored = None if table is None else _stored_ids(table, firsts, lines)
    if stored is not None:  # no file key is below 0, so none of their rows enters
        barred = barred.unionByName(stored.withColumn("_first", F.lit(-1).cast("bigint")))
    barred.groupBy("unique_row_id").agg(F.min("_first").alias("_first")).write.parquet(f"{work}/barred")
    barred = batch.sparkSession.read.parquet(f"{work}/barred")
    short = barred.count() <= BROADCAST_IDS
    entering = keyed.join(F.broadcast(barred) if short else barred, "unique_row_id", "left").where(
        F.col("_first").isNull() | (F.col("_first") == F.col("_file"))).drop("_first", "_file")
    return entering if short else entering.hint("rebalance", F.col("filename"))


def merge_insert_only(source: DataFrame, table: str, records: Sequence[FileRecord] = (), lines: int = 0) -> dict[str, int]:
    """MERGE with only a not-matched branch: append the rows of ``source``
    whose ``unique_row_id`` the table does not hold (all copies, if the
    source holds an ID several times, from its earliest file); never update
    or delete. Returns rows inserted per file name."""
    work = new_work_dir(source.sparkSession, "merge")
    try:
        return commit_load(source.sparkSession, table, entering_rows(source, work, table, lines), list(records))
    finally:
        remove_own_dir(source.sparkSession, work)


def load_parsed_files(parsed: DataFrame, layout: FeedLayout, table: str, versions: dict[str, tuple[int, int]]) -> None:
    """Load the parsed lines of some files (read more than once, so stored), and
    record what became of each. ``versions`` names the files, also those without
    lines, with their size and modification time, if they have any. Lines have a
    ``line_number``, or else a ``line_id`` that ascends within a file."""
    numbered = "line_number" in parsed.columns
    found = file_status(parsed if numbered else parsed.withColumnRenamed("line_id", "line_number")).collect()
    status = {r["filename"]: r for r in found}
    first = {name: r["first_malformed"]["line_number"] for name, r in status.items() if r["first_malformed"]}
    if first and not numbered:
        first = _line_numbers(parsed, first)
    records = []
    for name, version in versions.items():
        r = status.get(name)
        lines, bad = (r["data_lines"], r["first_malformed"]) if r else (0, None)
        reason = bad and (f"{r['malformed_lines']} malformed lines, the first is line {first[name]}: {bad['reason']}"
                          + (f" in {bad['bad_column']}" if bad["bad_column"] else ""))
        records.append(FileRecord(layout.service, name, lines, "rejected" if bad else "loaded", reason, *version))
    good = [r.filename for r in records if r.status == "loaded" and r.data_lines]
    if good:
        merge_insert_only(parsed.where(F.col("filename").isin(good)).select(*layout.table_columns), table, records,
                          sum(r.data_lines for r in records))
    else:
        commit_load(parsed.sparkSession, table, None, records)


def _line_numbers(lines: DataFrame, ids: dict[str, int]) -> dict[str, int]:
    """The number, within its file, of one line of each file, given by its ID."""
    wanted = lines.sparkSession.createDataFrame(list(ids.items()), "filename string, _id long")
    upto = lines.join(F.broadcast(wanted), "filename").where("line_id <= _id").groupBy("filename").count()
    return {r["filename"]: r["count"] for r in upto.collect()}


def dealt_lines(lines: DataFrame) -> DataFrame:
    """Scanned lines in blocks of neighbours. One task reads a gzip file, but
    many can parse it, and each of them still meets few files."""
    return lines.repartition("filename", F.floor(F.col("row") / LINES_TOGETHER))


def _parse_to_work(spark: SparkSession, paths: Sequence[str], layout: FeedLayout, work: str) -> DataFrame:
    """Parsed lines of monthly files, stored, without the files' headers."""
    parse_service_lines(dealt_lines(scan_file_lines(spark, paths)), layout).write.parquet(f"{work}/batch")
    return number_file_lines(spark.read.parquet(f"{work}/batch"))


def backfill(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
             months: Iterable[str] = DEFAULT_MONTHS, history_db: str = "nyc_taxi",
             files_at_once: int = FILES_AT_ONCE) -> DataFrame:
    """Load many monthly files of each service into the history in one run.

    Files live at ``<root>/<service>/<service>_tripdata_<yyyy-MM>.csv.gz``. A
    file with any malformed line is rejected whole and treated as absent. Files
    are committed in groups of ``files_at_once``; a stopped run can simply be
    run again and skips those that were committed, unless they have changed
    since. Returns one row per requested file: service, filename, data_lines,
    rows_inserted by this run, status (``loaded``, ``rejected`` or ``absent``;
    ``salvaged`` after ``plans.salvage``) and the reason of a rejection.
    """
    months, out = sorted(months), []
    for service in services:
        layout = layout_for(service)
        paths = {source_name(p): p for p in existing_paths(spark, monthly_paths(root, service, months))}
        versions = {name: file_version(spark, p) for name, p in paths.items()}
        table = ensure_history(spark, layout, history_db, sum(size for size, _ in versions.values()))
        before = committed_files(spark, table, versions)
        waiting = [name for name in versions if name not in before]
        for at in range(0, len(waiting), files_at_once):
            group = waiting[at:at + files_at_once]
            work = new_work_dir(spark, f"backfill-{service}")
            try:
                parsed = _parse_to_work(spark, [paths[name] for name in group], layout, work)
                load_parsed_files(parsed, layout, table, {name: versions[name] for name in group})
            finally:
                remove_own_dir(spark, work)
        after = latest_records(spark, table)
        for name in map(layout.filename, months):
            r = after[name] if name in versions else FileRecord(service, name, 0, "absent")
            out.append((service, name, r.data_lines, 0 if name in before else r.rows_inserted, r.status, r.reason))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def source_name(path: str) -> str:
    """Base name of a file without ``.gz``."""
    return path.rpartition("/")[2].removesuffix(".gz")


def committed_files(spark: SparkSession, table: str, versions: dict[str, tuple[int, int]]) -> set[str]:
    """Files that need no load: they were committed in this version, and the
    rows that they gave are still there."""
    stored, known = stored_files(spark, table), latest_records(spark, table)
    return {name for name, version in versions.items() if (r := known.get(name))
            and (r.source_bytes, r.source_modified) == version and (name in stored or not r.rows_inserted)}


def stage_month_file(spark: SparkSession, root: str, service: str, month: str,
                     staging_db: str = "stag", history_db: str = "nyc_taxi") -> DataFrame:
    """Stage one monthly file into ``stag.<service>_tripdata``.

    The staging table is emptied first and then holds exactly the rows of
    that one file: typed, fingerprinted and tagged with the file name,
    repeated lines kept. A malformed file raises and leaves staging empty.
    The history is not touched. Returns the staging table.
    """
    layout = layout_for(service)
    ensure_history(spark, layout, history_db)
    staging = layout.staging_table(staging_db)
    ensure_table(spark, staging, layout.table_schema)
    truncate_table(spark, staging)
    paths = existing_paths(spark, monthly_paths(root, service, [month]))
    if not paths:
        raise FileNotFoundError(f"no file for {service} {month} under {root}")
    work = new_work_dir(spark, f"stage-{service}")
    try:
        batch = _parse_to_work(spark, paths, layout, work)
        bad = malformed_lines(batch).orderBy("line_number").first()
        if bad:
            raise ValueError(f"{bad['filename']} line {bad['line_number']}: {bad['reason']}"
                             f" ({bad['bad_column']}); staging left empty")
        batch.select(*spark.table(staging).columns).write.insertInto(staging, overwrite=True)
    finally:
        remove_own_dir(spark, work)
    return spark.table(staging)


def load_month(spark: SparkSession, root: str, service: str, month: str,
               history_db: str = "nyc_taxi", staging_db: str = "stag") -> DataFrame:
    """Re-runnable load of one monthly file into the insert-only history.

    Creates the tables if absent, stages the file (a malformed file raises
    and leaves the history unchanged), then appends the staged rows whose
    fingerprint the history does not hold yet, repeats within the file
    included. Loading the same month again adds nothing. Returns the history.
    """
    layout = layout_for(service)
    staged = stage_month_file(spark, root, service, month, staging_db, history_db)
    table, lines = layout.history_table(history_db), staged.count()
    version = file_version(spark, monthly_paths(root, service, [month])[0])
    merge_insert_only(staged, table, [FileRecord(service, layout.filename(month), lines, "loaded", None, *version)], lines)
    return spark.table(table).select(*layout.table_columns)


def load_yellow_month(spark: SparkSession, root: str, month: str, **kw) -> DataFrame:
    """``load_month`` for the yellow layout."""
    return load_month(spark, root, "yellow", month, **kw)


def load_green_month(spark: SparkSession, root: str, month: str, **kw) -> DataFrame:
    """``load_month`` for the green layout."""
    return load_month(spark, root, "green", month, **kw)


def file_report(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
                months: Iterable[str] = DEFAULT_MONTHS) -> DataFrame:
    """Per monthly file present: filename, data_rows and uncompressed_bytes.

    Lines are read decompressed; data_rows counts the lines after the
    header, malformed ones included, and uncompressed_bytes sums each line's
    UTF-8 length plus its newline (exact for newline-terminated files).
    """
    months = list(months)
    paths = [p for s in services for p in monthly_paths(root, s, months)]
    paths = existing_paths(spark, paths)
    if not paths:
        return spark.createDataFrame([], "filename string, data_rows bigint, uncompressed_bytes bigint")
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(source_file_name(F.col("_metadata.file_path")).alias("filename"),
                   (F.octet_length("value") + 1).alias("bytes")))
    return (raw.groupBy("filename")
            .agg((F.count(F.lit(1)) - 1).alias("data_rows"),
                 F.sum("bytes").cast("bigint").alias("uncompressed_bytes")))
