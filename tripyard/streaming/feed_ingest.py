"""Ingest monthly files as they land in a folder, each merged exactly once.

A file stream over ``<landing>/<service>/*.csv.gz`` hands every new file to
one micro-batch; Spark's source log makes sure a file is never handed over
again, also after a restart from the checkpoint. Each micro-batch runs the
backfill rules on its files: validate (a file with a malformed line is
rejected whole), fingerprint, keep the rows of the earliest file per
fingerprint that the history does not hold yet, and commit them. A file
whose name belongs to no service is reported as ``misnamed``.

Exactly once across restarts: rows and the records of their files are committed
together. A batch that is replayed after its commit finds the records and has
nothing left to load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.plans.history import committed_files, load_parsed_files, parse_service_lines, service_lines, source_name
from tripyard.schemas import SERVICES, layout_for
from tripyard.session import new_work_dir, remove_own_dir
from tripyard.sources.files import file_lines, number_file_lines
from tripyard.sources.history_store import FileRecord, commit_load, ensure_history, ledger
from tripyard.sources.paths import file_version


def _process_batch(spark: SparkSession, batch: DataFrame, history_db: str) -> None:
    """Load the landed files of one micro-batch, whose lines are read once."""
    work = new_work_dir(spark, "ingest")
    try:
        file_lines(batch, "path").write.parquet(f"{work}/lines")
        lines = spark.read.parquet(f"{work}/lines")
        landed = {source_name(r["path"]): file_version(spark, r["path"]) for r in lines.select("path").distinct().collect()}
        lines = lines.drop("path")
        for service in SERVICES:
            layout = layout_for(service)
            own = {name: v for name, v in landed.items() if name.startswith(f"{service}_tripdata_")}
            table = ensure_history(spark, layout, history_db, sum(size for size, _ in own.values()))
            done = committed_files(spark, table, own)
            waiting = {name: v for name, v in own.items() if name not in done}
            if waiting:
                parsed = parse_service_lines(service_lines(lines, service).where(F.col("filename").isin(list(waiting))), layout)
                parsed.write.parquet(f"{work}/{service}")
                load_parsed_files(number_file_lines(spark.read.parquet(f"{work}/{service}")), layout, table, waiting)
            landed = {name: v for name, v in landed.items() if name not in own}
        if landed:  # their records lie with the last service's
            commit_load(spark, table, None, [FileRecord(None, name, 0, "misnamed", None, *v) for name, v in landed.items()])
    finally:
        remove_own_dir(spark, work)


def start_feed_ingest(spark: SparkSession, landing: str, checkpoint: str,
                      history_db: str = "nyc_taxi", available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream over ``<landing>/<service>/*.csv.gz``.

    ``available_now`` processes what has landed and stops; otherwise the
    stream keeps watching the folder. Progress lives in ``checkpoint``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(f"{landing.rstrip('/')}/*/*.csv.gz") \
        .select("value", F.col("_metadata.file_path").alias("path"))
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: _process_batch(df.sparkSession, df, history_db))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_report(spark: SparkSession, history_db: str = "nyc_taxi") -> DataFrame:
    """One row per processed file: service, filename, rows_inserted, status."""
    records = reduce(DataFrame.unionByName, [ledger(spark, layout_for(s).history_table(history_db)) for s in SERVICES])
    return records.groupBy("service", "filename").agg(
        F.sum("rows_inserted").alias("rows_inserted"), F.max_by("status", "committed_at").alias("status"))
