"""Running counts over tables read as streams, with restartable progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripyard.plans.snapshot import typed_snapshot
from tripyard.plans.sources import table_path
from tripyard.session import new_work_dir
from tripyard.sources.paths import is_folder

# State that outgrows the memory of its executors lies on their disks.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _stream_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table of a source folder, one file or a folder of files, read
    as a file stream."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream until it has caught up. A query takes the session's
    settings as they are when it starts."""
    key, value = STATE_STORE
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_line_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Lines, distinct line texts and the largest line ID per file.

    Two stateful queries share the source: a per-file count (state: one row
    per file) and a de-duplication by (file, line) followed by a count, whose
    state is spread over the shuffle partitions by key. Results are rewritten
    whole each trigger (complete mode, one row per file), so replays are safe.
    """
    counts = lines.groupBy("filename").agg(F.count(F.lit(1)).alias("lines"),
                                           F.max("line_id").alias("max_line_id"))
    distinct = (lines.dropDuplicates(["filename", "line"]).groupBy("filename")
                .agg(F.count(F.lit(1)).alias("distinct_lines")))
    for name, agg in (("counts", counts), ("distinct", distinct)):
        target = f"{out_dir}/{name}"
        _run(lines.sparkSession, agg.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _bid, t=target: df.write.mode("overwrite").parquet(t))
             .option("checkpointLocation", f"{checkpoint}/{name}"))


def streaming_file_counts_job(spark: SparkSession, source_dir: str,
                              work: str | None = None) -> DataFrame:
    """Running line counts per monthly file over the feed read as a stream."""
    work = work or new_work_dir(spark, "file-counts")
    file_line_counts_stream(_stream_table(spark, source_dir, "trip_feed"), f"{work}/out",
                            f"{work}/checkpoint")
    counts = spark.read.parquet(f"{work}/out/counts")
    distinct = spark.read.parquet(f"{work}/out/distinct")
    return counts.join(distinct, "filename").select("filename", "lines", "distinct_lines",
                                                    "max_line_id")


def hourly_pickups_stream(trips: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Trips and revenue per pickup zone and one-hour window.

    No watermark: a row counts however late it arrives. Update mode emits
    only the windows a batch changed; each batch's updates are stored under
    its batch ID (rewritten on replay), and the latest update per window and
    zone is the current value.
    """
    agg = (trips.groupBy(F.window("lpep_pickup_datetime", "1 hour"), "PULocationID")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))

    def sink(df: DataFrame, batch_id: int) -> None:
        (df.select(F.col("window.start").alias("window_start"), "PULocationID", "trips",
                   "total_amount")
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    _run(trips.sparkSession, agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))


def current_hourly_pickups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest value per window and zone from the stored updates."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("trips", "total_amount"), "batch_id")
    return (updates.groupBy("window_start", "PULocationID").agg(latest.alias("_v"))
            .select("window_start", "PULocationID", "_v.trips", "_v.total_amount"))


def streaming_hourly_pickups_job(spark: SparkSession, source_dir: str,
                                 work: str | None = None) -> DataFrame:
    """Hourly pickups per zone over the snapshot read as a stream."""
    work = work or new_work_dir(spark, "hourly-pickups")
    trips = typed_snapshot(_stream_table(spark, source_dir, "green_trips"))
    hourly_pickups_stream(trips, f"{work}/out", f"{work}/checkpoint")
    return current_hourly_pickups(spark, f"{work}/out")
