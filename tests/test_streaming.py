"""Streaming jobs equal their batch results and survive restarts."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from tripyard.plans import history as H
from tripyard.schemas import YELLOW
from tripyard.streaming import counts as sc
from tripyard.streaming.feed_ingest import ingest_report, start_feed_ingest

from conftest import data_dir


def test_file_counts_equal_batch(spark, tmp_dir):
    sf = data_dir("sf0.001")
    got = {tuple(r) for r in sc.streaming_file_counts_job(spark, sf, work=f"{tmp_dir}/w").collect()}
    feed = spark.read.parquet(f"{sf}/trip_feed.parquet")
    want = {tuple(r) for r in feed.groupBy("filename").agg(
        F.count(F.lit(1)), F.count_distinct("line"), F.max("line_id")).collect()}
    assert got == want
    # a restart from the same progress reads nothing new and keeps the result
    again = {tuple(r) for r in sc.streaming_file_counts_job(spark, sf, work=f"{tmp_dir}/w").collect()}
    assert again == want


def test_hourly_pickups_equal_batch(spark, tmp_dir):
    sf = data_dir("odd")
    got = sorted(tuple(r) for r in sc.streaming_hourly_pickups_job(spark, sf, work=tmp_dir).collect())
    trips = spark.read.parquet(f"{sf}/green_trips.parquet")
    want = sorted(tuple(r) for r in trips.groupBy(
        F.date_trunc("hour", "lpep_pickup_datetime").cast("timestamp_ntz").alias("w"),
        F.col("PULocationID").cast("bigint")).agg(
        F.count(F.lit(1)), F.sum("total_amount")).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]


def test_file_counts_of_a_table_of_several_files(spark, tmp_dir):
    """A table can be one file or a folder of files."""
    feed = [(i, f"yellow_tripdata_2021-0{1 + i % 2}.csv", f"line {i % 5}") for i in range(20)]
    spark.createDataFrame(feed, "line_id long, filename string, line string").repartition(3).write.parquet(f"{tmp_dir}/trip_feed.parquet")
    got = sorted(tuple(r) for r in sc.streaming_file_counts_job(spark, tmp_dir).collect())
    assert got == [("yellow_tripdata_2021-01.csv", 10, 5, 18), ("yellow_tripdata_2021-02.csv", 10, 5, 19)]


def test_hourly_pickups_of_a_table_of_several_files(spark, tmp_dir):
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/green_trips.parquet")
    trips.repartition(3).write.parquet(f"{tmp_dir}/green_trips.parquet")
    hours = sc.streaming_hourly_pickups_job(spark, tmp_dir)
    assert hours.agg(F.sum("trips")).first()[0] == trips.count()


def _write(root, month, lines):
    path = os.path.join(root, "yellow", f"yellow_tripdata_{month}.csv.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(YELLOW.header + "\n" + "".join(line + "\n" for line in lines))


def _line(vendor, day):
    return ",".join([vendor, f"2021-01-{day} 10:00:00", f"2021-01-{day} 10:10:00", "1", "2.10", "1",
                     "N", "142", "43", "1", "8.00", "0.50", "0.50", "1.00", "0.00", "0.30",
                     "10.30", "2.50"])


def test_ingest_equals_backfill_across_restarts(spark, tmp_dir):
    landing, files = f"{tmp_dir}/landing", f"{tmp_dir}/files"
    batches = [("2021-01", [_line("1", "05"), _line("1", "05"), _line("2", "06")]),
               ("2021-02", [_line("2", "06"), _line("3", "07")]),
               ("2021-03", [_line("3", "07"), _line("xx", "08")[:-5]])]
    os.makedirs(f"{landing}/other")
    with gzip.open(f"{landing}/other/trips.csv.gz", "wt", encoding="utf-8") as fh:
        fh.write("a,b\n1,2\n")
    for month, lines in batches:
        _write(landing, month, lines)
        _write(files, month, lines)
        q = start_feed_ingest(spark, landing, f"{tmp_dir}/checkpoint", history_db="ingest_db")
        q.awaitTermination()
    report = {r.filename: (r.rows_inserted, r.status) for r in ingest_report(spark, "ingest_db").collect()}
    assert report == {"yellow_tripdata_2021-01.csv": (3, "loaded"),
                      "yellow_tripdata_2021-02.csv": (1, "loaded"),
                      "yellow_tripdata_2021-03.csv": (0, "rejected"),
                      "trips.csv": (0, "misnamed")}
    H.backfill(spark, files, ["yellow"], ["2021-01", "2021-02", "2021-03"], history_db="ingest_ref")
    def rows(db):
        return sorted(tuple(r) for r in spark.table(f"{db}.yellow_tripdata")
                      .select("filename", "unique_row_id").collect())

    assert rows("ingest_db") == rows("ingest_ref")
