"""Loads keep many tasks busy, however few files or buckets there are."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from tripyard.plans import feed_batch, history, withdrawal
from tripyard.schemas import YELLOW
from tripyard.sources.files import number_file_lines, scan_file_lines
from tripyard.sources.history_store import FileRecord, commit_load, ensure_history, latest_records

NAME = "yellow_tripdata_2021-01.csv"


def made_up_line(day: int) -> str:
    return f"1,2021-01-{day:02} 10:00:00,2021-01-{day:02} 10:10:00,1,2.10,1,N,142,43,1,8.00,0.50,0.50,1.00,0.00,0.30,10.30,2.50"


@pytest.fixture()
def stored(spark):
    """A history of 20 trips in one bucket, and a plan that shows all shuffles."""
    table = ensure_history(spark, YELLOW, "large_loads")
    if not spark.table(table).count():
        lines = spark.createDataFrame([(NAME, i, made_up_line(i)) for i in range(1, 21)], "filename string, line_number long, line string")
        commit_load(spark, table, history.parse_service_lines(lines, YELLOW), [FileRecord("yellow", NAME, 20, "loaded")])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield table
    for key, value in before.items():
        spark.conf.set(key, value)


def test_withdrawal_joins_in_more_tasks_than_buckets(spark, stored):
    rows = spark.table(stored).limit(3).unionByName(spark.table(stored).where("false").withColumn("unique_row_id", F.lit("other")))
    found = withdrawal.same_trips(rows, stored, NAME)
    assert found.count() == 3
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lookup_in_a_history_that_has_outgrown_its_buckets(spark, stored, monkeypatch):
    monkeypatch.setattr(history, "TASK_IDS", 10, raising=False)
    ids = spark.table(stored).select("unique_row_id").limit(5).unionByName(spark.createDataFrame([("new",)], "unique_row_id string"))
    found = history._stored_ids(stored, ids, 6)
    assert found.count() == 5
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lookup_in_more_tasks_than_a_shuffle_has_by_default(spark, stored, monkeypatch):
    """No task reads a whole bucket of stored fingerprints, and all new ones with it."""
    monkeypatch.setattr(history, "TASK_IDS", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        ids = spark.createDataFrame(spark.table(stored).select("unique_row_id").collect(), "unique_row_id string")
        found = history._stored_ids(stored, ids, 20)
        assert found.count() == 20
        assert "Bucketed: true" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lines_of_one_file_are_parsed_by_many_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(history, "LINES_TOGETHER", 2)
    monkeypatch.setattr(history, "parse_service_lines", lambda lines, _: lines.withColumn("task", F.spark_partition_id()))
    with gzip.open(f"{tmp_dir}/{NAME}.gz", "wt") as file:
        file.write("header\n" + "".join(f"{i}\n" for i in range(1, 41)))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = history._parse_to_work(spark, [f"{tmp_dir}/{NAME}.gz"], YELLOW, tmp_dir).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted((r["line_number"], r["line"]) for r in rows) == [(i, str(i)) for i in range(1, 41)]
    assert len({r["task"] for r in rows}) > 1


def test_feed_history_shuffles_no_lines(spark, tmp_dir, monkeypatch):
    """Lines need no numbers to be loaded; only the first malformed one gets its own."""
    monkeypatch.setattr(feed_batch, "feed_lines_from_table", None)
    bad = "yellow_tripdata_2021-02.csv"
    rows = [(100 - i, NAME, made_up_line(i)) for i in range(1, 11)]
    rows += [(7 * i, bad, "malformed, made up" if i in (3, 8) else made_up_line(i + 10)) for i in range(1, 10)]
    spark.createDataFrame(rows, "line_id long, filename string, line string").repartition(3).write.parquet(f"{tmp_dir}/trip_feed.parquet")
    table = YELLOW.history_table(feed_batch.feed_history(spark, tmp_dir))
    assert spark.table(table).groupBy("filename").count().collect() == [(NAME, 10)]
    assert latest_records(spark, table)[bad].reason == "2 malformed lines, the first is line 3: field_count"
