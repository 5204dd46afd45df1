"""Physical plans: no Python in the hot path, pushed filters, pruned scans."""

from __future__ import annotations

from tripyard.plans import history_queries as hq
from tripyard.plans import trip_queries as tq

from conftest import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_snapshot_queries_stay_in_the_jvm_and_prune(spark):
    sf = data_dir("sf0.01")
    plan = _plan(tq.tips_by_dropoff_zone_job(spark, sf))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime)" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:int,DOLocationID:int,tip_amount:double>" in plan


def test_short_trip_count_reads_two_columns(spark):
    plan = _plan(tq.short_trip_count_job(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan
    assert "LessThan(lpep_pickup_datetime,2025-12-01T00:00)" in plan


def test_history_queries_have_no_python(spark):
    plan = _plan(hq.monthly_service_summary_job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
