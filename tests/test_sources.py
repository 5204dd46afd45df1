"""Scans and sinks: CSV lookups, typed CSV, catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.plans.snapshot import append_trip_delivery, load_trip_snapshot, load_zones
from tripyard.schemas import SNAPSHOT_CASTS, SNAPSHOT_TIMESTAMPS
from tripyard.sources.files import read_csv_typed
from tripyard.sources.paths import children
from tripyard.sources.tables import (append_delivery, append_table, database_location, ensure_table, reload_staging,
                                     replace_table)

# Made-up lookup rows with awkward values: tokens, blanks, a comma, an accent.
ZONES_CSV = (
    "LocationID,Borough,Zone,service_zone\n"
    "1,North,Alpha Park,Core Zone\n"
    "2,North,\"Long Name, With Comma\",Outer Zone\n"
    "3,South,N/A,N/A\n"
    "4,South,,\n"
    "5,East,Trailing ,Core Zone\n"
    "6,East,Café Row,NA\n"
    "6,East,Café Row,NA\n"
    "7,West,\"NULL\",Airports\n"
)


def test_load_zones_nulls_tokens_and_keeps_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(ZONES_CSV)
    rows = load_zones(spark, path, "zones_csv_check").orderBy("LocationID").collect()
    assert spark.table("zones_csv_check").schema["LocationID"].dataType == T.LongType()
    assert [r.Zone for r in rows] == ["Alpha Park", "Long Name, With Comma", None, None,
                                      "Trailing ", "Café Row", "Café Row", None]
    assert [r.service_zone for r in rows][2:4] == [None, None]
    assert rows[5].service_zone is None


def test_zone_names_that_look_like_numbers_stay_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "zones.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone,service_zone,n,code\n1,7D,007,1.0,1.5,12F\n2,12F,12,,.5e1,7D\n")
    table = load_zones(spark, path, "zones_numbers_check")
    assert [tuple(r) for r in table.orderBy("LocationID").collect()] == [
        (1, "7D", "007", "1.0", 1.5, "12F"), (2, "12F", "12", None, 5.0, "7D")]


def test_typed_csv_keeps_quoted_empty_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.csv")
    with open(path, "w") as fh:
        fh.write('a,b,c\n"",,1\nx,2.5,\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.IntegerType())])
    rows = read_csv_typed(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [("", None, 1), ("x", 2.5, None)]


def test_append_by_name_and_staging_reload(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.IntegerType()),
                           T.StructField("filename", T.StringType())])
    ensure_table(spark, "src_db.parted", schema, ["filename"])
    ensure_table(spark, "src_db.parted", schema, ["filename"])
    df = spark.createDataFrame([("f1", 1, "a")], "filename string, v int, id string")
    append_table(df, "src_db.parted")
    append_table(df, "src_db.parted")
    assert [tuple(r) for r in spark.table("src_db.parted").select("id", "v", "filename").collect()] == \
        [("a", 1, "f1")] * 2
    ensure_table(spark, "src_db.staging", schema)
    reload_staging(spark.createDataFrame([("b", 2, "f2")], schema), "src_db.staging")
    reload_staging(spark.createDataFrame([("c", 3, "f3")], schema), "src_db.staging")
    assert [r.id for r in spark.table("src_db.staging").collect()] == ["c"]


def test_failed_bad_csv_read(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("a,c\nx,xx\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("c", T.IntegerType())])
    with pytest.raises(Exception):
        read_csv_typed(spark, path, schema).collect()


def test_delivery_is_appended_whole_or_not_at_all(spark, tmp_dir):
    """Made-up deliveries: one in another column order, one with a fraction in a
    whole-number column, one without a column, and one whose rows fail late."""
    good = snapshot_rows(spark)
    good.write.parquet(f"{tmp_dir}/a")
    good.select(*reversed(good.columns)).write.parquet(f"{tmp_dir}/b")
    good.withColumn("RatecodeID", F.lit(1.5)).write.parquet(f"{tmp_dir}/fraction")
    good.drop("trip_type").write.parquet(f"{tmp_dir}/missing")
    before = load_trip_snapshot(spark, f"{tmp_dir}/a", "deliveries_check").collect()
    for name in ("fraction", "missing"):
        with pytest.raises(ValueError):
            append_trip_delivery(spark, f"{tmp_dir}/{name}", "deliveries_check")
    late = spark.table("deliveries_check").withColumn("VendorID", F.when(F.col("VendorID") == 1, F.raise_error(F.lit("late"))).otherwise(1))
    with pytest.raises(Exception, match="late"):
        append_delivery(late, "deliveries_check")
    assert sorted(spark.table("deliveries_check").collect()) == sorted(before)
    for times in (2, 3):
        after = append_trip_delivery(spark, f"{tmp_dir}/b", "deliveries_check")
        assert sorted(after.collect()) == sorted(before * times) and after.schema == spark.table("deliveries_check").schema
    assert sorted(load_trip_snapshot(spark, f"{tmp_dir}/b", "deliveries_check").select(*before[0].asDict()).collect()) == sorted(before)


def snapshot_rows(spark):
    columns = [F.lit(1).alias(c) for c in SNAPSHOT_CASTS if c != "VendorID"]
    times = [F.lit("2025-11-01 10:00:00").cast("timestamp_ntz").alias(c) for c in SNAPSHOT_TIMESTAMPS]
    return spark.range(4).select(F.col("id").alias("VendorID"), *columns, *times)


def test_refreshes_keep_two_versions(spark):
    for i in range(4):
        replace_table(spark.range(i), "versions_check")
    assert spark.table("versions_check").count() == 3
    folders = children(spark, database_location(spark, "versions_check"))
    assert sum("versions_check" in f for f in folders) == 2
