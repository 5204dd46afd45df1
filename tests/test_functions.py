"""Column functions: fingerprints, text forms, casts and missing tokens."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions.casts import cast_columns, coerce_timestamps, null_missing_tokens
from tripyard.functions.text import (double_text, file_month, monthly_filename, row_fingerprint,
                                     source_file_name)

VECTORS = [
    (("1", "2021-01-01 00:30:10", "2021-01-01 00:36:12", "142", "43", 8.0, 2.1),
     "c0cd97fc087269d991e24476c5c09ece"),
    ((None, "2021-03-14 02:30:00", "2021-03-14 02:45:00", "74", "75", -5.5, 0.0),
     "ea31bb97702411e3682c077bbe2fa51f"),
]
SCHEMA = "v string, p string, d string, pu string, do string, fare double, dist double"


def _ids(spark):
    df = spark.createDataFrame([v for v, _ in VECTORS], SCHEMA)
    df = df.withColumn("p", F.col("p").cast("timestamp_ntz")).withColumn("d", F.col("d").cast("timestamp_ntz"))
    return [r[0] for r in df.select(row_fingerprint("v", "p", "d", "pu", "do", "fare", "dist")).collect()]


def test_fingerprint_vectors(spark):
    assert _ids(spark) == [h for _, h in VECTORS]


def test_fingerprint_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _ids(spark) == [h for _, h in VECTORS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fingerprint_collides_without_separators(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "pu string, do string")
    ids = df.select(row_fingerprint(F.lit("1"), F.lit(None).cast("timestamp_ntz"),
                                    F.lit(None).cast("timestamp_ntz"), "pu", "do",
                                    F.lit(1.0), F.lit(2.0))).collect()
    assert ids[0][0] == ids[1][0]


@pytest.mark.parametrize("value,text", [
    (8.0, "8"), (2.1, "2.1"), (2.10, "2.1"), (0.0001, "0.0001"), (1e7, "10000000"),
    (123456.78, "123456.78"), (-5.5, "-5.5"), (0.0, "0"), (-0.0, "-0"), (100.0, "100"),
    (1.5e-5, "0.000015"), (12345678.9, "12345678.9"), (1e22, "10000000000000000000000"),
    (float("nan"), "NaN"), (None, None),
])
def test_double_text(spark, value, text):
    got = spark.createDataFrame([(value,)], "d double").select(double_text("d")).first()[0]
    assert got == text


def test_names(spark):
    r = spark.createDataFrame([("green", 2020, 4, "/x/y/green_tripdata_2020-04.csv.gz", "yellowXtripdataX2020.csv")],
                              "s string, y int, m int, p string, odd string").select(
        monthly_filename("s", "y", "m"), source_file_name("p"), file_month(F.col("odd")),
        file_month(F.lit("yellow_tripdata_2021-03.csv"))).first()
    assert tuple(r) == ("green_tripdata_2020-04.csv", "green_tripdata_2020-04.csv", None, "2021-03")


def test_cast_columns_whole_numbers(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), None)], "a double, b double")
    out = cast_columns(df, {"a": "bigint", "b": "code"}).collect()
    assert [tuple(r) for r in out] == [(1, "2"), (None, None)]
    assert cast_columns(df, {"a": "bigint"}).schema["a"].dataType.simpleString() == "bigint"


def test_cast_columns_rejects_fractions_and_missing_columns(spark):
    df = spark.createDataFrame([(1.5,)], "a double")
    with pytest.raises(Exception):
        cast_columns(df, {"a": "bigint"}).collect()
    with pytest.raises(ValueError):
        cast_columns(df, {"missing": "bigint"})


def test_coerce_timestamps(spark):
    df = spark.createDataFrame([("2021-01-01 10:00:00",), ("junk",)], "t string")
    out = coerce_timestamps(df, ["t", "absent"]).collect()
    assert out[0][0] == dt.datetime(2021, 1, 1, 10) and out[1][0] is None


def test_missing_tokens(spark):
    df = spark.createDataFrame([("N/A",), ("",), ("Harbor ",), ("NaN",), ("n/a",), ("Nan",)], "z string")
    assert [r[0] for r in null_missing_tokens(df).collect()] == [None, None, "Harbor ", None, None, "Nan"]
