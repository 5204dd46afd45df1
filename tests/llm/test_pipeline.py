"""All stages of the corpus pipeline on a small folder of tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA, invented_text


def test_pipeline(spark, tmp_dir):
    """Made-up documents: every tenth is junk, which its label says too, and the
    last 50 copy earlier ones."""
    rng = random.Random(11)
    rows = []
    for i in range(700):
        text = invented_text(rng, rng.randint(40, 200))
        rows.append((i, text.replace(" ", "*** ") if i % 10 == 0 else text, "en", f"s{i % 2}", 0))
    rows += [(700 + i, *rows[i][1:]) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).select("doc_id").distinct().collect()
    assert not any(r["doc_id"] % 10 == 0 or r["doc_id"] >= 700 for r in found)
    assert len(found) > 350  # of 630; mixing leaves some out and repeats others


def test_pipeline_without_documents(spark, tmp_dir, no_docs):
    no_docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
