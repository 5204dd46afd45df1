"""Quality classifier and outlier rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, invented_text
from tripyard.llm import quality_classifier, robust_outliers
from tripyard.llm.text_stats import STAT_NAMES, text_statistics


def brute_force_statistics(text: str) -> dict[str, int]:
    blank = " \t\n\r\v\f"
    words = "".join(" " if c in blank else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(blank)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum(text.count(c) for c in "#*$%&|<>"), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered)}


def test_statistics(odd_rows):
    for row in odd_rows:
        if len(row[1] or "") < 5000:
            found = dict(zip(STAT_NAMES, text_statistics((row[1] or "").encode())))
            assert brute_force_statistics(row[1] or "").items() <= found.items()


def _mixed_docs(spark, n=900):
    """Every tenth document is junk made up for the test: words with symbols."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        text = invented_text(rng, rng.randint(30, 200))
        rows.append((i, text.replace(" ", "*** ") if i % 10 == 0 else text, "en", f"s{i % 2}", 0))
    return spark.createDataFrame(rows, SCHEMA)


def test_classifier_on_held_out_documents(spark):
    docs = _mixed_docs(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    rows = quality_classifier.score_documents(docs, labels).where("held_out").collect()
    assert len(rows) > 100
    assert sum(r["predicted"] != (r["doc_id"] % 10 != 0) for r in rows) <= 0.02 * len(rows)
    kept = {r["doc_id"] for r in quality_classifier.keep_good_documents(docs, labels).collect()}
    assert sum(i % 10 == 0 for i in kept) <= 2 and len(kept) > 780


def test_classifier_scores_odd_rows(spark, odd_docs, odd_rows):
    labels = _mixed_docs(spark, 60).select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality_classifier.score_documents(odd_docs, labels).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)


def test_outliers(spark):
    docs = _mixed_docs(spark)
    rows = robust_outliers.judge_documents(docs).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(0, 900, 10))
    assert not any(r["base_failed"] for r in rows)
    assert robust_outliers.keep_usual_documents(docs).count() == 810


def test_small_sources_are_held_against_their_whole_language(spark):
    """Beside a large source, one of 8 clean documents and one of 8 that are
    junk made up for the test."""
    rng = random.Random(3)
    rows = [(i, invented_text(rng, rng.randint(30, 200)), "en", "large", 0) for i in range(600)]
    rows += [(600 + i, invented_text(rng, 30 + 20 * i), "en", "clean", 0) for i in range(8)]
    rows += [(700 + i, invented_text(rng, 100).replace(" ", "*** "), "en", "junk", 0) for i in range(8)]
    found = robust_outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("NOT kept").collect()
    assert {r["doc_id"] for r in found} == set(range(700, 708))


def test_outliers_with_odd_rows(odd_docs, odd_rows, no_docs):
    rows = robust_outliers.judge_documents(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert robust_outliers.judge_documents(no_docs).count() == 0
