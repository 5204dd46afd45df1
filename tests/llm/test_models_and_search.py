"""Language model, vector search and the fixity audit."""

from __future__ import annotations

import gzip
import math
import random
import zlib
from collections import Counter
from glob import glob

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import bloom_lm, vector_search, warc_fixity


def test_baseline_is_exact(odd_docs, odd_rows, no_docs):
    texts = {r[0]: bloom_lm.tokens((r[1] or "").encode()) for r in odd_rows}
    counts = Counter(w for r in odd_rows if zlib.crc32(str(r[0]).encode()) % 10 for w in texts[r[0]])
    each = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    rows = bloom_lm.score_documents(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        words = texts[r["doc_id"]]
        assert math.isclose(r["base_score"], sum(math.log10(counts[w] + 0.1) - each for w in words), abs_tol=1e-6)
        assert r["n_known"] == sum(w in counts for w in words) and r["n_tokens"] == len(words)
        assert r["score"] < 0
    assert bloom_lm.score_documents(no_docs).count() == 0


def _training_counts(rows) -> tuple[np.ndarray, np.ndarray]:
    texts = [bloom_lm.word_hashes(bloom_lm.tokens((r[1] or "").encode())) for r in rows]
    return np.unique(np.concatenate([*texts, *map(bloom_lm.pair_hashes, texts)]), return_counts=True)


def test_filter_never_reads_a_level_too_low(odd_docs, odd_rows):
    model = bloom_lm.build_model(*bloom_lm.count_grams(odd_docs))
    grams, n = _training_counts(odd_rows)
    stored, read = bloom_lm._level(n), model.level(grams)
    assert (read >= stored).all() and (read == stored).mean() > 0.99


def test_rare_words_and_pairs_have_a_level_in_any_corpus(odd_docs, odd_rows, monkeypatch):
    """Also where rare words are too many for the table of frequent ones."""
    whole = {(r["doc_id"], r["score"], round(r["base_score"], 6)) for r in bloom_lm.score_documents(odd_docs).collect()}
    monkeypatch.setattr(bloom_lm, "LEAST", 0.01)
    model = bloom_lm.build_model(*bloom_lm.count_grams(odd_docs))
    grams, n = _training_counts(odd_rows)
    assert len(model.words) < model.distinct
    assert (model.level(grams) >= bloom_lm._level(n)).all()
    assert {(r["doc_id"], r["score"], round(r["base_score"], 6)) for r in bloom_lm.score_documents(odd_docs).collect()} == whole


def test_repeated_query_rows_lose_no_neighbour(spark):
    vectors = [(i, [float(i % 7), 1.0]) for i in range(60)]
    table = spark.createDataFrame(vectors + vectors[50:51] * 7 + vectors[:1], "vec_id long, embedding array<double>")
    rows = vector_search.top_inner_products(table).collect()
    best = sorted((-(i % 7 * (50 % 7) + 1) * 65536, i) for i in range(60) if i != 50)[:5]
    assert sorted((r["rank"], r["vec_id"], -r["score"]) for r in rows if r["query_id"] == 50) == [
        (rank, i, s) for rank, (s, i) in enumerate(best, 1)]
    assert len(rows) == 10


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    vectors += [(400 + i, v) for i, v in vectors[:60]]  # ties
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 12), (650, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").select(
        "vec_id", "embedding", F.lit(1).alias("label"))
    whole = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table.where("vec_id < 500").collect()}
    want = set()
    for q in range(0, 460, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in vector_search.top_inner_products(table).collect()} == want
    assert vector_search.top_inner_products(table.where("vec_id = 500")).count() == 0


def test_search_sends_no_vectors_through_the_driver(spark, monkeypatch):
    """Queries go to many blocks of vectors; these copies are shuffled, not broadcast."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    rng = random.Random(9)
    table = spark.createDataFrame([(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(1000)], "vec_id long, embedding array<float>")
    found = vector_search.top_inner_products(table)
    assert len(found.collect()) == 100
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def _records(damage: str | None = None) -> list[tuple[int, str]]:
    """Pages made up for the test, with damage in the middle of one file: two of
    them are equal throughout."""
    pages = [(i if i != 1600 else 1599, f"<p>{i if i != 1600 else 1599}</p>" + "text " * (40 + i % 7)) for i in range(3000)]
    edit = {"changed": [(1234, pages[1234][1].replace("x", "y"))], "shortened": [(1234, pages[1234][1][:-9])], "dropped": [],
            "added": [pages[1234], (9999, "new")], "repeated": [pages[1234], pages[1234]]}
    return pages if damage is None else [*pages[:1234], *edit[damage], *pages[1235:]]


def test_audit_locates_damage(spark, tmp_dir):
    def write(rows, name):
        columns = F.col("id"), F.concat(F.lit("http://a.example/"), "id"), F.col("html"), F.lit("2025-11-01T00:00:00Z")
        table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), "id long, html string")
        warc_fixity.write_warc(table.select(warc_fixity.response_record(*columns)), f"{tmp_dir}/{name}")
        return f"{tmp_dir}/{name}"

    left, key = write(_records(), "whole"), r"(part-\d+)"
    with gzip.open(glob(f"{left}/part-*")[0]) as file:
        content = file.read()
    at = content.index(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1234>")
    after = content.index(b"WARC/1.0", at + 9)
    own = after - at - 4  # without the line ends between records
    assert b"WARC-Date: 2025-11-01T00:00:00Z" in content[at:after]
    wanted = {"changed": {(at, own, own, "changed")}, "shortened": {(at, own, own - 9, "changed")}, "dropped": {(at, own, None, "only_left")},
              "repeated": {(after, None, own, "only_right")}}
    for damage, found in wanted.items():
        assert {tuple(r)[1:] for r in warc_fixity.audit_replicas(spark, left, write(_records(damage), damage), key).collect()} == found
    added = warc_fixity.audit_replicas(spark, left, write(_records("added"), "added"), key).collect()
    assert [(r["offset"], r["finding"]) for r in added] == [(after, "only_right")]
    assert warc_fixity.audit_replicas(spark, left, left, key).count() == 0
    none = write([], "none")
    assert warc_fixity.audit_replicas(spark, none, none, key).count() == 0
    assert {r["finding"] for r in warc_fixity.audit_replicas(spark, left, none, key).collect()} == {"only_left"}
