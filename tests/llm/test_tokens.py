"""The codec and the counts against the libraries that define them."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tripyard.llm import byte_bpe, token_counts
from tripyard.llm.pretokens import PATTERN

PARTS = ["a", "aa", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "漢", "😀", "'s", "'S", "!", "...", "12", "\x85", "　",
         "the", " the", "<|endoftext|>", "՘", "²", "\x1c", "\x00", "ing", "-"]


@pytest.fixture(scope="module")
def vocab():
    return byte_bpe.rank_file_vocabulary()


@pytest.fixture(scope="module")
def rules():
    return token_counts.counting_rules(token_counts.read_definition())


@pytest.fixture(scope="module")
def reference():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts(vocab, rules, reference):
    rng, library = random.Random(3), Tokenizer.from_str(token_counts.read_definition())
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40)))
        assert byte_bpe.encode_text(vocab, text).tolist() == reference.encode_ordinary(text)
        assert token_counts.count_text(rules, text) == len(library.encode(text, add_special_tokens=False).ids)


def test_documents(odd_docs, odd_rows, vocab, rules, reference):
    texts = {r[0]: r[1] or "" for r in odd_rows}
    rows = byte_bpe.token_digests(odd_docs, vocab).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        ids = reference.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    for r in token_counts.count_documents(odd_docs, rules, 50).collect():
        assert r["n_bytes"] == len(texts[r["doc_id"]].encode()) and r["over_limit"] == (r["n_tokens"] > 50)


def test_spans_cover_split_characters(spark, vocab):
    text = "a 漢😀 b"
    row = spark.createDataFrame([(text,)], "text string").select(
        byte_bpe.encode(vocab, "text").alias("ids")).select(
        byte_bpe.character_spans(vocab, "ids").alias("spans")).first()
    covered = {i for s in row["spans"] for i in range(s["start"], s["end"])}
    assert covered == set(range(len(text))) and row["spans"][-1]["end"] == len(text)


def test_name_of_token_column(spark, vocab):
    docs = spark.createDataFrame([("x y", 1)], "text string, token_ids int")
    assert byte_bpe.encoded_documents(docs, vocab).columns == ["text", "token_ids", "token_ids_"]
