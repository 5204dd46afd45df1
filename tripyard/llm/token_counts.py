"""Token counts without tokenizing most of the text.

Many vocabulary entries are whole pre-tokens that encode alone as one token.
Which ones is proved once, by encoding every entry. Texts are then only split
into pre-tokens: those entries count one each, and only the others are merged.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.pretokens import (PATTERN, TextSplitter, Vocabulary, byte_characters, load_tokenizer,
                                    vocabulary)
from tripyard.llm.tables import read_table

MAX_TOKENS = 1024


def single_tokens(definition: str) -> frozenset[str]:
    """Vocabulary entries that are one pre-token and encode alone as one token."""
    tokenizer, pattern = load_tokenizer(definition), regex.compile(PATTERN)
    back = {c: b for b, c in enumerate(byte_characters())}
    texts = []
    for written in json.loads(definition)["model"]["vocab"]:
        try:
            text = bytes(map(back.__getitem__, written)).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if pattern.findall(text) == [text]:
            texts.append(text)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


@dataclass(frozen=True)
class CountingRules:
    """What is proved once and sent to the workers; as large as the vocabulary."""

    vocab: Vocabulary
    single: frozenset[str]


def counting_rules(definition: str) -> CountingRules:
    return CountingRules(vocabulary(definition), single_tokens(definition))


@lru_cache(maxsize=2)
def _splitter(rules: CountingRules) -> TextSplitter:
    return TextSplitter(rules.vocab, len, sum, dict.fromkeys(rules.single, 1))


def count_text(rules: CountingRules, text: str) -> int:
    """Tokens of a whole text, as the library counts them by default."""
    return _splitter(rules).value(text)


def token_count(rules: CountingRules, text: Column) -> Column:
    """Number of tokens of a text column; NULL has none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        value = _splitter(rules).value
        return pa.array([value(t.as_py() or "") for t in texts], pa.int64())

    return counted(text)


def count_documents(docs: DataFrame, rules: CountingRules, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds ``max_tokens``.
    Repeated rows get a row each."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(rules, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def read_definition(folder: str | None = None) -> str:
    """``byte_bpe_50k.json`` in ``folder`` (by default the one that
    TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the table ``documents``."""
    return count_documents(read_table(spark, source_dir, "documents"), counting_rules(read_definition()))
