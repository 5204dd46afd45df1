"""Small tables of documents with odd rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Texts are made up for the tests: NULL, empty, blank, long, repeated and
    near copies, rows given twice, and NULLs in every column but doc_id."""
    rng = random.Random(5)
    texts = [invented_text(rng, rng.randint(25, 120)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "one", "Größe 漢字 😀 \x85 x",
              "<|endoftext|> in a text", "a  b   c\n\n d " * 9, "*** &&& " * 40, texts[2] * 40, "line\n" * 30]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, None) for i, t in enumerate(texts)]
    return rows + rows[5:8]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
