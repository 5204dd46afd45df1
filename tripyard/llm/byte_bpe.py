"""Byte-level BPE: encoding texts to token ids, and decoding them.

The vocabulary is a rank file (one base64 token and its rank a line). It is
turned into a model of the ``tokenizers`` library, in which every byte is
written as one printable character; Arrow batches of texts go through that.
Decoding reverses the byte table and joins bytes before it reads characters,
so characters that were split over tokens come back whole.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.pretokens import PATTERN, TextSplitter, Vocabulary, byte_characters, vocabulary
from tripyard.llm.tables import free_name, read_table


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


def model_json(ranks: dict[bytes, int]) -> str:
    """The rank file as a definition that the ``tokenizers`` library loads.
    Any two neighbours whose joined bytes are a token may merge, lowest rank
    first."""
    table = byte_characters()
    written = {t: "".join(map(table.__getitem__, t)) for t in ranks}
    merges = [[written[t[:i]], written[t[i:]]] for t in sorted(ranks, key=ranks.__getitem__)
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    split = {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Isolated", "invert": False}
    to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, to_bytes]},
        "model": {"type": "BPE", "vocab": {written[t]: r for t, r in ranks.items()}, "merges": merges}})


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> list[bytes]:
    back = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocab.values()) + 1)
    for written, i in vocab.items():
        tokens[i] = bytes(map(back.__getitem__, written))
    return tokens


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def _splitter(vocab: Vocabulary) -> TextSplitter:
    return TextSplitter(vocab, _packed, b"".join)


def encode_text(vocab: Vocabulary, text: str) -> np.ndarray:
    """Token ids of a whole text, without special tokens."""
    return np.frombuffer(_splitter(vocab).value(text), np.int32)


def encode(vocab: Vocabulary, text: Column | str) -> Column:
    """Token ids of a text column. NULL is encoded as an empty text.

    Declared non-deterministic, which it isn't, because Spark would otherwise
    encode again for each later use of the column.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        value = _splitter(vocab).value
        found = [np.frombuffer(value(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return ids.asNondeterministic()(text)


def _decoded(tokens: list[bytes], ids: list[int]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def _id_lists(ids: pa.Array) -> Iterator[list[int]]:
    ids = ids.fill_null([])
    ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
    flat = np.asarray(ids.flatten())
    for a, b in zip(ends[:-1], ends[1:]):
        yield flat[a:b].tolist()


def decode(vocab: Vocabulary, ids: Column | str) -> Column:
    """The bytes that token ids stand for; UTF-8 if they were made from text."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        tokens = _token_bytes(vocab.definition)
        return pa.array([_decoded(tokens, x) for x in _id_lists(lists)], pa.binary())

    return decoded(ids)


def character_spans(vocab: Vocabulary, ids: Column | str) -> Column:
    """First and last-but-one character of every token, as [start, end). A
    character that is split over tokens belongs to each of them."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def spans(lists: pa.Array) -> pa.Array:
        tokens, found = _token_bytes(vocab.definition), []
        for x in _id_lists(lists):
            parts = [tokens[i] for i in x]
            data = np.frombuffer(b"".join(parts), np.uint8)
            begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
            starts = ends - [len(p) for p in parts]
            found.append([{"start": int(begun[a + 1]) - 1, "end": int(begun[b])} for a, b in zip(starts, ends)])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return spans(ids)


def encoded_documents(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``docs`` with the column token_ids (longer if that name is taken)."""
    return docs.withColumn(free_name(docs, "token_ids"), encode(vocab, F.col("text")))


def token_digests(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the
    text that they decode to. Repeated rows get a row each.

    One function encodes a text and decodes its ids, so that a task needs one
    Python process and no ids leave it.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        tokens = _token_bytes(vocab.definition)
        found = []
        for text in texts:
            ids = encode_text(vocab, text.as_py() or "").tolist()
            found.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                          sha256(_decoded(tokens, ids)).hexdigest()))
        n, of_ids, of_text = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.select("doc_id", digests.asNondeterministic()(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def rank_file_vocabulary(folder: str | None = None) -> Vocabulary:
    """``byte_bpe_50k.tiktoken`` in ``folder`` (by default the one that
    TOKENIZER_DIR names)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return vocabulary(model_json(read_ranks(path)))


def encoded_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes and decodes every text of the table ``documents``."""
    return token_digests(read_table(spark, source_dir, "documents"), rank_file_vocabulary())
