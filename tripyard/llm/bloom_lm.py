"""Language-model scores from a log-frequency Bloom filter.

Counts of single words and word pairs are kept on a logarithmic scale: an n-gram
of level q occurs 2**(q-1) to 2**q - 1 times and is put into a Bloom filter q
times, once with each number from 1 to q. Its level is read back by asking for
1, 2, 3 ... until the filter says no. The probability of a word after another
interpolates the frequencies of the pair and of the word; a filter never
forgets an n-gram, it can only, rarely, read a level too high.

Every n-gram of the training texts is in the filter, which therefore grows with
them. It is made in slices by n-gram hash, one group of a shuffle each, which lie
one after another in a file. Every executor gets that file once and maps it into
memory, so workers share it and hold only the pages that they probe.

Beside the score stands an exact unigram baseline: words that make up at least
``LEAST`` of all tokens are looked up in a table, which that share bounds, the
others are joined to their counts. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.mapped_files import MappedFiles, mapped
from tripyard.llm.tables import kept_table, read_table
from tripyard.llm.text_stats import text_bytes

END = b"\n"  # no word holds white space
LEAST = 2.0**-23
LEAST_SLICES = 4096
SLICE_TEXT = 1 << 20
KEY_BITS = 16
PROBES = 3
PAIR_WEIGHT = 0.5
COUNTED_AT_ONCE = 1 << 21
SCORED_AT_ONCE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(0xBF58476D1CE4E5B9)


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words, then one end."""
    return [*text.lower().split(), END]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _TURN
    return h ^ (h >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_digest
    return np.frombuffer(b"".join(map(digest, words)), ">u8").astype(np.uint64)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it; the first follows an end."""
    before = np.concatenate([word_hashes([END]), words[:-1]])
    return _mixed(before * _MIX + words)


def _positions(grams: np.ndarray, level: int, probe: int, width: np.ndarray | int) -> np.ndarray:
    """Bit of each n-gram in its slice of ``width`` bits."""
    number = (level * PROBES + probe + 1) * int(_MIX) % (1 << 64)
    return ((_mixed(grams + np.uint64(number)) >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)


def _slices(grams: np.ndarray, slices: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)


def _level(counts: np.ndarray) -> np.ndarray:
    """Level of a count: 1 for one occurrence, one more per doubling."""
    return np.frexp(counts)[1].astype(np.int64)


LEVELS = 63
# middle of each level
_COUNT = np.append(0.0, (3 * 2.0 ** np.arange(LEVELS) - 1) / 2)
UNSEEN = 0.5


@dataclass(frozen=True)
class CorpusModel:
    """The filter, and of the training corpus: hashes (ascending) and counts of
    its frequent words, its tokens and its distinct ones.

    ``bits`` names the filter's file; ``start`` and ``width`` tell where each
    slice lies in it, in bits. A slice without n-grams has width 0."""

    bits: str
    start: np.ndarray
    width: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def level(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, by membership probes from 1 upwards.
        Ascending n-grams are probed from the file's start to its end."""
        bits, home, found = mapped(self.bits, np.uint8), _slices(grams, len(self.start)), np.zeros(len(grams), np.int64)
        start, width = self.start[home], self.width[home]
        rest = np.flatnonzero(width)
        for level in range(1, LEVELS + 1):
            for probe in range(PROBES):
                at = start[rest] + _positions(grams[rest], level, probe, width[rest])
                rest = rest[bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
            if not len(rest):
                break
            found[rest] = level
        return found

    def probabilities(self, singles: np.ndarray, pairs: np.ndarray, before: np.ndarray) -> np.ndarray:
        """P(w | v) = a f(v w) / f(v) + (1 - a) f(w), from three levels each;
        after an unknown word v it is f(w). An unknown word w counts as half an
        occurrence."""
        alone = np.where(singles > 0, _COUNT[singles], UNSEEN) / max(self.tokens, 1)
        known = before > 0
        after = np.minimum(_COUNT[pairs] / np.where(known, _COUNT[before], 1.0), 1.0)
        return np.where(known, PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone, alone)

    def exact_counts(self, words: np.ndarray) -> np.ndarray:
        """Training counts of frequent words, else 0."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)


def _hashed_texts(column: pa.Array, at_once: int) -> Iterator[list[np.ndarray]]:
    """Token hashes of the texts, in runs of about ``at_once`` tokens."""
    run, size = [], 0
    for text in text_bytes(column):
        run.append(word_hashes(tokens(text)))
        size += len(run[-1])
        if size >= at_once:
            yield run
            run, size = [], 0
    if run:
        yield run


def _gram_counts(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _hashed_texts(batch.column("text"), COUNTED_AT_ONCE):
                for length, grams in ((1, run), (2, map(pair_hashes, run))):
                    found, n = np.unique(np.concatenate(list(grams)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_slices(found, slices)), pa.array(np.full(len(found), length, np.int8)),
                         pa.array(found.view(np.int64)), pa.array(n)], names=["slice", "length", "gram", "n"])

    return counted


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts."""
    if not len(grams):
        return grams, n
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.add.reduceat(n, first)


def slice_bits(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One slice of the filter: whole 64-bit cells, ``KEY_BITS`` for each key."""
    levels = _level(n)
    width = -(-int(levels.sum()) * KEY_BITS // 64) * 64
    bits = np.zeros(width, np.bool_)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[_positions(grams[levels >= level], level, probe, width)] = True
    return np.packbits(bits, bitorder="little")


def _slice(table: pa.Table) -> pa.Table:
    """The counts of a slice's words, and one row with its bits of the filter."""
    length, gram, n = (table.column(c).to_numpy() for c in ("length", "gram", "n"))
    words, pairs = (_summed(gram[length == k].view(np.uint64), n[length == k]) for k in (1, 2))
    bits = slice_bits(*map(np.concatenate, zip(words, pairs)))
    rows = len(words[0])
    return pa.table({
        "slice": pa.array(np.full(rows + 1, table.column("slice")[0].as_py(), np.int32)),
        "gram": pa.concat_arrays([pa.array(words[0].view(np.int64)), pa.nulls(1, pa.int64())]),
        "n": pa.concat_arrays([pa.array(words[1]), pa.nulls(1, pa.int64())]),
        "bits": pa.concat_arrays([pa.nulls(rows, pa.binary()), pa.array([bits.tobytes()], pa.binary())])})


def count_grams(texts: DataFrame) -> tuple[DataFrame, int]:
    """Counts of all words of ``texts`` (gram, n) and the filter of all words and
    pairs (slice, bits) in one table, and the number of slices."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(LEAST_SLICES, size // SLICE_TEXT)
    counted = texts.select("text").mapInArrow(_gram_counts(slices), "slice int, length byte, gram long, n long")
    # no n-gram is hot here: a task sends it once per run of texts
    return kept_table(counted.groupBy("slice").applyInArrow(
        _slice, "slice int, gram long, n long, bits binary"), "gram-counts"), slices


def build_model(grams: DataFrame, slices: int) -> CorpusModel:
    """The model of a table of counts. The driver passes the filter on slice by
    slice, and the frequent words are of bounded number."""
    counts = grams.where("bits IS NULL")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = counts.where(F.col("n") >= F.lit(LEAST * total)).select("gram", "n").toArrow()
    hashes = np.asarray(words.column("gram").combine_chunks()).view(np.uint64)
    order = np.argsort(hashes)
    start, width = np.zeros(slices, np.uint64), np.zeros(slices, np.uint64)
    file, size = MappedFiles(grams.sparkSession, "gram-filter", "bits"), 0
    for number, bits in grams.where("bits IS NOT NULL").select("slice", "bits").orderBy("slice").toLocalIterator():
        start[number], width[number] = 8 * size, 8 * len(bits)
        file.write(bits)
        size += len(bits)
    return CorpusModel(*file.hand_out(), start, width, hashes[order],
                       np.asarray(words.column("n").combine_chunks())[order], total, distinct)


def _scored(model_of) -> object:
    """For ``mapInArrow``: the model's score of each text, the baseline's part
    for frequent words, and the hashes of the others."""
    end = word_hashes([END])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of.value
        for batch in batches:
            at = 0
            for run in _hashed_texts(batch.column("text"), SCORED_AT_ONCE):
                starts = np.cumsum([0, *map(len, run)])
                words, inverse = np.unique(np.concatenate([end, *run]), return_inverse=True)
                single, count = model.level(words)[inverse], model.exact_counts(words)[inverse]
                before = single[:-1].copy()
                before[starts[:-1]] = single[0]
                pairs, back = np.unique(np.concatenate(list(map(pair_hashes, run))), return_inverse=True)
                logs = np.log10(model.probabilities(single[1:], model.level(pairs)[back], before))
                count, every = count[1:], words[inverse[1:]].view(np.int64)
                known = np.where(count > 0, np.log10(count + 0.1), 0.0)
                n = len(run)
                rare = [every[a:b][count[a:b] == 0] for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, n), batch.column("row").slice(at, n),
                    pa.array(np.diff(starts)), pa.array(np.add.reduceat(logs, starts[:-1])),
                    pa.array(np.add.reduceat(known, starts[:-1])),
                    pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "row", "n_tokens", "score", "known_score", "rare"])
                at += n

    return scored


def score_documents(docs: DataFrame) -> DataFrame:
    """The model's and the baseline's log10 probability of every text.

    The corpus learned from is every document whose crc32 of the doc_id's text
    is not divisible by 10 (a NULL doc_id is not learned from). A NULL text
    counts as an empty one, which is a single end; repeated rows count and are
    scored once each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    grams, slices = count_grams(docs.where(~held_out))
    model = build_model(grams, slices)
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = kept_table(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
            _scored(spark.sparkContext.broadcast(model)),
            f"doc_id {kind}, row long, n_tokens long, score double, known_score double, rare array<long>"),
        "language-scores")
    # rare words are on few rows each, so no key of this join is hot
    counts = grams.where(F.col("n") < F.lit(LEAST * model.tokens))
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(counts.select("gram", "n"), "gram")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.1)).alias("rare_score"), F.count(F.lit(1)).alias("rare_known")))
    n_rare, found = F.size("rare"), F.coalesce("rare_known", F.lit(0))
    each = math.log10(model.tokens + 0.1 * (model.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_tokens") - n_rare + found).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("rare_score", F.lit(0.0)) - (n_rare - found)
         - F.col("n_tokens") * each).alias("base_score"), "score")


def language_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every text of the table ``documents``."""
    return score_documents(read_table(spark, source_dir, "documents"))
