"""Near duplicates, shards and source mixing."""

from __future__ import annotations

import math
import random
import struct
from bisect import bisect_right
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tripyard.llm import shards, simhash, source_mixing
from tripyard.llm.components import connected_components


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(50, 90), rng.randint(50, 90)) for _ in range(25)]
    rng.shuffle(links)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components({n for x in links for n in x}, links)
    assert found == {n: r for n, r in want.items() if n != r}


def test_links_at_every_distance(spark):
    """Fingerprints with chosen distances, also within one bit block."""
    rng, prints = random.Random(4), []
    for _ in range(60):
        base = rng.getrandbits(64)
        prints.append(base)
        for bits in (1, 2, 3, 4):
            low = rng.choice([0, 21, 42])
            places = rng.sample(range(low, low + 21), bits) if rng.random() < 0.5 else rng.sample(range(64), bits)
            prints.append(base ^ sum(1 << p for p in places))
    prints = sorted({simhash._signed(p) for p in prints})
    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    near = {r["node"]: r["root"] for r in connected_components(simhash._close_links(table)).collect()}
    rooted = spark.createDataFrame([(p, near.get(p, p)) for p in prints], "print long, root long")
    far = {r["node"]: r["root"] for r in connected_components(simhash._far_links(rooted)).collect()}
    found = {p: far.get(near.get(p, p), near.get(p, p)) for p in prints}
    assert found == _components(prints, close)


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    prints = {r[0]: simhash.fingerprint((r[1] or "").encode()) for r in odd_rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _components(prints, links)
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert all(r["component_id"] == want[r["doc_id"]] and r["fingerprint"] == f"{prints[r['doc_id']]:016x}" for r in rows)
    kept = {r["doc_id"] for r in simhash.keep_one_of_each_group(odd_docs).collect()}
    assert kept == set(want.values())
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def _fits_by_trying(sizes, count):
    capacity = max(sizes)
    while True:
        runs, room = 1, capacity
        for s in sizes:
            if s > room:
                runs, room = runs + 1, capacity
            room -= s
        if runs <= count:
            return capacity
        capacity += 1


def test_smallest_capacity():
    rng = random.Random(6)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 3, 50]) for _ in range(rng.randint(1, 40))]
        count = rng.randint(1, 8)
        capacity = shards.smallest_capacity(sizes, count)
        assert capacity == _fits_by_trying(sizes, count)
        cuts = [0, *shards.even_cuts(sizes, capacity, count), len(sizes)]
        assert len(cuts) == count + 1 and all(sum(sizes[a:b]) <= capacity for a, b in zip(cuts, cuts[1:]))


def test_few_sums_reach_the_driver_beside_a_large_group(monkeypatch):
    rng = random.Random(9)
    small = {rng.getrandbits(64): rng.randint(100, 3000) for _ in range(150_000)}
    total = sum(small.values())
    for share in (0, 0.02, 0.026, 0.03, 0.3):
        groups = sorted((small | {rng.getrandbits(64): int(total * share / (1 - share)) + 1}).items())
        reads = []

        def summed(groups, bits, inside=None):
            within = None if inside is None else {(r.bits, r.prefix) for r in inside}
            widths, found = {b for b, _ in within or ()}, {}
            for key, size in groups:
                if within is None or any((b, key >> (64 - b)) in within for b in widths):
                    found.setdefault(key >> (64 - bits), []).append(size)
            reads.append(len(found))
            return [shards.Range(bits, p, sum(x), max(x), len(x)) for p, x in found.items()]

        monkeypatch.setattr(shards, "_summed", summed)
        starts = shards.boundaries(groups, 40)
        runs = [0] * 40
        for key, size in groups:
            runs[bisect_right(starts, key)] += size
        assert max(runs) == shards.smallest_capacity([size for _, size in groups], 40)
        assert sum(reads) < 75_000 and len(reads) < 12, (share, reads)


def test_shards(odd_docs, odd_rows, no_docs):
    rows = shards.shard_documents(odd_docs, 6).collect()
    assert len(rows) == len(odd_rows)
    for s in range(6):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    texts = {r[0]: r[1] or "" for r in odd_rows}
    where = {}
    for r in rows:
        assert where.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 16
    assert shards.shard_documents(no_docs).count() == 0


def test_mixing(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    rates = source_mixing.target_rates(docs, weights={"big": 1, "small": 1})
    assert {r["source"]: round(r["rate"], 6) for r in rates.collect()} == {"big": 0.6, "small": 3.0}
    mixed = source_mixing.replicate(docs, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    none = mixed.where("source = 'small'").select("doc_id").distinct().count()
    assert abs(none - 1000 * (1 - 2.718281828 ** -3)) < 40
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, source_mixing.replicate(docs.repartition(7), rates).collect()))
    assert source_mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert source_mixing.mix_sources(no_docs).count() == 0


def _plain_draw(rate: float, doc_id: int, source: str) -> int:
    """Invert the distribution for each part of a document's rate."""
    draws = max(1, math.ceil(rate / 500))
    mean, total = rate / draws, 0
    for number in range(1, draws + 1):
        h = 42
        for value in (struct.pack("<i", 17), struct.pack("<i", number), struct.pack("<q", doc_id), struct.pack("<q", 0), source.encode()):
            h = xxhash.xxh64_intdigest(value, h)
        u, p, k = (h >> 11) / 2**53, math.exp(-mean), 0
        below = p
        while below <= u:
            k += 1
            p *= mean / k
            below += p
        total += k
    return total


def test_draws_equal_plain_inversion(spark):
    rates = {"a": 0.4, "b": 3.0, "c": 499.5, "d": 5000.0}
    docs = spark.createDataFrame([(i, "t", s) for s in rates for i in range(40 if s < "c" else 4)], "doc_id long, text string, source string")
    table = spark.createDataFrame(list(rates.items()), "source string, rate double")
    found = {(r["source"], r["doc_id"]): r["count"] for r in source_mixing.replicate(docs, table).groupBy("source", "doc_id").count().collect()}
    want = {(r["source"], r["doc_id"]): _plain_draw(rates[r["source"]], r["doc_id"], r["source"]) for r in docs.collect()}
    assert found == {k: n for k, n in want.items() if n} and all(4600 < n < 5400 for (s, _), n in want.items() if s == "d")


def test_mixing_odd_tables(spark):
    """Without doc_id, with names that the operator might use, with a literal."""
    docs = spark.range(200).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("s").alias("source"),
                                   F.lit(7).alias("mix_copies"), F.lit(8).alias("mix_table"), F.lit(9).alias("copy"), F.lit(1).alias("a.b"))
    rates = spark.createDataFrame([("s", 3.0)], "source string, rate double")
    mixed = source_mixing.replicate(docs, rates)
    assert mixed.columns == [*docs.columns, "copy_"]
    counts = Counter(r["text"] for r in mixed.collect())
    assert 480 < counts.total() < 720 and len(set(counts.values())) > 4
    assert mixed.where("mix_copies = 7 AND mix_table = 8 AND copy = 9").count() == counts.total()
    assert source_mixing.mix_sources(docs).count() > 100
