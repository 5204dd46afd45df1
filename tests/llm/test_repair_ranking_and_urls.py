"""Conversation repair, ranked search and the URL filter against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import conversation_repair as repair
from tripyard.llm import ranked_search, url_filter


def plain_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Least (cost, letters) over all edits, from a turn's initial and fault."""
    nexts = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(i: int, at: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and at in ("", "a") else []
        given = "a" if at == "u" else "u"

        def way(letter, cost, rest):
            ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            way("I", 2, best(i, given, inserted + 1))
        if i < len(turns):
            initial, fault = turns[i]
            way("D", 3, best(i + 1, at, 0))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                way("R", 2 + cut, best(i + 1, given, 0))
                if (at, initial) in nexts:
                    way("K", cut, best(i + 1, nexts[at, initial], 0))
        return min(ways) if ways else (10**9, "")

    return best(0, "", 0)


def test_cheapest_edits_equal_all_edits():
    rng = random.Random(4)
    for _ in range(3000):
        turns = tuple((rng.choice("suuaax"), rng.choice(repair.FAULTS + ("none",) * 4)) for _ in range(rng.randint(0, 11)))
        codes = [65 + "suax".index(i) * 4 + repair.FAULTS.index(f) for i, f in turns]
        assert repair.cheapest_edits([repair.symbol(c) for c in codes]) == plain_repair(turns)


def _plain_report(rows: list[tuple]) -> tuple:
    """Faults, repair and repaired turns of one conversation's ordered rows."""
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.rstrip(repair.BLANKS)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "none" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    counts = Counter(f for _, f in turns)
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit = plain_repair(tuple(turns))
    left, waiting, last = [], list(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else waiting.pop(0)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            left.append((role, text))
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit), left


def test_conversations(spark, monkeypatch):
    """Conversations made up for the test, with odd roles, NULLs and repeats;
    one is longer than what is gathered at once."""
    monkeypatch.setattr(repair, "RUN_BITS", 3)
    rng = random.Random(9)
    texts = ["Yes.", "No!", "So?\n", "cut off", "", " \t", "a. b", None, "Größe 漢字 😀."]
    rows = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "assistant", "system", "tool", "", None, "user"]),
             f"{c}{t}." if rng.random() < 0.5 else rng.choice(texts))
            for c in [*range(40), None] for t in range(60 if c == 7 else rng.randint(1, 9))]
    rows += rows[:9]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1))
    ordered = {}
    for r in repair.clean_turns(table).orderBy(*repair._ordered()).collect():
        ordered.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    report, repaired = repair.repair_conversations(table.repartition(5))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found.keys() == ordered.keys()
    for conversation, own in ordered.items():
        assert (found[conversation], left.get(conversation, [])) == _plain_report(own)
    assert [df.count() for df in repair.repair_conversations(table.where("false"))] == [0, 0]


def plain_ranking(docs: list[tuple], items: list[tuple], top: int = 10) -> set[tuple]:
    def parts(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(i, Counter(parts(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(parts(text)) if c[t])
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [16384, 40])
def test_ranking_equals_brute_force(spark, odd_docs, odd_rows, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(ranked_search, "LEAF_VECTORS", 3)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 5)
    texts = [r[1] for r in odd_rows]
    items = [(i, " ".join((t or "").upper().split()[:12])) for i, t in enumerate(texts[:12])]
    items += [(20, None), (21, "... !"), (22, "nowhere"), (23, "GRÖSSE 漢字, größe"), (None, texts[3])]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    rows = [(r[0] if r[0] != 4 else None, r[1]) for r in odd_rows]
    docs = odd_docs.withColumn("doc_id", F.expr("nullif(doc_id, 4)"))
    assert {tuple(r) for r in ranked_search.rank_documents(docs, table).collect()} == plain_ranking(rows, items)


def test_ranking_of_nothing(odd_docs, no_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(odd_docs, items.where("false")).count() == 0


def test_no_vector_scores_above_its_ball():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 9, 900)
    term = np.concatenate([rng.choice(60, n, replace=False) for n in lengths])
    vectors = ranked_search.Vectors(np.arange(900), lengths, term, rng.integers(0, 10**10, len(term)))
    items = ranked_search.Items([1, 2], [[3, 5, 8], list(range(30))], 60)

    def check(tree) -> int:
        bounds, left, right = tree
        found = [left] if right is None else []
        total = 0
        for v in found:
            for number, own in enumerate(items.term_lists):
                assert v.dot(np.isin(np.arange(60), own).astype(np.int64)).max() <= bounds[number]
            total += len(v.ids)
        return total if right is None else check(left) + check(right)

    assert check(ranked_search.ball_tree(vectors, items)) == 900


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("allow", "a.com", "/de/x"), ("allow", "b.com", "/"), ("block", "b.com", "/"),
         ("block", "größe.net", "/漢"), ("block", None, "/"), ("allow", "net", "")]
URLS = ["https://www.Example.ORG/es/1?q#f", "http://example.org/en/12", "http://example.org/en/2", "http://badexample.org/es/",
        "http://x.com/de/", "http://a.com/de/xy", "http://a.com/de/y", "http://a.com", "http://b.com/fr/", "ftp://a.b/c://d.com/de/",
        "no scheme", "", None, "http://", "http:///de/", "http://org?x", "http://x.größe.net/漢字", "http://com/de/#://", "a\nb://x.org/\n",
        "http://" + "a." * 5000 + "com/de/", "http://x.net", "http://u@b.com:80/"]


def plain_verdict(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_urls(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([*enumerate(URLS), (3, URLS[3])], "page_id long, url string").withColumn("rule", F.lit(0))
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        assert tuple(r)[1:] == plain_verdict(URLS[r["page_id"]])
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.where("false")).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def test_equal_digests_decide_nothing():
    """Digests that were made equal for the test."""
    keys = ["a.com", "b.com", "c.com"]
    digest = url_filter.xxhash.xxh64_intdigest(b"b.com", url_filter.SEED)
    strings = [f"{i}\n{k}".encode() for i, k in enumerate(keys)]
    index = url_filter.MappedIndex(np.array([digest] * 3, np.uint64).view(np.int64), np.cumsum([len(s) for s in strings]),
                                   np.frombuffer(b"".join(strings), np.uint8))
    assert index.find(["b.com", "x.com"]) == ["1", None]
