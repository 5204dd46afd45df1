"""History and feed queries against a brute-force Python version of the
load rules over the sf0.01 feed."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from tripyard.plans import feed_queries as fq
from tripyard.plans import history_queries as hq
from tripyard.plans.feed_batch import feed_batch
from tripyard.schemas import GREEN, YELLOW

from conftest import data_dir

PAT = {"int": r"[+-]?[0-9]+",
       "double": r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
       "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"}


def text_of_double(s: str) -> str:
    out = format(Decimal(repr(float(s))), "f")
    return out[:-2] if out.endswith(".0") else out


def parse(line: str, layout):
    fields = line.split(",")
    if len(fields) != len(layout.columns):
        return None
    vals = {}
    for (name, kind), raw in zip(layout.columns, fields):
        v = raw[1:-1] if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"') else raw
        if kind != "string" and v != "" and not re.fullmatch(PAT[kind], v):
            return None
        vals[name] = (v if raw != "" else None) if kind == "string" else (v or None)
    return vals


def fingerprint(v, layout):
    parts = [v["VendorID"], v[layout.pickup], v[layout.dropoff], v["PULocationID"],
             v["DOLocationID"],
             text_of_double(v["fare_amount"]) if v["fare_amount"] else None,
             text_of_double(v["trip_distance"]) if v["trip_distance"] else None]
    return hashlib.md5("".join(p or "" for p in parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def brute():
    feed = pd.read_parquet(f"{data_dir('sf0.01')}/trip_feed.parquet").sort_values("line_id")
    out = {}
    for layout in (YELLOW, GREEN):
        lines = feed[feed.filename.str.startswith(layout.service + "_")]
        parsed = defaultdict(list)
        rejected = set()
        for f, line in zip(lines.filename, lines.line):
            v = parse(line, layout)
            if v is None:
                rejected.add(f)
            else:
                parsed[f].append(v)
        first = {}
        for f in sorted(parsed):
            if f in rejected:
                continue
            for v in parsed[f]:
                first.setdefault(fingerprint(v, layout), f)
        kept = [(f, v) for f in sorted(parsed) if f not in rejected for v in parsed[f]
                if first[fingerprint(v, layout)] == f]
        out[layout.service] = {"kept": kept, "rejected": rejected, "parsed": parsed}
    return out


@pytest.fixture(scope="module")
def history(spark):
    return hq.history_frames(spark, data_dir("sf0.01"))


def test_rows_per_file(brute, history):
    got = {(r.service, r.filename): r.rows for r in hq.file_row_counts(history).collect()}
    want = Counter((s, f) for s, b in brute.items() for f, _ in b["kept"])
    assert got == dict(want)


def test_year_and_file_counts(brute, history):
    yellow_2020 = sum(1 for f, _ in brute["yellow"]["kept"] if f.startswith("yellow_tripdata_2020"))
    green_2020 = sum(1 for f, _ in brute["green"]["kept"] if f.startswith("green_tripdata_2020"))
    march = sum(1 for f, _ in brute["yellow"]["kept"] if f == "yellow_tripdata_2021-03.csv")
    assert hq.rows_for_year(history["yellow"], "yellow", 2020).first()[0] == yellow_2020
    assert hq.rows_for_year(history["green"], "green", 2020).first()[0] == green_2020
    assert hq.rows_for_file(history["yellow"]).first()[0] == march


def test_monthly_tips_and_card_trips(brute, history):
    got = {(r.service, r.file_month): (r.trips, r.card_trips, round(r.tip_amount or 0, 6))
           for r in hq.monthly_service_summary(history).collect()}
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for s, b in brute.items():
        for f, v in b["kept"]:
            k = (s, f.split("_")[2][:7])
            want[k][0] += 1
            want[k][1] += v["payment_type"] == "1"
            want[k][2] += Decimal(v["tip_amount"] or 0)
    assert got == {k: (a, c, round(float(t), 6)) for k, (a, c, t) in want.items()}


def test_validation_and_reconciliation(spark, brute):
    parsed = feed_batch(spark, data_dir("sf0.01"))
    bad_files = {r.filename for r in fq.validate_feed_files(parsed).collect()}
    assert bad_files == brute["yellow"]["rejected"] | brute["green"]["rejected"]
    recon = {r.filename: r for r in fq.file_load_reconciliation(parsed).collect()}
    for s, b in brute.items():
        kept = Counter(f for f, _ in b["kept"])
        for f in b["parsed"]:
            if f in b["rejected"]:
                assert recon[f].status == "rejected" and recon[f].rows_kept == 0
            else:
                assert recon[f].rows_kept == kept[f]
