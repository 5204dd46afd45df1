"""URL filter over a sorted array of digests.

Rules allow or block a host with all its subdomains, from a path on. Their keys
are hashed to 64 bits; the sorted digests, and the strings behind them, are files
that every executor gets once and maps into memory, so its Python workers share
one copy and a list may be larger than a worker's memory. All keys that could
decide a batch of URLs are looked up in one binary search, and a hit counts only
if the stored string equals the key, so colliding digests never decide anything.

Beside its rules, each host has an entry that lists how long their paths are:
only such beginnings of a URL's path are looked up, and only for listed hosts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.mapped_files import MappedFiles, mapped
from tripyard.llm.tables import read_table

SEED = 42  # of Spark's xxhash64
RULES = (  # verdict, host, start of the path
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def index_entries(rules: DataFrame) -> DataFrame:
    """digest, key and value of every entry, from verdict, host and path.

    A rule's key is its host and path; if it is given with both verdicts, it
    blocks. A host's key is its name and its value the lengths of its rules'
    paths. Rules with a NULL host or path are left out.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select("host", "path", "verdict")
    paths = rules.groupBy("host", "path").agg(F.max("verdict").alias("value"))
    hosts = paths.groupBy("host").agg(F.array_join(F.collect_set(F.length("path")), ",").alias("value"))
    entries = paths.select(F.concat("host", F.lit("/"), "path").alias("key"), "value").unionByName(
        hosts.select(F.col("host").alias("key"), "value"))
    return entries.select(F.xxhash64("key").alias("digest"), "key", "value")


@dataclass(frozen=True)
class DigestIndex:
    """Names of the files of an index, and its longest host."""

    digests: str
    ends: str
    strings: str
    longest_host: int


def write_index(rules: DataFrame) -> DigestIndex:
    """The index of all rules, written in the order of the entries' digests. The
    driver holds one partition of the sorted entries at a time."""
    files, end = MappedFiles(rules.sparkSession, "url-digests", "digests", "ends", "strings"), 0
    for row in index_entries(rules).orderBy("digest").toLocalIterator():
        string = f"{row['value']}\n{row['key']}".encode()
        end += len(string)
        files.write(np.int64(row["digest"]).tobytes(), np.int64(end).tobytes(), string)
    longest = rules.agg(F.max(F.length("host"))).first()[0] or 0
    return DigestIndex(*files.hand_out(), longest)


class MappedIndex:
    """The files of an index, mapped into a worker's memory."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, strings: np.ndarray):
        self.digests, self.ends, self.strings = digests, ends, strings

    def find(self, keys: list[str]) -> list[str | None]:
        """The value stored for each key, None where there is none."""
        coded = [k.encode("utf-8", "surrogatepass") for k in keys]
        wanted = np.array([xxhash.xxh64_intdigest(k, SEED) for k in coded], np.uint64).view(np.int64)
        first = np.searchsorted(self.digests, wanted)
        last = np.searchsorted(self.digests, wanted, "right")
        found: list[str | None] = [None] * len(keys)
        for i in np.flatnonzero(last > first):
            for entry in range(first[i], last[i]):
                start = self.ends[entry - 1] if entry else 0
                value, _, key = self.strings[start:self.ends[entry]].tobytes().partition(b"\n")
                if key == coded[i]:
                    found[i] = value.decode()
        return found


def open_index(index: DigestIndex) -> MappedIndex:
    return MappedIndex(mapped(index.digests, np.int64), mapped(index.ends, np.int64), mapped(index.strings, np.uint8))


def _domains(host: str, longest: int) -> Iterable[str]:
    """The host and the domains above it, up to a length."""
    at = max(0, len(host) - longest)
    if at and host[at - 1] != ".":
        at = host.find(".", at) + 1
        if not at:
            return
    while True:
        yield host[at:]
        at = host.find(".", at) + 1
        if not at:
            return


def longest_rules(index: MappedIndex, hosts: list[str], paths: list[str], longest_host: int) -> list[tuple[str, str] | None]:
    """The longest rule that fits each URL, as (host and path, verdict)."""
    domains = [(i, d) for i, host in enumerate(hosts) if host for d in _domains(host, longest_host)]
    lengths = index.find([d for _, d in domains])
    probes = [(i, d, paths[i][:int(n)]) for (i, d), own in zip(domains, lengths) if own
              for n in own.split(",") if int(n) <= len(paths[i])]
    verdicts = index.find([f"{d}/{p}" for _, d, p in probes])
    best: list = [None] * len(hosts)
    for (i, domain, path), verdict in zip(probes, verdicts):
        if verdict:
            rank = (len(domain) + len(path), len(domain))
            if best[i] is None or rank > best[i][0]:
                best[i] = (rank, domain + path, verdict)
    return [b and b[1:] for b in best]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with ASCII
    letters lower-cased; empty if there is no ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every row's ``url``.

    The longest rule that fits decides; of equally long ones, that of the longer
    host. A URL that no rule fits has a NULL rule and is allowed, and so is one
    that is NULL or has no ``://``; its host and path are empty. Repeated rows
    get a row each. Other columns are ignored.
    """
    index = write_index(rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = longest_rules(open_index(index), hosts.to_pylist(), paths.to_pylist(), index.longest_host)
        return pa.StructArray.from_arrays([
            pa.array([f and f[0] for f in found], pa.string()),
            pa.array([f[1] if f else "allow" for f in found], pa.string())], names=["rule", "verdict"])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*")


def page_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict on every row of the table ``pages``, by ``RULES``."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
