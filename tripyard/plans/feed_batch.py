"""A source folder's feed, parsed once and loaded into history tables once.

Parsing, validating and fingerprinting raw lines is the expensive step of
every feed and history query, and each query would otherwise run it several
times (file rejection, earliest-file aggregate, semi-join). The parsed lines
are written once per session, as Parquet partitioned by service, to a fresh
folder under the checkpoint root; later queries of the session read only the
columns they need. A parse is used again only while the source's files are the
same, by path, size and modification time.

The same holds for the history: the first question about it parses and loads the
files into tables of a database of their own, by the rules of every other load.
Later questions read these tables, and rows that a later load adds count at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.history import load_parsed_files, misnamed_lines, parse_service_lines, service_lines
from tripyard.plans.sources import feed_table, table_path
from tripyard.schemas import SERVICES, layout_for
from tripyard.session import new_work_dir, remove_own_dir
from tripyard.sources.files import feed_lines_from_table
from tripyard.sources.history_store import ensure_history

MISNAMED = "misnamed"
_PARSED: dict[tuple[str, frozenset], str] = {}
_LOADED: dict[tuple[str, frozenset], str] = {}


def source_files(spark: SparkSession, path: str) -> frozenset:
    """Path, size and modification time of every file at or below ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = set()
    while files.hasNext():
        f = files.next()
        found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(found)


def parse_all_services(lines: DataFrame) -> DataFrame:
    """Both services' parsed lines in one frame (columns of both layouts,
    NULL where a layout lacks one) with a ``service`` column; it is ``MISNAMED``
    for lines of files that belong to none."""
    parts = [parse_service_lines(service_lines(lines, s), layout_for(s))
             .withColumn("service", F.lit(s)) for s in SERVICES]
    parts.append(misnamed_lines(lines).withColumn("service", F.lit(MISNAMED)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _source_key(spark: SparkSession, source_dir: str) -> tuple[str, frozenset]:
    return spark.sparkContext.applicationId, source_files(spark, table_path(source_dir, "trip_feed"))


def feed_history(spark: SparkSession, source_dir: str) -> str:
    """Database with the history that the feed's files give."""
    key = _source_key(spark, source_dir)
    if key not in _LOADED:
        folder = new_work_dir(spark, "history")
        database = f"nyc_taxi_{folder.rpartition('-')[2]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
        for service in SERVICES:
            _load_service(spark, source_dir, service, database)
        _LOADED[key] = database
    return _LOADED[key]


def _load_service(spark: SparkSession, source_dir: str, service: str, database: str) -> None:
    """Load one service's files. Their lines are parsed where they are read: a load
    needs the order of lines only to name the first malformed one."""
    layout, work = layout_for(service), new_work_dir(spark, f"feed-{service}")
    try:
        lines = service_lines(feed_table(spark, source_dir), service).select("filename", "line_id", "line")
        parse_service_lines(lines, layout).write.parquet(work)
        parsed = spark.read.parquet(work)
        names = [r["filename"] for r in parsed.select("filename").distinct().collect()]
        load_parsed_files(parsed, layout, ensure_history(spark, layout, database), dict.fromkeys(names, ()))
    finally:
        remove_own_dir(spark, work)


def _parsed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    key = _source_key(spark, source_dir)
    if key not in _PARSED:
        root = new_work_dir(spark, "feed-batch")
        lines = feed_lines_from_table(feed_table(spark, source_dir))
        parse_all_services(lines).write.partitionBy("service").parquet(root)
        _PARSED[key] = root
    return spark.read.parquet(_PARSED[key])


def misnamed_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of feed files that belong to no service: filename, line_number."""
    return _parsed_feed(spark, source_dir).where(F.col("service") == MISNAMED).select("filename", "line_number")


def feed_batch(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Parsed, numbered and fingerprinted feed lines per service."""
    data, out = _parsed_feed(spark, source_dir), {}
    for s in SERVICES:
        layout = layout_for(s)
        keep = ["filename", "line_number", *layout.names, "reason", "bad_column", "unique_row_id"]
        out[s] = data.where(F.col("service") == s).select(*keep)
    return out
