"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; all are plain Spark settings.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def builder(app_name: str = "tripyard", master: str | None = None,
            shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings and the web UI off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and stream progress go there, so that every executor
    of a cluster reads the same files and a lost executor loses nothing. Only
    a session whose executors run inside its own process may leave it unset;
    it then gets a fresh temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
        d = tempfile.mkdtemp(prefix="tripyard-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


_OWN_DIRS: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """A fresh, unique folder for this run, under ``parent`` or else the
    checkpoint root."""
    path = f"{parent or checkpoint_root(spark)}/tripyard-{purpose}-{uuid.uuid4().hex[:16]}"
    _OWN_DIRS.add(path)
    return path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this run."""
    if path not in _OWN_DIRS:
        raise ValueError(f"refusing to delete {path}: not a work folder of this run")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def dynamic_overwrite_session(spark: SparkSession) -> SparkSession:
    """A child session (same catalog and cluster) whose INSERT OVERWRITE only
    replaces the partitions it writes."""
    child = spark.newSession()
    child.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return child
