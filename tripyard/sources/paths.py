"""Files and folders of any storage that Spark reaches, by its own clients."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.getFileStatus(p).isDirectory()


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Those of the paths that exist, in their order."""
    return [p for p in paths if exists(spark, p)]


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths in a folder, by name; none if it does not exist."""
    fs, p = _located(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p)) if fs.exists(p) else []


def file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and modification time: they tell deliveries of one file apart."""
    fs, p = _located(spark, path)
    status = fs.getFileStatus(p)
    return status.getLen(), status.getModificationTime()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    fs, p = _located(spark, path)
    draft = p.suffix(".draft")
    file = fs.create(draft, True)
    file.write(text.encode())
    file.close()
    rename(spark, draft.toString(), path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, p = _located(spark, old)
    if not fs.rename(p, _located(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")
