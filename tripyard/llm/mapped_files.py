"""Files that every executor gets once and its workers map into memory.

They are for read-only data that a task looks things up in. Workers on a machine
share one copy, the operating system may drop pages that are not in use, and
executors that join later get the files with their first task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tripyard.session import new_work_dir

_CHUNK = 1 << 20


class MappedFiles:
    """Writes files to the shared folder, a bounded piece at a time."""

    def __init__(self, spark: SparkSession, purpose: str, *parts: str):
        self.spark, folder = spark, new_work_dir(spark, purpose)
        unique = folder.rpartition("-")[2]
        self.names = [f"{purpose}-{unique}-{part}" for part in parts]
        conf, path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.paths = [path(f"{folder}/{name}") for name in self.names]
        self.systems = [p.getFileSystem(conf) for p in self.paths]
        self.files = [fs.create(p, True) for fs, p in zip(self.systems, self.paths)]
        self.waiting = [bytearray() for _ in parts]

    def write(self, *parts: bytes) -> None:
        """Add some bytes to each file."""
        for file, waiting, more in zip(self.files, self.waiting, parts, strict=True):
            waiting += more
            if len(waiting) >= _CHUNK:
                file.write(bytes(waiting))
                waiting.clear()

    def hand_out(self) -> list[str]:
        """Close the files and give them to all executors, later ones included.
        Returns the names to open them by."""
        for fs, path, file, waiting in zip(self.systems, self.paths, self.files, self.waiting):
            file.write(bytes(waiting))
            file.close()
            self.spark.sparkContext.addFile(fs.makeQualified(path).toString())
        return self.names


@lru_cache(maxsize=16)
def mapped(name: str, kind: type) -> np.ndarray:
    """A file as an array, in a task or on the driver."""
    path = SparkFiles.get(name)
    with open(path, "rb") as file:
        empty = not file.read(1)
    return np.empty(0, kind) if empty else np.memmap(path, kind, "r")
