"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from platewise.session import new_temp_path


class Folder:
    """A directory on the Hadoop file system identified by the path's URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named ``<prefix><number>``; empty if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        # Stringify the listing in the JVM so that thousands of entries take one Py4J call instead of one each.
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            map(int, re.findall(rf"/{re.escape(prefix)}(-?\d+)[,}}]", listing))
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def write_text(self, filename: str, text: str) -> None:
        with closing(self._files.create(self._to_path(self._path, filename))) as file:
            file.write(text.encode())

    def read_text(self, filename: str) -> str:
        with closing(self._files.open(self._to_path(self._path, filename))) as file:
            return bytes(file.readAllBytes()).decode()

    def rename(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        destination = self._to_path(target)
        if self._files.exists(destination) or not self._files.rename(
            self._path, destination
        ):
            raise OSError(
                f"Could not create {target}. Is another job writing the same table?"
            )


def scanned_bytes(scan: DataFrame) -> int:
    """Estimate a scan's on-disk size in bytes from the file listing that Spark has already built."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    path = new_temp_path(spark)
    try:
        yield path
    finally:
        folder = Folder(spark, path)
        folder._files.delete(folder._path, True)
