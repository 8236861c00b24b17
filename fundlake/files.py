"""Path utilities for any file system Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import create_local_df

# Schema of Spark's `binaryFile` source, which opens a file only if `content` is used.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StoragePath:
    """Hadoop FileSystem wrapper for the directory and small-file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self.exists() and self._storage.getFileStatus(self._path).isFile()

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob of any depth, or [] if the directory does not exist."""
        if not (statuses := self._statuses(pattern)):
            return []
        # Fetch the paths from the JVM as a single string to avoid three Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def count_children(self, pattern: str = "*") -> int:
        return len(self._statuses(pattern))

    def child_times(self) -> dict[str, float]:
        """Return each child's modification time in epoch seconds, according to the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._statuses("*")
        }

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._storage.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        self._storage.mkdirs(target._path.getParent())
        if not self._storage.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}.")

    def _statuses(self, pattern: str) -> Sequence:
        return self._storage.globStatus(self._path.suffix(f"/{pattern}")) or ()

    def _java(self, class_name: str) -> Any:
        return getattr(self._jvm, class_name)


class TempPath(StoragePath):
    """A randomly named temporary path owned by this run. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.location)

    def make_temporary_folder(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)

    def remove(self) -> None:
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)


def read_if_present(
    spark: SparkSession, path: str, schema: str, **options: str | bool
) -> DataFrame:
    """Read the Parquet files at `path`, or return an empty DataFrame if the path does not exist."""
    if not StoragePath(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(path)
