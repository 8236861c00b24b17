"""Materialized intermediate results that survive executor loss.

Several jobs read a table and then overwrite it. A cached DataFrame would be recomputed from the
overwritten table if its executor died, so such DataFrames are written out and read back instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundlake.files import TempPath


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset and use the temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


class ScratchDir:
    """A temporary directory on shared storage, removed when its `with` block or the application ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = TempPath(spark, shared_folder(spark), "fundlake")
        self._folder.make_temporary_folder()

    @property
    def path(self) -> str:
        return self._folder.location

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store the result for the lifetime of the application."""
    return ScratchDir(df.sparkSession).save(df)
