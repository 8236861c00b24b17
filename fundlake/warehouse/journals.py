"""The warehouse's append-only logs: the progress ledger and the quarantine."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.files import StoragePath, read_if_present
from fundlake.operators.quality import rejected
from fundlake.operators.worklists import finished_items
from fundlake.session import create_local_df, parsed_schema
from fundlake.warehouse.layout import isolated_commit_options


class Journal:
    """An append-only Parquet dataset. A lock serializes appends from concurrent jobs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partitioned_by = list(partitioned_by)
        self._turn = threading.RLock()

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).exists()

    def read(self, skip_unreadable: bool = False) -> DataFrame:
        return read_if_present(
            self.spark, self.path, self._schema, ignoreCorruptFiles=skip_unreadable
        )

    def append(self, df: DataFrame) -> None:
        compacted_df = df.coalesce(1) if df.isLocal() else df.hint("rebalance")
        conformed_df = compacted_df.to(parsed_schema(self._schema))
        with self._turn:
            conformed_df.write.options(**isolated_commit_options()).parquet(
                self.path, "append", self._partitioned_by
            )

    def add(self, records: Iterable[Sequence]) -> None:
        """Append a small number of driver-side records as one file. Do nothing if there are none."""
        if records := list(records):
            self.append(create_local_df(self.spark, records, self._schema))

    def take_over(self, source: Journal, skip_unreadable: bool = False) -> None:
        """Append the entries of `source` that are missing from this journal, preserving duplicates."""
        if source.exists():
            source_df = source.read(skip_unreadable)
            self.append(
                source_df.exceptAll(self.read()) if self.exists() else source_df
            )


class Ledger(Journal):
    """Tracks the items, such as fund codes, that each resumable job has completed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "job string, item string")

    def finished(self, job: str) -> DataFrame:
        return finished_items(self.read(), job)

    def record(self, job: str, items_df: DataFrame) -> None:
        """Mark the items in a single-column DataFrame as completed. Call this only after their rows are written."""
        self.append(items_df.toDF("item").withColumn("job", F.lit(job)))


class Quarantine(Journal):
    """Stores rejected rows with the failed rule and its inputs. `job`, `seq` and `pos` identify the source record."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "seq bigint, pos int, kind string, symbol string, date string, rule string, detail string, job string"
        super().__init__(spark, path, schema, partitioned_by=["job"])

    def of(self, job: str) -> DataFrame:
        return self.read().filter(F.col("job") == job)

    def unrecorded(self, job: str, batch: DataFrame) -> DataFrame:
        """Return an entry for each `rejection` in `batch` that no earlier run has recorded."""
        rejections_df = rejected(batch).select("rejection.*", F.lit(job).alias("job"))
        if not self.exists():
            return rejections_df
        # Entries that landed before this batch cannot match, so filter on `seq` to skip their files.
        recent_df = self.of(job).filter(
            F.col("seq") >= rejections_df.agg(F.min("seq")).scalar()
        )
        return rejections_df.join(recent_df, ["seq", "pos"], "left_anti")

    def record(self, job: str, batch: DataFrame) -> None:
        with self._turn:
            self.append(self.unrecorded(job, batch))
