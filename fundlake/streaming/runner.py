"""Base classes for streaming jobs that store their checkpoints and state tables in the warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundlake.schemas import TableSpec
from fundlake.sources.landing import Landing
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable


class Stream(ABC):
    """Base class for a streaming job. The checkpoint tracks processed files, so each file is read once.

    Spark replays the uncommitted micro-batch after a restart, so `apply` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(
        self, warehouse: Warehouse, landing: Landing, files_per_batch: int | None = None
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing = landing
        self.folder = f"{warehouse.root}/streams/{self.name}"
        self._files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stream's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's output so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'.

        Without an interval, the query processes all available files and stops.
        """
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available files, then return the `result`."""
        self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)

    def _feed(self, name: str) -> DataFrame:
        return self.landing.stream(name, self._files_per_batch)

    def _table(self, spec: TableSpec) -> FactTable:
        return FactTable(self.spark, spec, f"{self.folder}/{spec.name}")

    def _table_to_write(self, spec: TableSpec) -> FactTable:
        table = self._table(spec)
        table.folder.recover()
        return table


class TableStream(Stream):
    """A stream that writes to the main warehouse tables, holding the exclusive warehouse lock for each micro-batch."""

    wait_seconds = 3600.0

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.exclusive(self.wait_seconds):
            self.apply(batch, batch_id)
