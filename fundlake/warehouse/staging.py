"""Staging for batches whose write failed, kept until a later run can replay them."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.counting import materialize_with_metrics
from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.versions import latest
from fundlake.scratch import ScratchDir
from fundlake.warehouse.isolation import write_isolating_failures
from fundlake.warehouse.journals import Journal, Ledger
from fundlake.warehouse.tables import Table

log = logging.getLogger(__name__)

# Batches are applied in name order regardless of arrival time, and rows within a batch in arrival order.
REPLAY_ORDER = ("batch_name", "seq")


@dataclass(frozen=True)
class ReplayResult:
    """The number of staged rows a replay recovered, and the number of batches still pending."""

    recovered: int = 0
    failed_batches: int = 0

    def __str__(self) -> str:
        return f"{self.recovered} staged rows recovered, {self.failed_batches} batches still pending"


class Staging:
    """The staged batches of one table.

    The ledger tracks which batches were staged and which were replayed; their files are never modified.
    Every staged row stores its batch's row count, so a batch with a missing file is reported rather
    than partially applied.
    """

    def __init__(self, table: Table, path: str, ledger: Ledger) -> None:
        schema = (
            f"batch_name string, batch_rows bigint, seq bigint, {table.spec.schema}"
        )
        self._table = table
        self._saved = Journal(table.spark, path, schema)
        self._ledger = ledger
        self._saving = f"stage_{table.name}"
        self._replaying = f"replay_{table.name}"

    def save(self, df: DataFrame) -> str:
        """Stage `df` as a batch under a new name that sorts after earlier ones, and return the name."""
        batch_name = f"{datetime.now(UTC):%Y%m%d_%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        self.add(df.withColumns({"batch_name": F.lit(batch_name), "seq": F.lit(0)}))
        return batch_name

    def add(self, batches_df: DataFrame) -> None:
        """Stage complete batches whose rows already have `batch_name` and `seq`."""
        row_counts_df = batches_df.groupBy("batch_name").agg(
            F.count("*").alias("batch_rows")
        )
        self._saved.append(batches_df.join(row_counts_df, "batch_name"))
        self._ledger.record(self._saving, row_counts_df.select("batch_name"))

    def take_over(self, source: Staging) -> None:
        """Copy the staged rows from `source`. A batch with a missing or unreadable file remains incomplete."""
        self._saved.take_over(source._saved, skip_unreadable=True)

    def pending(self) -> DataFrame:
        """Return the names of the batches awaiting replay. An empty batch is never pending."""
        return (
            self._names(self._saving)
            .join(self._names(self._replaying), "batch_name", "left_anti")
            .distinct()
        )

    def replay(self) -> ReplayResult:
        """Upsert all pending batches at once. If that fails, bisect them to isolate the bad ones."""
        pending_count, out_of_order = (
            self._backlog() if self._saved.exists() else (0, False)
        )
        if not pending_count:
            return ReplayResult()
        with ScratchDir(self._table.spark) as scratch:
            # Read once, skipping unreadable files, so the rows validated are exactly the rows applied.
            readable_df = self._saved.read(skip_unreadable=True)
            pending_df = scratch.save(
                readable_df.join(
                    self._names(self._replaying), "batch_name", "left_anti"
                )
            )
            complete_batches_df = (
                pending_df.groupBy("batch_name", "batch_rows")
                .count()
                .filter("count >= batch_rows")
                .drop("count")
            )
            try:
                applied_counts = [
                    self._apply(pending_df, complete_batches_df, out_of_order)
                ]
            except Exception:
                log.exception(
                    "The saved batches of %s failed together.", self._table.name
                )
                applied_counts = self._apply_in_parts(
                    pending_df, complete_batches_df, out_of_order
                )
        return ReplayResult(
            sum(rows for _, rows in applied_counts),
            max(pending_count - sum(batches for batches, _ in applied_counts), 0),
        )

    def _names(self, job: str) -> DataFrame:
        return (
            self._ledger.read()
            .filter(F.col("job") == job)
            .selectExpr("item AS batch_name")
        )

    def _backlog(self) -> tuple[int, bool]:
        """Return the number of pending batches, and whether any of them precedes an already applied batch."""
        entries_df = self._ledger.read().filter(
            F.col("job").isin(self._saving, self._replaying)
        )
        batches_df = entries_df.groupBy("item").agg(
            F.bool_or(F.col("job") == self._replaying).alias("applied")
        )
        out_of_order_expr = "(min(item) FILTER (WHERE NOT applied) < max(item) FILTER (WHERE applied)) <=> true"
        return tuple(
            batches_df.selectExpr("count_if(NOT applied)", out_of_order_expr).first()
        )

    def _apply(
        self, pending_df: DataFrame, batches_df: DataFrame, out_of_order: bool
    ) -> tuple[int, int]:
        """Upsert the batches named in `batches_df`, and return the batch count and row count."""
        keys = list(self._table.spec.keys)
        metric_exprs = ("count(*) AS batches", "coalesce(sum(batch_rows), 0) AS rows")
        with ScratchDir(self._table.spark) as scratch:
            batches_df, metrics = materialize_with_metrics(
                batches_df, scratch, *map(F.expr, metric_exprs)
            )
            candidates_df = pending_df.join(
                batches_df, "batch_name", "left_semi"
            ).withColumn("due", F.lit(True))
            if out_of_order:
                candidates_df = candidates_df.unionByName(
                    self._rivals(candidates_df, batches_df).withColumn(
                        "due", F.lit(False)
                    )
                )
            self._table.upsert(
                *self._table.save_batch(
                    latest(candidates_df, keys, REPLAY_ORDER).filter("due"), scratch
                )
            )
            self._ledger.record(self._replaying, batches_df.select("batch_name"))
        return metrics["batches"], metrics["rows"]

    def _rivals(self, candidates_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Return rows with matching keys from later applied batches, so a delayed batch cannot overwrite them."""
        first_batch_name = batches_df.agg(F.min("batch_name")).scalar()
        later_df = self._saved.read(skip_unreadable=True).filter(
            F.col("batch_name") > first_batch_name
        )
        applied_df = later_df.join(
            self._names(self._replaying), "batch_name", "left_semi"
        )
        return applied_df.join(candidates_df, list(self._table.spec.keys), "left_semi")

    def _apply_in_parts(
        self, pending_df: DataFrame, batches_df: DataFrame, out_of_order: bool
    ) -> list[tuple[int, int]]:
        numbered_df = with_global_row_number(batches_df, "place", "batch_name")
        applied_counts = []

        def apply_group(batch_numbers: range) -> None:
            group_df = numbered_df.filter(
                F.col("place").between(batch_numbers[0], batch_numbers[-1])
            )
            applied_counts.append(self._apply(pending_df, group_df, out_of_order))

        batch_numbers = range(1, numbered_df.count() + 1)
        halves = (
            batch_numbers[: len(batch_numbers) // 2],
            batch_numbers[len(batch_numbers) // 2 :],
        )
        write_isolating_failures(halves, apply_group, self._table.folder.is_writable)
        return applied_counts
