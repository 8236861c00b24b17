"""Commit a table's backfill in batches so an interrupted run can resume without losing completed work.

A batch is committed by writing its rows and then recording its funds in the ledger. The progress log
tracks each fund's row count, date range and batch number.

The fund list is collected to the driver, which sequences the commits. Six-digit codes limit it to one
million entries. The row data stays on the executors.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.symbols import code_of_symbol
from fundlake.operators.versions import latest
from fundlake.operators.worklists import MAX_REPORTED_FAILURES, ledger_items
from fundlake.plans.outcome import FundCounts, JobReport
from fundlake.session import run_in_parallel
from fundlake.warehouse.isolation import write_isolating_failures
from fundlake.warehouse.layout import FUNDS_PER_BATCH, MAX_RANGES, Layout
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable, WriteCounts

# Minimum target number of commits, even for tables with fewer code ranges.
MIN_COMMITS = 3


@dataclass(frozen=True)
class Batching:
    """Backfill batching settings. Funds are sorted by code and split into batches of `size`.

    Each commit writes to every monthly partition, so adjacent batches share a commit when there are more
    batches than `commits`. An interruption loses at most one commit's writes.
    """

    size: int = FUNDS_PER_BATCH
    max_commits: int = MAX_RANGES

    def layout(self, codes: DataFrame, table_bytes: int) -> Layout:
        """Build a layout with one code range per commit, so each commit reads and rewrites only its own files."""
        return Layout.fitted(codes, table_bytes, self.size, self.max_commits)

    def commits(self, layout: Layout) -> int:
        """Return the target number of commits for `layout`.

        A commit may rewrite its code ranges in full, so extra commits would rewrite the same rows.
        """
        return min(max(len(layout.ranges), MIN_COMMITS), self.max_commits)


class _ProgressEntry(NamedTuple):
    """Progress log record for one fund."""

    code: str
    batch: int | None = None
    record_count: int = 0
    first_date: date | None = None
    last_date: date | None = None


class Worklist:
    """A job's fund codes by status: `finished`, `committed` (finished with a logged batch) and `unfinished`."""

    def __init__(self, warehouse: Warehouse, job: str, codes: DataFrame) -> None:
        logged_df = warehouse.progress_log.read().filter(
            (F.col("job") == job) & F.col("batch").isNotNull()
        )
        sources = codes, ledger_items(warehouse.ledger.read(), job), logged_df
        tagged_dfs = (
            df.selectExpr("code", f"{index} AS source")
            for index, df in enumerate(sources)
        )
        source_flags = (
            F.expr(f"bool_or(source = {index}) AS in{index}")
            for index in range(len(sources))
        )
        funds = _records(
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("code")
            .agg(*source_flags)
            .filter("in0")
            .drop("in0")
        )
        self.job = job
        self.finished = {code for code, is_finished, _ in funds if is_finished}
        self.committed = {
            code for code, is_finished, is_logged in funds if is_finished and is_logged
        }
        self.unfinished = sorted(
            code for code, is_finished, _ in funds if not is_finished
        )


class BatchPlan:
    """Batch assignments for the computed `rows` of a worklist's unfinished funds.

    Funds committed by earlier runs keep their sort positions, so batch numbers are stable across restarts.
    """

    def __init__(
        self, warehouse: Warehouse, funds: Worklist, rows: DataFrame, batching: Batching
    ) -> None:
        self._warehouse = warehouse
        self._funds = funds
        self._rows = rows
        self._batching = batching
        stats_df = rows.groupBy(code_of_symbol("symbol")).agg(
            *map(F.expr, ("count(*)", "min(date)", "max(date)"))
        )
        stats_by_code = {code: stats for code, *stats in _records(stats_df)}
        indexed_codes = enumerate(sorted(funds.committed | stats_by_code.keys()))
        entries = [
            _ProgressEntry(code, index // batching.size + 1, *stats_by_code[code])
            for index, code in indexed_codes
            if code in stats_by_code
        ]
        self._batches = [
            list(batch) for _, batch in groupby(entries, lambda entry: entry.batch)
        ]
        self._without_rows = [
            code for code in funds.unfinished if code not in stats_by_code
        ]

    def commit(self, table: FactTable, row_counts: WriteCounts) -> JobReport:
        """Upsert all batches. A failed batch is staged and left unfinished while the others continue.

        `row_counts` holds the number of rows per date across all batches.
        """
        failures, _ = run_in_parallel(
            table.spark,
            lambda: self._commit_all(table, row_counts),
            lambda: self._log([_ProgressEntry(code) for code in self._without_rows]),
        )
        errors = [self._stage(table, *failure) for failure in failures.items()]
        df = self._rows
        if failures:
            in_failed_batch = reduce(or_, map(self._holds, failures))
            row_counts = row_counts - Counter(
                dict(df.filter(in_failed_batch).groupBy("date").count().collect())
            )
            df = df.filter(~in_failed_batch)
        return JobReport(
            table.name,
            row_counts,
            df,
            funds=self._tally(),
            error="\n".join(errors) or None,
        )

    def _commit_all(
        self, table: FactTable, row_counts: WriteCounts
    ) -> dict[range, Exception]:
        def commit_batches(batch_range: range) -> None:
            entries = [entry for index in batch_range for entry in self._batches[index]]
            table.upsert(
                self._rows.filter(self._holds(batch_range)),
                row_counts,
                self._bounds(batch_range),
            )
            self._log(entries)
            self._warehouse.ledger.add(
                (self._funds.job, entry.code) for entry in entries
            )

        batch_indices = range(len(self._batches))
        batches_per_commit = max(
            math.ceil(len(batch_indices) / self._batching.commits(table.folder.layout)),
            1,
        )
        batch_ranges = (
            batch_indices[start : start + batches_per_commit]
            for start in batch_indices[::batches_per_commit]
        )
        return write_isolating_failures(
            batch_ranges, commit_batches, table.folder.is_writable
        )

    def _stage(self, table: FactTable, batch_range: range, error: Exception) -> str:
        name = self._warehouse.staging(table).save(
            self._rows.filter(self._holds(batch_range))
        )
        return f"Could not write batch {self._batches[batch_range[0]][0].batch}; it is staged as {name}: {error}"

    def _bounds(self, batch_range: range) -> tuple[str, str]:
        """Return the lower and upper symbol bounds of the batches.

        "/" sorts after "." and before all digits, so the upper bound covers every symbol of the last code.
        """
        return (
            self._batches[batch_range[0]][0].code,
            f"{self._batches[batch_range[-1]][-1].code}/",
        )

    def _holds(self, batch_range: range) -> Column:
        return F.col("symbol").between(*self._bounds(batch_range))

    def _log(self, entries: list[_ProgressEntry]) -> None:
        now = datetime.now(UTC)
        self._warehouse.progress_log.add(
            (now, self._funds.job, *entry) for entry in entries
        )

    def _tally(self) -> FundCounts:
        finished = len(self._funds.finished)
        pending = len(self._funds.unfinished)
        failed_codes = self._without_rows
        return FundCounts(
            finished + pending,
            finished,
            pending - len(failed_codes),
            len(failed_codes),
            failed_codes[:MAX_REPORTED_FAILURES],
        )


def read_progress(warehouse: Warehouse) -> DataFrame:
    """Return the latest `batch`, `record_count`, `first_date` and `last_date` for each job and fund."""
    return latest(warehouse.progress_log.read(), ["job", "code"], ["run_at"]).drop(
        "run_at"
    )


def _records(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
