"""Migrate a live warehouse to a new directory, repartitioning it into code ranges and buckets sized for its data.

A layout is fixed once a warehouse has rows, so changing it requires a full rewrite. That can take days,
during which the evening runs continue. Each pass therefore copies only the changes since the previous one,
and only the final pass locks the source warehouse. Source tables are never modified.

Months are copied in batches and verified against the source. The log then records each month's source and
target versions, and later passes skip months where both versions are unchanged.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import functions as F

from fundlake.counting import materialize_with_counts
from fundlake.files import StoragePath
from fundlake.functions.dates import format_month_key
from fundlake.plans.outcome import JobReport, attempt, log_run, log_report
from fundlake.scratch import ScratchDir
from fundlake.session import run_in_parallel
from fundlake.warehouse.comparison import CHANGE_TYPES, diff_rows, find_changed_buckets
from fundlake.warehouse.journals import Journal
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable, Table, WriteCounts

MONTHS_PER_STEP = 12

MIGRATION_LOG_SCHEMA = (
    "run_at timestamp, is_final boolean, table_name string, month string, old_version string, new_version string, "
    "added bigint, changed bigint, removed bigint"
)


class MigrationRefused(RuntimeError):
    """Raised when continuing could overwrite rows that this migration did not write."""


class CopyMismatchError(RuntimeError):
    """Raised when the copied data does not match the source warehouse."""


class Migration:
    """An incremental migration from `source` to an initially empty `target`. Any pass can be interrupted and rerun.

    `target` keeps its configured layout, or else gets one sized for the source bars. Nothing else should write
    to it until the migration is finished, since every pass resynchronizes it with `source`.
    """

    def __init__(
        self,
        source: Warehouse,
        target: Warehouse,
        months_per_step: int = MONTHS_PER_STEP,
    ) -> None:
        self._spark = source.spark
        self._old = source
        self._new = target
        self._months_per_step = months_per_step
        self._origin = StoragePath(source.spark, f"{target.root}/migration/origin")
        self._finished = StoragePath(source.spark, f"{target.root}/migration/finished")
        self.log = Journal(
            source.spark, f"{target.root}/migration/log", MIGRATION_LOG_SCHEMA
        )

    def catch_up(self) -> list[JobReport]:
        """Sync all six tables without locking the source. Concurrently modified tables may fail until the next pass."""
        with self._holding_new():
            return self._copy_tables(is_final=False)

    def finish(self) -> list[JobReport]:
        """Lock the source for a final pass. If all tables match, copy the job state and mark the migration finished.

        Jobs can then resume on the target, and further passes are rejected because they would undo those jobs'
        writes. Streams restart from the first landed file, and SQL table names still point to the source.
        """
        start_time = time.monotonic()
        with self._holding_new(), self._old.exclusive():
            reports = self._copy_tables(is_final=True)
            if all(report.success for report in reports):
                self._new.take_over_bookkeeping(self._old)
                log_run(self._new, "migration", start_time, reports)
                self._finished.write_text(datetime.now(UTC).isoformat())
        return reports

    @contextmanager
    def _holding_new(self) -> Iterator[None]:
        source_path = StoragePath(self._spark, self._old.root)
        if not any(table.folder.partitions() for table in self._old.tables):
            raise MigrationRefused(f"{self._old.root} holds no table.")
        with self._new.exclusive():
            if self._finished.exists():
                raise MigrationRefused(
                    f"The migration to {self._new.root} is finished."
                )
            if (
                not self._origin.exists()
                or self._origin.read_text() != source_path.qualified()
            ):
                if any(
                    table.folder.partitions() and not table.read().isEmpty()
                    for table in self._new.tables
                ):
                    raise MigrationRefused(
                        f"{self._new.root} has rows that did not come from {self._old.root}."
                    )
                self._origin.write_text(source_path.qualified())
            yield

    def _copy_tables(self, is_final: bool) -> list[JobReport]:
        self._new.plan_layout(lambda: Layout.for_bars(self._old.bars.read()))
        self._new.ensure_tables()
        run_info = datetime.now(UTC), is_final
        copy_tasks = [
            partial(self._copy_facts, *table_pair, run_info)
            for table_pair in zip(self._old.facts, self._new.facts)
        ]
        jobs = zip(self._new.tables, [*copy_tasks, self._copy_dimension], strict=True)
        return run_in_parallel(self._spark, *(partial(attempt, *job) for job in jobs))

    def _copy_facts(
        self, source: FactTable, target: FactTable, run_info: tuple[datetime, bool]
    ) -> JobReport:
        """Copy, verify and log a fact table's out-of-sync months.

        Source versions are captured first, so a month modified during this pass is picked up again by the next.
        """
        source_versions = source.month_versions()
        target_versions = target.month_versions()
        write_counts = Counter()
        for months in batched(
            self._due_months(source, source_versions, target_versions),
            self._months_per_step,
        ):
            missing_months = set(months) - target_versions.keys()
            change_counts = _copy_full_months(
                source, target, missing_months
            ) + _copy_changes(source, target, set(months) - missing_months)
            _verify_copy(source, target, months)
            counts_by_month, copied_versions = Counter(), target.month_versions(months)
            for (day, change_type), count in change_counts.items():
                counts_by_month[format_month_key(day), change_type] += count
                write_counts[day] += count * (change_type != "removed")
            self.log.add(
                (
                    *run_info,
                    source.name,
                    month,
                    source_versions.get(month),
                    copied_versions.get(month),
                )
                + tuple(
                    counts_by_month[month, change_type] for change_type in CHANGE_TYPES
                )
                for month in months
            )
        return log_report(JobReport(source.name, +write_counts))

    def _due_months(
        self,
        table: Table,
        source_versions: dict[str, str],
        target_versions: dict[str, str],
    ) -> list[str]:
        """Return the months whose current pair of source and target versions is not in the log.

        Versions are prefixed with their month, so a pair identifies the month. The placeholder partition
        that holds an empty table's schema is not a month and is excluded.
        """
        months = (source_versions.keys() | target_versions.keys()) - {
            table.partitioning[2]
        }
        if not months or not self.log.exists():
            return sorted(months)
        is_current = (F.col("table_name") == table.name) & F.col("old_version").isin(
            list(source_versions.values())
        )
        synced_versions = set(
            map(
                tuple,
                self.log.read()
                .filter(is_current)
                .select("old_version", "new_version")
                .collect(),
            )
        )
        return sorted(
            month
            for month in months
            if (source_versions.get(month), target_versions.get(month))
            not in synced_versions
        )

    def _copy_dimension(self) -> JobReport:
        source = self._old.metadata
        target = self._new.metadata
        write_counts: WriteCounts = Counter()
        if find_changed_buckets(source, target):
            with ScratchDir(self._spark) as scratch:
                rows, write_counts = target.save_batch(source.read(), scratch)
                target.folder.overwrite(rows)
            _verify_copy(source, target)
        return log_report(JobReport(source.name, write_counts))


def _copy_full_months(
    source: FactTable, target: FactTable, months: set[str]
) -> Counter[tuple]:
    """Copy months missing from `target` without diffing, and return row counts by date and change type."""
    if not months:
        return Counter()
    rows = source.read_months(months)
    counts, _ = run_in_parallel(
        source.spark, rows.groupBy("date").count().collect, partial(target.insert, rows)
    )
    return Counter({(day, "added"): count for day, count in counts})


def _copy_changes(
    source: FactTable, target: FactTable, months: set[str]
) -> Counter[tuple]:
    """Apply the row-level diff for `months` to `target`, and return row counts by date and change type.

    Even if the source rewrote a whole month for one bar, the target rewrites only that bar's code range.
    """
    if not months:
        return Counter()
    with ScratchDir(source.spark) as scratch:
        changes, counts, _ = materialize_with_counts(
            diff_rows(target, source, months), scratch, [F.col("date"), F.col("change")]
        )
        if counts:
            target.revise(
                changes.filter("change <> 'removed'").select(*target.spec.columns),
                changes.filter("change = 'removed'"),
            )
    return counts


def _verify_copy(
    source: Table, target: Table, months: tuple[str, ...] | None = None
) -> None:
    if changed_buckets := find_changed_buckets(source, target, months):
        mismatched_partitions = sorted(
            {bucket.partition("/")[0] for bucket in changed_buckets}
        )
        raise CopyMismatchError(
            f"The copy of {source.name} differs from its original in {', '.join(mismatched_partitions)}."
        )
