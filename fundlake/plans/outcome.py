"""Job reports, data quality metrics and run logging for the entry points."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.counting import materialize_with_counts
from fundlake.operators.quality import RULES, WARNINGS
from fundlake.operators.worklists import count_fund_outcomes
from fundlake.scratch import ScratchDir
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import Table, WriteCounts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityMetrics:
    """Data quality metrics for a job. Every input row is counted as passed, dropped or superseded.

    `lost_days` lists the dates whose input rows were all dropped before the price limit check.
    """

    input_count: int = 0
    passed: WriteCounts = field(default_factory=Counter)
    drops: Mapping[str, int] = field(default_factory=dict)
    warnings: Mapping[str, int] = field(default_factory=dict)
    lost_days: Sequence[date] = ()

    @property
    def drop_count(self) -> int:
        return sum(self.drops.values())

    @property
    def superseded(self) -> int:
        """Number of rows removed by deduplication in favor of a later record with the same key."""
        return self.input_count - self.passed.total() - self.drop_count

    @property
    def clean_count(self) -> int:
        """Number of rows that reached the price limit check, whether or not they passed it."""
        return self.passed.total() + self.drops.get("V1", 0)


def materialize_validated_batch(
    batch_df: DataFrame,
) -> tuple[DataFrame, QualityMetrics]:
    """Materialize a validated batch and return it with its quality metrics.

    The metrics are observed during the write, so the batch is computed only once.
    They match the totals of `summarize_quality` grouped by date.
    """
    sum_exprs = (
        "sum(tally.deliveries) AS deliveries",
        "sum(if(rule LIKE 'C%', 0, tally.w2)) AS w2",
    )
    group_cols = [
        F.col(name) for name in ("date", "rule", "tally.zero_amount", "tally.w1")
    ]
    materialized_df, counts, totals = materialize_with_counts(
        batch_df, ScratchDir(batch_df.sparkSession), group_cols, *map(F.expr, sum_exprs)
    )
    passed = Counter()
    drops = dict.fromkeys(RULES, 0)
    mismatches = Counter()
    days_with_amounts = set()
    clean_days = set()
    for (day, rule, zero_amount, w1), count in counts.items():
        if rule is None:
            passed[day] += count
        else:
            drops[rule] += count
        if rule in (None, "V1"):
            clean_days.add(day)
        if rule is None or not rule.startswith("C"):
            mismatches[day] += count * (w1 or 0)
            days_with_amounts.update(() if zero_amount else (day,))
    warnings = dict(
        zip(
            WARNINGS,
            (sum(mismatches[day] for day in days_with_amounts), totals["w2"] or 0),
        )
    )
    lost_days = sorted({day for day, *_ in counts if day} - clean_days)
    return materialized_df, QualityMetrics(
        totals["deliveries"] or 0, passed, drops, warnings, lost_days
    )


@dataclass(frozen=True)
class FundCounts:
    """A job's fund counts by outcome (already finished, loaded or failed with no rows), plus the first failed codes."""

    funds: int = 0
    finished: int = 0
    loaded: int = 0
    failed: int = 0
    failed_codes: Sequence[str] = ()

    @classmethod
    def of(cls, funds_df: DataFrame) -> FundCounts:
        return cls(**count_fund_outcomes(funds_df).first().asDict())


@dataclass(frozen=True)
class JobReport:
    """Result of loading one table. `rows` holds the written rows and is readable until the application exits."""

    table_name: str
    written: WriteCounts = field(default_factory=Counter)
    rows: DataFrame | None = None
    quality: QualityMetrics = field(default_factory=QualityMetrics)
    funds: FundCounts = field(default_factory=FundCounts)
    error: str | None = None
    failed_days: Sequence[date] = ()
    elapsed_seconds: float = 0.0

    @property
    def record_count(self) -> int:
        return self.written.total()

    @property
    def success(self) -> bool:
        return self.failure is None

    @property
    def failure(self) -> str | None:
        if self.failed_days:
            return f"Every bar was rejected on {', '.join(map(str, self.failed_days))}."
        return self.error

    def succeeded_on(self, day: date) -> bool:
        return self.error is None and day not in self.failed_days

    def __str__(self) -> str:
        parts = [f"{self.table_name}: {self.record_count} rows written"]
        for label, counts in (
            ("dropped", self.quality.drops),
            ("warnings", self.quality.warnings),
        ):
            if summary := " ".join(
                f"{rule}={count}" for rule, count in counts.items() if count
            ):
                parts.append(f"{label} {summary}")
        if self.quality.superseded:
            parts.append(
                f"{self.quality.superseded} of {self.quality.input_count} delivered rows superseded"
            )
        if self.funds.failed:
            parts.append(
                f"{self.funds.failed} instruments lack rows, first {' '.join(self.funds.failed_codes)}"
            )
        if not self.success:
            parts.append(f"FAILED: {self.failure}")
        return "; ".join(parts)


def log_report(report: JobReport) -> JobReport:
    """Log a job report and return it unchanged."""
    log.log(logging.INFO if report.success else logging.ERROR, "%s", report)
    return report


def attempt(table: Table, job: Callable[[], JobReport]) -> JobReport:
    """Run and time a job, converting any exception to a failed report so jobs for other tables can continue."""
    start_time = time.monotonic()
    try:
        report = job()
    except Exception as error:
        log.exception("The job for %s failed.", table.name)
        report = JobReport(table.name, error=f"{type(error).__name__}: {error}")
    return replace(report, elapsed_seconds=time.monotonic() - start_time)


def log_run(
    warehouse: Warehouse,
    entry_point: str,
    start_time: float,
    reports: Iterable[JobReport],
    trade_date: date | None = None,
) -> None:
    """Append one row per report to the warehouse's run log. `start_time` must come from `time.monotonic()`."""
    run_fields = (datetime.now(UTC), entry_point, trade_date)
    run_seconds = time.monotonic() - start_time
    rows = [
        (
            *run_fields,
            report.table_name,
            report.success,
            report.record_count,
            report.quality.drop_count,
            report.funds.finished,
            report.funds.failed,
            report.failure,
            report.elapsed_seconds,
            report.quality.input_count,
            run_seconds,
        )
        for report in reports
    ]
    warehouse.run_log.add(rows)
