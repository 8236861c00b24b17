"""Load jobs for tabular feeds. They take typed rows (`sources.tabular`) with an ingestion order column, `seq`."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.premium import premiums
from fundlake.operators.quality import accepted, validate_rows, validate_fund_bars
from fundlake.operators.standardize import (
    to_load_batch,
    standard_index_bars,
    drop_superseded,
)
from fundlake.operators.versions import latest
from fundlake.plans.loading import load_batch
from fundlake.plans.outcome import JobReport, attempt, log_run, log_report
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.schemas import ADJUST_FACTOR, ETF_DAILY, ETF_NAV, INDEX_DAILY, TableSpec
from fundlake.scratch import materialize
from fundlake.session import run_in_parallel
from fundlake.sources.bar_files import read_bar_files
from fundlake.sources.landing import Landing
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.tabular import parse_fund_bars, parse_index_bars, parse_rows
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import Table

# Quarantine job name for the bar feed. All jobs that read the feed share it, so a rejected row is recorded once.
BAR_FEED = "tabular_bars"


class NoValidRowsError(RuntimeError):
    """Raised when no rows pass validation, which suggests a broken feed rather than individual bad rows."""


def run_tabular_loads(
    warehouse: Warehouse, landing: Landing, scope: Scope = DEFAULT_SCOPE
) -> list[JobReport]:
    """Load the string-typed fund bar, index bar and factor feeds in parallel, and log the run."""
    start_time = time.monotonic()
    jobs = {
        warehouse.bars: lambda: load_fund_table(
            warehouse, parse_fund_bars(landing.tabular_bars), scope=scope
        ),
        warehouse.index_bars: lambda: load_index_table(
            warehouse, parse_index_bars(landing.tabular_bars)
        ),
        warehouse.factors: lambda: load_factor_table(
            warehouse, parse_rows(landing.tabular_factors)
        ),
    }
    with warehouse.exclusive():
        warehouse.replay_staged()
        reports = run_in_parallel(
            warehouse.spark,
            *(partial(attempt, table, job) for table, job in jobs.items()),
        )
        log_run(warehouse, "tabular_loads", start_time, reports)
    return reports


def run_file_load(
    warehouse: Warehouse,
    csv_dir: str,
    multiline: bool = True,
    scope: Scope = DEFAULT_SCOPE,
) -> JobReport:
    """Load fund bars from a directory of CSV files, and log the run.

    Rows without a `seq` are ordered by a content hash, which keeps deduplication deterministic
    across runs. Disabling `multiline` lets Spark split a large file across tasks.
    """
    start_time = time.monotonic()

    def load_files() -> JobReport:
        bars = read_bar_files(warehouse.spark, csv_dir, multiline)
        # `seq` is not unique across directories, so a content hash also distinguishes rejected rows.
        lineage_columns = {
            "seq": F.coalesce("seq", F.xxhash64(*bars.columns)),
            "pos": F.hash(*bars.columns),
        }
        return load_fund_table(
            warehouse, bars.withColumns(lineage_columns), "bar_files", scope
        )

    with warehouse.exclusive():
        warehouse.replay_staged()
        report = attempt(warehouse.bars, load_files)
        log_run(warehouse, "file_load", start_time, [report])
    return report


def load_fund_table(
    warehouse: Warehouse,
    bars: DataFrame,
    job_name: str = BAR_FEED,
    scope: Scope = DEFAULT_SCOPE,
) -> JobReport:
    """Apply all quality rules and upsert fund bars that already include the previous close, change and ST flag."""
    return _load_bars(
        warehouse,
        warehouse.bars,
        job_name,
        validate_fund_bars(bars, wide_prefixes=scope.wide_band_prefixes),
    )


def load_index_table(
    warehouse: Warehouse, bars: DataFrame, job_name: str = BAR_FEED
) -> JobReport:
    """Upsert index bars with their turnover."""
    return _load_bars(warehouse, warehouse.index_bars, job_name, validate_rows(bars))


def index_closes(tabular_bars: DataFrame) -> DataFrame:
    """Return the index closes that loading the string-typed feed would store, without writing anything."""
    bars = standard_index_bars(accepted(validate_rows(parse_index_bars(tabular_bars))))
    return latest(bars, INDEX_DAILY.keys, ["seq"], ["close"])


def load_factor_table(
    warehouse: Warehouse, factors: DataFrame, job_name: str = "tabular_factors"
) -> JobReport:
    """Upsert vendor-supplied adjustment factors. Only the symbol and date are validated."""
    batch = drop_superseded(to_load_batch(validate_rows(factors), ADJUST_FACTOR))
    return log_report(load_batch(warehouse, warehouse.factors, job_name, batch))


def compute_validated_premiums(
    warehouse: Warehouse, bars: DataFrame, nav_pages: DataFrame
) -> DataFrame:
    """Compute premiums directly from feed rows that pass all quality rules. Only the quarantine is written."""

    def clean_feed(
        job_name: str, validated: DataFrame, spec: TableSpec, value_column: str
    ) -> DataFrame:
        unused_columns = set(spec.columns) - {*spec.keys, value_column}
        batch = materialize(
            drop_superseded(to_load_batch(validated, spec).drop(*unused_columns)).drop(
                "tally"
            )
        )
        warehouse.quarantine.record(job_name, batch)
        return accepted(batch)

    valid_bars, valid_navs = run_in_parallel(
        warehouse.spark,
        lambda: clean_feed(BAR_FEED, validate_fund_bars(bars), ETF_DAILY, "close"),
        lambda: clean_feed(
            "nav_pages", validate_rows(extract_nav_rows(nav_pages)), ETF_NAV, "nav"
        ),
    )
    return premiums(valid_bars, valid_navs)


def _load_bars(
    warehouse: Warehouse, table: Table, job_name: str, validated: DataFrame
) -> JobReport:
    report = load_batch(
        warehouse,
        table,
        job_name,
        drop_superseded(to_load_batch(validated, table.spec)),
    )
    if not report.quality.clean_count:
        raise NoValidRowsError(f"No row passed cleaning. {report}")
    return log_report(report)
