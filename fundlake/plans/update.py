"""End-of-day entry point: update all six tables for one trading day and export them."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future, wait
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fundlake.functions.symbols import is_raw_code
from fundlake.operators.calendar import TradeDays, latest_trading_day
from fundlake.plans import daily
from fundlake.plans.metadata import load_metadata
from fundlake.plans.outcome import JobReport, attempt, log_run
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.scratch import materialize
from fundlake.session import submit_in_background, run_in_parallel
from fundlake.sources.landing import Landing
from fundlake.sources.listings import get_tradable_codes
from fundlake.sources.requests import filter_daily_requests, get_requested_dates
from fundlake.warehouse.export import Export, ExportResult
from fundlake.warehouse.staging import ReplayResult
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import Table


@dataclass(frozen=True)
class UpdateResult:
    """The result of a daily update run."""

    trade_date: date
    replay: ReplayResult
    reports: list[JobReport]
    exports: list[ExportResult]

    @property
    def success(self) -> bool:
        exports_ok = not any(export.error for export in self.exports)
        return (
            exports_ok
            and not self.replay.failed_batches
            and all(report.success for report in self.reports)
        )


def run_daily_update(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    export_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> UpdateResult:
    """Load the latest trading day on or shortly before `run_date`. The load is idempotent.

    Missing tables are created first, and the run aborts if that fails. Batches that earlier runs failed
    to write are then replayed. From there on, failures are isolated per table. If an export already
    exists, only the files for symbols written by this run are replaced.
    """
    spark = warehouse.spark
    start_time = time.monotonic()
    export = export_dir and Export(warehouse, export_dir)

    def prepare_warehouse() -> ReplayResult:
        warehouse.ensure_tables()
        return warehouse.replay_staged()

    def resolve_trade_date() -> tuple[date, TradeDays]:
        day = latest_trading_day(landing.calendar, run_date)
        return day, TradeDays.among([day], landing.calendar)

    with warehouse.exclusive():
        replay, (trade_date, days) = run_in_parallel(
            spark, prepare_warehouse, resolve_trade_date
        )
        exported_tables = export.current_tables() if export else []
        fact_reports, metadata_report = run_in_parallel(
            spark,
            lambda: load_fact_tables(warehouse, landing, days, scope),
            lambda: attempt(
                warehouse.metadata,
                lambda: load_metadata(warehouse, landing, scope.fund_prefixes),
            ),
        )
        reports = [*fact_reports, metadata_report]
        changes = {
            table: report.rows
            for table, report in zip(warehouse.tables, reports)
            if table in exported_tables
        }
        exports, _ = run_in_parallel(
            spark,
            lambda: export.refresh(changes) if export else [],
            lambda: log_run(warehouse, "daily_update", start_time, reports, trade_date),
        )
    return UpdateResult(trade_date, replay, reports, exports)


def load_fact_tables(
    warehouse: Warehouse,
    landing: Landing,
    days: TradeDays,
    scope: Scope = DEFAULT_SCOPE,
    nav_days: Iterable[date] = (),
) -> list[JobReport]:
    """Run the five daily jobs and return reports for bars, index bars, factors, NAVs and premiums, in that order.

    The jobs run in parallel, except that premiums wait for bars and NAVs. Premiums are computed for
    the days on which quotes were requested. `nav_days` is passed to `load_navs` as extra days to check.
    """
    spark = warehouse.spark
    tracked_indices = scope.tracked_indices

    def submit(table: Table, job: Callable[[], JobReport]) -> Future:
        return submit_in_background(spark, lambda: attempt(table, job))

    funds = submit_in_background(
        spark, lambda: _funds_to_load(warehouse, landing, scope)
    )
    quote_dates = submit_in_background(
        spark, lambda: get_requested_dates(filter_daily_requests(landing.quotes, days))
    )
    bars = submit(
        warehouse.bars,
        lambda: daily.load_fund_bars(warehouse, landing, days, funds.result(), scope),
    )
    indices = submit(
        warehouse.index_bars,
        lambda: daily.load_index_bars(warehouse, landing, days, tracked_indices),
    )
    factors = submit(
        warehouse.factors,
        lambda: daily.load_factors(warehouse, landing, days, funds.result()),
    )
    navs = submit(
        warehouse.navs,
        lambda: daily.load_navs(warehouse, landing, days, funds.result(), nav_days),
    )
    wait([bars, navs])
    premiums = submit(
        warehouse.premiums, lambda: daily.load_premiums(warehouse, quote_dates.result())
    )
    return [future.result() for future in (bars, indices, factors, navs, premiums)]


def _funds_to_load(warehouse: Warehouse, landing: Landing, scope: Scope) -> DataFrame:
    funds = daily.stored_funds(warehouse)
    if (
        scope.start_from_listings
        and funds.isEmpty()
        and warehouse.bars.read().isEmpty()
    ):
        return materialize(
            get_tradable_codes(landing.listings, scope.fund_prefixes).filter(
                is_raw_code("code")
            )
        )
    return funds
