"""Entry point for scheduled runs: process a date range and resume after an interruption.

Runs are triggered externally by cron or an orchestrator. This module uses the warehouse's day log
to determine which days are still pending.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates, in_date_range
from fundlake.operators.calendar import TradeDays
from fundlake.operators.versions import latest
from fundlake.plans.outcome import JobReport, log_run
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.plans.update import load_fact_tables
from fundlake.session import run_in_parallel, create_local_df
from fundlake.sources.landing import Landing
from fundlake.sources.requests import filter_daily_requests, get_requested_dates
from fundlake.warehouse.store import DAY_LOG_SCHEMA, DAY_STARTS_SCHEMA, Warehouse
from fundlake.warehouse.tables import FactTable

_OUTCOME_COLUMNS = (
    "ran",
    "success",
    "etf_rows",
    "index_rows",
    "factor_rows",
    "nav_rows",
    "premium_rows",
)

# Row counts keyed by (date, table name).
_RowCounts = Counter[tuple[date, str]]


def run_schedule(
    warehouse: Warehouse,
    landing: Landing,
    first_date: date,
    last_date: date,
    days_per_step: int | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Load the five fact tables for the trading days in the inclusive date range and return `day_outcomes`.

    A day is skipped if it already succeeded and no new responses have landed for it. By default, all pending
    days are loaded in one pass, since each pass scans the feeds. Set `days_per_step` to checkpoint more often
    and lose less work on interruption. Raises `WarehouseBusy` if another run is active.
    """
    spark = warehouse.spark
    calendar_days = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    nav_requests_df = landing.nav_pages.filter(F.col("start_date") >= first_date)
    with warehouse.exclusive():
        trading_days, nav_days, response_counts, successful_entries, _ = (
            run_in_parallel(
                spark,
                lambda: TradeDays.among(calendar_days, landing.calendar),
                lambda: TradeDays.among(
                    get_requested_dates(nav_requests_df), landing.calendar
                ),
                lambda: _count_landed_responses(landing, first_date, last_date),
                lambda: _latest_day_log_entries(warehouse, first_date, last_date)
                .filter("success")
                .collect(),
                warehouse.ensure_tables,
            )
        )
        completed_days = {
            entry.date
            for entry in successful_entries
            if entry.date not in trading_days
            or entry.answers == response_counts[entry.date]
        }
        warehouse.replay_staged()
        for step_days in batched(
            (day for day in calendar_days if day not in completed_days),
            days_per_step or max(len(calendar_days), 1),
        ):
            start_time, load_days = time.monotonic(), trading_days.only(step_days)
            baseline_counts = _baseline_row_counts(warehouse, load_days)
            reports = (
                load_fact_tables(warehouse, landing, load_days, scope, nav_days)
                if load_days
                else []
            )
            log_run(
                warehouse, "schedule", start_time, reports, max(load_days, default=None)
            )
            _log_days(
                warehouse,
                step_days,
                load_days,
                reports,
                _count_rows_by_day(warehouse, load_days) - baseline_counts,
                response_counts,
            )
    return day_outcomes(warehouse, first_date, last_date)


def day_outcomes(warehouse: Warehouse, first_date: date, last_date: date) -> DataFrame:
    """Return each logged day's latest `ran` and `success` flags and the number of rows loaded into each table."""
    return _latest_day_log_entries(warehouse, first_date, last_date).select(
        "date", *_OUTCOME_COLUMNS
    )


def _latest_day_log_entries(
    warehouse: Warehouse, first_date: date, last_date: date
) -> DataFrame:
    return latest(
        warehouse.day_log.read().filter(in_date_range("date", first_date, last_date)),
        ["date"],
        ["run_at"],
    )


def _count_landed_responses(
    landing: Landing, first_date: date, last_date: date
) -> Counter[date]:
    quotes_df, navs_df = (
        filter_daily_requests(feed).select("start_date")
        for feed in (landing.quotes, landing.nav_pages)
    )
    counts_df = (
        quotes_df.union(navs_df)
        .filter(in_date_range("start_date", first_date, last_date))
        .groupBy("start_date")
        .count()
    )
    return Counter(dict(counts_df.collect()))


def _insert_only_tables(warehouse: Warehouse) -> tuple[FactTable, ...]:
    """Return the tables whose jobs skip existing keys.

    A retry of these jobs does not report rows loaded by earlier attempts. The other jobs rewrite their rows.
    """
    return warehouse.bars, warehouse.index_bars, warehouse.factors


def _count_rows_by_day(warehouse: Warehouse, days: TradeDays) -> _RowCounts:
    tables = _insert_only_tables(warehouse)
    table_dfs = (
        table.read_days(days).select("date", F.lit(table.name).alias("name"))
        for table in tables
    )
    counts = (
        reduce(DataFrame.union, table_dfs).groupBy("date", "name").count().collect()
    )
    return Counter({(day, name): count for day, name, count in counts})


def _baseline_row_counts(warehouse: Warehouse, days: TradeDays) -> _RowCounts:
    """Return the row counts from before each day's first load attempt, saving any not yet recorded.

    Baselines are saved before loading so the reported counts do not depend on where a run was interrupted.
    """
    saved_df = warehouse.day_starts.read().filter(in_dates("date", days))
    saved_rows, current_counts = run_in_parallel(
        warehouse.spark, saved_df.collect, lambda: _count_rows_by_day(warehouse, days)
    )
    saved_counts = {(day, name): count for day, name, count in saved_rows}
    keys = [
        (day, table.name) for day in days for table in _insert_only_tables(warehouse)
    ]
    if new_rows := [
        (*key, current_counts[key]) for key in keys if key not in saved_counts
    ]:
        warehouse.day_starts.append(
            create_local_df(warehouse.spark, new_rows, DAY_STARTS_SCHEMA)
        )
    return Counter({key: saved_counts.get(key, current_counts[key]) for key in keys})


def _log_days(
    warehouse: Warehouse,
    step_days: Sequence[date],
    trading_days: TradeDays,
    reports: Sequence[JobReport],
    inserted_counts: _RowCounts,
    response_counts: Mapping[date, int],
) -> None:
    now = datetime.now(UTC)
    insert_only_names = {table.name for table in _insert_only_tables(warehouse)}

    def build_entry(day: date) -> tuple:
        if day not in trading_days:
            return now, day, False, True, *(0 for _ in warehouse.facts), None
        counts = (
            (
                inserted_counts[day, report.table_name]
                if report.table_name in insert_only_names
                else report.written[day]
            )
            for report in reports
        )
        return (
            now,
            day,
            True,
            all(report.succeeded_on(day) for report in reports),
            *counts,
            response_counts[day],
        )

    warehouse.day_log.append(
        create_local_df(warehouse.spark, map(build_entry, step_days), DAY_LOG_SCHEMA)
    )
