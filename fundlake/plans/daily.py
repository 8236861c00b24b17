"""Daily incremental loads for the five fact tables.

Each load processes any number of trade dates in a single pass and ignores non-trading days.
When a request has multiple responses, the first one containing a bar is used, so retries
recover from failures and duplicate responses have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates
from fundlake.functions.symbols import code_of_dotted, code_of_symbol
from fundlake.operators.amounts import with_feed_amount
from fundlake.operators.bars import (
    QUOTE_COLUMNS,
    validate_daily_quotes,
    with_calendar_preclose,
)
from fundlake.operators.calendar import TradeDays, collect_distinct_dates
from fundlake.operators.factors import daily_factors
from fundlake.operators.quality import accepted, validate_rows
from fundlake.operators.standardize import (
    to_load_batch,
    select_valid_rows,
    drop_superseded,
)
from fundlake.operators.versions import earliest, latest
from fundlake.operators.worklists import (
    filter_by_codes,
    distinct_codes,
    fetchable_codes,
)
from fundlake.plans.loading import (
    load_batch,
    load_rows,
    quarantine_rejects,
    store_batch,
    store_premiums,
)
from fundlake.plans.outcome import (
    FundCounts,
    JobReport,
    log_report,
    materialize_validated_batch,
)
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.schemas import ETF_DAILY, ETF_NAV, INDEX_DAILY
from fundlake.scratch import materialize
from fundlake.session import run_in_parallel, create_local_df
from fundlake.sources.landing import Landing
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_first_bars, filter_unadjusted
from fundlake.sources.requests import (
    filter_daily_requests,
    filter_funds,
    filter_indices,
)
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import ANY_SYMBOL, FactTable

_KEY = ["symbol", "date"]


def stored_funds(warehouse: Warehouse) -> DataFrame:
    """Return the codes of the funds in the bar table, which the daily jobs load by default."""
    return fetchable_codes(warehouse.roster.symbols())


def validate_new_bars(
    payloads: DataFrame,
    stored_bars: DataFrame,
    days: TradeDays,
    funds: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Validate the bars to write for `funds` on `days`. `stored_bars` must cover `days.and_previous()`."""
    responses = filter_funds(
        filter_by_codes(
            filter_unadjusted(filter_daily_requests(payloads, days.and_previous())),
            funds,
        )
    )
    quotes = (latest if scope.reload_bars else earliest)(
        decode_first_bars(responses), _KEY, values=QUOTE_COLUMNS
    )
    retained_bars = (
        stored_bars.filter(~in_dates("date", days))
        if scope.reload_bars
        else stored_bars
    )
    new_bars = with_calendar_preclose(quotes, retained_bars, days).filter(
        "NOT is_stored"
    )
    return validate_daily_quotes(new_bars, scope.wide_band_prefixes)


def validate_index_bars(
    payloads: DataFrame, days: TradeDays, tracked_indices: Iterable[str] | None = None
) -> DataFrame:
    """Validate the first bar received for each index and date."""
    responses = filter_indices(
        filter_unadjusted(filter_daily_requests(payloads, days)), tracked_indices
    )
    return validate_rows(
        earliest(decode_first_bars(responses), _KEY, values=QUOTE_COLUMNS).withColumn(
            "amount", F.lit(0.0)
        )
    )


def load_fund_bars(
    warehouse: Warehouse,
    landing: Landing,
    dates: Iterable[date],
    funds: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> JobReport:
    """Insert new fund bars, enriched with previous close, price limits and turnover.

    With `scope.reload_bars`, stored bars are replaced by the latest version received, if it passes validation.
    A day on which every new bar is rejected is reported as failed; the other days are still written.
    """
    job = "daily_etf_bars"
    table = warehouse.bars
    days = TradeDays.among(dates, landing.calendar)

    def prepare_bars(funds: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        stored_bars = materialize(
            table.read_days(days.and_previous()).select(*_KEY, "close")
        )
        return (
            funds,
            stored_bars,
            to_load_batch(
                validate_new_bars(landing.quotes, stored_bars, days, funds, scope),
                ETF_DAILY,
            ),
        )

    (funds, stored_bars, bars), _ = run_in_parallel(
        warehouse.spark,
        lambda: prepare_bars(stored_funds(warehouse) if funds is None else funds),
        lambda: warehouse.feed_amounts.catch_up(landing, min(days, default=date.max)),
    )
    # Add turnover after validation: the rules apply to the quote vendor's bar, not the second vendor's amount.
    batch, quality = materialize_validated_batch(
        with_feed_amount(bars, warehouse.feed_amounts.on(days))
    )
    failed_days = _failed_days(warehouse, job, batch, quality.lost_days)
    report, coverage = run_in_parallel(
        warehouse.spark,
        lambda: store_batch(
            warehouse,
            table,
            job,
            batch,
            quality,
            ANY_SYMBOL if scope.reload_bars else None,
        ),
        lambda: _compute_coverage(stored_bars, days, funds, accepted(batch)),
    )
    return log_report(replace(report, funds=coverage, failed_days=failed_days))


def load_index_bars(
    warehouse: Warehouse,
    landing: Landing,
    dates: Iterable[date],
    tracked_indices: Sequence[str] | None = None,
) -> JobReport:
    """Insert new bars for `tracked_indices` (dotted codes), defaulting to all indices in the landing zone.

    Bars with existing keys are also validated, so a rerun reports the same outcome for each day.
    """
    table = warehouse.index_bars
    days = TradeDays.among(dates, landing.calendar)
    batch, quality = materialize_validated_batch(
        to_load_batch(
            validate_index_bars(landing.quotes, days, tracked_indices), INDEX_DAILY
        )
    )
    stored_bars = table.read_days(days)
    expected_codes = _expected_indices(table, landing, days, tracked_indices)
    new_bars = select_valid_rows(batch, INDEX_DAILY).join(
        stored_bars, _KEY, "left_anti"
    )
    report, coverage, _ = run_in_parallel(
        warehouse.spark,
        lambda: load_rows(warehouse, table, new_bars, overlap=None),
        lambda: _compute_coverage(stored_bars, days, expected_codes, new_bars),
        lambda: quarantine_rejects(warehouse, "daily_index_bars", batch, quality),
    )
    return log_report(
        replace(report, quality=quality, funds=coverage, failed_days=quality.lost_days)
    )


def load_factors(
    warehouse: Warehouse,
    landing: Landing,
    dates: Iterable[date],
    funds: DataFrame | None = None,
) -> JobReport:
    """Insert the adjustment factors that are not stored yet."""
    days = TradeDays.among(dates, landing.calendar)
    funds = stored_funds(warehouse) if funds is None else funds
    factors = daily_factors(
        decode_first_bars(
            filter_funds(
                filter_by_codes(filter_daily_requests(landing.quotes, days), funds)
            )
        )
    )
    stored_factors = warehouse.factors.read_days(days)
    report = load_rows(
        warehouse,
        warehouse.factors,
        factors.join(stored_factors, _KEY, "left_anti"),
        overlap=None,
    )
    return log_report(
        replace(
            report, funds=_compute_coverage(stored_factors, days, funds, report.rows)
        )
    )


def load_navs(
    warehouse: Warehouse,
    landing: Landing,
    dates: Iterable[date],
    funds: DataFrame | None = None,
    extra_request_dates: Iterable[date] = (),
) -> JobReport:
    """Upsert the NAVs received for `dates`, keyed by their own NAV date and keeping the latest version.

    A response may restate another day's NAV. Responses for the trade dates in `extra_request_dates` are
    also scanned for restatements, so the result does not depend on which days are loaded together.
    """
    days = TradeDays.among(dates, landing.calendar)
    funds = stored_funds(warehouse) if funds is None else funds
    navs = validate_rows(
        extract_nav_rows(
            filter_by_codes(
                filter_daily_requests(landing.nav_pages, {*days, *extra_request_dates}),
                funds,
            )
        )
    )
    batch = drop_superseded(to_load_batch(navs, ETF_NAV, "start_date"))
    navs_to_load = batch.filter(in_dates("start_date", days) | in_dates("date", days))
    report = load_batch(warehouse, warehouse.navs, "daily_nav", navs_to_load)
    return log_report(
        replace(
            report,
            funds=_compute_coverage(
                warehouse.navs.read_days(days), days, funds, report.rows
            ),
        )
    )


def load_premiums(warehouse: Warehouse, dates: Iterable[date]) -> JobReport:
    """Upsert the premiums for `dates` from the stored bars and NAVs, regardless of when those were written."""
    days = set(dates)
    return store_premiums(
        warehouse, warehouse.bars.read_days(days), warehouse.navs.read_days(days)
    )


def _failed_days(
    warehouse: Warehouse, job: str, batch: DataFrame, lost_days: Sequence[date]
) -> list[date]:
    """Return the `lost_days` that have newly rejected bars or no stored bars.

    A rerun sees only previously rejected bars, which must not fail a day that already has stored bars.
    """
    if not lost_days:
        return []
    stored_days = collect_distinct_dates(warehouse.bars.read_days(lost_days))
    newly_rejected_days = collect_distinct_dates(
        warehouse.quarantine.unrecorded(job, batch).selectExpr("date(date) AS date")
    )
    return [
        day for day in lost_days if day in newly_rejected_days or day not in stored_days
    ]


def _expected_indices(
    table: FactTable,
    landing: Landing,
    days: TradeDays,
    tracked_indices: Sequence[str] | None,
) -> DataFrame:
    """Return the raw codes of the indices expected to have bars.

    Without `tracked_indices`, use those requested for `days` or stored for `days.and_previous()`.
    """
    if tracked_indices is not None:
        return create_local_df(table.spark, zip(tracked_indices), "code string").select(
            code_of_dotted("code").alias("code")
        )
    requested_symbols = filter_indices(
        filter_daily_requests(landing.quotes, days)
    ).select("symbol")
    return distinct_codes(
        requested_symbols.union(table.read_days(days.and_previous()).select("symbol"))
    )


def _compute_coverage(
    stored: DataFrame, days: TradeDays, funds: DataFrame, written: DataFrame
) -> FundCounts:
    """Count instruments by load status. An instrument fails if any day has neither a `stored` nor a `written` row."""
    if not days:
        return FundCounts()
    rows = stored.select(*_KEY, F.lit(False).alias("new")).union(
        written.select(*_KEY, F.lit(True))
    )
    date_col = F.when(in_dates("date", days), F.col("date")).alias("date")
    fund_dates = rows.select(
        code_of_symbol("symbol").alias("code"),
        date_col,
        "new",
        F.lit(False).alias("wanted"),
    )
    per_fund = (
        fund_dates.union(funds.selectExpr("code", "NULL", "false", "true"))
        .groupBy("code")
        .agg(
            F.expr("bool_or(wanted) AS wanted"),
            F.expr("bool_or(new) AS new"),
            F.expr(f"size(collect_set(date)) = {len(days)} AS loaded"),
        )
    )
    return FundCounts.of(
        per_fund.filter("wanted").withColumn("finished", F.expr("loaded AND NOT new"))
    )
