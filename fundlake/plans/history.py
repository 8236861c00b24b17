"""Backfill all six tables from the responses to history requests.

Fund bar, factor and NAV loads are resumable. Once a fund's batch is written, the fund is
checkpointed in the ledger under the table's name and skipped on restart. A fund that produces
no rows is reported but not checkpointed, so the next run retries it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import Future, wait
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_date_range
from fundlake.operators.bars import HISTORY_START, QUOTE_COLUMNS, validate_quote_history
from fundlake.operators.factors import history_factors
from fundlake.operators.quality import accepted, validate_rows
from fundlake.operators.standardize import (
    to_load_batch,
    select_valid_rows,
    drop_superseded,
)
from fundlake.operators.worklists import (
    filter_by_codes,
    distinct_codes,
    finished_items,
    ledger_items,
    count_fund_outcomes,
    with_membership,
)
from fundlake.plans.loading import (
    load_batch,
    load_rows,
    quarantine_rejects,
    stored_premiums,
)
from fundlake.plans.metadata import load_metadata
from fundlake.plans.outcome import (
    JobReport,
    attempt,
    log_run,
    log_report,
    materialize_validated_batch,
)
from fundlake.plans.progress import Batching, BatchPlan, Worklist
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.schemas import ADJUST_FACTOR, ETF_DAILY, ETF_NAV, INDEX_DAILY
from fundlake.scratch import ScratchDir
from fundlake.session import estimated_bytes, submit_in_background, run_in_parallel
from fundlake.sources.landing import Landing
from fundlake.sources.listings import get_listed_codes
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_bars, filter_unadjusted
from fundlake.sources.requests import (
    filter_funds,
    filter_indices,
    filter_history_requests,
)
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable, Table


@dataclass(frozen=True)
class Span:
    """An inclusive range of dates to load, open-ended if `end` is omitted.

    Set a new `edition` to reload completed funds. The reload is resumable, like the initial load.
    """

    start: date = HISTORY_START
    end: date | None = None
    edition: str = ""

    @property
    def history_start(self) -> date:
        """The earliest valid date. Earlier rows are invalid, not just out of range."""
        return min(self.start, HISTORY_START)

    def ledger_job(self, table: Table) -> str:
        """Return a ledger job name specific to this range, so a partial load does not count as a full load."""
        if self == FULL_HISTORY:
            return table.name
        return f"{table.name} {self.start}..{self.end or ''} {self.edition}".strip()

    def covers(self) -> Column:
        return in_date_range("date", self.start, self.end or date.max)

    def requests(self, responses: DataFrame, with_past: bool = False) -> DataFrame:
        """Filter to the history responses needed for this range.

        `with_past` also keeps all earlier responses, to derive the first bar's previous close.
        """
        responses = filter_history_requests(responses)
        if self.start > HISTORY_START and not with_past:
            responses = responses.filter(F.col("end_date") >= self.start)
        return (
            responses.filter(F.col("start_date") <= self.end) if self.end else responses
        )

    def clip(self, validated: DataFrame) -> DataFrame:
        """Drop rows with valid dates outside the range. Rows with invalid dates are kept for quarantine."""
        return validated.filter(
            self.covers() | F.isnull("date") | (F.col("date") < self.history_start)
        )


FULL_HISTORY = Span()

# Maps a DataFrame of fund codes to all unadjusted bars received for those funds.
Decoder = Callable[[DataFrame], DataFrame]


def run_backfill(
    warehouse: Warehouse,
    landing: Landing,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
    batching: Batching = Batching(),
) -> list[JobReport]:
    """Load all six tables and return a report for each. Safe to interrupt after any write and restart."""
    start_time = time.monotonic()

    def submit_job(
        table: Table, job: Callable[..., JobReport], *args: object
    ) -> Future:
        return submit_in_background(
            warehouse.spark, lambda: attempt(table, lambda: job(warehouse, *args))
        )

    with warehouse.exclusive(), ScratchDir(warehouse.spark) as scratch:
        decode = _shared_decoder(warehouse, landing, span, scope, scratch)
        _plan_layout(warehouse, landing, scope, batching)
        warehouse.ensure_tables()
        # Replay staged batches first; in a later run they would overwrite the newer rows written by this one.
        warehouse.replay_staged()
        bars_future = submit_job(
            warehouse.bars, backfill_fund_bars, landing, span, scope, batching, decode
        )
        indices_future = submit_job(
            warehouse.index_bars, backfill_index_bars, landing, span, scope
        )
        factors_future = submit_job(
            warehouse.factors, backfill_factors, landing, span, scope, batching, decode
        )
        navs_future = submit_job(
            warehouse.navs, backfill_navs, landing, span, scope, batching
        )
        metadata_future = submit_job(
            warehouse.metadata,
            partial(load_metadata, required=False),
            landing,
            scope.fund_prefixes,
        )
        wait([bars_future, navs_future])
        premiums_future = submit_job(warehouse.premiums, rebuild_premiums)
        reports = [
            future.result()
            for future in (
                bars_future,
                indices_future,
                factors_future,
                navs_future,
                premiums_future,
                metadata_future,
            )
        ]
        log_run(warehouse, "history_backfill", start_time, reports)
    return reports


def backfill_fund_bars(
    warehouse: Warehouse,
    landing: Landing,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
    batching: Batching = Batching(),
    decode: Decoder | None = None,
) -> JobReport:
    """Upsert bars for pending funds. `amount` is 0 until the turnover repair has run."""
    job = _ResumableBackfill(warehouse, warehouse.bars, landing, span, scope, batching)
    return job.load_batch(
        "history_etf_bars", fund_bar_batch(landing, job.pending, span, scope, decode)
    )


def backfill_factors(
    warehouse: Warehouse,
    landing: Landing,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
    batching: Batching = Batching(),
    decode: Decoder | None = None,
) -> JobReport:
    """Upsert adjustment factors for pending funds."""
    job = _ResumableBackfill(
        warehouse, warehouse.factors, landing, span, scope, batching
    )
    return job.load_rows(_factors(landing, job.pending, span, decode))


def backfill_navs(
    warehouse: Warehouse,
    landing: Landing,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
    batching: Batching = Batching(),
) -> JobReport:
    """Upsert NAVs for pending funds from the available pages."""
    job = _ResumableBackfill(warehouse, warehouse.navs, landing, span, scope, batching)
    return job.load_batch("history_nav", nav_batch(landing, job.pending, span))


def backfill_index_bars(
    warehouse: Warehouse,
    landing: Landing,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
) -> JobReport:
    """Upsert index bars. There are few indices, so progress is not checkpointed in the ledger."""
    batch = index_bar_batch(landing, span, scope)
    return log_report(
        load_batch(warehouse, warehouse.index_bars, "history_index_bars", batch)
    )


def rebuild_premiums(warehouse: Warehouse) -> JobReport:
    """Upsert the premium for every stored bar that has a matching NAV."""
    with stored_premiums(warehouse) as rows:
        return log_report(load_rows(warehouse, warehouse.premiums, rows))


def preview_backfill(
    landing: Landing, ledger: DataFrame, span: Span = FULL_HISTORY
) -> DataFrame:
    """Dry-run each resumable job, counting the funds that are already complete, would load and would fail."""
    codes = get_listed_codes(landing.listings)
    row_builders = {
        ETF_DAILY.name: lambda pending: accepted(
            fund_bar_batch(landing, pending, span)
        ),
        ADJUST_FACTOR.name: lambda pending: _factors(landing, pending, span),
        ETF_NAV.name: lambda pending: accepted(nav_batch(landing, pending, span)),
    }
    job_counts = []
    for job, build_rows in row_builders.items():
        funds = with_membership(codes, finished_items(ledger, job), "finished")
        loaded_codes = distinct_codes(build_rows(funds.filter("NOT finished")))
        job_counts.append(
            count_fund_outcomes(with_membership(funds, loaded_codes, "loaded")).select(
                F.lit(job).alias("job"), "*"
            )
        )
    return reduce(DataFrame.unionByName, job_counts).withColumn(
        "failed_codes", F.array_join("failed_codes", ",")
    )


def fund_bar_batch(
    landing: Landing,
    codes: DataFrame,
    span: Span = FULL_HISTORY,
    scope: Scope = DEFAULT_SCOPE,
    decode: Decoder | None = None,
) -> DataFrame:
    decoded = decode(codes) if decode else _unadjusted_bars(landing, codes, span)
    validated = validate_quote_history(
        decoded, span.history_start, scope.validate_history, scope.wide_band_prefixes
    )
    return to_load_batch(span.clip(validated), ETF_DAILY)


def index_bar_batch(
    landing: Landing, span: Span = FULL_HISTORY, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    decoded = decode_bars(
        filter_indices(
            filter_unadjusted(span.requests(landing.quotes)), scope.tracked_indices
        )
    )
    bars = decoded.select(
        "symbol", "date", "date_text", *QUOTE_COLUMNS, F.lit(0.0).alias("amount")
    )
    return drop_superseded(
        to_load_batch(span.clip(validate_rows(bars, span.history_start)), INDEX_DAILY)
    )


def nav_batch(
    landing: Landing, codes: DataFrame, span: Span = FULL_HISTORY
) -> DataFrame:
    navs = extract_nav_rows(filter_by_codes(span.requests(landing.nav_pages), codes))
    return drop_superseded(
        to_load_batch(span.clip(validate_rows(navs, span.history_start)), ETF_NAV)
    )


def _factors(
    landing: Landing, codes: DataFrame, span: Span, decode: Decoder | None = None
) -> DataFrame:
    responses = filter_funds(filter_by_codes(span.requests(landing.quotes), codes))
    if decode:
        bars = decode_bars(responses.filter("fq_type <> ''")).unionByName(
            span.requests(decode(codes))
        )
    else:
        bars = decode_bars(responses)
    return history_factors(bars.filter(span.covers()))


def _unadjusted_bars(landing: Landing, codes: DataFrame, span: Span) -> DataFrame:
    return decode_bars(
        filter_funds(
            filter_by_codes(
                filter_unadjusted(span.requests(landing.quotes, with_past=True)), codes
            )
        )
    )


def _plan_layout(
    warehouse: Warehouse, landing: Landing, scope: Scope, batching: Batching
) -> None:
    """Size an empty warehouse's layout for this backfill. Bars take about half the bytes of all quote payloads."""

    def estimate_layout() -> Layout:
        codes = get_listed_codes(landing.listings, scope.fund_prefixes)
        return batching.layout(
            codes,
            (
                estimated_bytes(landing.quotes) // 2
                if landing.has("kline_payloads")
                else 0
            ),
        )

    if landing.has("listings"):
        warehouse.plan_layout(estimate_layout)


def _shared_decoder(
    warehouse: Warehouse,
    landing: Landing,
    span: Span,
    scope: Scope,
    scratch: ScratchDir,
) -> Decoder:
    """Return a decoder that parses unadjusted bars once for the bar and factor jobs, for funds pending in either."""

    def decode_pending() -> DataFrame:
        tables = warehouse.bars, warehouse.factors
        completed_bar_codes, completed_factor_codes = (
            warehouse.ledger.finished(span.ledger_job(table)) for table in tables
        )
        codes = get_listed_codes(landing.listings, scope.fund_prefixes).subtract(
            completed_bar_codes.intersect(completed_factor_codes)
        )
        return scratch.save(_unadjusted_bars(landing, codes, span))

    decode_future = submit_in_background(warehouse.spark, decode_pending)
    return lambda codes: filter_by_codes(decode_future.result(), codes)


class _ResumableBackfill:
    """A single-table backfill for the listed funds that are still `pending`."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: FactTable,
        landing: Landing,
        span: Span,
        scope: Scope,
        batching: Batching,
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._batching = batching
        _plan_layout(warehouse, landing, scope, batching)
        job = span.ledger_job(table)
        codes = get_listed_codes(landing.listings, scope.fund_prefixes)
        self._funds = submit_in_background(
            warehouse.spark, lambda: Worklist(warehouse, job, codes)
        )
        self.pending = codes.join(
            ledger_items(warehouse.ledger.read(), job), "code", "left_anti"
        )

    def load_rows(self, rows: DataFrame) -> JobReport:
        rows, write_counts = self._table.save_batch(rows, ScratchDir(rows.sparkSession))
        return log_report(self._plan(rows).commit(self._table, write_counts))

    def load_batch(self, quarantine_job: str, batch: DataFrame) -> JobReport:
        """Quarantine rejected rows before committing the valid ones, because completed funds are not reprocessed."""
        batch, quality = materialize_validated_batch(batch)
        plan, _ = run_in_parallel(
            batch.sparkSession,
            lambda: self._plan(select_valid_rows(batch, self._table.spec)),
            lambda: quarantine_rejects(self._warehouse, quarantine_job, batch, quality),
        )
        return log_report(
            replace(plan.commit(self._table, quality.passed), quality=quality)
        )

    def _plan(self, rows: DataFrame) -> BatchPlan:
        return BatchPlan(self._warehouse, self._funds.result(), rows, self._batching)
