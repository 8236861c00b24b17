"""Fill gaps in the stored bar history.

The backfill skips completed funds, and the evening update does not reprocess past days. A trading session
missed during an outage therefore stays missing, even if a later response or the other vendor has the data.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.counting import materialize_with_counts
from fundlake.operators.amounts import with_feed_row
from fundlake.operators.quality import accepted, validate_fund_bars
from fundlake.operators.standardize import to_load_batch
from fundlake.operators.versions import latest
from fundlake.operators.worklists import filter_by_codes, distinct_codes
from fundlake.plans.history import fund_bar_batch
from fundlake.plans.outcome import JobReport, log_run
from fundlake.plans.scope import DEFAULT_SCOPE, Scope
from fundlake.reports.completeness import missed_sessions
from fundlake.schemas import ETF_DAILY
from fundlake.scratch import ScratchDir
from fundlake.session import create_local_df
from fundlake.sources.landing import Landing
from fundlake.sources.tabular import parse_fund_bars
from fundlake.sources.turnover import deduplicate_amounts
from fundlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

NO_SOURCE = "none"

_KEY = ["date", "symbol"]


@dataclass(frozen=True)
class GapFillResult:
    """The detected gaps (`holes`: date, symbol, source) and their counts by fill source."""

    holes: DataFrame
    by_source: Counter[str]

    def __str__(self) -> str:
        quote_count, tabular_count, unfilled_count = (
            self.by_source[source] for source in ("kline", "tabular", NO_SOURCE)
        )
        return f"{quote_count} holes filled from quotes, {tabular_count} from the tabular feed, {unfilled_count} left"


def run_gap_fill(
    warehouse: Warehouse, landing: Landing, scope: Scope = DEFAULT_SCOPE
) -> GapFillResult:
    """Fill each missed session with a valid history bar from the quote vendor, falling back to the tabular vendor.

    New bars are enriched with turnover before an append-only write, so existing files never change.
    The job is idempotent: a restart finds only the remaining gaps, and a rerun writes nothing.
    """
    start_time = time.monotonic()
    table = warehouse.bars
    scratch = ScratchDir(warehouse.spark)
    with warehouse.exclusive():
        warehouse.replay_staged()
        gaps = scratch.save(missed_sessions(table.read(), landing.calendar))
        gaps_with_bars = gaps.join(
            _select_fill_bars(landing, gaps, scope), _KEY, "left"
        ).fillna({"source": NO_SOURCE})
        gaps_with_bars, counts, _ = materialize_with_counts(
            gaps_with_bars, scratch, [F.col("source"), F.col("date")]
        )
        counts_by_source = Counter()
        write_counts = Counter()
        for (source, day), count in counts.items():
            counts_by_source[source] += count
            if source != NO_SOURCE:
                write_counts[day] += count
        warehouse.store(
            table,
            gaps_with_bars.filter(F.col("source") != NO_SOURCE),
            write_counts,
            overlap=None,
        )
        report = JobReport(
            table.name, write_counts, elapsed_seconds=time.monotonic() - start_time
        )
        log_run(warehouse, "gap_fill", start_time, [report])
    result = GapFillResult(gaps_with_bars.select(*_KEY, "source"), counts_by_source)
    log.info("%s", result)
    return result


def _select_fill_bars(landing: Landing, gaps: DataFrame, scope: Scope) -> DataFrame:
    """Select the highest-priority valid bar for each gap, skipping missing feeds.

    Payloads and turnover pages are decoded only for funds that have a gap.
    """
    codes, batches = distinct_codes(gaps), {}
    if landing.has("tabular_bars"):
        validated = validate_fund_bars(
            parse_fund_bars(landing.tabular_bars),
            wide_prefixes=scope.wide_band_prefixes,
        )
        batches["tabular"] = to_load_batch(validated, ETF_DAILY)
    if landing.has("kline_payloads"):
        batches["kline"] = fund_bar_batch(landing, codes, scope=scope)
    candidates = (
        accepted(batch).select(
            *ETF_DAILY.columns, "seq", F.lit(source), F.lit(priority)
        )
        for priority, (source, batch) in enumerate(batches.items())
    )
    empty_df = create_local_df(
        landing.spark,
        [],
        f"{ETF_DAILY.schema}, seq bigint, source string, preference int",
    )
    selected_bars = latest(
        reduce(DataFrame.union, candidates, empty_df).join(gaps, _KEY, "left_semi"),
        _KEY,
        ["preference", "seq"],
    )
    bars_with_feed = with_feed_row(
        selected_bars, deduplicate_amounts(filter_by_codes(landing.amount_bars, codes))
    )
    repaired_bars = bars_with_feed.withColumn(
        "amount", F.expr("if(amount = 0 AND feed.amount > 0, feed.amount, amount)")
    )
    return repaired_bars.select(*ETF_DAILY.columns, "source")
