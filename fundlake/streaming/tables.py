"""Streaming jobs that incrementally update warehouse tables.

Corrections can arrive years late, so no watermark could safely evict state. Each stream therefore
stores the current record for each key in a table partitioned by month instead of Spark's state store.
A micro-batch reads and rewrites only the affected months, and deduplicating by ingestion order makes
replays idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates
from fundlake.functions.numbers import round_half_even
from fundlake.functions.prices import PRICE_DECIMALS
from fundlake.operators.amounts import with_feed_amount, with_feed_row
from fundlake.operators.bars import (
    QUOTE_COLUMNS,
    validate_daily_quotes,
    with_calendar_preclose,
)
from fundlake.operators.calendar import (
    TradeDays,
    collect_distinct_dates,
    filter_trading_days,
)
from fundlake.operators.factors import daily_factors
from fundlake.operators.premium import premium_rate
from fundlake.operators.quality import accepted, rejected, validate_rows
from fundlake.operators.standardize import to_load_batch, standard_navs, drop_superseded
from fundlake.operators.versions import earliest, latest
from fundlake.operators.worklists import distinct_symbols
from fundlake.schemas import ETF_DAILY, ETF_NAV, INDEX_DAILY, TableSpec
from fundlake.scratch import ScratchDir
from fundlake.session import run_in_parallel
from fundlake.sources.landing import Landing
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_first_bars, filter_unadjusted
from fundlake.sources.requests import (
    filter_daily_requests,
    filter_funds,
    filter_indices,
)
from fundlake.sources.turnover import decode_amounts
from fundlake.streaming.runner import TableStream
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable

_KEY = ["date", "symbol"]
_DELIVERY_SCHEMA = "date date, symbol string, seq bigint, pos int"


class FundBarStream(TableStream):
    """Streaming version of the daily bar job. Unlike the batch job, it applies corrections.

    The latest record per symbol and date is used. It can insert, update or delete that date's bar and, through
    the previous close, the next trading day's bar. Closes missing from the payloads are read from
    `earlier_bars`, or from the bar table itself by default.
    """

    name = "etf_bars"
    QUOTES = TableSpec(
        "quotes",
        f"{_DELIVERY_SCHEMA}, open double, high double, low double, close double, volume bigint",
    )

    def __init__(
        self,
        warehouse: Warehouse,
        landing: Landing,
        files_per_batch: int | None = None,
        earlier_bars: DataFrame | None = None,
    ) -> None:
        super().__init__(warehouse, landing, files_per_batch)
        self._earlier_bars = earlier_bars

    def source(self) -> DataFrame:
        payloads = filter_funds(
            filter_unadjusted(filter_daily_requests(self._feed("kline_payloads")))
        )
        return decode_first_bars(payloads).select(*self.QUOTES.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        calendar = self.landing.calendar
        state_table = self._table_to_write(self.QUOTES)
        with ScratchDir(self.spark) as scratch:
            (updates, batch_days), trading_days = run_in_parallel(
                self.spark,
                lambda: state_table.save_batch(
                    latest(filter_trading_days(batch, calendar), _KEY), scratch
                ),
                lambda: TradeDays.of(calendar),
            )
            affected_days = trading_days.affected_by(batch_days)
            if not affected_days:
                return
            run_in_parallel(
                self.spark,
                lambda: state_table.merge(
                    updates, partial(latest, keys=_KEY), batch_days
                ),
                lambda: self.warehouse.feed_amounts.catch_up(
                    self.landing, min(affected_days)
                ),
            )
            lookup_days = affected_days.and_previous()
            quotes = state_table.read_days(lookup_days).join(
                distinct_symbols(updates), "symbol", "left_semi"
            )
            bars = with_calendar_preclose(
                quotes,
                self._stored(lookup_days, quotes),
                affected_days,
                prefer_stored=False,
            )
            amounts = self.warehouse.feed_amounts.on(affected_days)
            validated = scratch.save(
                with_feed_amount(
                    to_load_batch(validate_daily_quotes(bars), ETF_DAILY), amounts
                )
            )
            run_in_parallel(
                self.spark,
                lambda: self.warehouse.bars.revise(
                    accepted(validated), withdrawn=rejected(validated)
                ),
                lambda: self.warehouse.quarantine.record("stream_etf_bars", validated),
            )

    def result(self) -> DataFrame:
        return self.warehouse.bars.read()

    def _stored(self, days: Collection[date], quotes: DataFrame) -> DataFrame:
        if self._earlier_bars is None:
            # Exclude this stream's own output so a close nulled by a correction cannot fall back to a stale value.
            return self.warehouse.bars.read_days(days).join(quotes, _KEY, "left_anti")
        return self._earlier_bars.filter(in_dates("date", days))


class IndexBarStream(TableStream):
    """Streaming version of the daily index job. Keeps the latest valid record per key, however late it arrives."""

    name = "index_bars"
    BARS = TableSpec("bars", f"{INDEX_DAILY.schema}, seq bigint, pos int")

    def source(self) -> DataFrame:
        bars = decode_first_bars(
            filter_indices(
                filter_unadjusted(filter_daily_requests(self._feed("kline_payloads")))
            )
        )
        return to_load_batch(
            validate_rows(
                bars.select(*_KEY, *QUOTE_COLUMNS, F.lit(0.0).alias("amount"))
            ),
            INDEX_DAILY,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bars = filter_trading_days(batch, self.landing.calendar)
        state_table = self._table_to_write(self.BARS)
        _upsert_last_accepted(
            self.warehouse,
            self.warehouse.index_bars,
            state_table,
            "stream_index_bars",
            bars,
        )

    def result(self) -> DataFrame:
        return self.warehouse.index_bars.read()


class FactorStream(TableStream):
    """Streaming version of the daily factor job. Uses the latest close for each of a day's three adjustment types.

    Closes are matched however far apart they arrive, so a late payload can insert, update or delete a row.
    """

    name = "adjust_factors"
    CLOSES = TableSpec(
        "closes",
        f"{_DELIVERY_SCHEMA}, fq_type string, close double",
        keys=("date", "symbol", "fq_type"),
    )

    def source(self) -> DataFrame:
        return decode_first_bars(
            filter_funds(filter_daily_requests(self._feed("kline_payloads")))
        ).select(*self.CLOSES.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = self._table_to_write(self.CLOSES)
        with ScratchDir(self.spark) as scratch:
            updates, days = _upsert_latest(
                state_table, filter_trading_days(batch, self.landing.calendar), scratch
            )
            factors = scratch.save(
                daily_factors(
                    state_table.read_around(days).join(updates, _KEY, "left_semi")
                )
            )
            deletes = updates.filter("fq_type = ''").join(factors, _KEY, "left_anti")
            self.warehouse.factors.revise(factors, withdrawn=deletes)

    def result(self) -> DataFrame:
        return self.warehouse.factors.read()


class NavStream(TableStream):
    """Upserts NAVs from both daily and history pages. Rejected rows never overwrite existing data."""

    name = "nav"
    NAVS = TableSpec("navs", f"{_DELIVERY_SCHEMA}, nav double, acc_nav double")

    def source(self) -> DataFrame:
        return to_load_batch(
            validate_rows(extract_nav_rows(self._feed("nav_pages"))), ETF_NAV
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _upsert_last_accepted(
            self.warehouse,
            self.warehouse.navs,
            self._table_to_write(self.NAVS),
            "nav_pages",
            batch,
        )

    def result(self) -> DataFrame:
        return self.warehouse.navs.read()


class PremiumStream(TableStream):
    """Writes a premium once both its close and its NAV are available, however far apart they arrive.

    A correction to either input updates the row, or deletes it if the rate is no longer plausible.
    """

    name = "premium"
    HALVES = TableSpec(
        "halves",
        f"{_DELIVERY_SCHEMA}, half string, value double",
        keys=("date", "symbol", "half"),
    )

    def source(self) -> DataFrame:
        bars = decode_first_bars(
            filter_funds(
                filter_unadjusted(filter_daily_requests(self._feed("kline_payloads")))
            )
        )
        # A close is usable regardless of the bar's volume, so exclude that column from validation.
        valid_bars = accepted(validate_rows(bars.drop("volume")))
        closes = valid_bars.withColumns(
            {"half": F.lit("close"), "value": round_half_even("close", PRICE_DECIMALS)}
        )
        valid_navs = accepted(
            validate_rows(
                extract_nav_rows(filter_daily_requests(self._feed("nav_pages")))
            )
        )
        navs = standard_navs(valid_navs).withColumns(
            {"half": F.lit("nav"), "value": F.col("nav")}
        )
        return closes.select(*self.HALVES.columns).unionByName(
            navs.select(*self.HALVES.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = self._table_to_write(self.HALVES)
        with ScratchDir(self.spark) as scratch:
            updates, days = _upsert_latest(state_table, batch, scratch)
            affected = state_table.read_around(days).join(updates, _KEY, "left_semi")
            pivot_exprs = [
                F.expr(f"max(value) FILTER (WHERE half = '{name}') AS {name}")
                for name in ("close", "nav")
            ]
            rates = scratch.save(
                affected.groupBy(*_KEY)
                .agg(*pivot_exprs)
                .dropna()
                .withColumn("premium_rate", premium_rate())
            )
            self.warehouse.premiums.revise(
                rates.filter("premium_rate IS NOT NULL"),
                rates.filter("premium_rate IS NULL"),
            )

    def result(self) -> DataFrame:
        return self.warehouse.premiums.read()


class AmountRepairStream(TableStream):
    """Backfills each zero-amount bar with its earliest positive amount from the turnover feed.

    Patches are stored with their ingestion order, so an earlier page takes precedence even if it arrives late.
    A patched amount that another job has since modified is not overwritten.
    """

    name = "amount_repair"
    PATCHES = TableSpec(
        "patches", f"{_DELIVERY_SCHEMA}, amount double, replaced double"
    )

    def source(self) -> DataFrame:
        return decode_amounts(self._feed("amount_bars")).filter("amount > 0")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_table = self._table_to_write(self.PATCHES)
        with ScratchDir(self.spark) as scratch:
            amounts = scratch.save(
                earliest(batch, ["code", "date"], values=["seq", "pos", "amount"])
            )
            days = collect_distinct_dates(amounts)
            patches = state_table.read_around(days).selectExpr(
                *_KEY, "struct(seq, pos, amount) AS patch", "replaced"
            )
            bars = self.warehouse.bars.read_around(days).join(patches, _KEY, "left")
            bars = bars.filter("amount IN (0, patch.amount, replaced)").withColumn(
                "replaced", F.col("amount")
            )
            matched = with_feed_row(bars, amounts, "inner").withColumn(
                "best", F.least("feed", "patch")
            )
            outdated = matched.filter(
                "NOT (best <=> patch AND best.amount <=> amount)"
            ).drop("amount", "feed", "patch")
            patched = scratch.save(outdated.select("*", "best.*").drop("best"))
            # If the job stops between these writes, the bar still has the `replaced` amount and is patched on retry.
            patched_days = state_table.upsert(patched)
            self.warehouse.bars.upsert(patched, patched_days)

    def result(self) -> DataFrame:
        """Return the patched bars, each with the `source_seq` of the page that supplied its amount."""
        return (
            self._table(self.PATCHES)
            .read()
            .selectExpr(*_KEY, "amount", "seq AS source_seq")
        )


TABLE_STREAMS = (
    FundBarStream,
    IndexBarStream,
    FactorStream,
    NavStream,
    PremiumStream,
    AmountRepairStream,
)


def _upsert_last_accepted(
    warehouse: Warehouse,
    target_table: FactTable,
    state_table: FactTable,
    job: str,
    batch: DataFrame,
) -> None:
    """Merge accepted rows into `state_table`, upsert the latest per key into `target_table`, and quarantine rejects."""
    with ScratchDir(warehouse.spark) as scratch:
        deduplicated = scratch.save(drop_superseded(batch))
        days, _ = run_in_parallel(
            warehouse.spark,
            lambda: state_table.merge(
                accepted(deduplicated), partial(latest, keys=_KEY)
            ),
            lambda: warehouse.quarantine.record(job, deduplicated),
        )
        target_table.upsert(
            state_table.read_around(days).join(
                accepted(deduplicated), _KEY, "left_semi"
            ),
            counted=days,
        )


def _upsert_latest(
    table: FactTable, batch: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, Collection[date]]:
    """Merge `batch` into `table`, keeping the latest record per key. Return the deduplicated batch and its dates."""
    deduplicate = partial(latest, keys=table.spec.keys)
    updates, days = table.save_batch(
        deduplicate(batch.select(*table.spec.columns)), scratch
    )
    return updates, table.merge(updates, deduplicate, days)
