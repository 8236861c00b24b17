"""Convert the quote vendor's bars to fund bars, deriving the previous close that the vendor does not send.

The backfill and the daily job define the previous close differently. The backfill uses the close of the
preceding bar, regardless of gaps. The daily job uses the close of exactly the previous trading day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import round_half_even
from fundlake.functions.prices import (
    PRICE_DECIMALS,
    PRICE_COLUMNS,
    WIDE_BAND_PREFIXES,
    pct_change,
    price_limits,
)
from fundlake.operators.calendar import TradeDays
from fundlake.operators.quality import validate_fund_bars
from fundlake.operators.series import date_window
from fundlake.operators.versions import LANDING_ORDER, latest_with_totals

HISTORY_START = date(2016, 1, 1)

# Non-key columns retained from a vendor bar.
QUOTE_COLUMNS = ("seq", "pos", *PRICE_COLUMNS, "volume")


def since(bars: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Return the bars with a valid date on or after `start`."""
    return bars.filter(F.col("date") >= start)


def with_row_preclose(
    bars: DataFrame, partition_keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add `preclose` (the close of the previous row in the window partition) and `pct_chg`."""
    return _with_pct_change(
        bars.withColumn("preclose", F.lag("close").over(date_window(*partition_keys)))
    )


def with_calendar_preclose(
    quotes: DataFrame,
    stored_bars: DataFrame,
    days: TradeDays,
    prefer_stored: bool = True,
) -> DataFrame:
    """Filter bars to `days` and add `preclose` (the previous trading day's close) and `pct_chg`.

    That close comes from `stored_bars` or from the unvalidated `quotes`. Both must have one row per symbol
    and date, limited to `days.and_previous()`. `is_stored` flags keys that exist in `stored_bars`.
    """
    joined = quotes.join(
        stored_bars.selectExpr("symbol", "date", "close AS stored_close"),
        ["symbol", "date"],
        "full",
    )
    closes = [F.col("stored_close"), round_half_even("close", PRICE_DECIMALS)]
    close = F.coalesce(*(closes if prefer_stored else reversed(closes))).alias("close")
    lagged = joined.withColumn(
        "before", F.lag(F.struct("date", close)).over(date_window("symbol"))
    )
    # Safe to broadcast: one row per trading day.
    target_quotes = lagged.filter("seq IS NOT NULL").join(
        F.broadcast(days.frame(quotes.sparkSession)), "date"
    )
    bars = target_quotes.selectExpr(
        *quotes.columns,
        "if(before.date = prev_date, before.close, NULL) AS preclose",
        "stored_close IS NOT NULL AS is_stored",
    )
    return _with_pct_change(bars)


def validate_daily_quotes(
    bars: DataFrame, wide_prefixes: Sequence[str] = WIDE_BAND_PREFIXES
) -> DataFrame:
    """Apply all validation rules to daily bars that already have their previous close."""
    return validate_fund_bars(_with_default_columns(bars), wide_prefixes=wide_prefixes)


def validate_quote_history(
    decoded_bars: DataFrame,
    start: date = HISTORY_START,
    enforce_limits: bool = False,
    wide_prefixes: Sequence[str] = WIDE_BAND_PREFIXES,
) -> DataFrame:
    """Deduplicate to the latest version per symbol and date, derive the previous close, then validate.

    Price limits are derived but not enforced by default. Bars with an invalid date, or one before `start`,
    get a unique `stray` key, which excludes them from the fund's series and quarantines each individually.
    """
    flagged = decoded_bars.withColumn(
        "stray", F.when(F.col("date") >= start, None).otherwise(F.struct("seq", "pos"))
    )
    keys = ["symbol", "stray", "date"]
    version_count = F.count("*").alias("deliveries")
    bars = latest_with_totals(
        flagged, keys, LANDING_ORDER, [*QUOTE_COLUMNS, "date_text"], version_count
    )
    bars_with_preclose = with_row_preclose(bars, ["symbol", "stray"])
    return validate_fund_bars(
        _with_default_columns(bars_with_preclose), enforce_limits, start, wide_prefixes
    )


def recompute_successor_bars(bars: DataFrame) -> DataFrame:
    """Recompute each bar that follows an `is_new` bar and whose `preclose` differs from that bar's close.

    The former value is kept as `old_preclose`. Closes are unchanged, so the update does not cascade.
    """
    new_close = F.lag(F.expr("if(is_new, close, NULL)")).over(date_window("symbol"))
    successors = bars.withColumnRenamed("preclose", "old_preclose").withColumn(
        "preclose", new_close
    )
    stale = successors.filter("preclose IS NOT NULL AND NOT preclose <=> old_preclose")
    return _with_pct_change(stale).withColumns(
        price_limits("symbol", "preclose", "is_st")
    )


def _with_pct_change(bars: DataFrame) -> DataFrame:
    return bars.withColumn("pct_chg", pct_change("close", "preclose"))


def _with_default_columns(bars: DataFrame) -> DataFrame:
    """Add defaults for the fields the quote vendor omits: turnover (0 means "not supplied") and the ST flag."""
    return bars.withColumns({"amount": F.lit(0.0), "is_st": F.lit(False)})
