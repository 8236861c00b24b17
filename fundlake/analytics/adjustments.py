"""Adjust prices for splits and distributions, and detect these corporate actions from adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.bars import since
from fundlake.operators.factors import pivot_closes, factor, with_effective_factor
from fundlake.operators.series import date_window

# Relative factor changes up to this threshold are treated as price rounding noise.
MIN_FACTOR_CHANGE = 0.005
# A factor ratio at or above this threshold is classified as a split rather than a distribution.
SPLIT_RATIO_THRESHOLD = 1.25


def compute_adjusted_closes(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the backward-adjusted (`hfq_close`) and forward-adjusted (`qfq_close`) close for each bar.

    The forward factor is derived from the backward factor, because a vendor-supplied forward factor
    becomes stale at the fund's next ex-date.
    """
    latest_factors = factors.groupBy("symbol").agg(
        F.expr("max_by(back_adjust, date) AS newest")
    )
    closes = with_effective_factor(
        bars.select("date", "symbol", "close"), factors, "symbol"
    )
    closes = closes.join(latest_factors, "symbol", "left")
    return closes.withColumn(
        "fore_adjust", F.expr("back_adjust / coalesce(newest, 1)")
    ).selectExpr(
        "date",
        "symbol",
        "close",
        "fore_adjust",
        "back_adjust",
        "close * fore_adjust AS qfq_close",
        "close * back_adjust AS hfq_close",
    )


def compute_yearly_total_return(adjusted_closes: DataFrame) -> DataFrame:
    """Compute price and total return, in percent, per symbol and year from `compute_adjusted_closes` output.

    Returns are measured from the last close before the year, or from the first close in a fund's first year.
    """
    prices = F.struct("close", "hfq_close")
    yearly_prices = adjusted_closes.groupBy("symbol", F.expr("year(date) AS year")).agg(
        F.min_by(prices, "date").alias("opening"),
        F.max_by(prices, "date").alias("closing"),
    )
    base_prices = F.coalesce(
        F.lag("closing").over(Window.partitionBy("symbol").orderBy("year")), "opening"
    )
    return yearly_prices.withColumn("base", base_prices).selectExpr(
        "symbol",
        "year",
        "(closing.close / base.close - 1) * 100 AS price_return",
        "(closing.hfq_close / base.hfq_close - 1) * 100 AS total_return",
    )


def detect_factor_changes(decoded_bars: DataFrame) -> DataFrame:
    """Find dates with a persistent change in the ratio of backward-adjusted to unadjusted close.

    A single bad price changes the ratio on two consecutive days, so adjacent changes are ignored.
    """
    closes = pivot_closes(since(decoded_bars).filter("close > 0"), "code")
    factors = closes.withColumn("factor", factor("hfq")).filter("factor > 0")
    code_window = date_window("code")
    factor_ratios = factors.withColumn(
        "step", F.col("factor") / F.lag("factor").over(code_window)
    )
    flagged_ratios = factor_ratios.withColumn(
        "jumps", F.expr(f"coalesce(abs(step - 1) > {MIN_FACTOR_CHANGE}D, false)")
    )
    has_adjacent_change = F.lag("jumps", 1, False).over(code_window) | F.lead(
        "jumps", 1, False
    ).over(code_window)
    action_expr = f"CASE WHEN step >= {SPLIT_RATIO_THRESHOLD}D THEN 'split' WHEN step < 1 THEN 'reverse_split' ELSE 'distribution' END"
    persistent_changes = flagged_ratios.withColumn(
        "glitch", has_adjacent_change
    ).filter("jumps AND NOT glitch")
    return persistent_changes.selectExpr(
        "code", "date", "step", f"{action_expr} AS action"
    )
