"""OHLCV candles, indicators and performance metrics computed from each fund's bars."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_key
from fundlake.operators.series import date_window, runs, cumulative_window
from fundlake.sources.classification import with_category

TRADING_DAYS_PER_YEAR = 243
# Annualizes the standard deviation of daily returns.
ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample bars to one candle per symbol and period ('week', 'month', 'quarter' or 'year').

    `amount` is null if it is missing from any bar in the period, so a partial sum is not mistaken for the total.
    """

    def build_period_struct(period: str) -> Column:
        return F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )

    period_starts = F.array(*map(build_period_struct, periods))
    return (
        bars.select("*", F.inline(period_starts))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.expr("min_by(open, date) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, date) AS close"),
            F.expr("try_sum(volume) AS volume"),
            F.expr(
                "if(bool_or(amount IS NULL OR amount = 0 AND volume > 0), NULL, sum(amount)) AS amount"
            ),
            F.expr("count(*) AS bars"),
        )
    )


def compute_yearly_performance(bars: DataFrame) -> DataFrame:
    """Compute the growth factor, minimum ratio of value to running peak, and volatility per symbol and year."""
    returns = bars.filter("pct_chg > -100").selectExpr(
        "symbol", "date", "year(date) AS year", "pct_chg"
    )
    ytd_window = cumulative_window("symbol", "year")
    cumulative_growth = returns.withColumn(
        "value", F.product(F.expr("1 + pct_chg / 100")).over(ytd_window)
    )
    return (
        cumulative_growth.withColumn("peak", F.max("value").over(ytd_window))
        .groupBy("symbol", "year")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("max_by(value, date) AS growth"),
            F.expr("min(value / greatest(peak, 1)) AS trough_ratio"),
            (F.stddev_samp("pct_chg") * ANNUALIZATION_FACTOR).alias("volatility"),
        )
    )


def compute_rolling_indicators(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the rolling mean, range, volatility and relative volume; null until `window_size` bars are available."""
    rolling_window = date_window("symbol").rowsBetween(1 - window_size, 0)
    indicators = {
        "mean_close": F.avg("close").over(rolling_window),
        "highest": F.max("high").over(rolling_window),
        "lowest": F.min("low").over(rolling_window),
        "volatility": F.stddev_samp("pct_chg").over(rolling_window),
        "volume_ratio": F.try_divide("volume", F.avg("volume").over(rolling_window)),
    }
    is_window_full = F.row_number().over(date_window("symbol")) >= window_size
    return bars.select(
        "date",
        "symbol",
        *(
            F.when(is_window_full, indicator).alias(name)
            for name, indicator in indicators.items()
        ),
    )


def find_limit_streaks(bars: DataFrame) -> DataFrame:
    """Find each symbol's streaks of consecutive limit-up or consecutive limit-down closes."""
    limit_side = F.expr(
        "CASE WHEN close >= limit_up THEN 'up' WHEN close <= limit_down THEN 'down' END"
    )
    return runs(
        bars,
        limit_side,
        F.expr("count(*) AS bars"),
        F.expr("max_by(close, date) AS last_close"),
    )


def compute_turnover_rollup(bars: DataFrame, classification: DataFrame) -> DataFrame:
    """Aggregate volume and reported turnover by category and month, with subtotals and a grand total.

    Bars are pre-aggregated to one row per fund and month before the category join and the cube's four grouping sets.
    """
    monthly_totals = bars.groupBy(
        "symbol", F.expr("trunc(date, 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS bars"),
        F.expr("sum(CAST(volume AS decimal(19))) AS volume"),
        F.expr("sum(if(amount > 0, amount, 0)) AS amount"),
        F.expr("count_if(amount > 0) AS bars_with_amount"),
    )
    turnover_cube = (
        with_category(monthly_totals, classification)
        .withColumn("month", month_key("month_start"))
        .cube("etf_type", "month")
        .agg(
            F.expr(
                "get(array('type_month', 'type', 'month', 'total'), CAST(grouping_id() AS int)) AS level"
            ),
            F.expr("count(DISTINCT symbol) AS funds"),
            F.expr("sum(bars) AS bars"),
            F.expr("try_cast(sum(volume) AS bigint) AS volume"),
            F.expr("sum(amount) AS amount"),
            F.expr("sum(bars_with_amount) AS bars_with_amount"),
        )
    )
    return turnover_cube.fillna("all").select(
        "level", *turnover_cube.drop("level").columns
    )
