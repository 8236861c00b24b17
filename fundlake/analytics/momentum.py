"""Backtest of a momentum rotation strategy with monthly rebalancing."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_key
from fundlake.functions.numbers import round_half_even
from fundlake.operators.factors import with_effective_factor
from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.series import date_window, cumulative_window
from fundlake.scratch import materialize
from fundlake.session import create_local_df

LOOKBACK_BARS = 20
_QUINTILES = 5
_MOMENTUM_DECIMALS = 6


def backtest_momentum_quintiles(
    bars: DataFrame, factors: DataFrame, lookback: int = LOOKBACK_BARS
) -> DataFrame:
    """At each month end, rank tradable funds into quintiles by return over `lookback` bars and hold for one month.

    Returns one row per entry `date` and `quintile` (1 is the highest momentum) with the fund count (`funds`), mean
    `growth`, and cumulative `value` of one unit invested at the start. Prices are adjusted for splits and distributions.
    """
    ranked_funds = with_global_row_number(
        materialize(_get_tradable_funds(bars, factors, lookback)),
        "place",
        "date",
        F.desc("momentum"),
        "symbol",
    )
    # Small enough to broadcast: one row per month.
    monthly_stats = ranked_funds.groupBy("date").agg(
        F.expr("min(place) AS first_place"), F.expr("count(*) AS candidates")
    )
    quintile = F.expr(
        f"int({_QUINTILES} * (place - first_place) DIV candidates + 1) AS quintile"
    )
    quintile_groups = ranked_funds.join(F.broadcast(monthly_stats), "date").groupBy(
        "date", quintile
    )
    portfolios = quintile_groups.agg(
        F.expr("count(*) AS funds"), F.expr("avg(growth) AS growth")
    )
    return portfolios.withColumn(
        "value", F.product("growth").over(cumulative_window("quintile"))
    )


def _get_tradable_funds(
    bars: DataFrame, factors: DataFrame, lookback: int
) -> DataFrame:
    """Return the funds tradable at each month end, with their `momentum` and `growth` to the next month end.

    Funds that had no volume or closed limit-up are excluded. Funds that are later suspended or delisted
    are valued at their last price to avoid survivorship bias.
    """
    month_ends = sorted(
        day for _, day in bars.groupBy(month_key("date")).agg(F.max("date")).collect()
    )
    holding_periods = create_local_df(
        bars.sparkSession, pairwise(month_ends), "date date, exit_date date"
    )
    tradable_expr = "volume > 0 AND (limit_up IS NULL OR close < limit_up) AS tradable"
    bars_with_factors = with_effective_factor(
        bars.selectExpr("date", "symbol", "close", tradable_expr), factors, "symbol"
    )
    symbol_window = date_window("symbol")
    price = F.col("price")
    daily_signals = bars_with_factors.withColumn(
        "price", F.expr("close * back_adjust")
    ).withColumns(
        {
            "momentum": round_half_even(
                F.try_divide(price, F.lag(price, lookback).over(symbol_window)),
                _MOMENTUM_DECIMALS,
            ),
            "ends_month": ~month_key("date").eqNullSafe(
                month_key(F.lead("date").over(symbol_window))
            ),
        }
    )
    monthly_signals = daily_signals.filter("ends_month").withColumn(
        "next", F.lead(F.struct("date", price)).over(symbol_window)
    )
    # Small enough to broadcast: one row per month.
    positions = monthly_signals.filter("tradable AND momentum IS NOT NULL").join(
        F.broadcast(holding_periods), "date"
    )
    growth_expr = (
        "try_divide(if(next.date <= exit_date, next.price, price), price) AS growth"
    )
    return positions.selectExpr("date", "symbol", "momentum", growth_expr)
