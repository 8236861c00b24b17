"""Adjustment factors: the ratio of an adjusted close to the unadjusted one.

The three price series are pivoted in a single aggregation, which avoids two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import finite, round_half_even
from fundlake.functions.prices import FACTOR_DECIMALS
from fundlake.functions.symbols import fund_symbol
from fundlake.operators.series import asof_join
from fundlake.operators.versions import latest

_SERIES = {"raw": "", "qfq": "qfq", "hfq": "hfq"}


def pivot_closes(bars: DataFrame, key: str, first_delivery: bool = False) -> DataFrame:
    """Pivot the latest (or earliest) close of each adjustment type into `raw`, `qfq` and `hfq`, per key and date."""
    agg_func = "min_by" if first_delivery else "max_by"
    closes = [
        F.expr(
            f"{agg_func}(close, struct(seq, pos)) FILTER (WHERE fq_type = '{fq_type}') AS {name}"
        )
        for name, fq_type in _SERIES.items()
    ]
    return bars.groupBy(key, "date").agg(*closes)


def factor(adjusted_col: str) -> Column:
    return finite(round_half_even(F.try_divide(adjusted_col, "raw"), FACTOR_DECIMALS))


def daily_factors(first_bars: DataFrame) -> DataFrame:
    """Compute factors from each day's first responses. A missing adjusted close gives 1.0 (no adjustment)."""
    closes = pivot_closes(first_bars, "symbol", first_delivery=True).filter("raw <> 0")
    fore_adjust, back_adjust = (
        F.when(F.isnull(name), 1.0).otherwise(factor(name)) for name in ("qfq", "hfq")
    )
    return closes.select(
        "date",
        "symbol",
        fore_adjust.alias("fore_adjust"),
        back_adjust.alias("back_adjust"),
    )


def history_factors(bars: DataFrame) -> DataFrame:
    """Compute factors from the latest versions, for the dates on which all three series have a close."""
    closes = pivot_closes(bars, "symbol")
    factors = closes.select(
        "date",
        "symbol",
        factor("qfq").alias("fore_adjust"),
        factor("hfq").alias("back_adjust"),
    )
    return factors.dropna()


def ex_date_factors(typed_factors: DataFrame, key: str) -> DataFrame:
    """Return the latest valid version of each ex-date's cumulative factor, as (key, date, back_adjust)."""
    return latest(
        typed_factors.filter("date IS NOT NULL AND back_adjust > 0"),
        [key, "date"],
        ["seq"],
        ["back_adjust"],
    )


def factors_by_symbol(typed_factors: DataFrame) -> DataFrame:
    """Return `ex_date_factors` keyed by the warehouse's fund symbols."""
    return ex_date_factors(
        typed_factors.withColumn("symbol", fund_symbol("symbol")), "symbol"
    )


def with_effective_factor(bars: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    """Add the `back_adjust` of the latest ex-date on or before each bar, or 1.0 if there is none."""
    return asof_join(bars, factors, key).fillna({"back_adjust": 1.0})
