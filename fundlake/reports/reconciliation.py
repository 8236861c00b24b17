"""Cross-vendor reconciliation of closes, amounts and adjustment factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.symbols import code_of_symbol
from fundlake.operators.factors import with_effective_factor
from fundlake.operators.versions import latest

# Differences within these tolerances are treated as rounding, not mismatches.
CLOSE_TOLERANCE = 0.0005
AMOUNT_RATIO_TOLERANCE = 0.001
FACTOR_RATIO_TOLERANCE = 0.005

_KEY = ["code", "date"]


def find_close_mismatches(quote_bars: DataFrame, tabular_bars: DataFrame) -> DataFrame:
    """Find closes that differ between the vendors or are missing from one, within their overlapping date range."""
    left = latest(
        quote_bars.filter("date IS NOT NULL AND close > 0"), _KEY, values=["close"]
    ).toDF(*_KEY, "kline_close")
    right = _latest_tabular_values(tabular_bars.filter("close > 0"), "close").toDF(
        *_KEY, "tabular_close"
    )

    def build_range_predicate(close_column: str) -> str:
        dates = f"if({close_column} IS NULL, NULL, date)"
        return f"date >= min({dates}) OVER (PARTITION BY code) AND date <= max({dates}) OVER (PARTITION BY code)"

    status = f"""CASE
        WHEN tabular_close IS NULL THEN 'only_kline'
        WHEN kline_close IS NULL THEN 'only_tabular'
        WHEN abs(kline_close - tabular_close) > {CLOSE_TOLERANCE}D THEN 'differs'
    END"""
    in_overlap = f"{build_range_predicate('kline_close')} AND {build_range_predicate('tabular_close')}"
    compared = left.join(right, _KEY, "full").selectExpr(
        "*", f"{status} AS status", f"{in_overlap} AS shared"
    )
    return compared.filter("shared AND status IS NOT NULL").drop("shared")


def compare_amounts(amounts: DataFrame, tabular_bars: DataFrame) -> DataFrame:
    """Summarize the ratio of turnover vendor amounts to tabular vendor amounts per fund, where both are positive."""
    reference = _latest_tabular_values(tabular_bars, "amount").withColumnRenamed(
        "amount", "other"
    )
    ratios = (
        amounts.join(reference, _KEY)
        .filter("amount > 0 AND other > 0")
        .selectExpr("code", "amount / other AS ratio")
    )
    return ratios.groupBy("code").agg(
        F.expr("count(*) AS pairs"),
        F.expr(f"count_if(abs(ratio - 1) > {AMOUNT_RATIO_TOLERANCE}D) AS off_pairs"),
        F.expr("min(ratio) AS min_ratio"),
        F.expr("median(ratio) AS median_ratio"),
        F.expr("max(ratio) AS max_ratio"),
    )


def compare_adjust_factors(
    derived_factors: DataFrame, vendor_factors: DataFrame
) -> DataFrame:
    """Compare each fund's quote-derived backward adjustment factors with the vendor's effective factors.

    The vendors may use different base dates, so the median ratio need not be 1. A date is a mismatch
    if its ratio deviates from that median, for example after a distribution that only one vendor recorded.
    """
    factors = derived_factors.filter("back_adjust > 0").selectExpr(
        "symbol", "date", "back_adjust AS derived"
    )
    ratios = with_effective_factor(factors, vendor_factors, "symbol").withColumn(
        "ratio", F.expr("derived / back_adjust")
    )
    is_mismatch = f"abs(ratio / usual - 1) > {FACTOR_RATIO_TOLERANCE}D"
    return (
        ratios.withColumn("usual", F.median("ratio").over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS dates"),
            F.expr("max(usual) AS median_ratio"),
            F.expr(f"count_if({is_mismatch}) AS off_dates"),
            F.expr(f"min(date) FILTER (WHERE {is_mismatch}) AS first_off_date"),
        )
    )


def _latest_tabular_values(tabular_bars: DataFrame, value_column: str) -> DataFrame:
    dated_bars = tabular_bars.filter("date IS NOT NULL").withColumn(
        "code", code_of_symbol("symbol")
    )
    return latest(dated_bars, _KEY, ["seq"], [value_column])
