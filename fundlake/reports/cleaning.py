"""Reports on how the move limit affects fund history, with two ways to identify its false positives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName
from fundlake.functions.prices import move_limit, percent_change
from fundlake.functions.symbols import code_of_symbol
from fundlake.operators.bars import validate_quote_history, since
from fundlake.operators.factors import ex_date_factors, with_effective_factor
from fundlake.operators.quality import summarize_quality
from fundlake.operators.series import date_window, cumulative_window
from fundlake.operators.versions import latest


def quality_by_fund(decoded_bars: DataFrame) -> DataFrame:
    """Count the bars per fund that the backfill's rules would drop and keep, using each bar's latest version."""
    counts = summarize_quality(
        validate_quote_history(since(decoded_bars)),
        ["symbol"],
        F.count("*").alias("judged"),
    )
    return counts.withColumns(
        {"code": code_of_symbol("symbol"), "input_count": F.col("judged")}
    ).drop("judged")


def explain_large_moves(decoded_bars: DataFrame, typed_factors: DataFrame) -> DataFrame:
    """Return bars that exceed the move limit, flagging those explained by a same-day split or distribution."""
    closes = latest(since(decoded_bars), ["code", "date"], values=["close"])
    ex_dates = ex_date_factors(
        typed_factors.withColumn("code", code_of_symbol("symbol")), "code"
    )
    bars = with_effective_factor(closes, ex_dates, "code").withColumn(
        "adjusted", F.expr("close * back_adjust")
    )
    window = date_window("code")
    lag_columns = {
        "preclose": F.lag("close").over(window),
        "adjusted_before": F.lag("adjusted").over(window),
    }
    moves = (
        bars.withColumns(lag_columns)
        .filter("close > 0 AND preclose > 0")
        .select(
            "code",
            "date",
            percent_change("close", "preclose").alias("pct_chg"),
            percent_change("adjusted", "adjusted_before").alias("adjusted_pct"),
            move_limit("code").alias("move_limit"),
        )
    )
    is_explained = F.expr("coalesce(abs(adjusted_pct) <= move_limit, false)")
    return (
        moves.filter("abs(pct_chg) > move_limit")
        .withColumn("explained", is_explained)
        .drop("move_limit")
    )


def validate_against_last_accepted(decoded_bars: DataFrame) -> DataFrame:
    """Accept each close that is within the move limit of the previous close or the last accepted close.

    A price spike then rejects only its own bar, and a series still recovers after a split. The last
    accepted close, `anchor_close`, depends on earlier results, but only back to the latest bar that is
    within the limit of its predecessor and so needs no anchor. Only that short segment is re-evaluated.
    """

    def is_within_limit(close: ColumnOrName, reference: ColumnOrName) -> Column:
        return F.abs(percent_change(close, reference)) <= F.col("move_limit")

    def update_anchor(anchor: Column, close: Column) -> Column:
        return F.when(is_within_limit(close, anchor), close).otherwise(anchor)

    closes = latest(
        since(decoded_bars).filter("close > 0"), ["code", "date"], values=["close"]
    )
    bars = closes.withColumns(
        {
            "move_limit": move_limit("code"),
            "before": F.lag("close").over(date_window("code")),
        }
    )
    bars = bars.withColumn(
        "certain", F.isnull("before") | is_within_limit("close", "before")
    )
    segment_id = F.count_if("certain").over(
        date_window("code").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bars.withColumn("stretch", segment_id)
        .withColumn(
            "recent",
            F.collect_list("before").over(cumulative_window("code", "stretch")),
        )
        .withColumn(
            "anchor_close", F.aggregate("recent", F.get("recent", 0), update_anchor)
        )
        .withColumn(
            "accepted", F.col("certain") | is_within_limit("close", "anchor_close")
        )
        .select("code", "date", "close", "anchor_close", "accepted")
    )
