"""Enrich bars with turnover from the second vendor. `feed` has one (code, date, amount) row per join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.symbols import code_of_symbol


def with_feed_row(bars: DataFrame, feed: DataFrame, how: str = "left") -> DataFrame:
    """Join on raw code and date, adding the feed's non-key columns as a `feed` struct; null for unmatched bars."""
    value_cols = [name for name in feed.columns if name not in ("code", "date")]
    feed_structs = feed.select("code", "date", F.struct(*value_cols).alias("feed"))
    return (
        bars.withColumn("code", code_of_symbol("symbol"))
        .join(feed_structs, ["code", "date"], how)
        .drop("code")
    )


def with_feed_amount(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Overwrite `amount` wherever the feed has a matching row, even if its amount is null or negative."""
    joined = with_feed_row(bars, feed)
    return joined.withColumn(
        "amount", F.expr("if(feed IS NULL, amount, feed.amount)")
    ).drop("feed")


def fill_zero_amounts(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return only the bars whose amount is exactly 0, backfilled wherever the feed has a positive amount."""
    return with_feed_amount(bars.filter("amount = 0"), feed.filter("amount > 0"))
