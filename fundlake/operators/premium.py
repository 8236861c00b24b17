"""The premium, or if negative the discount, of a fund's close to its net asset value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.prices import percent_change

# Rates with a larger absolute value are treated as data errors.
MAX_PREMIUM = 50


def premium_rate() -> Column:
    """Return the rounded premium of `close` over `nav`, or null if either is missing or the rate is out of range."""
    rate = percent_change("close", "nav")
    return F.when(F.abs(rate) <= MAX_PREMIUM, rate)


def premiums(bars: DataFrame, navs: DataFrame) -> DataFrame:
    """Compute premiums by joining bars and NAVs on date and symbol. NAVs are never forward-filled."""
    closes = bars.select("date", "symbol", "close")
    valid_navs = navs.select("date", "symbol", "nav").filter("nav > 0")
    joined = closes.join(valid_navs, ["date", "symbol"])
    return joined.withColumn("premium_rate", premium_rate()).filter(
        "premium_rate IS NOT NULL"
    )
