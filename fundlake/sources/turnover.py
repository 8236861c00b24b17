"""Parsers for the turnover vendor's paginated bars, which supply the `amount` that the quote vendor lacks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.dates import parse_date, in_date_range
from fundlake.functions.numbers import finite
from fundlake.operators.versions import earliest


def decode_amounts(amount_bars: DataFrame, since: date = date.min) -> DataFrame:
    """Return (code, date, amount, seq, pos) for every delivered row with a valid date on or after `since`."""
    # Date strings start with the year, so this pushed-down filter drops earlier years unless the string is padded.
    recent = amount_bars.filter(f"datetime >= '{since.year:04}' OR datetime < '0'")
    in_range = recent.withColumn(
        "date", with_pushdown_barrier(parse_date("datetime"))
    ).filter(in_date_range("date", since, date.max))
    return in_range.select(
        "code", "date", finite("amount").alias("amount"), "seq", "pos"
    )


def deduplicate_amounts(amount_bars: DataFrame) -> DataFrame:
    """Keep the first delivered amount per code and date, since pages can overlap or be redelivered."""
    return earliest(decode_amounts(amount_bars), ["code", "date"], values=["amount"])
