"""Filters on the request parameters of landed responses, applied before any payload is decoded.

A daily request covers a single trade date. Every other request is a history request.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates
from fundlake.functions.symbols import (
    code_of_dotted,
    fund_symbol,
    index_symbol,
    is_dotted,
    is_raw_code,
)
from fundlake.operators.calendar import collect_distinct_dates


def filter_daily_requests(
    responses: DataFrame, trade_dates: Iterable[date] | None = None
) -> DataFrame:
    """Return responses to daily requests, optionally limited to `trade_dates`."""
    daily = responses.filter("start_date = end_date")
    return (
        daily
        if trade_dates is None
        else daily.filter(in_dates("start_date", trade_dates))
    )


def filter_history_requests(responses: DataFrame) -> DataFrame:
    return responses.filter("start_date <> end_date")


def get_requested_dates(responses: DataFrame) -> list[date]:
    """Return the sorted, distinct trade dates of the daily requests."""
    return collect_distinct_dates(
        filter_daily_requests(responses).selectExpr("start_date AS date")
    )


def filter_funds(responses: DataFrame) -> DataFrame:
    """Return responses for six-digit fund codes, adding each fund's `symbol`."""
    return responses.filter(is_raw_code("code")).withColumn(
        "symbol", fund_symbol("code")
    )


def filter_indices(
    responses: DataFrame, tracked_codes: Iterable[str] | None = None
) -> DataFrame:
    """Return responses for dotted index codes, optionally limited to `tracked_codes`, adding each index's `symbol`."""
    raw_code = code_of_dotted("code")
    indices = responses.filter(is_dotted("code")).filter(is_raw_code(raw_code))
    if tracked_codes is not None:
        indices = indices.filter(F.col("code").isin(list(tracked_codes)))
    return indices.withColumn("symbol", index_symbol(raw_code))
