"""Point-in-time view of vendor data as of each trading day.

The warehouse stores only the latest revision for each date, so later corrections introduce look-ahead bias into
backtests. This panel is instead built from the landed responses and their fetch timestamps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import utc_date
from fundlake.operators.calendar import filter_trading_days
from fundlake.schemas import TableSpec
from fundlake.session import create_local_df
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_bars, filter_unadjusted
from fundlake.sources.requests import filter_funds

PANEL = TableSpec(
    "point_in_time_panel",
    "date date, symbol string, close_date date, close double, nav_date date, nav double",
)

_VALUE_COLUMNS = ("close", "nav")


def as_known(quotes: DataFrame, nav_pages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each fund's latest known close and NAV as of every trading day in the feeds' fetch date range.

    A value becomes known on the later of its own date and its UTC fetch date. The known value with the latest date
    is used, however stale, with ties broken by the latest delivery. Non-positive values are ignored.

    Updates are first aggregated to one row per fund and known date, so the number of days bounds each window partition.
    """
    start_date, end_date = _get_fetch_date_range(quotes, nav_pages)
    if start_date is None:
        return create_local_df(quotes.sparkSession, [], PANEL.schema)
    closes = decode_bars(filter_funds(filter_unadjusted(quotes)))
    navs = extract_nav_rows(filter_funds(nav_pages))
    updates = _build_value_updates(closes, "close", start_date, end_date).unionByName(
        _build_value_updates(navs, "nav", start_date, end_date),
        allowMissingColumns=True,
    )
    daily_updates = updates.groupBy("symbol", "known").agg(
        *(F.max(value_col).alias(value_col) for value_col in _VALUE_COLUMNS)
    )

    symbol_window = Window.partitionBy("symbol").orderBy("known")
    valid_until = F.coalesce(
        F.date_sub(F.lead("known").over(symbol_window), 1), F.lit(end_date)
    ).alias("until")
    validity_intervals = daily_updates.select(
        "symbol",
        "known",
        valid_until,
        *(
            F.max(value_col).over(symbol_window).alias(value_col)
            for value_col in _VALUE_COLUMNS
        ),
    )
    value_exprs = (
        f"{value_col}.{field}"
        for value_col in _VALUE_COLUMNS
        for field in (f"date AS {value_col}_date", f"value AS {value_col}")
    )
    daily_values = validity_intervals.selectExpr(
        "explode(sequence(unix_date(known), unix_date(until))) AS day",
        "symbol",
        *value_exprs,
    )
    return filter_trading_days(
        daily_values.withColumn("date", F.date_from_unix_date("day")), calendar
    ).select(*PANEL.columns)


def _get_fetch_date_range(
    quotes: DataFrame, nav_pages: DataFrame
) -> tuple[date | None, date | None]:
    fetch_times = quotes.select("fetched_at").union(nav_pages.select("fetched_at"))
    return tuple(
        fetch_times.agg(
            utc_date(F.min("fetched_at")), utc_date(F.max("fetched_at"))
        ).first()
    )


def _build_value_updates(
    df: DataFrame, value_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return each valid value as a struct that sorts by precedence, along with the date it became `known`."""
    known_date = F.greatest("date", utc_date("fetched_at"), F.lit(start_date)).alias(
        "known"
    )
    value_struct = F.struct(
        "date", "seq", "pos", F.col(value_col).alias("value")
    ).alias(value_col)
    return (
        df.filter(f"date IS NOT NULL AND {value_col} > 0")
        .select("symbol", known_date, value_struct)
        .filter(F.col("known") <= end_date)
    )
