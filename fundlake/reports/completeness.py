"""Completeness checks for the stored tables: gaps, coverage and previous-close mismatches."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import split_range_by_year
from fundlake.operators.calendar import trading_dates, with_trading_days
from fundlake.operators.series import date_window
from fundlake.operators.worklists import with_membership
from fundlake.session import create_local_df

_IS_LIVE = "is_fund IS NOT NULL AND coalesce(list_date <= date, true) AND coalesce(date < delist_date, true)"


def session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each range of consecutive missing sessions between a fund's first and last bar.

    A session is a trading day on which any fund has a bar. Gaps are detected by counting the
    sessions between adjacent bars, so the missing days themselves are never generated.
    """
    return _find_gaps(bars, _session_positions(bars, calendar))


def missed_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode `session_gaps` into one (date, symbol) row per missing session."""
    positions = _session_positions(bars, calendar)
    days = "explode(transform(sequence(0, datediff(gap_end, gap_start)), step -> date_add(gap_start, step))) AS date"
    sessions = F.broadcast(positions.filter("is_session"))
    return (
        _find_gaps(bars, positions)
        .selectExpr(days, "symbol")
        .join(sessions, "date", "left_semi")
    )


def find_preclose_mismatches(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find bars whose `preclose` differs from the previous row's close or the previous trading day's close."""
    aligned = with_trading_days(
        bars.select("date", "symbol", "close", "preclose"), calendar
    )
    over_clause = "OVER (PARTITION BY symbol ORDER BY date)"
    lagged = aligned.selectExpr(
        "*",
        f"lag(close) {over_clause} AS row_close",
        f"lag(if(is_trading, struct(date, close), NULL)) IGNORE NULLS {over_clause} AS last_traded",
    )
    calendar_close = "if(last_traded.date = prev_trading_day, last_traded.close, NULL) AS calendar_close"
    compared = lagged.selectExpr(
        "date", "symbol", "preclose", "row_close", calendar_close
    )
    return compared.filter(
        "NOT (preclose <=> row_close AND preclose <=> calendar_close)"
    )


def coverage_by_day(
    bars: DataFrame, navs: DataFrame, funds: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count active funds, their bar, turnover and NAV coverage, and unexpected bars per trading day spanned by `bars`.

    `funds` has one (symbol, list_date, delist_date) row per fund. A fund is active from `list_date` (inclusive)
    to `delist_date` (exclusive), and a null date is unbounded. A bar is unexpected if it matches no active fund.
    """
    start, end = (
        F.lit(day).cast("date")
        for day in bars.agg(F.min("date"), F.max("date")).first()
    )
    days = trading_dates(calendar).filter(F.col("date").between(start, end))
    listing_periods = funds.selectExpr(
        "symbol", "list_date", "delist_date", "true AS is_fund"
    )

    def aggregate_by_day(df: DataFrame, *agg_exprs: str) -> DataFrame:
        flagged = df.join(listing_periods, "symbol", "left").withColumn(
            "live", F.expr(_IS_LIVE)
        )
        return flagged.groupBy("date").agg(*map(F.expr, agg_exprs))

    bar_counts = aggregate_by_day(
        bars,
        "count_if(live) AS with_bar",
        "count_if(live AND amount > 0) AS with_amount",
        "count_if(NOT live) AS stray_bars",
    )
    nav_counts = aggregate_by_day(navs, "count_if(live) AS with_nav")
    counts = (
        _count_live_funds(days, funds, start, end)
        .join(bar_counts, "date", "left")
        .join(nav_counts, "date", "left")
    )
    return counts.fillna(0).select(
        "date", "live_funds", "with_bar", "with_amount", "with_nav", "stray_bars"
    )


def _count_live_funds(
    days: DataFrame, funds: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Count active funds as a running total of listings minus delistings, avoiding a cross join of funds and days.

    Each day's net change is repeated at the start of every later year, so the window can be partitioned by year.
    """
    listing_periods = funds.withColumn("list_date", F.greatest("list_date", start))
    listing_periods = listing_periods.filter(
        "delist_date IS NULL OR list_date < delist_date"
    )
    events = listing_periods.selectExpr(
        "stack(2, list_date, 1, delist_date, -1) AS (day, change)"
    )
    changes = events.groupBy("day").agg(F.expr("sum(change) AS change"))
    yearly = changes.select(
        "change",
        F.explode(split_range_by_year(F.col("day"), end).start_date).alias("date"),
    )
    timeline = days.unionByName(yearly, allowMissingColumns=True).withColumn(
        "year", F.year("date")
    )
    return timeline.withColumn(
        "live_funds", F.sum("change").over(date_window("year"))
    ).filter("change IS NULL")


def _find_gaps(bars: DataFrame, positions: DataFrame) -> DataFrame:
    # `positions` has one row per date, so it is small enough to broadcast.
    joined = bars.select("symbol", "date").join(F.broadcast(positions), "date")
    is_inner = (
        F.lag("date").over(date_window("symbol")).isNotNull()
        & F.lead("date").over(date_window("symbol")).isNotNull()
    )
    # A bar on a non-trading day can start or end a fund's history, but does not split a gap.
    bounds = joined.withColumn("is_inner", is_inner).filter(
        "is_session OR NOT is_inner"
    )
    pairs = bounds.withColumn(
        "earlier",
        F.lag(F.struct("sessions_through", "next_session")).over(date_window("symbol")),
    )
    return pairs.selectExpr(
        "symbol",
        "earlier.next_session AS gap_start",
        "previous_session AS gap_end",
        "sessions_before - earlier.sessions_through AS sessions",
    ).filter("sessions > 0")


def _session_positions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each bar date to its position among the sessions. The calendar bounds the number of dates collected."""
    dates = with_membership(
        bars.select("date").distinct(), trading_dates(calendar), "is_session"
    ).collect()
    sessions = sorted(day for day, is_session in dates if is_session)
    padded = [None, *sessions, None]
    positions = []
    for day, is_session in dates:
        left_index = bisect_left(sessions, day)
        right_index = bisect_right(sessions, day)
        positions.append(
            (
                day,
                is_session,
                left_index,
                right_index,
                padded[left_index],
                padded[right_index + 1],
            )
        )
    schema = (
        "date date, is_session boolean, sessions_before bigint, sessions_through bigint, "
        "previous_session date, next_session date"
    )
    return create_local_df(bars.sparkSession, positions, schema)
