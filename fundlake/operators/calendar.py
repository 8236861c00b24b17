"""Lookups in the trading calendar, a table of (date, is_trading) that the caller supplies."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import in_date_range
from fundlake.session import create_local_df

# Maximum lookback in calendar days. After a longer market closure there is no previous trading day.
LOOKBACK_DAYS = 10


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates of `df` for pruning. The result size is bounded by the calendar."""
    return sorted(day for (day,) in df.select("date").distinct().collect())


def trading_dates(calendar: DataFrame) -> DataFrame:
    return calendar.filter("is_trading").select("date")


def filter_trading_days(df: DataFrame, calendar: DataFrame) -> DataFrame:
    # Safe to broadcast: at one row per day, a century of the calendar is under a megabyte.
    return df.join(F.broadcast(trading_dates(calendar)), "date", "left_semi")


def with_trading_days(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `is_trading`, `prev_trading_day` and `latest_trading_day` for each row's `date`.

    `prev_trading_day` looks back 1 to 10 days and defaults to null. `latest_trading_day` looks back
    0 to 9 days and defaults to the date itself.
    """
    joined = df.join(F.broadcast(_build_trading_day_lookup(calendar)), "date", "left")
    return joined.withColumns(
        {
            "is_trading": F.expr("coalesce(is_trading, false)"),
            "latest_trading_day": F.coalesce("latest_trading_day", "date"),
        }
    )


def latest_trading_day(calendar: DataFrame, day: date) -> date:
    """Return the date to load for a run on `day`: the latest trading day in the lookback, or `day` if none."""
    in_lookback = in_date_range("date", day - timedelta(days=LOOKBACK_DAYS - 1), day)
    return max(
        (row.date for row in trading_dates(calendar).filter(in_lookback).collect()),
        default=day,
    )


class TradeDays(Collection[date]):
    """The sorted trading days that a daily job loads, each mapped to its previous trading day.

    They are held as Python dates so that files and month partitions can be pruned before any read.
    """

    def __init__(self, prev_by_day: Mapping[date, date | None]) -> None:
        self._previous = dict(sorted(prev_by_day.items()))

    @classmethod
    def of(cls, calendar: DataFrame) -> TradeDays:
        """Collect all trading days in the calendar (a few hundred per year)."""
        days = sorted(trading_dates(calendar).toArrow()["date"].to_pylist())
        max_gap = timedelta(days=LOOKBACK_DAYS)
        prev_by_day = {
            day: prev_day
            for prev_day, day in pairwise(days)
            if day - prev_day <= max_gap
        }
        return cls({day: prev_by_day.get(day) for day in days})

    @classmethod
    def among(cls, dates: Iterable[date], calendar: DataFrame) -> TradeDays:
        """Return the trading days in `dates`."""
        return dates if isinstance(dates, TradeDays) else cls.of(calendar).only(dates)

    def only(self, dates: Iterable[date]) -> TradeDays:
        return TradeDays({day: self._previous[day] for day in dates if day in self})

    def affected_by(self, dates: Collection[date]) -> TradeDays:
        """Return the days that are in `dates` or take their previous close from one of them."""
        return self.only(
            day
            for day, prev_day in self._previous.items()
            if day in dates or prev_day in dates
        )

    def and_previous(self) -> set[date]:
        return {*self, *filter(None, self._previous.values())}

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, self._previous.items(), "date date, prev_date date"
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self._previous)

    def __len__(self) -> int:
        return len(self._previous)

    def __contains__(self, day: object) -> bool:
        return day in self._previous


def _build_trading_day_lookup(calendar: DataFrame) -> DataFrame:
    """Explode each trading day to the dates whose lookback includes it, so lookups can use an equi-join."""
    exploded = trading_dates(calendar).selectExpr(
        "date AS day", f"explode(sequence(0, {LOOKBACK_DAYS})) AS age"
    )
    return exploded.groupBy(F.expr("date_add(day, age) AS date")).agg(
        F.expr("bool_or(age = 0) AS is_trading"),
        F.expr("max(day) FILTER (WHERE age > 0) AS prev_trading_day"),
        F.expr(f"max(day) FILTER (WHERE age < {LOOKBACK_DAYS}) AS latest_trading_day"),
    )
