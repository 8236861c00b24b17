"""Helpers for parsing vendor dates and partitioning work by month and year."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName
from fundlake.functions.text import WHITESPACE_PATTERN

_YEAR = r"(?!0000)\d{4}"
_LEADING_DATE = rf"^{WHITESPACE_PATTERN}({_YEAR}-(?:\d\d-\d\d|\d\d?-\d\d?(?={WHITESPACE_PATTERN}\z)))"
_COMPACT_DATE = rf"^{WHITESPACE_PATTERN}({_YEAR})(\d\d)(\d\d){WHITESPACE_PATTERN}\z"
_FULL_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string that, once trimmed, is `yyyyMMdd` or has year-month-day as its first ten characters.

    A time component after the date is ignored. Returns null for other formats and invalid dates.
    """
    dashed = F.regexp_extract(text, _LEADING_DATE, 1)
    compact = F.when(
        F.rlike(text, F.lit(_COMPACT_DATE)),
        F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3"),
    )
    return F.coalesce(dashed.try_cast("date"), compact.try_cast("date"))


def parse_exact_date(text: ColumnOrName) -> Column:
    """Parse a string that is exactly year-month-day, returning null for anything else."""
    return F.regexp_extract(text, _FULL_DATE, 0).try_cast("date")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def month_key(date_col: ColumnOrName) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def format_month_key(day: date) -> str:
    """Format a Python date as `yyyy-MM`, matching `month_key`."""
    return day.isoformat()[:7]


def in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on `dates` that can be pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)


def in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range predicate. Unlike `F.lit`, it accepts any date, including `date.min`."""
    return F.expr(
        f"{column} BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    )


def split_range_by_year(start: Column, end: Column) -> Column:
    """Split an inclusive date range at year boundaries into an array of (start_date, end_date) structs."""

    def clip_to_year(year: Column) -> Column:
        return F.struct(
            F.greatest(start, F.make_date(year, F.lit(1), F.lit(1))).alias(
                "start_date"
            ),
            F.least(end, F.make_date(year, F.lit(12), F.lit(31))).alias("end_date"),
        )

    return F.when(
        start <= end, F.transform(F.sequence(F.year(start), F.year(end)), clip_to_year)
    )
