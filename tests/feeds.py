"""Helpers for building small landing directories. All test funds, prices and vendor responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fundlake import Landing
from fundlake.schemas import LANDING_SCHEMAS
from fundlake.session import parsed_schema

# Consecutive dates starting on a Monday.
MON, TUE, WED, THU, FRI, SAT = (
    date(2026, 3, 2) + timedelta(days=offset) for offset in range(6)
)
YEAR = (date(2026, 1, 1), date(2026, 12, 31))


class Feeds:
    """A landing directory that starts with empty feeds. Each `land` call adds a file and assigns sequence numbers."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = str(folder)
        self.landing = Landing(spark, self.folder)
        self._numbers = count(1)
        for name in LANDING_SCHEMAS:
            Path(self.landing.path(name)).mkdir(parents=True)
            self.land(name)

    def land(self, name: str, *rows: dict) -> None:
        schema = to_arrow_schema(parsed_schema(LANDING_SCHEMAS[name]))
        self.land_table(
            name,
            pa.Table.from_pylist(
                [{"seq": next(self._numbers), **row} for row in rows], schema
            ),
        )

    def land_table(self, name: str, table: pa.Table) -> None:
        pq.write_table(
            table, f"{self.landing.path(name)}/part-{next(self._numbers):08}.parquet"
        )

    def trade_on(self, days: Iterable[date]) -> None:
        self.land(
            "trade_calendar", *({"date": day, "is_trading": True} for day in days)
        )


def cells(day: date | str, close: float | str, volume: object = 100) -> list:
    """Build a raw vendor bar with all four OHLC prices set to `close`."""
    return [str(day), *[str(close)] * 4, str(volume)]


def body(code: str, **series: object) -> str:
    key = (
        code.replace(".", "")
        if "." in code
        else ("sh" if code[0] in "56" else "sz") + code
    )
    return json.dumps({"code": 0, "data": {key: series}})


def make_response(
    code: str, period: date | Sequence[date], payload: str | None, **overrides: object
) -> dict:
    """Build a row for either payload feed. `period` is the requested date or (start, end) range."""
    start, end = (period, period) if isinstance(period, date) else period
    request = {
        "code": code,
        "fq_type": "",
        "page": 1,
        "start_date": start,
        "end_date": end,
    }
    return {
        **request,
        "fetched_at": datetime.combine(end, time(10), UTC),
        "payload": payload,
        **overrides,
    }


def make_quote(
    code: str, day: date, close: float | str, fq_type: str = "", **overrides: object
) -> dict:
    return make_response(
        code,
        day,
        body(code, **{f"{fq_type}day": [cells(day, close)]}),
        fq_type=fq_type,
        **overrides,
    )


def history(code: str, closes: dict, fq_type: str = "") -> dict:
    series = [cells(day, close) for day, close in closes.items()]
    return make_response(
        code, YEAR, body(code, **{f"{fq_type}day": series}), fq_type=fq_type
    )


def make_nav_html(navs: Iterable[tuple], pages: int = 1) -> str:
    rows = "".join(
        f"<tr><td>{day}</td><td class='n'>{nav}</td>\n<td>{acc_nav}</td><td>-</td></tr>"
        for day, nav, acc_nav in navs
    )
    return f'var sheet={{content:"<table>{rows}</table>",pages:{pages}}};'


def make_nav_page(
    code: str, period: date | Sequence[date], navs: dict, **overrides: object
) -> dict:
    return make_response(
        code,
        period,
        make_nav_html((day, nav, nav) for day, nav in navs.items()),
        **overrides,
    )


def amount(
    code: str, day: date | str, value: float | None, **overrides: object
) -> dict:
    return {
        "code": code,
        "datetime": f"{day} 15:00",
        "amount": value,
        "start_pos": 0,
        "pos": 0,
        **overrides,
    }


def make_bar(symbol: str, day: date, close: float = 4.0, **overrides: object) -> dict:
    """Build a row for the daily bars table."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "date": day,
        "symbol": symbol,
        **prices,
        "volume": 100,
        "amount": 0.0,
        "is_st": False,
        **overrides,
    }


def make_listing(
    dotted_code: str, name: str | None = "Some ETF", **overrides: object
) -> dict:
    return {
        "snapshot_date": MON,
        "code": dotted_code,
        "name": name,
        "list_date": "2020-01-01",
        "delist_date": "",
        **overrides,
    }
