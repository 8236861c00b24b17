"""Generate a small synthetic market dataset with many rows deliberately corrupted in different ways."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, time, timedelta

from tests.feeds import (
    Feeds,
    amount,
    make_response,
    make_bar,
    body,
    make_listing,
    make_nav_html,
)

FUNDS = {
    "510001": "SH",
    "510002": "SH",
    "159001": "SZ",
    "160001": "SZ",
    "588001": "SH",
    "510003": "SH",
}
INDICES = ("sh.000300", "sz.399006", "sz.000300")
BAD_CODES = ("51001", "510001.SH", " 510001", "５１０００１", "sh.30")

FIRST, LAST = date(2025, 11, 3), date(2026, 3, 6)
# Consecutive trading days are ten days apart across the first closure and eleven across the second.
CLOSURES = (
    (date(2025, 12, 27), date(2026, 1, 4)),
    (date(2026, 2, 14), date(2026, 2, 23)),
)
MAKE_UP_SATURDAY = date(2026, 2, 28)
DAILY_FROM = date(2026, 2, 9)

EDGE_CASE_NUMBERS = (
    None,
    "",
    "--",
    "NaN",
    "inf",
    "1e999",
    "0",
    "-1",
    "1d",
    "0x1p3",
    "1,5",
    "1.2.3",
    " 4.5\t",
    "4e0",
    ".5",
    "9" * 400,
)
EDGE_CASE_DATES = (
    None,
    "",
    "n/a",
    "2026-02-30",
    "2026/01/05",
    "0000-01-01",
    "1970-01-01",
    "2026-1-5 15:00",
    "2026-01",
)
EDGE_CASE_DOUBLES = (None, math.nan, math.inf, 0.0, -5.0)


class EdgeCaseMarket:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.days = [
            FIRST + timedelta(days=offset) for offset in range((LAST - FIRST).days + 1)
        ]
        self.sessions = [
            day
            for day in self.days
            if day.weekday() < 5
            and not any(start <= day <= end for start, end in CLOSURES)
        ]
        self.closes = {code: self._walk() for code in (*FUNDS, *INDICES, *BAD_CODES)}

    def land_in(self, feeds: Feeds) -> None:
        trading_days = {*self.sessions, MAKE_UP_SATURDAY}
        feeds.land(
            "trade_calendar",
            *(
                {"date": day, "is_trading": day in trading_days}
                for day in self.days[2:]
            ),
        )
        tables = {
            "kline_payloads": self._quotes(),
            "nav_pages": self._nav_pages(),
            "amount_bars": self._amounts(),
            "tabular_bars": self._tabular_bars(),
            "tabular_factors": self._factors(),
            "listings": self._listings(),
            "classification": self._classification(),
            "stored_bars": self._stored_bars(),
            "stored_nav": self._stored_navs(),
            "staged_bars": self._staged_bars(),
            "progress_ledger": self._ledger(),
        }
        for name, rows in tables.items():
            self.random.shuffle(rows)
            feeds.land(name, *rows)

    def _walk(self) -> dict[date, float]:
        price, closes = self.random.uniform(1, 5), {}
        for day in self.days:
            price *= self._mostly(
                1 + self.random.gauss(0, 0.01), (0.5, 2, 1.1, 0.9, 1.104, 1.2), 0.06
            )
            closes[day] = round(price, 3)
        return closes

    def _mostly(
        self, value: object, edge_cases: tuple, probability: float = 0.04
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else value
        )

    def _deliveries(self) -> range:
        return range(self.random.choice((0, 1, 1, 1, 2, 3)))

    def _date_text(self, day: date) -> str | None:
        variants = (
            f"{day:%Y%m%d}",
            f"\t{day} ",
            f"{day.year}-{day.month}-{day.day}",
            f"{day}T15:00",
        )
        return self._mostly(str(day), (*variants, *variants, *EDGE_CASE_DATES), 0.15)

    def _cells(self, code: str, day: date, scale: float = 1.0) -> list:
        close = (
            self.closes[code][day] * scale * self._mostly(1, (1.00007, 1.01, 10), 0.2)
        )
        prices = [
            round(close * ratio, 5)
            for ratio in (0.995, 1, self._mostly(1.01, (0.9, 0.997)), 0.99)
        ]
        volume = self._mostly("1200.9", ("0", "-3", "1e30"), 0.1)
        return [
            self._date_text(day),
            *(
                self._mostly(str(number), EDGE_CASE_NUMBERS, 0.02)
                for number in (*prices, volume)
            ),
        ]

    def _payload(self, code: str, fq_type: str, days: list[date]) -> str | None:
        series = []
        for day in days:
            fields = self._cells(
                code,
                day,
                {"qfq": 0.9, "hfq": 1.5 if day < date(2026, 1, 15) else 1.6}.get(
                    fq_type, 1
                ),
            )
            series.append(
                self._mostly(
                    fields,
                    (
                        fields[:3],
                        [*fields, {"event": "x"}],
                        [fields[0], 4, 4.1, 4.2, 3.9, 7],
                        None,
                        "x",
                        [],
                    ),
                )
            )
        series_key = {"": "day", "qfq": "qfqday", "hfq": "hfqday"}.get(fq_type, "day")
        payload = body(code, **{series_key: series})
        syntax_cases = (
            None,
            "",
            " ",
            "<html>",
            payload[:-1],
            payload[:40],
            f"{payload} junk",
            f"{payload}}}",
            f"[{payload}]",
            f" {payload}\n",
        )
        malformed = (
            '{"data":[]}',
            payload.replace('"', "'"),
            payload.replace('"data": {', '"data": {"other": [], '),
        )
        fallback_cases = [
            body(code, **{series_key: placeholder, "day": series})
            for placeholder in ([], None, "x")
        ]
        return self._mostly(
            payload,
            (
                *syntax_cases,
                *malformed,
                *fallback_cases,
                body(code, day=series),
                body(code),
                body("600000", day=series),
            ),
            0.3,
        )

    def _requests(self) -> list[tuple[tuple[date, date], list[date]]]:
        """Return (requested range, response dates) pairs. Some daily responses include dates outside the range."""
        daily = [
            (
                (day, day),
                self._mostly(
                    [day],
                    ([day - timedelta(1)], [day, day - timedelta(1)], [day, day]),
                    0.3,
                ),
            )
            for day in self.days
            if day >= DAILY_FROM
        ]
        year_ranges = [
            (date(2025, 1, 1), date(2025, 12, 31)),
            (date(2026, 1, 1), LAST + timedelta(days=2)),
        ]
        with_duplicates = [*self.sessions, *self.sessions[::9]]
        yearly = [
            ((start, end), [day for day in with_duplicates if start <= day <= end])
            for start, end in year_ranges * 2
        ]
        return daily + yearly

    def _quotes(self) -> list[dict]:
        def generate_fetch_time(day: date) -> datetime:
            return datetime.combine(day, time(22), UTC) + timedelta(
                minutes=15 * self.random.randrange(10)
            )

        return [
            make_response(
                code,
                date_range,
                self._payload(code, fq_type, days),
                fq_type=fq_type,
                fetched_at=generate_fetch_time(date_range[1]),
            )
            for code in self.closes
            for fq_type in ("", "qfq", "hfq", "none")
            for date_range, days in self._requests()
            for _ in self._deliveries()
        ]

    def _nav(self, code: str, day: date) -> float:
        drift = 1 + 0.02 * math.sin(day.toordinal() / 5)
        return round(
            self.closes[code][day] * self._mostly(drift, (1, 10, 0.1, 2, 1 / 1.5), 0.1),
            7,
        )

    def _nav_pages(self) -> list[dict]:
        def make_page(code: str, days: list[date]) -> str | None:
            edge_cases = ("", "0", "1.2.3", ".", "0.0000001", "9" * 400)
            navs = [
                (
                    self._mostly(day, EDGE_CASE_DATES),
                    *(self._mostly(self._nav(code, day), edge_cases) for _ in range(2)),
                )
                for day in days
            ]
            html = make_nav_html(navs, self._mostly(1, (0, 2, 3), 0.3))
            return self._mostly(
                html,
                (None, "", "<html>busy</html>", html[: len(html) // 2], html[:-12]),
                0.15,
            )

        return [
            make_response(
                code,
                date_range,
                make_page(code, days),
                page=self._mostly(1, (0, 2, 7), 0.2),
            )
            for code in (*FUNDS, *BAD_CODES[:2])
            for date_range, days in self._requests()
            for _ in self._deliveries()
        ]

    def _amounts(self) -> list[dict]:
        rows = [
            amount(
                code,
                day,
                self._mostly(self.random.uniform(1, 1e6), EDGE_CASE_DOUBLES, 0.2),
                datetime=self._date_text(day),
            )
            for code in (*list(FUNDS)[:-1], *BAD_CODES[:2])
            for day in self.sessions
            for _ in self._deliveries()
        ]
        self.random.shuffle(rows)
        paged = [
            {**row, "seq": 2**60 + i // 400, "pos": i % 400}
            for i, row in enumerate(rows)
        ]
        return paged + paged[::7]

    def _tabular_bars(self) -> list[dict]:
        def make_row(code: str, day: date) -> dict:
            bare_code = code[-6:]
            prev_close = self.closes[code][day - timedelta(1)]
            pct_change = (self.closes[code][day] / prev_close - 1) * 100 + self._mostly(
                0, (0.9, 1.1, 30)
            )
            return {
                **dict(
                    zip(
                        ("date", "open", "close", "high", "low", "volume"),
                        self._cells(code, day),
                    )
                ),
                "kind": "index" if code in INDICES else "etf",
                "symbol": self._mostly(
                    bare_code,
                    (
                        None,
                        "",
                        f"{bare_code}.SH",
                        f"{bare_code}.SZ\t",
                        f"{bare_code}.XX",
                        f"{bare_code}\n",
                        *BAD_CODES,
                    ),
                    0.1,
                ),
                "amount": (
                    "0"
                    if day == self.sessions[5]
                    else self._mostly("1234.56789", EDGE_CASE_NUMBERS, 0.1)
                ),
                "preclose": self._mostly(str(prev_close), EDGE_CASE_NUMBERS),
                "pct_chg": self._mostly(f"{pct_change:.6f}", EDGE_CASE_NUMBERS),
                "is_st": self._mostly(
                    "0",
                    (None, "1", " y ", "Yes\n", "true", "no", "11", 'a,"b"\r\nc'),
                    0.3,
                ),
                "fetched_at": datetime.combine(
                    day, time(self.random.choice((0, 12, 23))), UTC
                ),
            }

        return [
            make_row(code, day)
            for code in (*FUNDS, *INDICES[:2])
            for day in self.sessions[1:]
            for _ in self._deliveries()
        ]

    def _factors(self) -> list[dict]:
        return [
            {
                "symbol": self._mostly(
                    code,
                    (None, f"{code}.{FUNDS[code]}", f"{code}.XX ", *BAD_CODES),
                    0.3,
                ),
                "date": self._date_text(day),
                "fore_adjust": self._mostly("0.12345678", EDGE_CASE_NUMBERS, 0.2),
                "back_adjust": self._mostly(
                    str(round(self.closes[code][FIRST] / self.closes[code][day], 7)),
                    EDGE_CASE_NUMBERS,
                    0.2,
                ),
            }
            for code in list(FUNDS)[1:]
            for day in self.sessions[10::2]
            for _ in self._deliveries()
        ]

    def _listings(self) -> list[dict]:
        codes = [f"{exchange.lower()}.{code}" for code, exchange in FUNDS.items()]
        dates = (
            None,
            "",
            "2026-1-5",
            "20260105",
            "2026-01-20 ",
            "2026-02-30",
            "2026-02-02",
            "2025-12-01",
            "2030-01-01",
        )
        return [
            make_listing(
                code,
                self._mostly(
                    "Some ETF", (None, "some etf", "ＥＴＦ", "Renamed ETF"), 0.3
                ),
                snapshot_date=day,
                list_date=self._mostly("2020-01-01", dates, 0.5),
                delist_date=self._mostly("", dates, 0.5),
            )
            for code in (
                *codes,
                "sz.510008",
                "510009",
                "sh.51001",
                "SH.510010",
                *(f"sz.1599{n:02}" for n in range(25)),
            )
            for day in self.sessions[::20]
            for _ in self._deliveries()
        ]

    def _classification(self) -> list[dict]:
        def make_entry(code: str | None, tracking_index: str | None) -> dict:
            return {"code": code, "name": None, "tracking_index": tracking_index}

        mappings = [
            (
                "broad",
                [
                    make_entry("510001.SH", ""),
                    make_entry("510002.SH", None),
                    None,
                    make_entry("510001.SH", "sh.000300"),
                ],
            ),
            ("nothing", None),
            (
                "sector",
                [
                    make_entry("159001.SZ", "sh.399006"),
                    make_entry("", "x"),
                    make_entry(None, "x"),
                    make_entry("510002.SH", "000300"),
                ],
            ),
            ("empty", []),
            (
                "broad",
                [
                    make_entry("160001.SZ", None),
                    make_entry("588001.sh", "sh.000300"),
                    make_entry(" 510003.SH", "sz.399006"),
                ],
            ),
        ]
        return [
            {"category_pos": i, "etf_type": etf_type, "mapping": entries}
            for i, (etf_type, entries) in enumerate(mappings)
        ]

    def _stored_bar(self, symbol: str, day: date) -> dict:
        closes = self.closes[symbol[:6]]
        close = closes[day]
        prev_close = closes.get(day - timedelta(1), closes[day])
        optional_fields = {
            "amount": self.random.choice((0.0, 400.0)),
            "preclose": prev_close,
            "pct_chg": self._mostly(
                round((close / prev_close - 1) * 100, 4), (-100.0,), 0.01
            ),
            "limit_up": self._mostly(round(prev_close * 1.1, 3), (close,), 0.2),
            "limit_down": self._mostly(round(prev_close * 0.9, 3), (close,), 0.2),
        }
        fuzzed_fields = {
            name: self._mostly(value, EDGE_CASE_DOUBLES)
            for name, value in optional_fields.items()
        }
        return make_bar(
            symbol,
            day,
            close,
            high=close * 1.01,
            volume=self._mostly(100, (0, 7), 0.3),
            is_st=day.day == 9,
            **fuzzed_fields,
        )

    def _stored_keys(self) -> list[tuple[str, date]]:
        """Sample (symbol, date) keys: most trading days before DAILY_FROM, fewer after, and a few non-trading days."""
        symbols = [
            *(f"{code}.{exchange}" for code, exchange in list(FUNDS.items())[:-1]),
            "510001.XX",
            "510003.SZ",
        ]
        sample_rates = {
            day: (0.85 if day < DAILY_FROM else 0.3) if day in self.sessions else 0.06
            for day in self.days
        }
        return [
            (symbol, day)
            for symbol in symbols
            for day, rate in sample_rates.items()
            if self.random.random() < rate
        ]

    def _stored_bars(self) -> list[dict]:
        self.stored = [self._stored_bar(*key) for key in self._stored_keys()]
        illiquid_bars = [
            make_bar("160002.SZ", day, 1.0 + i // 5, volume=i % 3)
            for i, day in enumerate(self.sessions[:12])
        ]
        return self.stored + illiquid_bars

    def _stored_navs(self) -> list[dict]:
        navs = [
            (symbol, day, self._nav(symbol[:6], day))
            for symbol, day in self._stored_keys()
        ]
        return [
            {
                "date": day,
                "symbol": symbol,
                "nav": nav,
                "acc_nav": self._mostly(nav, EDGE_CASE_DOUBLES),
            }
            for symbol, day, nav in navs
        ]

    def _staged_bars(self) -> list[dict]:
        updates = [
            self._stored_bar(*key)
            for key in self._stored_keys()[:200:4]
            for _ in self._deliveries()
        ]
        return [
            {**row, "batch_name": f"2026010{self.random.randrange(5)}_1"}
            for row in [*updates, *self.stored[::9]]
        ]

    def _ledger(self) -> list[dict]:
        items_by_job = {
            "etf_daily": ("510002", "510002", "159001.SZ", ""),
            "adjust_factor": (" 510001\r", "#160001"),
            "etf_nav": ("\t160001", "159901", "600000"),
            "amount_fetch": ("510002 ",),
            "etf_daily.old1": tuple(FUNDS),
        }
        return [
            {"job": job, "item": item}
            for job, completed in items_by_job.items()
            for item in completed
        ]
