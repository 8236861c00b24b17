"""Tests for parsing vendor formats. All payloads and files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
import math
import random
import re
from contextlib import suppress
from datetime import UTC, datetime

import pytest
import yaml

from fundlake import Landing
from fundlake.session import create_local_df
from fundlake.sources import requests
from fundlake.sources.bar_files import read_bar_files
from fundlake.sources.classification import UNCLASSIFIED, flatten, with_category
from fundlake.sources.listings import get_listed_codes, get_tradable_codes
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import Fallback, decode_bars, decode_first_bars
from fundlake.sources.tabular import parse_rows
from fundlake.sources.turnover import deduplicate_amounts
from tests.feeds import (
    MON,
    TUE,
    WED,
    YEAR,
    amount,
    make_response,
    body,
    cells,
    make_listing,
    make_nav_html,
    make_quote,
)
from tests.support import explain_plan, rows, setting


def test_bar_field_order_is_date_open_close_high_low_volume(feeds):
    raw_bars = [
        ["2026-03-02", "4.000", "4.040", "4.050", "3.990", "1200.9", {"event": "x"}]
    ]
    feeds.land(
        "kline_payloads", make_response("510300", MON, body("510300", day=raw_bars))
    )
    decoded = rows(
        decode_bars(feeds.landing.quotes),
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    assert decoded == [(MON, 4.0, 4.05, 3.99, 4.04, 1200)]


def test_invalid_or_empty_payloads_yield_no_bars(feeds):
    valid = body("510300", day=[cells(MON, 4)])
    invalid = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + "x",
        f"[{valid}]",
        '{"data":[]}',
        valid.replace("510300", "510500"),
    ]
    empty = [body("510300"), body("510300", day=[]), body("510300", day="x")]
    feeds.land(
        "kline_payloads",
        *(make_response("510300", MON, payload) for payload in invalid + empty),
    )
    feeds.land("kline_payloads", make_response("510300", MON, valid, fq_type="none"))
    assert rows(decode_bars(feeds.landing.quotes)) == []


@pytest.mark.parametrize("misshapen", [{}, {"qfqday": {}}])
def test_rejects_payload_with_leading_or_trailing_text(feeds, misshapen):
    valid = body("510300", day=[cells(MON, 4)], **misshapen)
    suffixes = [f",{valid}", ",1", "]}", "]}junk", '],"more":[1', ',{"seal":0}]}']
    invalid = [
        *(valid + suffix for suffix in suffixes),
        f'1],"body":[1,{valid}',
        f"1,{valid}",
    ]
    feeds.land(
        "kline_payloads",
        *(make_response("510300", MON, payload, seq=0) for payload in invalid),
    )
    feeds.land("kline_payloads", make_response("510300", MON, f" {valid}\n", seq=1))
    assert rows(decode_bars(feeds.landing.quotes), "seq") == [(1,)]


def test_malformed_field_does_not_affect_rest_of_payload(feeds):
    payload = body(
        "510300",
        day=[cells(MON, "x"), "x", [str(TUE), 1, 2.5], cells("never", 3)],
        qfqday={},
    )
    feeds.land(
        "kline_payloads",
        make_response(
            "510300", YEAR, payload.replace('"data": {', '"data": {"other": [], ')
        ),
    )
    assert rows(
        decode_bars(feeds.landing.quotes), "pos", "date", "close", "volume"
    ) == [
        (0, MON, None, 100),
        (1, None, None, None),
        (2, TUE, 2.5, None),
        (3, None, 3.0, 100),
    ]


def generate_malformed_payloads(count: int) -> list[str]:
    """Generate fuzzed payloads with random type mismatches, truncation, and inserted or deleted characters."""
    rng = random.Random(0)

    def maybe_corrupt(value: object) -> object:
        return (
            rng.choice([None, "", "份额", 7, 2.5, True, [], {}, [[]], {"day": 1}])
            if rng.random() < 0.06
            else value
        )

    def make_payload() -> str:
        series = {
            name: maybe_corrupt(
                [
                    maybe_corrupt([maybe_corrupt(cell) for cell in cells(MON, 4)])
                    for _ in "ab"
                ]
            )
            for name in ("qfqday", "day")
        }
        data = {
            "before": maybe_corrupt({}),
            "sh510300": maybe_corrupt(series),
            "after": maybe_corrupt({}),
        }
        text = json.dumps(
            maybe_corrupt({"msg": "好", "data": maybe_corrupt(data)}),
            ensure_ascii=False,
        )
        pos = rng.randrange(len(text) + 1)
        mutations = [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('{}[],:"\\ x0') + text[pos:],
        ]
        return rng.choice([text] * 4 + mutations)

    return [make_payload() for _ in range(count)]


def reference_parse_closes(payload: str) -> list[float | None]:
    def parse_close(bar: object) -> float | None:
        match bar:
            case [_, _, str() | int() | float() as cell, *_] if re.fullmatch(
                r" ?[\d.]+ ?", str(cell)
            ):
                return float(cell)
        return None

    with suppress(json.JSONDecodeError):
        match json.loads(payload):
            case {"data": {"sh510300": {"day": [*bars]}}}:
                return [parse_close(bar) for bar in bars]
    return []


def test_decoding_malformed_payloads_matches_python_json_parser(feeds):
    payloads = generate_malformed_payloads(20_000)
    feeds.land(
        "kline_payloads",
        *(
            make_response("510300", YEAR, payload, seq=seq)
            for seq, payload in enumerate(payloads)
        ),
    )
    expected = {
        (seq, *bar)
        for seq, payload in enumerate(payloads)
        for bar in enumerate(reference_parse_closes(payload))
    }
    mismatches = expected ^ set(
        rows(decode_bars(feeds.landing.quotes), "seq", "pos", "close")
    )
    assert len(expected) > 10_000
    assert [payloads[seq] for seq, _, _ in mismatches] == []


@pytest.mark.parametrize(
    ("fallback", "closes"),
    [
        (Fallback.NEVER, [1]),
        (Fallback.IF_ABSENT, [1, 2]),
        (Fallback.IF_ABSENT_OR_EMPTY, [1, 2, 3]),
    ],
)
def test_adjusted_requests_fall_back_to_unadjusted_bars(feeds, fallback, closes):
    entries = [
        {"qfqday": [cells(MON, 1)], "day": [cells(MON, 9)]},
        {"day": [cells(MON, 2)]},
        {"qfqday": [], "day": [cells(MON, 3)]},
    ]
    feeds.land(
        "kline_payloads",
        *(
            make_response("159915", MON, body("159915", **entry), fq_type="qfq")
            for entry in entries
        ),
    )
    assert rows(decode_bars(feeds.landing.quotes, fallback), "close") == [
        (close,) for close in closes
    ]


def test_daily_response_assigns_first_bar_to_trade_date(feeds):
    feeds.land(
        "kline_payloads",
        make_response(
            "sh.000300", WED, body("sh.000300", day=[cells(MON, 1), cells(WED, 2)])
        ),
    )
    bars_df = decode_first_bars(requests.filter_indices(feeds.landing.quotes))
    assert rows(bars_df, "symbol", "date", "close") == [("000300.SH", WED, 1.0)]


def test_filter_indices_keeps_only_tracked_indices(feeds):
    feeds.land(
        "kline_payloads",
        *(
            make_quote(code, MON, 1)
            for code in ("sh.000300", "sz.399006", "sh.30", "510300")
        ),
    )
    assert rows(requests.filter_indices(feeds.landing.quotes), "symbol") == [
        ("000300.SH",),
        ("399006.SZ",),
    ]
    assert rows(
        requests.filter_indices(feeds.landing.quotes, ["sz.399006"] * 2), "symbol"
    ) == [("399006.SZ",)]


def test_extracts_nav_rows_from_html(feeds):
    page = make_nav_html(
        [
            (WED, "4.01", "1.62"),
            (TUE, "4.0", ""),
            (MON, "1.2.3", "1.6"),
            ("2026-02-30", "1", "."),
        ]
    )
    feeds.land(
        "nav_pages",
        make_response("510300", YEAR, page),
        make_response("510300", YEAR, None),
    )
    assert rows(
        extract_nav_rows(feeds.landing.nav_pages), "pos", "date", "nav", "acc_nav"
    ) == [
        (0, WED, 4.01, 1.62),
        (1, MON, None, 1.6),
        (2, None, 1.0, None),
    ]


def test_deduplicate_amounts_keeps_first_record_even_if_amount_is_missing(
    warehouse, feeds
):
    feeds.land(
        "amount_bars",
        amount("510300", MON, 2.0, seq=1, pos=1),
        amount("510300", MON, 1.0, seq=1, pos=0, datetime=" 20260302"),
        amount("510300", TUE, math.nan, seq=1, pos=2),
        amount("510300", TUE, 3.0, seq=2),
        amount("510300", "never", 4.0, seq=0),
    )
    assert rows(deduplicate_amounts(feeds.landing.amount_bars)) == [
        ("510300", MON, 1.0),
        ("510300", TUE, None),
    ]
    warehouse.feed_amounts.catch_up(feeds.landing)
    assert rows(warehouse.feed_amounts.on([MON])) == [("510300", MON, 1.0)]


def test_turnover_feed_is_optional(spark, tmp_path):
    assert rows(deduplicate_amounts(Landing(spark, str(tmp_path)).amount_bars)) == []


def test_parse_rows_accepts_typed_columns(spark):
    records = [
        (datetime(2026, 3, 2, 15, tzinfo=UTC), flag, math.nan)
        for flag in (2.0, 0.0, math.nan)
    ]
    parsed_df = parse_rows(
        create_local_df(spark, records, "`日期` timestamp, isST double, `收盘` double")
    )
    assert [
        tuple(row) for row in parsed_df.select("date", "is_st", "close").collect()
    ] == [
        (MON, True, None),
        (MON, False, None),
        (MON, False, None),
    ]


def test_each_bar_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "english.csv": 'seq,symbol,date,close,isST,remark\r\n1, 510300,20260302,4.5,Y,"two\r\nlines"\r\n2,,x,--,,\r\n',
        "in a folder/中文 [1]%20.csv": '﻿收盘,"日期",symbol,seq\n" 2.5\n",2026-3-3,"a""b",3\n',
        "header only.csv": "seq,symbol\n",
        "empty.csv": "",
        "notes.txt": "seq\n9\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    assert rows(
        read_bar_files(spark, str(tmp_path)),
        "seq",
        "symbol",
        "date",
        "close",
        "open",
        "is_st",
    ) == [
        (1, " 510300", MON, 4.5, None, True),
        (2, None, None, None, None, False),
        (3, 'a"b', TUE, 2.5, None, False),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_query_plan_does_not_grow_with_distinct_headers(spark, tmp_path, multiline):
    for file_index in range(40):
        columns = [
            *(f"other{i}" for i in range(file_index * 3)),
            " 收盘 ",
            "symbol",
            "seq",
            "close",
        ]
        values = [
            *["x"] * (file_index * 3),
            '"1.50"',
            f"{file_index:06}",
            str(file_index),
            "9",
        ]
        lines = [
            "",
            "  ",
            ",".join(columns),
            *[",".join(values)] * 3,
            ",".join([*values, "surplus"]),
            ",".join(values[:-1]),
        ]
        (tmp_path / f"{file_index}.csv").write_text("\r\n".join(lines), "utf-8")
    (tmp_path / "header only.csv").write_text("seq,symbol")
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"),
        setting(
            spark, "spark.sql.files.maxPartitionBytes", "1g" if multiline else "1000"
        ),
    ):
        bars_df = read_bar_files(spark, str(tmp_path), multiline)
        assert rows(bars_df, "seq", "symbol", "close") == [
            (n, f"{n:06}", 1.5) for n in range(40) for _ in range(5)
        ]
    assert "Union" not in explain_plan(bars_df)
    assert (
        explain_plan(bars_df).count(") Scan "),
        "Exchange" in explain_plan(bars_df),
    ) == ((1, False) if multiline else (2, True))


def test_directory_without_bar_files_yields_no_rows(spark, tmp_path):
    assert rows(read_bar_files(spark, str(tmp_path))) == []


def test_filters_listings_to_fund_codes(feeds):
    other_listings = [
        make_listing("sh.510500", "some etf"),
        make_listing("sh.510501", None),
        make_listing("sh.588000"),
        make_listing("sh.600000"),
    ]
    feeds.land(
        "listings",
        make_listing("sh.510300"),
        make_listing("sh.510300"),
        make_listing("sh.159915"),
        *other_listings,
    )
    assert rows(get_listed_codes(feeds.landing.listings)) == [("159915",), ("510300",)]
    assert rows(get_listed_codes(feeds.landing.listings, ["58"])) == [("588000",)]
    assert rows(get_tradable_codes(feeds.landing.listings)) == [("510300",)]


def test_classification_from_yaml(spark, tmp_path):
    document = {
        "宽基": {
            "mapping": [
                {"code": "510300.SH", "tracking_index": "sh.000300"},
                "stray",
                {"code": ""},
                {"name": "x"},
            ]
        },
        "not a category": "text",
        "no list": {"mapping": 3},
        "sector": {
            "mapping": [
                {"code": "159915.SZ"},
                {"code": "510300.SH", "tracking_index": "sz.399006"},
            ]
        },
    }
    (tmp_path / "classification.yaml").write_text(
        yaml.safe_dump(document, sort_keys=False, allow_unicode=True), "utf-8"
    )
    assert rows(flatten(Landing(spark, str(tmp_path)).classification)) == [
        ("159915.SZ", "sector", "", None, 1, 1),
        ("510300.SH", "sector", "sz.399006", "399006.SZ", 2, 2),
    ]


def test_funds_default_to_unclassified_when_classification_is_missing(spark, tmp_path):
    funds_df = create_local_df(spark, [("510300.SH",)], "symbol string")
    assert rows(
        with_category(funds_df, Landing(spark, str(tmp_path)).classification)
    ) == [("510300.SH", UNCLASSIFIED, "", None)]
