"""Tests for column expressions, using explicit cases, Python's parsers and NumPy's rounding as references."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions import dates, numbers, prices, symbols, text
from fundlake.session import create_local_df
from tests.support import rows

few_large_batches = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


def assert_maps(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def reference_parse_number(value: str) -> float | None:
    value = value.strip(text.WHITESPACE_CHARS)
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def reference_parse_date(value: str) -> date | None:
    value = value.strip(text.WHITESPACE_CHARS)
    parts = re.fullmatch(r"(\d{4})(\d\d)(\d\d)", value) or re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)", value[:10]
    )
    try:
        return date(*map(int, parts.groups())) if parts else None
    except ValueError:
        return None


DATE_TEXTS = [
    f"{prefix}{year}{separator}{month}{separator}{day}{suffix}"
    for prefix in ("", " \t")
    for year in ("0000", "0001", "2024", "2025", "202")
    for separator in ("-", "", "/")
    for month in ("1", "02", "2", "11", "13")
    for day in ("1", "09", "9", "19", "29", "00")
    for suffix in ("", "\n", " 15:00", "0")
]


def test_parse_number_accepts_only_decimal_or_scientific_notation(spark):
    valid_cases = {"4.5": 4.5, " -4.\t\r\n": -4.0, "+.5": 0.5, "1E3": 1000.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1.2.3",
        "\x0b1",
        "４",
        "9" * 100_000,
    ]
    assert_maps(
        spark, numbers.parse_number, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


@few_large_batches
@given(st.lists(st.text("0123456789.eE+- \td", max_size=6), min_size=150, max_size=200))
def test_parse_number_matches_python_reference(spark, texts):
    assert evaluate(spark, numbers.parse_number, texts) == [
        reference_parse_number(value) for value in texts
    ]


def test_finite_maps_nan_and_infinity_to_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, 1e308]
    assert evaluate(spark, numbers.finite, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        1e308,
    ]


def test_volume_truncates_toward_zero_and_is_null_on_int64_overflow(spark):
    cases = {
        1200.9: 1200,
        -0.9: 0,
        -3.9: -3,
        2.0**62: 2**62,
        2.0**63: None,
        -1e30: None,
        None: None,
    }
    assert_maps(spark, numbers.whole_units, cases, "double")


def test_price_limits_round_ties_like_numpy(spark):
    preclose = np.arange(1, 20_001) / 1000
    df = create_local_df(spark, zip(preclose.tolist()), "preclose double")
    bands = {
        ("510300", False): (1.1, 0.9),
        ("510300", True): (1.05, 0.95),
        ("159915", True): (1.2, 0.8),
    }
    for (code, is_st), multipliers in bands.items():
        limits = df.select(
            *prices.price_limits(F.lit(code), "preclose", F.lit(is_st)).values()
        ).toArrow()
        for actual, multiplier in zip(limits.columns, multipliers):
            assert np.array_equal(actual, np.round(preclose * multiplier, 3))


def test_wide_band_prefixes_are_configurable(spark):
    assert_maps(
        spark, prices.move_limit, {"159915": 20.5, "588000.SH": 20.5, "160105": 10.5}
    )
    assert_maps(
        spark,
        lambda code: prices.move_limit(code, ["16"]),
        {"159915": 10.5, "160105": 20.5},
    )


def test_pct_change_is_null_for_null_preclose_and_infinite_for_zero(spark):
    cases = {4.0: 2.5, 4.1: 0.0, 0.0: math.inf, None: None}
    assert_maps(
        spark, lambda preclose: prices.pct_change(F.lit(4.1), preclose), cases, "double"
    )


def test_parse_date_matches_python_reference(spark):
    assert_maps(
        spark,
        dates.parse_date,
        {None: None, **{value: reference_parse_date(value) for value in DATE_TEXTS}},
    )


def test_parse_exact_date_rejects_whitespace_and_invalid_dates(spark):
    invalid_inputs = [
        None,
        "",
        "20260105",
        "2026-01-05 ",
        "2026-01-05\n",
        "2026-02-30",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        dates.parse_exact_date,
        {"2026-1-5": date(2026, 1, 5), **dict.fromkeys(invalid_inputs)},
    )


def test_utc_date(spark):
    timestamps = [
        datetime(2026, 1, 5, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert_maps(
        spark,
        dates.utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_year_ranges_are_clipped_at_both_ends(spark):
    date_ranges = [
        (date(2024, 5, 6), date(2026, 2, 3)),
        (date(2026, 1, 2), date(2025, 1, 1)),
    ]
    year_ranges_df = create_local_df(spark, date_ranges, "a date, b date").select(
        F.inline(dates.split_range_by_year(F.col("a"), F.col("b")))
    )
    assert rows(year_ranges_df) == [
        (date(2024, 5, 6), date(2024, 12, 31)),
        (date(2025, 1, 1), date(2025, 12, 31)),
        (date(2026, 1, 1), date(2026, 2, 3)),
    ]


def test_parse_flag(spark):
    true_inputs = ["1", " y ", "Yes\t", "true", "TRUE"]
    false_inputs = [None, "", "0", "11", "no", "1.0"]
    assert_maps(
        spark,
        text.parse_flag,
        {**dict.fromkeys(true_inputs, True), **dict.fromkeys(false_inputs, False)},
    )


def test_funds_and_indices_use_different_exchange_suffix_rules(spark):
    fund_cases = {
        "588000": "588000.SH",
        "160105": "160105.SZ",
        "000300": "000300.SZ",
        "120001": "120001.SH",
    }
    assert_maps(
        spark, symbols.fund_symbol, {**fund_cases, "510300.XX": "510300.XX", None: None}
    )
    assert_maps(
        spark,
        symbols.index_symbol,
        {"000300": "000300.SH", "399006": "399006.SZ", "39": "39.SH"},
    )


def test_vendor_symbol_format_conversions(spark):
    assert_maps(
        spark,
        symbols.compact_code,
        {"510300": "sh510300", "159915": "sz159915", "sh.000300": "sh000300"},
    )
    assert_maps(
        spark, symbols.dotted_code, {"600000": "sh.600000", "160105": "sz.160105"}
    )
    assert_maps(spark, symbols.market_number, {"510300": 1, "159915": 0})
    assert_maps(
        spark, symbols.code_of_symbol, {"510300.SH": "510300", "510300": "510300"}
    )
    assert_maps(
        spark, symbols.code_of_dotted, {"sh.510300": "510300", "510300": "510300"}
    )
    assert_maps(spark, symbols.file_key, {"510300.SH": "510300_SH", "a:b.c": "a_b_c"})
