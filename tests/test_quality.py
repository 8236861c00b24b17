"""Test data quality rule boundaries and the standardization of valid rows."""

from __future__ import annotations

import math
from datetime import date

from fundlake.operators.quality import (
    rejected,
    rejection,
    validate_rows,
    validate_fund_bars,
    summarize_quality,
)
from fundlake.operators.standardize import (
    to_load_batch,
    select_valid_rows,
    drop_superseded,
)
from fundlake.schemas import ADJUST_FACTOR, ETF_DAILY, INDEX_DAILY
from fundlake.session import create_local_df
from fundlake.sources.tabular import parse_rows
from tests.feeds import MON
from tests.support import rows

VALID_BAR = {
    "date": "2026-03-02",
    "symbol": "510300",
    "is_st": "",
    "open": 4.0,
    "high": 4.05,
    "low": 3.99,
    "close": 4.04,
    "volume": 100.0,
    "amount": 404.0,
    "preclose": 4.0,
    "pct_chg": 1.0,
}


def make_price_rise(close: float, **overrides) -> dict:
    return {
        "close": close,
        "high": close,
        "pct_chg": round((close / 4 - 1) * 100, 4),
        **overrides,
    }


CASES = [
    ({}, None),
    ({"open": None}, "C1"),
    ({"open": math.nan}, "C1"),
    ({"open": 0.0, "volume": -1.0}, "C1"),
    ({"high": 3.98}, "C2"),
    ({"volume": -1.0}, "C3"),
    ({"amount": -1.0}, "C3"),
    ({"volume": None, "amount": math.nan}, None),
    *(
        ({"symbol": symbol}, "C4")
        for symbol in (
            None,
            "51030",
            "sh.510300",
            " 510300",
            "510300\n",
            "５１０３００",
        )
    ),
    ({"symbol": "510300.XX"}, None),
    (make_price_rise(4.6), "C5"),
    (make_price_rise(4.6, symbol="159915"), None),
    (make_price_rise(4.9, symbol="588000"), "C5"),
    ({"pct_chg": 2.5}, "C6"),
    ({"pct_chg": 1.9}, None),
    ({"preclose": None, "pct_chg": None}, None),
    ({"open": 4.06}, "C7"),
    ({"date": "n/a"}, "D1"),
    ({"date": "n/a", "open": 4.06}, "C7"),
    (make_price_rise(4.42), "V1"),
    (make_price_rise(4.41), None),
    (make_price_rise(4.32, is_st="1"), "V1"),
    (make_price_rise(4.32, is_st="1", symbol="159915"), None),
]


def delivered(spark, *row_overrides: dict):
    schema = ", ".join(
        f"{name} {'string' if isinstance(value, str) else 'double'}"
        for name, value in VALID_BAR.items()
    )
    records = [
        (seq, *{**VALID_BAR, **overrides}.values())
        for seq, overrides in enumerate(row_overrides)
    ]
    return parse_rows(create_local_df(spark, records, f"seq bigint, {schema}"))


def to_stored_rows(validated_df, table):
    return select_valid_rows(drop_superseded(to_load_batch(validated_df, table)), table)


def test_each_row_is_tagged_with_first_failed_rule(spark):
    validated_df = validate_fund_bars(
        delivered(spark, *(overrides for overrides, _ in CASES))
    )
    assert rows(validated_df, "seq", "rule") == [
        (seq, rule) for seq, (_, rule) in enumerate(CASES)
    ]


def test_summary_counts_sum_to_input_count(spark):
    summary = (
        summarize_quality(
            validate_fund_bars(
                delivered(spark, *(overrides for overrides, _ in CASES))
            ),
            [],
        )
        .first()
        .asDict()
    )
    input_count = summary.pop("input_count")
    assert (
        input_count
        == len(CASES)
        == sum(summary.values()) - summary["w1"] - summary["w2"]
    )


def test_history_keeps_closes_beyond_price_limit_and_rejects_early_dates(spark):
    bars_df = delivered(spark, make_price_rise(4.42), {"date": "1970-01-01"})
    validated_df = validate_fund_bars(
        bars_df, enforce_limits=False, history_start=date(2016, 1, 1)
    )
    assert rows(validated_df, "seq", "rule") == [(0, None), (1, "D2")]


def test_rules_are_skipped_when_columns_are_missing(spark):
    assert rows(
        validate_rows(
            delivered(spark, make_price_rise(9.0)).drop("preclose", "pct_chg")
        ),
        "rule",
    ) == [(None,)]
    navs_df = create_local_df(
        spark, [(0.0, 1.0), (None, 1.0), (1.0, -1.0)], "nav double, acc_nav double"
    )
    assert rows(validate_rows(navs_df), "rule") == [("C3",), ("C3",), (None,)]
    assert rows(validate_rows(navs_df.select("acc_nav")), "rule") == [(None,)] * 3


def test_rejection_detail_lists_rule_input_values(spark):
    validated_df = validate_fund_bars(
        delivered(spark, {"high": 3.98}, {"date": "n/a"}, {})
    )
    details_df = rejected(validated_df).select("seq", rejection(validated_df)["detail"])
    assert rows(details_df) == [
        (0, "high=3.98, low=3.99"),
        (1, "date=null, date_text=n/a"),
    ]


def test_warning_counts(spark):
    def count_warnings(*row_overrides):
        return rows(
            summarize_quality(validate_fund_bars(delivered(spark, *row_overrides)), []),
            "w1",
            "w2",
        )[0]

    assert count_warnings({}, {"amount": 0.0}, {"volume": 0.0}, {"volume": None}) == (
        2,
        1,
    )
    assert count_warnings({"amount": 0.0}, {"open": None}) == (0, 0)
    assert count_warnings({"amount": 0.0}, {"amount": None}) == (1, 0)
    assert count_warnings(
        make_price_rise(4.42, volume=0.0), {"open": None, "volume": 0.0}
    ) == (1, 1)


def test_fund_bar_is_standardized_to_table_schema(spark):
    validated_df = validate_fund_bars(
        delivered(spark, {"open": 4.00004, "volume": None, "amount": 1.23456})
    )
    assert rows(to_stored_rows(validated_df, ETF_DAILY)) == [
        (MON, "510300.SH", 4.0, 4.05, 3.99, 4.04, 0, 1.23456, 4.0, 1.0, False, 4.4, 3.6)
    ]


def test_rejected_correction_does_not_supersede_earlier_row(spark):
    bars_df = delivered(
        spark,
        {"symbol": "000300"},
        {"symbol": "000300.SH", "volume": None},
        {"symbol": "000300", "low": 0.0},
    )
    assert rows(
        to_stored_rows(validate_rows(bars_df), INDEX_DAILY), "symbol", "volume"
    ) == [("000300.SH", None)]


def test_factors_with_vendor_headers_use_trade_date_and_parse_invalid_values_as_null(
    spark,
):
    feed_df = create_local_df(
        spark,
        [(1, "159915", "0.96666666", "x")],
        "seq int, symbol string, foreAdjustFactor string, `后复权因子` string",
    )
    assert rows(
        to_stored_rows(validate_rows(parse_rows(feed_df, MON)), ADJUST_FACTOR)
    ) == [(MON, "159915.SZ", 0.966667, None)]
