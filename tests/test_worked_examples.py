"""Tests for report and analytics queries, using small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

from pytest import approx

from fundlake.analytics import queries as analytics
from fundlake.reports import queries as reports
from fundlake.sources.classification import UNCLASSIFIED
from tests.feeds import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    amount,
    make_bar,
    cells,
    history,
    make_listing,
    make_nav_page,
    make_quote,
)
from tests.support import list_data_files, rows

CODE, A, B = "510001", "510001.SH", "510002.SH"


def factor(day: date, value: object, symbol: str = CODE) -> dict:
    return {"symbol": symbol, "date": str(day), "back_adjust": str(value)}


def nav(symbol: str, day: date, value: float) -> dict:
    return {"symbol": symbol, "date": day, "nav": value, "acc_nav": value}


def index_close(day: date, close: float) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), str(close))
    return {"kind": "index", "symbol": "000300", "date": str(day), **prices}


def land_index_classification(feeds) -> None:
    entries = [{"code": A, "tracking_index": "sh.000300"}]
    feeds.land(
        "classification", {"category_pos": 0, "etf_type": "broad", "mapping": entries}
    )


def test_split_is_reflected_in_forward_and_back_adjusted_prices_and_total_return(
    spark, feeds
):
    feeds.land(
        "stored_bars",
        make_bar(A, MON, 8.0),
        make_bar(A, WED, 5.0),
        make_bar(B, MON, 3.0),
    )
    feeds.land(
        "tabular_factors",
        factor(TUE, 3),
        factor(TUE, 2),
        factor(TUE, 0),
        factor(WED, "junk"),
    )
    assert rows(analytics.adjusted_prices(spark, feeds.folder)) == [
        (MON, A, 8.0, 0.5, 1.0, 4.0, 8.0),
        (MON, B, 3.0, 1.0, 1.0, 3.0, 3.0),
        (WED, A, 5.0, 1.0, 2.0, 5.0, 10.0),
    ]
    assert rows(analytics.total_return_by_year(spark, feeds.folder)) == [
        (A, 2026, -37.5, 25.0),
        (B, 2026, 0.0, 0.0),
    ]


def test_corporate_actions_detects_persistent_factor_changes_and_ignores_spikes(
    spark, feeds
):
    days = [date(2026, 1, day) for day in range(1, 11)]
    adjusted_closes = [1, 2, 2, 20, 2, 2, 2.1, 2.1, 1.05, 1.05]
    feeds.land(
        "kline_payloads",
        history(CODE, dict.fromkeys(days, 1)),
        history(CODE, dict(zip(days, adjusted_closes)), "hfq"),
    )
    assert rows(analytics.corporate_actions(spark, feeds.folder)) == [
        (CODE, days[1], 2.0, "split"),
        (CODE, days[6], approx(1.05), "distribution"),
        (CODE, days[8], 0.5, "reverse_split"),
    ]


def test_tracking_error_for_fund_with_twice_the_index_return(spark, feeds):
    """Index returns alternate between +25% and -20%, so active returns are 22.5 percentage points from their mean."""
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(21)]
    nav_values = [0.9 ** (i // 2) * 1.5 ** (i % 2) for i in range(21)]
    land_index_classification(feeds)
    feeds.land(
        "tabular_bars",
        *(index_close(day, 100 + 25 * (i % 2)) for i, day in enumerate(days)),
    )
    feeds.land(
        "stored_nav",
        *(
            nav(symbol, day, value)
            for symbol in (A, B)
            for day, value in zip(days, nav_values)
        ),
    )
    expected_error = 22.5 * math.sqrt(20 / 19 * 243)
    assert rows(analytics.tracking_error(spark, feeds.folder)) == [
        (A, 2026, "000300.SH", 20, approx(expected_error), approx(2))
    ]


def test_research_panel_joins_recent_nav_and_excludes_stale_or_future_nav(
    spark, feeds, tmp_path
):
    nav_date = MON - timedelta(days=10)
    land_index_classification(feeds)
    feeds.land(
        "stored_bars", make_bar(A, MON, 4.04), make_bar(A, TUE), make_bar(B, MON)
    )
    feeds.land("stored_nav", nav(A, nav_date, 4.0), nav(A, WED, 4.0), nav(B, MON, 1.0))
    feeds.land("tabular_bars", index_close(MON, 3000))
    assert rows(
        analytics.research_panel(spark, feeds.folder, str(tmp_path / "panel"))
    ) == [
        (MON, A, 4.04, nav_date, 4.0, 1.0, "broad", "000300.SH", 3000.0),
        (MON, B, 4.0, MON, 1.0, None, UNCLASSIFIED, None, None),
        (TUE, A, 4.0, None, None, None, "broad", "000300.SH", None),
    ]
    assert list_data_files(str(tmp_path / "panel" / "month=2026-03"))


def test_momentum_backtest_buys_tradable_funds_and_holds_through_splits_and_suspensions(
    spark, feeds
):
    january = date(2026, 1, 30)
    february = date(2026, 2, 27)
    january_closes = {A: 2.0, B: 1.5, "idle": 9.0, "capped": 9.0}
    overrides = {"idle": {"volume": 0}, "capped": {"limit_up": 9.0}}
    feeds.land(
        "stored_bars",
        *(
            make_bar(symbol, date(2026, 1, day), 1.0)
            for symbol in january_closes
            for day in range(1, 21)
        ),
    )
    feeds.land(
        "stored_bars",
        *(
            make_bar(symbol, january, close, **overrides.get(symbol, {}))
            for symbol, close in january_closes.items()
        ),
    )
    feeds.land(
        "stored_bars",
        make_bar("young", january),
        make_bar(A, february, 1.5),
        make_bar(A, MON, 3.0),
        make_bar(B, MON, 9.0),
    )
    feeds.land("tabular_factors", factor(february, 2))
    assert rows(analytics.momentum_backtest(spark, feeds.folder)) == [
        (january, 1, 1, 1.5, 1.5),
        (january, 3, 1, 1.0, 1.0),
        (february, 1, 1, 2.0, 3.0),
    ]


def test_non_trading_day_does_not_split_or_extend_gap(spark, feeds):
    feeds.land(
        "stored_bars",
        make_bar(A, MON),
        make_bar(A, FRI),
        make_bar(B, TUE),
        make_bar(B, THU),
    )
    assert rows(reports.missing_session_gaps(spark, feeds.folder)) == [(A, TUE, THU, 2)]


def test_coverage_counts_funds_listed_on_each_day(spark, feeds):
    feeds.land(
        "listings",
        make_listing("sh.510001", delist_date=str(WED)),
        make_listing("sh.510002", list_date=str(TUE)),
    )
    feeds.land(
        "stored_bars",
        make_bar(A, MON, amount=5.0),
        make_bar(B, MON),
        make_bar(A, WED),
        make_bar(B, WED),
    )
    feeds.land("stored_nav", nav(B, MON, 1.0), nav(B, TUE, 1.0))
    actual = rows(reports.store_coverage_by_day(spark, feeds.folder))
    assert actual == [(MON, 1, 1, 1, 0, 1), (TUE, 2, 0, 0, 1, 0), (WED, 1, 1, 0, 0, 1)]


def test_restatements_count_reverted_values_and_ignore_formatting_changes(spark, feeds):
    values = ["4.0", "4.000", "4.1", "--", "4"]
    feeds.land(
        "kline_payloads",
        *(make_quote(CODE, MON, value) for value in values),
        make_quote(CODE, TUE, 4),
    )
    feeds.land(
        "nav_pages", *(make_nav_page(CODE, MON, {MON: value}) for value in values)
    )
    for query in (reports.bar_restatements, reports.nav_restatements):
        assert rows(query(spark, feeds.folder)) == [(CODE, MON, 4, 2, 4.0, 4.0)]


def test_adjustment_factor_distinguishes_split_from_bad_price(spark, feeds):
    feeds.land("kline_payloads", history(CODE, {MON: 8, TUE: 4.1, WED: 41}))
    feeds.land("tabular_factors", factor(TUE, 2))
    actual = rows(reports.split_day_rejects(spark, feeds.folder))
    assert actual == [(CODE, TUE, -48.75, 2.5, True), (CODE, WED, 900.0, 900.0, False)]


def test_factor_reported_by_only_one_vendor_is_a_mismatch(spark, feeds):
    raw_closes = dict.fromkeys((MON, TUE, WED), 1)
    adjusted_closes = {MON: 2, TUE: 2, WED: 3}
    feeds.land(
        "kline_payloads",
        history(CODE, raw_closes),
        history(CODE, raw_closes, "qfq"),
        history(CODE, adjusted_closes, "hfq"),
    )
    assert rows(reports.factor_cross_check(spark, feeds.folder)) == [
        (A, 3, 2.0, 1, WED)
    ]


def test_stored_bar_audits_report_stale_prices_and_rule_violations(spark, feeds):
    wrong_limit_bar = make_bar(A, THU, 4.1, preclose=4.0, limit_up=5.0, limit_down=3.6)
    feeds.land(
        "stored_bars",
        make_bar(A, MON),
        make_bar(A, TUE),
        make_bar(A, WED, volume=0),
        wrong_limit_bar,
        make_bar(A, FRI, 4.2, high=1.0),
    )
    assert rows(reports.stale_price_runs(spark, feeds.folder)) == [
        (A, TUE, WED, 4.0, 2, 1)
    ]
    assert rows(reports.stored_rule_audit(spark, feeds.folder)) == [(A, 5, 1, 1, THU)]


def test_ledger_audit_covers_all_five_jobs(spark, feeds):
    findings = [
        ("adjust_factor", "51000", "malformed"),
        ("adjust_factor", CODE, None),
        ("amount_fetch", "519999", "unlisted"),
        ("amount_upsert", "2026-12", None),
        ("amount_upsert", "2026-13", "malformed"),
        ("etf_daily", CODE, None),
        ("etf_daily.old", "junk", None),
        ("etf_nav", CODE, "no_rows"),
    ]
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land("stored_bars", make_bar(A, MON))
    feeds.land(
        "progress_ledger",
        *({"job": job, "item": f" {item}"} for job, item, _ in findings),
    )
    assert rows(reports.ledger_audit(spark, feeds.folder)) == [
        finding for finding in findings if finding[2]
    ]


def test_amount_audit_includes_months_from_feed_and_table(spark, feeds):
    december = date(2025, 12, 31)
    february = date(2026, 2, 27)
    stored_bars = [
        make_bar(A, MON),
        make_bar(A, TUE),
        make_bar(A, WED),
        make_bar(A, THU, amount=None),
        make_bar(B, MON, amount=5.0),
    ]
    feeds.land("stored_bars", *stored_bars, make_bar(A, february))
    feeds.land(
        "amount_bars",
        amount(CODE, MON, 7.0),
        amount(CODE, TUE, math.nan),
        amount(CODE, TUE, 7.0),
    )
    feeds.land(
        "amount_bars",
        amount(CODE, THU, 7.0),
        amount(CODE, december, 7.0),
        amount(CODE, "2026-02-30", 7.0),
    )
    assert rows(reports.amount_month_audit(spark, feeds.folder)) == [
        ("2025-12", date(2025, 12, 1), date(2026, 1, 1), 1, 0, 0, 0, 0),
        ("2026-02", date(2026, 2, 1), date(2026, 3, 1), 0, 1, 1, 0, 1),
        ("2026-03", date(2026, 3, 1), date(2026, 4, 1), 3, 5, 3, 1, 2),
    ]


def test_table_profile_handles_duplicate_keys_and_empty_tables(spark, feeds):
    feeds.land("stored_bars", make_bar(A, TUE), make_bar(A, MON), make_bar(B, FRI))
    feeds.land(
        "staged_bars",
        *({"batch_name": name, **make_bar(A, WED)} for name in ("one", "two")),
    )
    columns = "date,symbol,open,high,low,close,volume,amount,preclose,pct_chg,is_st,limit_up,limit_down"
    assert rows(reports.table_profile(spark, feeds.folder)) == [
        ("staged_bars", 2, 1, WED, WED, f"seq,batch_name,{columns}"),
        ("stored_bars", 3, 2, MON, FRI, columns),
        ("stored_nav", 0, 0, None, None, "date,symbol,nav,acc_nav"),
    ]


def test_five_latest_amount_bars_exclude_duplicates_and_invalid_dates(spark, feeds):
    amounts_by_date = {
        date(2026, 2, 27): 1.0,
        MON: 2.0,
        TUE: 0.0,
        WED: -3.0,
        THU: math.nan,
        "2026-03-32": 9.0,
    }
    feeds.land(
        "amount_bars",
        *(amount(CODE, day, value) for day, value in amounts_by_date.items()),
        amount(CODE, MON, 9.0),
    )
    feeds.land(
        "amount_bars",
        amount(CODE, FRI, 9.0, seq=1, pos=1),
        amount(CODE, FRI, 5.0, seq=1),
        amount("x", MON, 8),
    )
    assert rows(reports.latest_amount_bars(spark, feeds.folder)) == [
        (CODE, 1, FRI, 5.0),
        (CODE, 2, THU, None),
        (CODE, 3, WED, -3.0),
        (CODE, 4, TUE, 0.0),
        (CODE, 5, MON, 2.0),
        ("x", 1, MON, 8.0),
    ]


def test_point_in_time_panel_excludes_corrections_until_fetched(spark, feeds):
    def fetched_on(day: date) -> dict:
        return {
            "fetched_at": datetime(day.year, day.month, day.day, 23, 59, tzinfo=UTC)
        }

    feeds.land(
        "kline_payloads",
        make_quote(CODE, MON, 4.0),
        make_quote(CODE, MON, 4.5, **fetched_on(WED)),
        make_quote(CODE, TUE, 0),
    )
    feeds.land(
        "kline_payloads",
        make_quote(CODE, THU, 5.0, **fetched_on(MON)),
        make_quote(CODE, WED, 4.8, **fetched_on(FRI)),
    )
    feeds.land("nav_pages", make_nav_page(CODE, MON, {MON: 3.9}, **fetched_on(TUE)))
    assert rows(analytics.point_in_time_panel(spark, feeds.folder)) == [
        (MON, A, MON, 4.0, None, None),
        (TUE, A, MON, 4.0, MON, 3.9),
        (WED, A, MON, 4.5, MON, 3.9),
        (THU, A, THU, 5.0, MON, 3.9),
        (FRI, A, THU, 5.0, MON, 3.9),
    ]
