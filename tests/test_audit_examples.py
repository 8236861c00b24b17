"""Test work lists, dry runs and vendor reconciliation on synthetic feeds with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from fundlake.plans import queries as plans
from fundlake.reports import queries as reports
from tests.feeds import (
    FRI,
    MON,
    SAT,
    THU,
    TUE,
    WED,
    YEAR,
    amount,
    make_response,
    make_bar,
    body,
    cells,
    history,
    make_listing,
    make_nav_page,
    make_quote,
)
from tests.support import rows

CODE, A, B = "510001", "510001.SH", "510002.SH"


def text_bar(day: date | str, close: object = 4, **others: object) -> dict:
    """Build a fund bar for the tabular vendor feed, which sends every field as a string."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    row = {
        "kind": "etf",
        "symbol": CODE,
        "date": day,
        **prices,
        "volume": 100,
        "amount": 400,
        **others,
    }
    return {name: str(value) for name, value in row.items()}


def test_reconciliation_compares_latest_valid_closes_in_overlapping_date_range(
    spark, feeds
):
    feeds.land(
        "kline_payloads",
        history(CODE, {MON: 1, TUE: 9, WED: 4, THU: 4, SAT: 4}),
        make_quote(CODE, TUE, 4),
    )
    closes = [
        (TUE, 4.0004),
        (WED, 4),
        (WED, 4.001),
        (WED, 0),
        (FRI, 5),
        (SAT, 4),
        ("2026-03-09", 7),
    ]
    feeds.land(
        "tabular_bars",
        *(text_bar(*case) for case in closes),
        text_bar(THU, kind="index"),
    )
    assert rows(reports.vendor_close_reconciliation(spark, feeds.folder)) == [
        (CODE, WED, 4.0, 4.001, "differs"),
        (CODE, THU, 4.0, None, "only_kline"),
        (CODE, FRI, None, 5.0, "only_tabular"),
    ]


def test_amount_cross_check_pairs_first_amount_with_latest_tabular_bar_without_fallback(
    spark, feeds
):
    first_amounts = {
        MON: 400.0,
        TUE: 200.0,
        WED: 800.0,
        THU: 1600.0,
        FRI: None,
        SAT: 400.0,
    }
    feeds.land(
        "amount_bars",
        *(
            amount(CODE, *case)
            for case in [*first_amounts.items(), (MON, 1.0), (FRI, 400.0)]
        ),
    )
    feeds.land(
        "tabular_bars",
        text_bar(MON, amount=1),
        *map(text_bar, first_amounts),
        text_bar(SAT, amount=""),
    )
    assert rows(reports.amount_cross_check(spark, feeds.folder)) == [
        (CODE, 4, 3, 0.5, 1.5, 4.0)
    ]


def test_preclose_audit_flags_mismatches_and_missing_sessions(spark, feeds):
    prices = [(MON, 4.0, None), (TUE, 4.1, 4.0), (THU, 4.2, 4.1), (FRI, 4.3, 4.25)]
    bars = (
        make_bar(A, day, close, preclose=preclose) for day, close, preclose in prices
    )
    feeds.land("stored_bars", *bars, make_bar(B, TUE, preclose=3.0))
    assert rows(reports.preclose_break_audit(spark, feeds.folder)) == [
        (TUE, B, 3.0, None, None),
        (THU, A, 4.1, 4.1, None),
        (FRI, A, 4.25, 4.2, 4.2),
    ]


def test_listing_history_versions_changes_and_ignores_missing_snapshots(spark, feeds):
    names = [
        (MON, "Slip ETF"),
        (MON, "Old ETF"),
        (TUE, "New ETF"),
        (THU, "New ETF"),
        (FRI, "Old ETF"),
    ]
    renamed = (
        make_listing(f"sh.{CODE}", name, snapshot_date=day) for day, name in names
    )
    delisted = make_listing(
        f"sh.{CODE}", "Old ETF", snapshot_date=SAT, delist_date=str(FRI)
    )
    feeds.land(
        "listings",
        *renamed,
        delisted,
        make_listing("sh.600001"),
        make_listing("sh.510002", "Some etf"),
    )
    assert rows(plans.listing_history(spark, feeds.folder)) == [
        (A, MON, TUE, "Old ETF", None),
        (A, TUE, FRI, "New ETF", None),
        (A, FRI, SAT, "Old ETF", None),
        (A, SAT, None, "Old ETF", FRI),
    ]


def test_pending_symbol_needs_previous_close_only_when_not_stored(spark, feeds):
    feeds.land("stored_bars", make_bar(A, MON), make_bar(B, WED))
    feeds.land(
        "kline_payloads",
        *(make_quote(CODE, day, 4) for day in (MON, TUE, WED, SAT)),
        history(CODE, {THU: 4}),
    )
    assert rows(reports.pending_symbols(spark, feeds.folder)) == [
        (MON, B, None, False),
        (TUE, A, MON, False),
        (TUE, B, MON, True),
        (WED, A, TUE, True),
    ]


def test_history_quality_counts_each_bar_under_first_failed_rule(spark, feeds):
    # Fields: open, close, high, low, volume. Cases: valid, C1, C2 (takes precedence over C3), C3, C7, zero volume, 15% rise.
    cases = [
        "4 4 4 4 1",
        "0 4 4 4 1",
        "4 4 3 5 -1",
        "4 4 4 4 -1",
        "5 4 4 4 1",
        "4 4 4 4 0",
        "4.6 4.6 4.6 4.6 x",
    ]
    series = [[f"2026-01-{10 + n}", *case.split()] for n, case in enumerate(cases)] + [
        cells("2015-12-31", 1)
    ]
    feeds.land(
        "kline_payloads",
        *(
            make_response(code, YEAR, body(code, day=series))
            for code in (CODE, CODE, "159001")
        ),
    )
    assert rows(reports.history_quality_by_fund(spark, feeds.folder)) == [
        ("159001", 7, 1, 1, 1, 0, 1, 3, 1),
        (CODE, 7, 1, 1, 1, 1, 1, 2, 1),
    ]


def test_daily_dry_run_distinguishes_move_limit_from_price_limit(spark, feeds):
    # With a previous close of 10, the price limit including tolerance is 11.01 and the move limit is 11.05.
    closes = {
        "510001": 11.0,
        "510002": 11.03,
        "510003": 11.06,
        "510004": 0,
        "510005": 99,
    }
    feeds.land(
        "stored_bars",
        *(make_bar(f"{code}.SH", MON, 10.0) for code in closes),
        make_bar("510005.SH", TUE),
    )
    feeds.land(
        "kline_payloads",
        *(make_quote(code, TUE, close) for code, close in closes.items()),
    )
    assert rows(plans.daily_quality_by_day(spark, feeds.folder)) == [
        (TUE, 4, 1, 0, 0, 1, 0, 1, 1, 0)
    ]


def test_invalid_correction_supersedes_bar_only_in_fund_backfill(spark, feeds):
    records = [(MON, 4), (MON, 4), (TUE, 4), (TUE, 0), ("2026-02-30", 4)]
    text_bars = [text_bar(*case) for case in records]
    feeds.land(
        "tabular_bars",
        *text_bars,
        text_bar(WED, volume=0),
        text_bar(MON, kind="index", symbol="000300"),
    )
    feeds.land(
        "tabular_factors",
        *({"symbol": CODE, "date": str(day), "back_adjust": "1"} for day, _ in records),
    )
    feeds.land("listings", make_listing(f"sh.{CODE}"))
    feeds.land(
        "kline_payloads",
        *(
            history(code, dict([case]))
            for code in (CODE, "sh.000300")
            for case in records
        ),
    )
    feeds.land(
        "nav_pages", *(make_nav_page(CODE, YEAR, dict([case])) for case in records)
    )
    assert rows(plans.load_row_accounting(spark, feeds.folder)) == [
        ("history_etf_bars", 5, 1, 2, 2, 0, 0),
        ("history_index_bars", 5, 2, 2, 1, 0, 0),
        ("history_nav", 5, 2, 2, 1, 0, 0),
        ("load_tabular_etf", 6, 3, 2, 1, 1, 1),
        ("load_tabular_factors", 5, 2, 1, 2, 0, 0),
        ("load_tabular_index", 1, 1, 0, 0, 0, 0),
    ]
