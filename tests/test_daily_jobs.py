"""Tests for the daily jobs and their update and schedule entry points: reporting, idempotency and failure handling."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc
import pytest

from fundlake import Warehouse
from fundlake.plans import daily, queries
from fundlake.plans.outcome import FundCounts
from fundlake.plans.schedule import run_schedule
from fundlake.plans.scope import Scope
from fundlake.plans.update import run_daily_update
from fundlake.reports.inventory import totals_by_run
from fundlake.schemas import ETF_DAILY
from fundlake.session import run_in_parallel
from fundlake.warehouse import Export, WarehouseBusy
from tests.feeds import (
    FRI,
    MON,
    SAT,
    THU,
    TUE,
    WED,
    amount,
    make_response,
    make_bar,
    body,
    cells,
    make_listing,
    make_nav_page,
    make_quote,
)
from tests.support import collect_tables, list_data_files, rows, table_rows

A, B, C = "510001", "510002", "510003"


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    """Return a warehouse seeded with three funds that closed at 4 on Monday."""
    warehouse.bars.insert(
        table_rows(
            spark, ETF_DAILY, *(make_bar(f"{code}.SH", MON) for code in (A, B, C))
        )
    )
    return warehouse


def fail(*_):
    raise OSError("made-up outage")


def test_fund_bar_load_reports_results_quarantines_rejects_and_is_idempotent(
    stocked, feeds
):
    feeds.land(
        "kline_payloads",
        make_response(A, TUE, "<html>"),
        make_quote(A, TUE, 4.1),
        make_quote(A, TUE, 4.2),
        make_quote(B, TUE, 40),
    )
    feeds.land("kline_payloads", make_quote(A, WED, 0), make_quote(A, SAT, 4.1))
    feeds.land("amount_bars", amount(A, TUE, 410.0))

    report = daily.load_fund_bars(stocked, feeds.landing, [TUE, WED, SAT])
    assert rows(report.rows) == [
        (TUE, "510001.SH", 4.1, 4.1, 4.1, 4.1, 100, 410.0, 4.0, 2.5, False, 4.4, 3.6)
    ]
    assert {rule: count for rule, count in report.quality.drops.items() if count} == {
        "C1": 1,
        "C5": 1,
    }
    assert (report.success, report.succeeded_on(TUE), report.succeeded_on(WED)) == (
        False,
        True,
        False,
    )

    files_before = list_data_files(stocked.bars.path)
    rerun_report = daily.load_fund_bars(stocked, feeds.landing, [TUE])
    assert rerun_report.funds == FundCounts(
        funds=3, finished=1, loaded=0, failed=2, failed_codes=[B, C]
    )
    assert list_data_files(stocked.bars.path) == files_before
    assert rows(stocked.quarantine.read(), "symbol", "date", "rule") == [
        ("510001.SH", str(WED), "C1"),
        ("510002.SH", str(TUE), "C5"),
    ]


def test_reload_applies_corrections_to_already_loaded_bars(stocked, feeds):
    feeds.land(
        "kline_payloads",
        make_quote(A, MON, 4),
        make_quote(A, MON, 4.2),
        make_quote(B, MON, 0),
    )
    daily.load_fund_bars(stocked, feeds.landing, [MON], scope=Scope(reload_bars=True))
    assert rows(stocked.bars.read(), "symbol", "close") == [
        ("510001.SH", 4.2),
        ("510002.SH", 4.0),
        ("510003.SH", 4.0),
    ]


def test_load_succeeds_when_all_bars_fail_only_price_limit_check(stocked, feeds):
    feeds.land("kline_payloads", make_quote(A, TUE, 4.415))
    report = daily.load_fund_bars(stocked, feeds.landing, [TUE])
    assert (report.success, report.record_count, report.quality.drops["V1"]) == (
        True,
        0,
        1,
    )


def test_nav_load_succeeds_without_valid_rows(stocked, feeds):
    feeds.land("nav_pages", make_nav_page(A, TUE, {TUE: 0}))
    report = daily.load_navs(stocked, feeds.landing, [TUE])
    assert (report.success, report.record_count) == (True, 0)
    assert rows(stocked.quarantine.of("daily_nav"), "rule") == [("C3",)]


def test_daily_update_isolates_failed_write_and_recovers_on_next_run(
    stocked, feeds, tmp_path, monkeypatch
):
    feeds.land(
        "kline_payloads",
        make_quote(A, FRI, 4.04),
        make_quote(A, FRI, 8.08, "hfq"),
        make_quote("sh.000300", FRI, 3000),
    )
    feeds.land("nav_pages", make_nav_page(A, FRI, {FRI: 4.0}))
    feeds.land("listings", make_listing("sh.510001"))

    with monkeypatch.context() as patch:
        patch.setattr(stocked.index_bars, "upsert", fail)
        first_run = run_daily_update(stocked, feeds.landing, SAT)
    assert (first_run.trade_date, first_run.success) == (FRI, False)
    assert [(report.success, report.record_count) for report in first_run.reports] == [
        (True, 1),
        (False, 0),
        *[(True, 1)] * 4,
    ]
    first_run_tables = collect_tables(stocked)
    assert first_run_tables["etf_premium"] == [(FRI, "510001.SH", 4.04, 4.0, 1.0)]
    assert first_run_tables["adjust_factor"] == [(FRI, "510001.SH", 1.0, 2.0)]

    export = Export(stocked, str(tmp_path / "export"))
    second_run = run_daily_update(stocked, feeds.landing, SAT, export.folder)
    assert (second_run.success, second_run.replay.recovered) == (True, 1)
    assert collect_tables(stocked) == {
        **first_run_tables,
        "index_daily": [(FRI, "000300.SH", *[3000.0] * 4, 100, 0.0)],
    }
    assert [
        entry["record_count"] for entry in export.manifest()["tables"].values()
    ] == [4, 1, 1, 1, 1, 1]
    assert rows(totals_by_run(stocked.run_log.read()), "succeeded", "record_count") == [
        (5, 5),
        (6, 3),
    ]


def test_daily_update_aborts_when_table_creation_fails(warehouse, feeds, monkeypatch):
    monkeypatch.setattr(warehouse.navs, "create", fail)
    with pytest.raises(OSError, match="outage"):
        run_daily_update(warehouse, feeds.landing, FRI)
    assert not warehouse.run_log.exists()


def test_daily_update_bootstraps_empty_warehouse_from_listings(warehouse, feeds):
    feeds.land(
        "kline_payloads",
        make_quote(A, FRI, 4),
        make_quote(B, FRI, 4),
        make_quote("sh.000300", FRI, 0),
        make_quote("sh.000905", FRI, 1),
    )
    feeds.land("kline_payloads", make_quote("588000", FRI, 4))
    feeds.land("listings", make_listing("sh.510001"), make_listing("sh.588000"))
    scope = Scope(
        fund_prefixes=["58"], tracked_indices=["sh.000300"], start_from_listings=True
    )
    result = run_daily_update(warehouse, feeds.landing, FRI, scope=scope)
    assert rows(warehouse.bars.read(), "symbol") == [("588000.SH",)]
    assert [report.table_name for report in result.reports if not report.success] == [
        "index_daily"
    ]


def test_daily_update_rerun_succeeds_without_rewriting_files(stocked, feeds, tmp_path):
    feeds.land("kline_payloads", make_quote(A, TUE, 4), make_quote(B, TUE, 0))
    feeds.land(
        "kline_payloads",
        make_quote("sh.000300", TUE, 9),
        make_quote("sh.000905", TUE, 0),
    )
    feeds.land("nav_pages", make_nav_page(A, TUE, {TUE: 4}))
    feeds.land("listings", make_listing("sh.510001"))
    export = Export(stocked, str(tmp_path / "export"))
    export.write(stocked.bars)
    files_before = list_data_files(export.folder)

    def update_and_list_files() -> list[set[str]]:
        result = run_daily_update(stocked, feeds.landing, TUE, export.folder)
        assert result.success
        assert [report.funds.failed_codes for report in result.reports[:4]] == [
            [B, C],
            ["000905"],
            [B, C],
            [B, C],
        ]
        return [
            list_data_files(folder)
            for folder in (export.folder, *(table.path for table in stocked.tables))
        ]

    assert update_and_list_files() == update_and_list_files()
    assert [
        file.split("/")[1] for file in files_before - list_data_files(export.folder)
    ] == ["file_key=510001_SH"]
    assert rows(export.read(stocked.bars), *ETF_DAILY.columns) == rows(
        stocked.bars.read()
    )


def test_day_with_only_invalid_bars_fails_on_every_run(stocked, feeds):
    feeds.land("kline_payloads", make_quote(A, TUE, 0), make_quote("sh.000300", TUE, 0))
    for _ in range(2):
        failed_tables = [
            report.table_name
            for report in run_daily_update(stocked, feeds.landing, TUE).reports
            if not report.success
        ]
        assert failed_tables == ["etf_daily", "index_daily", "etf_metadata"]
    assert rows(stocked.quarantine.of("daily_index_bars"), "symbol", "rule") == [
        ("000300.SH", "C1")
    ]


def test_day_with_existing_bars_fails_when_all_new_bars_are_rejected(
    spark, stocked, feeds
):
    stocked.bars.insert(table_rows(spark, ETF_DAILY, make_bar("510001.SH", TUE)))
    feeds.land("kline_payloads", make_quote(B, TUE, 0))
    assert daily.load_fund_bars(stocked, feeds.landing, [TUE]).failed_days == [TUE]


def test_wide_price_band_prefixes_are_configurable(stocked, feeds):
    feeds.land("kline_payloads", make_quote(A, TUE, 4.6), make_quote(B, TUE, 4.6))
    report = daily.load_fund_bars(
        stocked, feeds.landing, [TUE], scope=Scope(wide_band_prefixes=[A])
    )
    assert rows(report.rows, "symbol", "limit_up") == [("510001.SH", 4.8)]


def test_missing_instruments_are_reported_with_reason(spark, feeds):
    feeds.land(
        "stored_bars",
        *(make_bar(f"{code}.SH", MON) for code in (A, B, C)),
        make_bar("510003.SH", TUE),
    )
    feeds.land("kline_payloads", make_response(A, TUE, ""), make_response(A, TUE, None))
    feeds.land(
        "kline_payloads", make_quote(B, TUE, 40), make_quote("sh.000300", TUE, 9)
    )
    assert rows(
        queries.daily_missing_instruments(spark, feeds.folder).drop("date")
    ) == [
        ("adjust_factor", "510001.SH", 2, "no_data"),
        ("adjust_factor", "510003.SH", 0, "no_answer"),
        ("etf_daily", "510001.SH", 2, "no_data"),
        ("etf_daily", "510002.SH", 1, "rejected"),
        *(("etf_nav", f"{code}.SH", 0, "no_answer") for code in (A, B, C)),
    ]


def test_resumed_schedule_matches_uninterrupted_run(spark, stocked, feeds, tmp_path):
    feeds.land(
        "kline_payloads",
        *(make_quote(A, day, 4.0 + i / 10) for i, day in enumerate((THU, FRI, SAT))),
    )
    # Friday's response restates Thursday's NAV, but for fund B, Thursday's response arrives after Friday's.
    feeds.land(
        "nav_pages",
        make_nav_page(A, THU, {THU: 3.0}),
        make_nav_page(A, FRI, {FRI: 4.1, THU: 4.0}),
    )
    feeds.land(
        "nav_pages",
        make_nav_page(B, FRI, {THU: 1.0}),
        make_nav_page(B, THU, {THU: 2.0}),
    )
    uninterrupted = Warehouse(spark, str(tmp_path / "unstopped"))
    uninterrupted.bars.insert(stocked.bars.read())

    def run_with_restart():
        run_schedule(stocked, feeds.landing, THU, THU)
        return rows(run_schedule(stocked, feeds.landing, THU, SAT, days_per_step=1))

    resumed_log, uninterrupted_log = run_in_parallel(
        spark,
        run_with_restart,
        lambda: rows(run_schedule(uninterrupted, feeds.landing, THU, SAT)),
    )
    assert (
        resumed_log
        == uninterrupted_log
        == [
            (THU, True, True, 1, 0, 1, 2, 1),
            (FRI, True, True, 1, 0, 1, 1, 1),
            (SAT, False, True, 0, 0, 0, 0, 0),
        ]
    )
    assert collect_tables(stocked) == collect_tables(uninterrupted)
    assert rows(stocked.navs.read_days([THU]), "nav") == [(2.0,), (4.0,)]

    files_before = list_data_files(stocked.root)
    assert rows(run_schedule(stocked, feeds.landing, THU, SAT)) == uninterrupted_log
    assert list_data_files(stocked.root) == files_before


def test_schedule_retries_failed_day(stocked, feeds, monkeypatch):
    feeds.land("kline_payloads", make_quote(A, TUE, 4), make_quote(B, TUE, 0))
    feeds.land("nav_pages", make_nav_page(A, TUE, {TUE: 4}))
    with monkeypatch.context() as patch:
        patch.setattr(daily, "load_navs", fail)
        assert rows(run_schedule(stocked, feeds.landing, TUE, TUE)) == [
            (TUE, True, False, 1, 0, 1, 0, 0)
        ]
    assert rows(run_schedule(stocked, feeds.landing, TUE, TUE)) == [
        (TUE, True, True, 1, 0, 1, 1, 1)
    ]


def test_failure_between_writes_and_log_append_preserves_counts(
    stocked, feeds, monkeypatch
):
    feeds.land(
        "kline_payloads",
        make_quote(A, MON, 4),
        make_quote(A, TUE, 4),
        make_quote("sh.000300", TUE, 9),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(stocked.day_log, "append", fail)
        run_schedule(stocked, feeds.landing, MON, TUE)
    resumed_log = rows(run_schedule(stocked, feeds.landing, MON, TUE))
    assert resumed_log == [
        (MON, True, True, 0, 0, 1, 0, 0),
        (TUE, True, True, 1, 1, 1, 0, 0),
    ]


def test_schedule_loads_late_quotes_and_excludes_non_trading_day_navs_from_counts(
    stocked, feeds
):
    feeds.land("nav_pages", make_nav_page(A, FRI, {FRI: 4, SAT: 4}))
    non_trading_row = (SAT, False, True, 0, 0, 0, 0, 0)
    assert rows(run_schedule(stocked, feeds.landing, FRI, SAT)) == [
        (FRI, True, True, 0, 0, 0, 1, 0),
        non_trading_row,
    ]
    feeds.land("kline_payloads", make_quote(A, FRI, 4))
    assert rows(run_schedule(stocked, feeds.landing, FRI, SAT)) == [
        (FRI, True, True, 1, 0, 1, 1, 1),
        non_trading_row,
    ]
    assert rows(stocked.navs.read(), "date") == [(FRI,), (SAT,)]


def test_run_totals_summarize_each_run_including_failures(spark, feeds, monkeypatch):
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land(
        "kline_payloads",
        make_response(A, (MON, THU), body(A, day=[cells(WED, 4), cells(THU, 4)])),
        make_quote(A, FRI, 4),
    )
    feeds.land("amount_bars", amount(A, THU, 9.0))
    feeds.land("staged_bars", {"batch_name": "saved", **make_bar("510002.SH", MON)})
    monkeypatch.setattr(daily, "load_navs", fail)
    assert rows(
        queries.run_totals(spark, feeds.folder)
        .filter("elapsed_seconds > 0")
        .drop("elapsed_seconds")
    ) == [
        ("amount_backfill", 1, 1, 0, 1, 3),
        ("daily_update", 6, 5, 1, 3, 6),
        ("history_backfill", 6, 6, 0, 3, 3),
    ]


def test_entry_points_raise_when_warehouse_is_locked(warehouse, feeds):
    with warehouse.exclusive():
        with pytest.raises(WarehouseBusy):
            run_schedule(warehouse, feeds.landing, MON, FRI)
        with pytest.raises(WarehouseBusy):
            run_daily_update(warehouse, feeds.landing, FRI)
