"""Tests for backfills, turnover repair, tabular loads and corrections: restarts, failures and minimal rewrites."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fundlake import Warehouse
from fundlake.plans import corrections, queries, tabular, turnover
from fundlake.plans.gaps import run_gap_fill
from fundlake.plans.history import Span, backfill_fund_bars, backfill_navs, run_backfill
from fundlake.plans.outcome import FundCounts
from fundlake.plans.progress import Batching, read_progress
from fundlake.plans.restore import run_restore
from fundlake.plans.scope import Scope
from fundlake.schemas import ETF_DAILY, ETF_NAV
from fundlake.session import run_in_parallel, create_local_df
from fundlake.sources.quotes import decode_bars
from fundlake.sources.tabular import parse_fund_bars, parse_rows
from fundlake.warehouse import Export
from tests.feeds import (
    FRI,
    MON,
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
)
from tests.support import (
    assert_same_table,
    collect_tables,
    list_data_files,
    rows,
    run_sql_file,
    table_rows,
    reference_upsert,
)

A, B = "510001", "510002"
JAN = date(2026, 1, 30)


def fail(*_):
    raise OSError("made-up outage")


def test_resumed_backfill_matches_uninterrupted_run(
    spark, warehouse, feeds, tmp_path, monkeypatch
):
    closes = {MON: 4.0, TUE: 4.1}
    feeds.land("listings", make_listing("sh.510001"), make_listing("sh.510002"))
    feeds.land(
        "kline_payloads",
        *(history(A, closes, fq_type) for fq_type in ("", "qfq", "hfq")),
        make_response(B, YEAR, None),
    )
    feeds.land("kline_payloads", history("sh.000300", {**closes, "1970-01-01": 1}))
    feeds.land("nav_pages", make_nav_page(A, YEAR, closes))
    uninterrupted = Warehouse(spark, str(tmp_path / "uninterrupted"))

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.navs, "upsert", fail)
        first_reports, _ = run_in_parallel(
            spark,
            lambda: run_backfill(warehouse, feeds.landing),
            lambda: run_backfill(uninterrupted, feeds.landing),
        )
    assert [report.table_name for report in first_reports if not report.success] == [
        "etf_nav"
    ]
    assert first_reports[0].funds == FundCounts(
        funds=2, finished=0, loaded=1, failed=1, failed_codes=[B]
    )
    ((staged_batch,),) = rows(warehouse.staging(warehouse.navs).pending())
    assert rows(warehouse.ledger.read()) == [
        ("adjust_factor", A),
        ("etf_daily", A),
        ("stage_etf_nav", staged_batch),
    ]

    second_reports = run_backfill(warehouse, feeds.landing)
    assert [report.record_count for report in second_reports] == [0, 2, 0, 2, 2, 2]
    assert collect_tables(warehouse) == collect_tables(uninterrupted)
    assert rows(warehouse.quarantine.read(), "job", "rule") == [
        ("history_index_bars", "D2")
    ]
    assert warehouse.staging(warehouse.navs).pending().isEmpty()

    files_before = [list_data_files(table.path) for table in warehouse.tables]
    assert [
        report.record_count for report in run_backfill(warehouse, feeds.landing)
    ] == [0, 2, 0, 0, 2, 2]
    assert [list_data_files(table.path) for table in warehouse.tables] == files_before


def test_bars_and_factors_decode_responses_once_despite_different_ledgers(
    spark, warehouse, feeds, monkeypatch
):
    feeds.land(
        "listings",
        make_listing("sh.510001"),
        make_listing("sh.510002"),
        make_listing("sh.510003"),
    )
    closes = {"": 4.0, "qfq": 2.0, "hfq": 8.0}
    decoded = []
    for code in (A, B, "510003"):
        feeds.land(
            "kline_payloads",
            *(
                history(code, {MON: close}, fq_type)
                for fq_type, close in closes.items()
            ),
        )
    for job, code in (("etf_daily", A), ("adjust_factor", B)):
        warehouse.ledger.record(
            job, create_local_df(spark, [(code,), ("510003",)], "code string")
        )

    def spy_decode_bars(responses_df):
        decoded.extend(rows(responses_df, "code", "fq_type"))
        return decode_bars(responses_df)

    monkeypatch.setattr("fundlake.plans.history.decode_bars", spy_decode_bars)
    assert all(report.success for report in run_backfill(warehouse, feeds.landing))
    assert sorted(decoded) == [(A, ""), (A, "hfq"), (A, "qfq"), (B, "")]
    assert rows(warehouse.bars.read(), "symbol", "close") == [("510002.SH", 4.0)]
    assert rows(warehouse.factors.read()) == [(MON, "510001.SH", 0.5, 2.0)]


@pytest.fixture
def five_funds(feeds) -> list[tuple]:
    """Land five funds with one bar each and one with none; return the expected progress log for a batch size of 2."""
    codes = [f"51000{i}" for i in range(6)]
    feeds.land("listings", *(make_listing(f"sh.{code}") for code in codes))
    feeds.land(
        "kline_payloads", *(history(code, {MON: 4.0}) for code in codes if code != A)
    )
    entries = [
        (batch, 1, MON, MON) if batch else (None, 0, None, None)
        for batch in (1, None, 1, 2, 2, 3)
    ]
    return [("etf_daily", code, *entry) for code, entry in zip(codes, entries)]


def fail_for_symbol(table, symbol: str, error_type: type[BaseException]):
    original_upsert = table.upsert

    def failing_upsert(batch_df, *args):
        if (symbol,) in rows(batch_df, "symbol"):
            raise error_type("made-up outage")
        return original_upsert(batch_df, *args)

    return failing_upsert


def test_interrupted_backfill_keeps_completed_batches(
    warehouse, feeds, five_funds, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            warehouse.bars,
            "upsert",
            fail_for_symbol(warehouse.bars, "510003.SH", SystemExit),
        )
        backfill_fund_bars(warehouse, feeds.landing, batching=Batching(size=2))
    assert rows(warehouse.ledger.read(), "item") == [("510000",), (B,)]
    assert (
        backfill_fund_bars(
            warehouse, feeds.landing, batching=Batching(size=2)
        ).record_count
        == 3
    )
    assert (
        rows(read_progress(warehouse)) == five_funds
        and warehouse.bars.read().count() == 5
    )


def test_failed_batch_does_not_block_others_in_shared_commit(
    warehouse, feeds, five_funds, monkeypatch
):
    batch_config = Batching(size=2, max_commits=2)
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse.bars,
            "upsert",
            fail_for_symbol(warehouse.bars, "510000.SH", OSError),
        )
        report = backfill_fund_bars(warehouse, feeds.landing, batching=batch_config)
    assert (report.success, report.record_count, report.rows.count()) == (False, 3, 3)
    assert (
        backfill_fund_bars(warehouse, feeds.landing, batching=batch_config).record_count
        == 2
    )
    assert rows(read_progress(warehouse)) == five_funds


def test_previous_close_lookback_is_unbounded(warehouse, feeds):
    old_date = date(2023, 6, 1)
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land(
        "kline_payloads",
        make_response(
            A, (date(2023, 1, 1), old_date), body(A, day=[cells(old_date, 4.0)])
        ),
    )
    feeds.land("kline_payloads", history(A, {MON: 4.1}))
    backfill_fund_bars(warehouse, feeds.landing, Span(date(2026, 1, 1)))
    assert rows(warehouse.bars.read(), "date", "preclose", "limit_up") == [
        (MON, 4.0, 4.4)
    ]


def test_backfills_quarantine_rejected_rows(warehouse, feeds):
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land(
        "kline_payloads", history(A, {"never": 4.0, MON: 4.0, TUE: 4.415, WED: 40.0})
    )
    feeds.land("nav_pages", make_nav_page(A, YEAR, {MON: 0, date(1970, 1, 1): 1}))
    backfill_fund_bars(warehouse, feeds.landing, scope=Scope(validate_history=True))
    backfill_navs(warehouse, feeds.landing)
    assert rows(warehouse.quarantine.read(), "job", "date", "rule") == [
        ("history_etf_bars", str(TUE), "V1"),
        ("history_etf_bars", str(WED), "C5"),
        ("history_etf_bars", "never", "D1"),
        ("history_nav", "1970-01-01", "D2"),
        ("history_nav", str(MON), "C3"),
    ]


def test_partial_backfill_uses_previous_close_from_before_date_range(warehouse, feeds):
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land("kline_payloads", history(A, {MON: 4.0, TUE: 4.1, WED: 4.2, THU: 4.3}))
    backfill_fund_bars(warehouse, feeds.landing, Span(TUE, WED))
    assert rows(warehouse.bars.read(), "date", "preclose") == [(TUE, 4.0), (WED, 4.1)]


def test_partial_backfill_does_not_mark_full_history_complete(warehouse, feeds):
    feeds.land("listings", make_listing("sh.510001"))
    feeds.land("kline_payloads", history(A, {MON: 4.0, TUE: 4.1}))
    date_ranges = [Span(TUE), Span(TUE), Span()]
    assert [
        backfill_fund_bars(warehouse, feeds.landing, date_range).record_count
        for date_range in date_ranges
    ] == [1, 0, 2]


def test_amount_backfill_updates_only_zero_amounts_and_is_idempotent(
    spark, warehouse, feeds
):
    stored_bars = [
        make_bar("510001.SH", JAN, amount=7.0),
        make_bar("510001.SH", MON),
        make_bar("510001.SH", TUE),
    ]
    warehouse.bars.insert(table_rows(spark, ETF_DAILY, *stored_bars))
    feeds.land(
        "amount_bars", amount(A, JAN, 9.0), amount(A, MON, 9.0), amount(A, WED, 9.0)
    )
    january_files = list_data_files(f"{warehouse.bars.path}/month=2026-01")

    result = turnover.run_amount_backfill(warehouse, feeds.landing)
    assert (result.repaired, result.zero_amounts_left) == (1, 1)
    assert rows(warehouse.bars.read(), "date", "amount") == [
        (JAN, 7.0),
        (MON, 9.0),
        (TUE, 0.0),
    ]
    assert list_data_files(f"{warehouse.bars.path}/month=2026-01") == january_files

    files_before = list_data_files(warehouse.bars.path)
    assert turnover.run_amount_backfill(warehouse, feeds.landing).repaired == 0
    assert list_data_files(warehouse.bars.path) == files_before
    assert rows(warehouse.ledger.read()) == [("amount_fetch", A)]


def test_resumed_staging_skips_already_staged_funds(spark, warehouse, feeds):
    codes_df = create_local_df(spark, [(A,), (B,)], "code string")
    feeds.land("amount_bars", amount(A, MON, 1.0))
    turnover.stage_amounts(warehouse, feeds.landing, codes_df)
    feeds.land("amount_bars", amount(A, TUE, 2.0), amount(B, MON, 3.0))
    turnover.stage_amounts(warehouse, feeds.landing, codes_df)
    assert rows(warehouse.staged_amounts.read()) == [
        (MON, "510001.SH", 1.0),
        (MON, "510002.SH", 3.0),
    ]


def test_backfill_repair_update_matches_reference_sql(spark, odd_market):
    backfilled = reference_upsert(
        run_sql_file(odd_market, "snapshot_bars"),
        run_sql_file(odd_market, "history_etf_bars"),
    )
    repaired = run_sql_file(
        odd_market, "amount_backfill", stored_bars=backfilled
    ).drop_columns("repaired")
    updated = reference_upsert(
        repaired, run_sql_file(odd_market, "daily_etf_bars", stored_bars=repaired)
    )
    assert_same_table(
        queries.backfill_repair_update(spark, odd_market).toArrow(), updated
    )


def test_tabular_load_fails_when_no_rows_are_valid(warehouse, feeds):
    feeds.land("tabular_bars", {"kind": "etf", "symbol": A, "date": str(MON)})
    with pytest.raises(tabular.NoValidRowsError):
        tabular.load_fund_table(warehouse, parse_fund_bars(feeds.landing.tabular_bars))
    assert rows(warehouse.quarantine.read(), "kind", "rule") == [("etf", "C1")]


def make_text_bar(close: str, volume: str = "1") -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "kind": "etf",
        "symbol": A,
        "date": str(MON),
        **prices,
        "volume": volume,
        "amount": "4",
    }


def test_tabular_load_counts_all_rows_and_includes_superseded_rows_in_warnings(
    warehouse, feeds
):
    feeds.land(
        "tabular_bars",
        make_text_bar("4", "0"),
        make_text_bar("4", "0"),
        make_text_bar("4"),
        make_text_bar("junk"),
    )
    quality = tabular.load_fund_table(
        warehouse, parse_fund_bars(feeds.landing.tabular_bars)
    ).quality
    assert (
        quality.input_count,
        quality.passed.total(),
        quality.drop_count,
        quality.superseded,
    ) == (4, 1, 1, 2)
    assert quality.warnings == {"W1": 2, "W2": 2}


def test_gap_fill_uses_either_vendor_without_rewriting_existing_files(
    spark, warehouse, feeds
):
    stored_bars = [
        make_bar("510001.SH", MON),
        make_bar("510001.SH", FRI),
        *(make_bar("510002.SH", day) for day in (TUE, WED, THU)),
    ]
    warehouse.bars.insert(table_rows(spark, ETF_DAILY, *stored_bars))
    feeds.land("kline_payloads", history(A, {MON: 3.9, TUE: 4.1, WED: 40.0}))
    feeds.land(
        "tabular_bars",
        *(make_text_bar("4.2") | {"date": str(day)} for day in (TUE, WED)),
    )
    feeds.land("amount_bars", *(amount(A, day, 9.0) for day in (MON, TUE, WED)))
    files_before = list_data_files(warehouse.bars.path)

    assert rows(run_gap_fill(warehouse, feeds.landing).holes.drop("symbol")) == [
        (TUE, "kline"),
        (WED, "tabular"),
        (THU, "none"),
    ]
    filled_bars = rows(
        warehouse.bars.read().filter("symbol = '510001.SH'"),
        "date",
        "close",
        "preclose",
        "amount",
    )
    assert filled_bars == [
        (MON, 4.0, None, 0.0),
        (TUE, 4.1, 3.9, 9.0),
        (WED, 4.2, None, 4.0),
        (FRI, 4.0, None, 0.0),
    ]
    files_after = list_data_files(warehouse.bars.path)
    assert (
        str(run_gap_fill(warehouse, feeds.landing))
        == "0 holes filled from quotes, 0 from the tabular feed, 1 left"
    )
    assert files_before < files_after == list_data_files(warehouse.bars.path)


def test_validated_premiums_quarantine_rejected_bars_and_navs(warehouse, feeds):
    feeds.land("tabular_bars", make_text_bar("4.04"), make_text_bar("0"))
    feeds.land(
        "nav_pages", make_nav_page(A, MON, {MON: 4}), make_nav_page(A, MON, {MON: 0})
    )
    premiums_df = tabular.compute_validated_premiums(
        warehouse, parse_fund_bars(feeds.landing.tabular_bars), feeds.landing.nav_pages
    )
    assert rows(premiums_df, "premium_rate") == [(1.0,)]
    assert rows(warehouse.quarantine.read(), "job", "rule") == [
        ("nav_pages", "C3"),
        ("tabular_bars", "C1"),
    ]


def test_factor_load_is_idempotent(warehouse, feeds):
    feeds.land(
        "tabular_factors",
        {"symbol": A, "date": str(MON), "back_adjust": "2"},
        {"symbol": "x", "date": str(MON)},
    )
    for _ in range(2):
        tabular.load_factor_table(warehouse, parse_rows(feeds.landing.tabular_factors))
        assert rows(warehouse.factors.read()) == [(MON, "510001.SH", None, 2.0)]
        assert rows(warehouse.quarantine.read(), "rule", "detail") == [
            ("C4", "symbol=x")
        ]


def test_quarantine_preserves_raw_values_of_all_rejected_rows(spark, odd_market):
    rejected = run_sql_file(odd_market, "screened_tabular_rows").filter(
        pc.field("rule").is_valid()
    )
    expected = rejected.select(
        ["seq", "kind", "symbol", "date_text", "rule"]
    ).rename_columns({"date_text": "date"})
    actual_df = (
        queries.quarantine_bars(spark, odd_market)
        .filter("detail LIKE '%=%'")
        .drop("detail")
    )
    assert_same_table(actual_df.toArrow(), expected)


def test_correction_propagates_only_to_next_bar(spark, warehouse):
    stored_bars = [
        make_bar("510001.SH", day, preclose=4.0) for day in (JAN, MON, WED, THU)
    ]
    warehouse.bars.insert(table_rows(spark, ETF_DAILY, *stored_bars))
    january_files = list_data_files(f"{warehouse.bars.path}/month=2026-01")
    corrections.correct_bars(
        warehouse,
        table_rows(spark, ETF_DAILY, make_bar("510001.SH", MON, 5.0, preclose=4.0)),
    )
    assert rows(
        warehouse.bars.read_range(MON),
        "date",
        "close",
        "preclose",
        "pct_chg",
        "limit_up",
    ) == [
        (MON, 5.0, 4.0, None, None),
        (WED, 4.0, 5.0, -20.0, 5.5),
        (THU, 4.0, 4.0, None, None),
    ]
    assert list_data_files(f"{warehouse.bars.path}/month=2026-01") == january_files


def test_reconcile_premiums_applies_corrected_closes(spark, warehouse):
    navs = [{"date": MON, "symbol": symbol, "nav": 4.0} for symbol in "abcd"]
    warehouse.navs.insert(table_rows(spark, ETF_NAV, *navs))
    warehouse.bars.insert(
        table_rows(spark, ETF_DAILY, *(make_bar(symbol, MON) for symbol in "abc"))
    )
    corrections.reconcile_premiums(warehouse)
    warehouse.bars.upsert(
        table_rows(
            spark,
            ETF_DAILY,
            make_bar("b", MON, 4.04),
            make_bar("c", MON, 40.0),
            make_bar("d", MON),
        )
    )
    changes = rows(
        corrections.reconcile_premiums(warehouse, since=MON), "symbol", "change"
    )
    assert changes == [("b", "changed"), ("c", "withdrawn"), ("d", "added")]
    assert rows(warehouse.premiums.read(), "symbol", "premium_rate") == [
        ("a", 0.0),
        ("b", 1.0),
        ("d", 0.0),
    ]


def test_export_refresh_rewrites_only_changed_symbols(spark, warehouse, tmp_path):
    warehouse.bars.insert(
        table_rows(spark, ETF_DAILY, make_bar("same", MON), make_bar("changed", MON))
    )
    export = Export(warehouse, str(tmp_path / "export"))
    export.write(warehouse.bars)
    files_before = list_data_files(export.folder)

    batch_df = table_rows(
        spark,
        ETF_DAILY,
        make_bar("same", MON),
        make_bar("changed", MON, amount=None),
        make_bar("new", TUE),
    )
    changes_df = corrections.upsert_and_export(
        warehouse, warehouse.bars, batch_df, export
    )
    assert rows(changes_df) == [("changed", 0, 1), ("new", 1, 0)]
    assert [
        file.split("/")[1] for file in list_data_files(export.folder) & files_before
    ] == ["file_key=same"]
    assert rows(export.read(warehouse.bars), *ETF_DAILY.columns) == rows(
        warehouse.bars.read()
    )
    assert export.manifest()["tables"]["etf_daily"]["file_count"] == 3


def test_interrupted_export_refresh_recovers_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.bars.insert(table_rows(spark, ETF_DAILY, make_bar("a", MON)))
    export = Export(warehouse, str(tmp_path / "export"))
    batch_df = table_rows(spark, ETF_DAILY, make_bar("a", MON, 5.0))
    export.write(warehouse.bars)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr("fundlake.warehouse.export.one_file_per_key", fail)
        corrections.upsert_and_export(warehouse, warehouse.bars, batch_df, export)
    assert export.manifest()["tables"] == {}

    assert (
        rows(corrections.upsert_and_export(warehouse, warehouse.bars, batch_df, export))
        == []
    )
    assert rows(export.read(warehouse.bars), "close") == [(5.0,)]


def test_restore_loads_only_tables_matching_manifest(spark, warehouse, tmp_path):
    for table in warehouse.tables:
        days = (JAN, MON) if table in warehouse.facts else (MON,)
        table.insert(
            table_rows(
                spark,
                table.spec,
                *(make_bar(symbol, day) for symbol in "ab" for day in days),
            )
        )
    export = Export(warehouse, str(tmp_path / "export"))
    restored = Warehouse(spark, str(tmp_path / "restored"))
    export.write_all()
    # Simulate corruption: a missing file, an unreadable file, a missing row and a duplicate key.
    folders = (Path(export.folder, table.name) for table in warehouse.facts[1:])
    missing_file, unreadable_file, missing_row_file, duplicate_key_file = (
        next(folder.rglob("*.parquet")) for folder in folders
    )
    for file, row_indices in ((missing_row_file, [0]), (duplicate_key_file, [0, 0])):
        pq.write_table(
            pq.ParquetFile(file).read().take(row_indices),
            file.with_name("edited.parquet"),
        )
    for file in (missing_file, missing_row_file, duplicate_key_file):
        file.unlink()
    unreadable_file.write_text("not Parquet")

    assert [report.success for report in run_restore(restored, export.folder)] == [
        True,
        *[False] * 4,
        True,
    ]
    assert collect_tables(restored) == collect_tables(warehouse) | {
        table.name: [] for table in warehouse.facts[1:]
    }
    files_before = [list_data_files(table.path) for table in restored.tables]
    run_restore(restored, export.folder)
    assert [list_data_files(table.path) for table in restored.tables] == files_before


def test_init_warehouse_reports_schema_and_preserves_rows(spark, warehouse, odd_market):
    row_counts = {
        "etf_daily": len(run_sql_file(odd_market, "snapshot_bars")),
        "etf_nav": len(run_sql_file(odd_market, "snapshot_navs")),
    }
    expected = [
        (table.name, column, position, dtype, row_counts.get(table.name, 0))
        for table in warehouse.tables
        for position, (column, dtype) in enumerate(table.read().dtypes, start=1)
    ]
    assert rows(queries.init_warehouse(spark, odd_market)) == sorted(expected)
