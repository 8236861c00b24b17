"""Tests for diffing two warehouses and migrating one to a new layout while it still receives writes."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from fundlake import Warehouse
from fundlake.cli import main
from fundlake.plans import turnover
from fundlake.plans.history import backfill_fund_bars
from fundlake.plans.migration import Migration, MigrationRefused
from fundlake.schemas import ETF_DAILY, ETF_METADATA, ETF_NAV
from fundlake.session import create_local_df
from fundlake.warehouse import Layout, WarehouseBusy
from fundlake.warehouse.comparison import (
    diff_warehouses,
    diff_rows,
    find_changed_buckets,
)
from tests.feeds import MON, TUE, amount, make_bar, history, make_listing
from tests.support import list_data_files, rows, corrupt_files, table_rows

JAN, FEB = date(2026, 1, 30), date(2026, 2, 27)
LOW, HIGH = "159915.SZ", "510300.SH"
RANGE_LAYOUT = Layout(("510000",), buckets=2)


@pytest.fixture
def bars(spark):
    return lambda *records: table_rows(spark, ETF_DAILY, *records)


@pytest.fixture
def new(spark, tmp_path) -> Warehouse:
    target = Warehouse(spark, str(tmp_path / "new"))
    target.plan_layout(lambda: RANGE_LAYOUT)
    return target


def written(reports) -> dict[str, int]:
    assert [report.failure for report in reports] == [None] * 6
    return {
        report.table_name: report.record_count
        for report in reports
        if report.record_count
    }


def test_diff_rows_matches_python_reference(spark, warehouse, new):
    rng = random.Random(1)
    keys = [
        (JAN + timedelta(days), f"{code}{n}.SH")
        for days in range(4)
        for code in (159, 510)
        for n in range(300)
    ]
    before = {
        key: (rng.choice([1.0, None]), rng.choice([1.0, None])) for key in keys[5:]
    }
    after = {key: before.get(key, (None, None)) for key in keys[:-5]}
    # Swapping the values moves a null between columns, which a naive row hash would not detect.
    after |= {key: after[key][::-1] for key in rng.sample(keys[:-5], 30)} | {
        keys[9]: (before[keys[9]][0], 2.0)
    }
    for table, navs in ((warehouse.navs, before), (new.navs, after)):
        table.insert(
            create_local_df(
                spark, [key + values for key, values in navs.items()], ETF_NAV.schema
            )
        )

    def classify_change(key) -> tuple:
        if key not in before or key not in after:
            return "added" if key in after else "removed", None
        return "changed", ",".join(
            name
            for name, a, b in zip(("nav", "acc_nav"), before[key], after[key])
            if a != b
        )

    changed_keys = sorted(key for key in keys if before.get(key) != after.get(key))
    expected = [
        key + after.get(key, (None, None)) + classify_change(key)
        for key in changed_keys
    ]
    assert rows(diff_rows(warehouse.navs, new.navs)) == expected
    assert len(find_changed_buckets(warehouse.navs, new.navs)) <= len(expected) < 50
    assert rows(diff_rows(warehouse.navs, new.navs, ["2026-02"])) == [
        row for row in expected if row[0].month == 2
    ]


def test_diff_treats_missing_tables_as_empty_and_reports_null_dates_for_metadata(
    spark, warehouse, new
):
    new.ensure_tables()
    assert rows(diff_warehouses(warehouse, new)) == []
    warehouse.metadata.upsert(
        table_rows(spark, ETF_METADATA, {"symbol": LOW, "name": "a"}, {"symbol": HIGH})
    )
    new.metadata.upsert(
        table_rows(spark, ETF_METADATA, {"symbol": LOW, "etf_type": "a"})
    )
    assert rows(diff_warehouses(warehouse, new)) == [
        ("etf_metadata", None, LOW, "changed", "name,etf_type"),
        ("etf_metadata", None, HIGH, "removed", None),
    ]


def test_incremental_pass_reads_only_changed_months_and_rewrites_only_changed_ranges(
    spark, warehouse, new, bars
):
    warehouse.bars.insert(
        bars(
            *(
                make_bar(symbol, day)
                for symbol in (LOW, HIGH)
                for day in (JAN, FEB, MON)
            )
        )
    )
    warehouse.metadata.upsert(table_rows(spark, ETF_METADATA, {"symbol": LOW}))
    with warehouse.exclusive():
        assert written(Migration(warehouse, new).catch_up()) == {
            "etf_daily": 6,
            "etf_metadata": 1,
        }
        with pytest.raises(WarehouseBusy):
            Migration(warehouse, new).finish()

    warehouse.bars.revise(
        bars(make_bar(HIGH, MON, 5.0), make_bar(HIGH, TUE)),
        withdrawn=bars(make_bar(LOW, FEB), make_bar(HIGH, FEB)),
    )
    for table in (warehouse.bars, new.bars):
        corrupt_files(f"{table.path}/month=2026-01")
    march_path = f"{new.bars.path}/month=2026-03"
    migration = Migration(warehouse, new)
    files_before = list_data_files(march_path)
    assert written(migration.finish()) == {"etf_daily": 2}
    assert {
        str(Path(file).parent) for file in files_before ^ list_data_files(march_path)
    } == {"codes=510000"}
    assert rows(new.bars.read_range(FEB), "symbol", "date", "close") == [
        (LOW, MON, 4),
        (HIGH, MON, 5),
        (HIGH, TUE, 4),
    ]
    final_pass_rows = rows(
        migration.log.read().filter("is_final"), "month", "added", "changed", "removed"
    )
    assert final_pass_rows == [("2026-02", 0, 0, 2), ("2026-03", 1, 1, 0)]


def test_incomplete_copy_fails_validation_and_retry_keeps_completed_steps(
    warehouse, new, bars, monkeypatch
):
    warehouse.bars.insert(
        bars(*(make_bar(symbol, day) for symbol in (LOW, HIGH) for day in (JAN, MON)))
    )
    warehouse.ledger.add([("etf_daily", "510300")])
    original_insert = new.bars.insert
    migration = Migration(warehouse, new, months_per_step=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            new.bars,
            "insert",
            lambda df: original_insert(
                df.filter(f"date < '{MON}' OR symbol = '{LOW}'")
            ),
        )
        assert "differs from its original in 2026-03" in migration.finish()[0].failure
    assert not new.ledger.exists()
    assert written(migration.finish()) == {"etf_daily": 1}
    assert rows(new.bars.read()) == rows(warehouse.bars.read()) and new.ledger.exists()


def test_jobs_resume_in_target_warehouse(warehouse, new, feeds, bars):
    feeds.land("listings", make_listing("sh.510300"))
    feeds.land("kline_payloads", history("510300", {JAN: 4.0, MON: 40.0}))
    feeds.land("amount_bars", amount("510300", JAN, 9.0))
    backfill_fund_bars(warehouse, feeds.landing)
    turnover.run_amount_backfill(warehouse, feeds.landing)
    warehouse.feed_amounts.catch_up(feeds.landing)
    warehouse.staging(warehouse.bars).save(bars(make_bar(LOW, TUE)))
    warehouse.ledger.add([("etf_nav", "159915")] * 2)

    # Simulate a run that was interrupted just before the migration was finalized.
    new.take_over_bookkeeping(warehouse)
    assert written(Migration(warehouse, new).finish()) == {"etf_daily": 1}
    for name in ("ledger", "quarantine", "progress_log", "staged_amounts"):
        assert (
            rows(getattr(new, name).read())
            == rows(getattr(warehouse, name).read())
            != []
        )
    assert rows(new.feed_amounts.on([JAN])) == [("510300", JAN, 9.0)]
    assert backfill_fund_bars(new, feeds.landing).funds.finished == 1
    assert new.replay_staged().recovered == 1
    with pytest.raises(MigrationRefused, match="finished"):
        Migration(warehouse, new).catch_up()
    assert rows(new.bars.read(), "symbol", "date") == [(LOW, TUE), (HIGH, JAN)]


def test_rejects_invalid_source_or_target_without_data_loss(
    spark, warehouse, new, bars, tmp_path
):
    warehouse.bars.insert(bars(make_bar(LOW, MON)))
    new.bars.insert(bars(make_bar(HIGH, MON)))
    for source, target in (
        (warehouse, new),
        (warehouse, warehouse),
        (Warehouse(spark, str(tmp_path / "absent")), new),
    ):
        with pytest.raises(MigrationRefused):
            Migration(source, target).finish()
    assert rows(warehouse.bars.read().union(new.bars.read()), "symbol") == [
        (LOW,),
        (HIGH,),
    ]


def test_cli_compares_and_migrates_warehouses(spark, warehouse, bars, tmp_path):
    warehouse.bars.insert(bars(make_bar(LOW, MON), make_bar(HIGH, MON)))
    target_path = str(tmp_path / "target")
    path_args = ["--warehouse", warehouse.root, target_path]
    assert (
        main(["init", "--warehouse", target_path, "--cuts", "510000", "--buckets", "2"])
        == 0
    )
    assert [
        main([*command, *path_args])
        for command in (["compare"], ["migrate", "--finish"], ["compare"])
    ] == [1, 0, 0]
    assert main(["migrate", *path_args]) == 1
    assert Warehouse(spark, target_path).bars.folder.layout == RANGE_LAYOUT
