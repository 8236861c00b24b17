"""Tests that code ranges, buckets and Bloom filters limit file access without changing results."""

from __future__ import annotations

import re
from datetime import date
from functools import partial
from pathlib import Path

import duckdb
import pytest

from fundlake import Warehouse
from fundlake.plans import turnover
from fundlake.plans.corrections import correct_bars, upsert_and_export
from fundlake.plans.history import Span, backfill_fund_bars, rebuild_premiums
from fundlake.plans.loading import stored_premiums
from fundlake.plans.progress import Batching, read_progress
from fundlake.schemas import ETF_DAILY, ETF_NAV
from fundlake.scratch import ScratchDir
from fundlake.session import create_local_df
from fundlake.warehouse import Export, Layout
from tests.feeds import MON, TUE, amount, make_bar, history, make_listing
from tests.support import (
    block,
    list_data_files,
    explain_plan,
    rows,
    setting,
    table_rows,
)

JAN = date(2026, 1, 30)
LOW = "159915.SZ"
HIGH = "510300.SH"
TOP = "588000.SH"
RANGE_LAYOUT = Layout(("510000", "580000"), buckets=4)


@pytest.fixture
def bars(spark):
    return lambda *records: table_rows(spark, ETF_DAILY, *records)


def get_code_ranges(files: set[str]) -> set[str]:
    return {re.search(r"codes=(\d+)", file)[1] for file in files}


def test_fitted_layout_aligns_with_batches_and_scales_with_data_size(spark):
    codes_df = create_local_df(
        spark,
        [(f"5100{number:02}",) for number in range(10)] * 2 + [("junk",)],
        "code string",
    )
    assert Layout.fitted(codes_df, 0, batch_size=2, max_ranges=3) == Layout(
        ("510004", "510008"), 1
    )
    assert Layout.fitted(codes_df, 2**40, batch_size=5) == Layout(("510005",), 129)
    assert Layout.for_import(codes_df, 1000) == Layout()
    assert RANGE_LAYOUT.ranges_between("", HIGH) == [
        "0",
        "510000",
    ] and RANGE_LAYOUT.ranges_between("x", "x") == ["580000"]
    with pytest.raises(ValueError, match="rising"):
        Layout(("2", "1"))


def test_import_layout_limits_range_count_by_monthly_data_size(
    spark, bars, monkeypatch
):
    codes_df = spark.range(510000, 512400).selectExpr("CAST(id AS string) AS code")
    assert [
        len(Layout.for_import(codes_df, size_mib * 2**20).ranges)
        for size_mib in (130, 780, 50_000)
    ] == [1, 6, 16]
    monkeypatch.setattr(
        "fundlake.warehouse.layout.estimated_bytes", lambda _: 8 * 2**20
    )
    bars_df = bars(
        *(
            make_bar(f"{code}.SH", day)
            for code in range(510000, 510400)
            for day in (JAN, MON, TUE)
        )
    )
    assert Layout.for_bars(bars_df) == Layout(("510100", "510200", "510300"), 1)


@pytest.mark.parametrize("layout", [RANGE_LAYOUT, Layout(RANGE_LAYOUT.cuts)])
def test_writes_modify_only_affected_partitions(spark, warehouse, bars, layout):
    table = warehouse.bars
    table.create()
    warehouse.plan_layout(lambda: layout)
    table.upsert(
        bars(
            make_bar(LOW, JAN),
            make_bar(LOW, MON),
            make_bar(HIGH, MON),
            make_bar("510500.SH", MON),
            make_bar(TOP, MON),
            make_bar("", MON),
        )
    )
    files_before = list_data_files(table.path)
    table.upsert(bars(make_bar(HIGH, MON, 5.0), make_bar(LOW, MON), make_bar(LOW, TUE)))
    assert {
        str(Path(file).parent) for file in files_before - list_data_files(table.path)
    } == {"month=2026-03/codes=510000"}

    reopened_table = Warehouse(spark, warehouse.root).bars
    reopened_table.revise(
        bars(make_bar(TOP, JAN)), withdrawn=bars(make_bar(TOP, MON), make_bar("", MON))
    )
    reopened_table.compact(["2026-03"])
    expected = [
        (LOW, JAN, 4),
        (LOW, MON, 4),
        (LOW, TUE, 4),
        (HIGH, MON, 5),
        ("510500.SH", MON, 4),
        (TOP, JAN, 4),
    ]
    assert rows(table.read(), "symbol", "date", "close") == expected
    assert rows(table.read_range(MON, TUE), "symbol") == [
        (LOW,),
        (HIGH,),
        ("510500.SH",),
    ]
    assert table.stored_schema() == table.read().schema
    assert not [entry.name for entry in spark.catalog.listTables(pattern="fundlake_*")]
    with pytest.raises(ValueError, match="fixed already"):
        table.folder.lay_out(Layout())


def test_sparse_batch_prunes_intermediate_partitions(spark, warehouse, bars):
    table = warehouse.bars
    warehouse.plan_layout(lambda: RANGE_LAYOUT)
    table.insert(
        bars(
            *(
                make_bar(symbol, day)
                for symbol in (LOW, HIGH, TOP)
                for day in (JAN, MON)
            )
        )
    )
    unaffected_partitions = (
        "2026-01/codes=510000",
        "2026-01/codes=580000",
        "2026-03/codes=0",
        "2026-03/codes=510000",
    )
    corrupt_paths = [
        block(f"{table.path}/month={partition}") for partition in unaffected_partitions
    ]

    table.upsert(bars(make_bar(LOW, JAN, 5.0), make_bar(TOP, MON, 5.0)))
    table.upsert(
        *table.save_batch(
            bars(make_bar(LOW, JAN, 6.0), make_bar(TOP, TUE, 6.0)), ScratchDir(spark)
        )
    )
    table.revise(bars(make_bar(LOW, JAN, 7.0)), withdrawn=bars(make_bar(TOP, MON)))
    for path in corrupt_paths:
        path.unlink()
    changed_rows = rows(table.read().filter("close <> 4"), "symbol", "date", "close")
    assert (
        changed_rows == [(LOW, JAN, 7.0), (TOP, TUE, 6.0)] and table.read().count() == 6
    )


def test_upsert_preserves_rows_outside_symbol_range_without_joining_them(
    warehouse, bars, monkeypatch
):
    table, joined_symbols = warehouse.bars, []
    table.insert(bars(*(make_bar(symbol, MON) for symbol in (LOW, HIGH, TOP, None))))

    def spy_join(join, stored_df, batch_df):
        joined_symbols.append(rows(stored_df, "symbol"))
        return join(stored_df, batch_df)

    for name in ("_compared", "_replacing"):
        monkeypatch.setattr(table, name, partial(spy_join, getattr(table, name)))
    table.upsert(
        bars(make_bar(HIGH, MON, 5.0), make_bar(HIGH, TUE, 6.0)), overlap=(HIGH, HIGH)
    )
    assert joined_symbols == [[(HIGH,)], [(HIGH,)]]
    assert rows(table.read(), "symbol", "close") == [
        (LOW, 4.0),
        (HIGH, 5.0),
        (HIGH, 6.0),
        (TOP, 4.0),
        (None, 4.0),
    ]


def test_correction_prunes_unaffected_ranges_and_earlier_months(warehouse, bars):
    warehouse.plan_layout(lambda: RANGE_LAYOUT)
    warehouse.bars.insert(
        bars(
            *(
                make_bar(symbol, day)
                for symbol in (LOW, HIGH, TOP)
                for day in (JAN, MON, TUE)
            )
        )
    )
    for partition in (
        "2026-01/codes=510000",
        "2026-03/codes=510000",
        "2026-01/codes=580000",
    ):
        block(f"{warehouse.bars.path}/month={partition}")
    recomputed_df = correct_bars(
        warehouse, bars(make_bar(LOW, JAN, 3.9), make_bar(TOP, MON, 4.1))
    )
    assert rows(recomputed_df, "symbol", "date", "preclose") == [
        (LOW, MON, 3.9),
        (TOP, TUE, 4.1),
    ]


def test_export_above_symbol_pushdown_limit_reads_only_affected_ranges(
    warehouse, bars, tmp_path, monkeypatch
):
    monkeypatch.setattr("fundlake.warehouse.export.PUSHED_SYMBOLS", 0)
    warehouse.plan_layout(lambda: RANGE_LAYOUT)
    # "51.SH" and "51:SH" map to the same export file but fall in different code ranges.
    warehouse.bars.insert(
        bars(make_bar("51.SH", MON), make_bar("51:SH", MON), make_bar(TOP, MON))
    )
    export = Export(warehouse, str(tmp_path / "export"))
    export.write(warehouse.bars)
    block(f"{warehouse.bars.path}/month=2026-03/codes=580000")
    upsert_and_export(warehouse, warehouse.bars, bars(make_bar("51.SH", TUE)), export)
    expected = [("51.SH", MON), ("51.SH", TUE), ("51:SH", MON), (TOP, MON)]
    assert rows(export.read(warehouse.bars), "symbol", "date") == expected


@pytest.mark.parametrize("buckets", [0, 2])
def test_compaction_rewrites_only_fragmented_partitions(warehouse, bars, buckets):
    table = warehouse.bars
    warehouse.plan_layout(lambda: Layout(RANGE_LAYOUT.cuts, buckets))
    table.insert(
        bars(
            *(
                make_bar(f"{code}{n}.SH", day)
                for code in (15991, 51031)
                for n in range(9)
                for day in (JAN, MON)
            )
        )
    )
    table.insert(bars(make_bar(HIGH, TUE)))
    files_before = list_data_files(table.path)
    rows_before = rows(table.read())
    assert table.compact(["2026-01"]) == set()
    assert warehouse.compact()["etf_daily"] == {"month=2026-03/codes=510000"}
    assert {
        str(Path(file).parent) for file in files_before ^ list_data_files(table.path)
    } == {"month=2026-03/codes=510000"}
    assert rows(table.read()) == rows_before and table.compact() == set()


def test_recovers_range_partition_after_interrupted_commit(warehouse, bars):
    warehouse.plan_layout(lambda: Layout(RANGE_LAYOUT.cuts))
    warehouse.bars.insert(bars(make_bar(LOW, MON)))
    staging_dir = Path(warehouse.bars.path, ".spark-staging-killed")
    for symbol, code_range in ((LOW, "0"), (HIGH, "510000")):
        bars(make_bar(symbol, MON, 5.0)).write.parquet(
            f"{staging_dir}/month=2026-03/codes={code_range}"
        )
    (staging_dir / "_SUCCESS").touch()
    with warehouse.exclusive():
        assert rows(warehouse.bars.read(), "symbol", "close") == [
            (LOW, 4.0),
            (HIGH, 5.0),
        ]


def test_each_reload_commit_rewrites_only_its_code_range(warehouse, feeds, monkeypatch):
    codes = [f"51000{number}" for number in range(6)]
    batch_config = Batching(size=2)
    feeds.land("listings", *(make_listing(f"sh.{code}") for code in codes))
    feeds.land(
        "kline_payloads", *(history(code, {JAN: 4.0, MON: 4.0}) for code in codes)
    )
    feeds.land(
        "amount_bars", *(amount(code, day, 9.0) for code in codes for day in (JAN, MON))
    )
    backfill_fund_bars(warehouse, feeds.landing, batching=batch_config)
    assert turnover.run_amount_backfill(warehouse, feeds.landing).repaired == 12
    original_upsert = warehouse.bars.upsert
    rewritten_ranges = []

    def spy_upsert(*args):
        files_before = list_data_files(warehouse.bars.path)
        original_upsert(*args)
        rewritten_ranges.append(
            get_code_ranges(files_before ^ list_data_files(warehouse.bars.path))
        )

    monkeypatch.setattr(warehouse.bars, "upsert", spy_upsert)
    assert (
        backfill_fund_bars(
            warehouse, feeds.landing, Span(edition="again"), batching=batch_config
        ).record_count
        == 12
    )
    assert rewritten_ranges == [{"0"}, {"510002"}, {"510004"}]
    assert rows(warehouse.bars.read(), "amount") == [(0.0,)] * 12


def test_table_without_ranges_is_not_rewritten_for_every_batch(
    warehouse, feeds, bars, monkeypatch
):
    codes = [f"51000{number}" for number in range(6)]
    warehouse.bars.insert(bars(*(make_bar(f"{code}.SH", MON, 3.0) for code in codes)))
    feeds.land("listings", *(make_listing(f"sh.{code}") for code in codes))
    feeds.land("kline_payloads", *(history(code, {MON: 4.0}) for code in codes))
    original_overwrite = warehouse.bars.folder.overwrite
    ledger_counts = []

    def spy_overwrite(replacement_df):
        ledger_counts.append(warehouse.ledger.read().count())
        original_overwrite(replacement_df)

    monkeypatch.setattr(warehouse.bars.folder, "overwrite", spy_overwrite)
    backfill_fund_bars(warehouse, feeds.landing, batching=Batching(size=1))
    assert ledger_counts == [0, 2, 4]
    assert rows(read_progress(warehouse), "batch", "code") == list(
        enumerate(codes, start=1)
    )
    assert rows(warehouse.bars.read(), "symbol", "close") == [
        (f"{code}.SH", 4.0) for code in codes
    ]


@pytest.mark.parametrize(
    ("layout", "repaired"),
    [(Layout(), "month=2026-03"), (RANGE_LAYOUT, "month=2026-03/codes=510000")],
)
def test_amount_backfill_reads_each_rewritten_partition_once(
    warehouse, feeds, bars, monkeypatch, layout, repaired
):
    warehouse.plan_layout(lambda: layout)
    warehouse.bars.insert(
        bars(
            *(
                make_bar(symbol, day)
                for symbol in (LOW, HIGH)
                for day in (JAN, MON, TUE)
            )
        )
    )
    feeds.land("amount_bars", amount("510300", MON, 9.0))
    files_before = list_data_files(warehouse.bars.path)
    original_read = warehouse.bars.folder.read
    partitions_read = []

    def spy_read(partitions=None):
        partitions_read.extend(partitions or ())
        return original_read(partitions)

    monkeypatch.setattr(warehouse.bars.folder, "read", spy_read)
    assert (
        str(turnover.run_amount_backfill(warehouse, feeds.landing))
        == "1 amounts repaired, 5 still 0"
    )
    assert partitions_read == [repaired]
    assert {
        str(Path(file).parent)
        for file in files_before ^ list_data_files(warehouse.bars.path)
    } == {repaired}
    assert (
        rows(original_read().filter("amount > 0"), "symbol", "date", "amount")
        == [(HIGH, MON, 9.0)]
        and original_read().count() == 6
    )


def test_identically_bucketed_bars_and_navs_join_without_shuffle(
    spark, warehouse, bars
):
    warehouse.plan_layout(lambda: RANGE_LAYOUT)
    warehouse.ensure_tables()
    symbols = [
        f"{prefix}{number}.SH"
        for prefix in (15991, 51030, 58800)
        for number in range(5)
    ]
    warehouse.bars.insert(
        bars(
            *(
                make_bar(symbol, day, 4.04)
                for symbol in symbols
                for day in (JAN, MON, TUE)
            )
        )
    )
    for day in (JAN, MON):
        warehouse.navs.insert(
            table_rows(
                spark, ETF_NAV, *(make_bar(symbol, day, nav=4.0) for symbol in symbols)
            )
        )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), stored_premiums(
        warehouse
    ) as premiums_df:
        assert "SortMergeJoin" in explain_plan(
            premiums_df
        ) and "Exchange" not in explain_plan(premiums_df)
        assert rebuild_premiums(warehouse).record_count == 30
    assert rows(warehouse.premiums.read()) == [
        (day, symbol, 4.04, 4, 1) for day in (JAN, MON) for symbol in symbols
    ]


def test_single_symbol_read_scans_one_bucket_of_one_range(warehouse, bars):
    warehouse.plan_layout(lambda: RANGE_LAYOUT)
    warehouse.bars.insert(
        bars(
            make_bar(LOW, MON),
            *(
                make_bar(f"510{n}.SH", day)
                for n in range(300, 700)
                for day in (JAN, MON)
            ),
        )
    )
    file_glob = f"{warehouse.bars.path}/month=2026-03/codes=510000/*.parquet"
    excluded_files = duckdb.sql(
        f"SELECT * FROM parquet_bloom_probe('{file_glob}', 'symbol', '{HIGH}') WHERE bloom_filter_excludes"
    )
    assert len(excluded_files) == 3
    # Corrupt the other buckets and another range so the read fails unless they are pruned.
    for file, *_ in excluded_files.fetchall():
        Path(file).write_text("not Parquet")
    block(f"{warehouse.bars.path}/month=2026-03/codes=0")
    with warehouse.bars.read_symbols([HIGH]) as symbol_df:
        assert f"EqualTo(symbol,{HIGH})" in explain_plan(symbol_df)
        assert rows(symbol_df, "date", "symbol") == [(JAN, HIGH), (MON, HIGH)]
