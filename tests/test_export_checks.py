"""Tests for the manifest's file index and for verifying, repairing and restoring a corrupted export."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundlake import Warehouse
from fundlake.cli import main
from fundlake.plans.corrections import upsert_and_export
from fundlake.plans.restore import find_export_errors, run_restore
from fundlake.schemas import ETF_DAILY, ETF_NAV
from fundlake.scratch import materialize
from fundlake.session import get_file_task_count
from fundlake.warehouse import Export, Layout
from tests.feeds import MON, TUE, make_bar
from tests.support import (
    block,
    list_data_files,
    explain_plan,
    rows,
    setting,
    table_rows,
)

# The first two symbols map to the same file key; the last two have keys that need escaping in partition paths.
SYMBOLS = ("510300.SH", "510300:SH", "159915.SZ", "a/b%+ c", "")


@pytest.fixture
def export(spark, warehouse, tmp_path) -> Export:
    warehouse.plan_layout(lambda: Layout(("510000",), buckets=2))
    warehouse.bars.insert(
        table_rows(spark, ETF_DAILY, *(make_bar(symbol, MON) for symbol in SYMBOLS))
    )
    return Export(warehouse, str(tmp_path / "export"))


def read_file_stats(export: Export) -> list[tuple]:
    file_contents = {
        file: file.read_bytes()
        for file in Path(export.folder, "etf_daily").rglob("*.parquet")
    }
    file_stats = (
        (file, len(content), hashlib.sha256(content).hexdigest())
        for file, content in file_contents.items()
    )
    return sorted(
        (file.name, pq.read_metadata(file).num_rows, *rest)
        for file, *rest in file_stats
    )


@pytest.mark.parametrize("pushed", [300, 0])
def test_file_index_matches_written_files_after_refresh(
    spark, warehouse, export, monkeypatch, pushed
):
    monkeypatch.setattr("fundlake.warehouse.export.PUSHED_SYMBOLS", pushed)
    export.write(warehouse.bars)
    files_before = list_data_files(export.folder)
    new_bars = (make_bar(symbol, TUE) for symbol in (SYMBOLS[0], *SYMBOLS[3:], "new"))
    upsert_and_export(
        warehouse, warehouse.bars, table_rows(spark, ETF_DAILY, *new_bars), export
    )

    assert [
        file.split("/")[1] for file in files_before & list_data_files(export.folder)
    ] == ["file_key=159915_SZ"]
    assert rows(export.read(warehouse.bars), *ETF_DAILY.columns) == rows(
        warehouse.bars.read()
    )
    assert rows(
        export.index("etf_daily").entries().drop("file_key")
    ) == read_file_stats(export)
    manifest_entry = export.manifest()["tables"]["etf_daily"]
    assert (
        manifest_entry["file_count"],
        manifest_entry["record_count"],
        find_export_errors(export, "etf_daily"),
    ) == (5, 9, [])


def test_file_index_is_built_in_one_scan_without_shuffle(warehouse, export):
    export.write(warehouse.bars)
    entries_df = export.index("etf_daily").describe()
    assert explain_plan(entries_df).count(
        ") Scan "
    ) == 1 and "Exchange" not in explain_plan(entries_df)
    assert rows(entries_df.drop("file_key")) == read_file_stats(export)


def test_export_has_one_file_per_symbol_and_bounded_task_count(
    spark, warehouse, tmp_path
):
    task_count = get_file_task_count(spark)
    export = Export(warehouse, str(tmp_path / "export"))
    warehouse.bars.insert(
        table_rows(
            spark, ETF_DAILY, *(make_bar(f"{i}.SH", MON) for i in range(3 * task_count))
        )
    )
    export.write(warehouse.bars)
    assert (
        len(list(Path(export.folder).glob("etf_daily/file_key=*/*"))) == 3 * task_count
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        assert export.read(warehouse.bars).rdd.getNumPartitions() == task_count
        checks_df = export.check("etf_daily")
        assert (
            "Coalesce" in explain_plan(checks_df)
            and rows(checks_df, "status", "found_rows") == [("ok", 1)] * 3 * task_count
        )


def test_restore_rejects_table_with_altered_value(
    spark, warehouse, export, tmp_path, capsys
):
    warehouse.navs.insert(
        table_rows(spark, ETF_NAV, make_bar("510300.SH", MON, nav=4.0))
    )
    export.write_all()
    # Simulate corruption that leaves the file readable, with the same path and row count.
    (file,) = Path(export.folder, "etf_daily", "file_key=159915_SZ").glob("*.parquet")
    pq.write_table(
        pq.ParquetFile(file).read().set_column(5, "close", pa.array([-4.0])), file
    )
    corrupted_stats = read_file_stats(export)

    assert main(["verify", export.folder]) == 1
    assert (
        "etf_daily: 1 files are altered, first 159915_SZ\nindex_daily: ok"
        in capsys.readouterr().out
    )
    restored = Warehouse(spark, str(tmp_path / "restored"))
    assert [
        report.table_name
        for report in run_restore(restored, export.folder)
        if not report.success
    ] == ["etf_daily"]
    assert rows(restored.bars.read()) == [] and rows(restored.navs.read()) == rows(
        warehouse.navs.read()
    )
    assert read_file_stats(export) == corrupted_stats


def test_repair_rewrites_only_corrupted_files(warehouse, export):
    export.write_all()
    folder = Path(export.folder, "etf_daily")
    index = export.index("etf_daily")
    # Simulate corruption: truncate one file, delete another and remove a third from the index.
    next(folder.glob("file_key=510300_SH/*.parquet")).write_bytes(b"PAR1")
    next(folder.glob("file_key=a*/*.parquet")).unlink()
    index.write(materialize(index.entries().filter("file_key <> ''")))
    files_before = list_data_files(export.folder)

    assert rows(export.repair(), "file_key", "fault", "record_count", "repaired") == [
        ("", "unlisted", 1, True),
        ("510300_SH", "unreadable", 2, True),
        ("a/b%+ c", "missing", 1, True),
    ]
    assert [
        file.split("/")[1] for file in files_before & list_data_files(export.folder)
    ] == ["file_key=159915_SZ"]
    assert rows(export.read(warehouse.bars), *ETF_DAILY.columns) == rows(
        warehouse.bars.read()
    )
    files_after_repair = list_data_files(export.folder)
    assert main(["repair-export", "--warehouse", warehouse.root, export.folder]) == 0
    assert (
        list_data_files(export.folder) == files_after_repair
        and find_export_errors(export, "etf_daily") == []
    )


def test_repair_restores_file_missing_from_disk_and_index_and_keeps_unknown_file(
    warehouse, export
):
    export.write_all()
    folder = Path(export.folder, "etf_daily")
    index = export.index("etf_daily")
    next(folder.glob("file_key=159915_SZ/*.parquet")).unlink()
    index.write(materialize(index.entries().filter("file_key <> '159915_SZ'")))
    assert rows(export.repair()) == [] and find_export_errors(export, "etf_daily") == []

    unknown_file = block(f"{folder}/file_key=unknown")
    assert rows(export.repair(), "file_key", "fault", "repaired") == [
        ("unknown", "unreadable", False)
    ]
    assert unknown_file.exists() and find_export_errors(export, "etf_daily") == [
        "1 files are unreadable, first unknown"
    ]


def test_detects_unexpected_files_and_file_missing_from_disk_and_index(
    warehouse, export
):
    export.write(warehouse.bars)
    folder = Path(export.folder, "etf_daily")
    index = export.index("etf_daily")
    (missing_file,) = (folder / "file_key=159915_SZ").glob("*.parquet")
    for unexpected_path in ("loose.parquet", "file_key=510300_SH/second.parquet"):
        (folder / unexpected_path).write_bytes(missing_file.read_bytes())
    missing_file.unlink()
    index.write(materialize(index.entries().filter("file_key <> '159915_SZ'")))
    assert find_export_errors(export, "etf_daily") == [
        "1 files are altered, first 510300_SH",
        "1 files are unlisted, first loose.parquet",
        "file_count is 3, not 4",
        "record_count is 4, not 5",
    ]
    assert find_export_errors(export, "etf_nav") == ["the manifest does not list it"]
