"""Tests for keyed tables, batch staging, the run lock, exports and scratch directories."""

from __future__ import annotations

import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlake import Warehouse
from fundlake.schemas import ETF_DAILY, ETF_METADATA
from fundlake.scratch import ScratchDir, shared_folder
from fundlake.warehouse import Export, WarehouseBusy, WriteFailed
from fundlake.warehouse.isolation import write_isolating_failures
from fundlake.warehouse.lock import exclusive_run
from fundlake.warehouse.staging import ReplayResult
from tests.feeds import MON, TUE, make_bar
from tests.support import block, list_data_files, rows, table_rows

JAN, FEB = date(2026, 1, 30), date(2026, 2, 2)


@pytest.fixture
def bars(spark):
    return lambda *records: table_rows(spark, ETF_DAILY, *records)


def closes(warehouse: Warehouse) -> list[tuple]:
    return rows(warehouse.bars.read(), "symbol", "date", "close")


def test_ensure_tables_creates_only_missing_tables(spark, warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    assert len(warehouse.ensure_tables()) == 5
    files_before = list_data_files(warehouse.root)
    assert warehouse.ensure_tables() == []
    assert list_data_files(warehouse.root) == files_before
    assert (
        spark.read.parquet(warehouse.navs.path).drop("month").dtypes
        == warehouse.navs.read().dtypes
    )
    assert closes(warehouse) == [("a", MON, 4.0)]


def test_table_directory_name_is_configurable(spark, tmp_path, bars):
    Warehouse(spark, str(tmp_path), {"etf_daily": "prices"}).bars.upsert(
        bars(make_bar("a", MON))
    )
    assert (tmp_path / "prices" / "month=2026-03").is_dir()


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(warehouse, bars):
    warehouse.bars.upsert(
        bars(make_bar("a", JAN), make_bar("a", MON, preclose=3.9), make_bar("b", MON))
    )
    january_files = list_data_files(f"{warehouse.bars.path}/month=2026-01")
    for _ in range(2):
        assert warehouse.bars.upsert(
            bars(make_bar("a", MON, 5.0), make_bar("c", MON), make_bar("a", FEB))
        ) == {MON: 2, FEB: 1}
    assert closes(warehouse) == [
        ("a", JAN, 4.0),
        ("a", FEB, 4.0),
        ("a", MON, 5.0),
        ("b", MON, 4.0),
        ("c", MON, 4.0),
    ]
    assert warehouse.bars.read().filter("preclose IS NOT NULL").isEmpty()
    assert list_data_files(f"{warehouse.bars.path}/month=2026-01") == january_files


def test_new_date_is_appended_and_can_be_compacted(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    files_before = list_data_files(warehouse.bars.path)
    warehouse.bars.upsert(bars(make_bar("a", TUE)))
    assert list_data_files(warehouse.bars.path) > files_before

    warehouse.compact(["2026-02", "2026-03"])
    assert len(list_data_files(warehouse.bars.path)) == 1
    assert closes(warehouse) == [("a", MON, 4.0), ("a", TUE, 4.0)]


def test_upsert_rewrites_only_partitions_with_updated_rows(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", JAN), make_bar("a", MON)))
    january_files = list_data_files(f"{warehouse.bars.path}/month=2026-01")
    warehouse.bars.upsert(
        bars(make_bar("new", JAN), make_bar("new", MON), make_bar("a", MON, 5.0))
    )
    assert closes(warehouse) == [
        ("a", JAN, 4.0),
        ("a", MON, 5.0),
        ("new", JAN, 4.0),
        ("new", MON, 4.0),
    ]
    assert list_data_files(f"{warehouse.bars.path}/month=2026-01") > january_files


def test_unchanged_rows_do_not_trigger_rewrite(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", JAN), make_bar("a", MON)))
    files_before = list_data_files(warehouse.bars.path)
    assert (
        warehouse.bars.upsert(
            bars(make_bar("a", JAN), make_bar("a", MON), make_bar("new", MON))
        ).total()
        == 3
    )
    assert len(list_data_files(warehouse.bars.path) ^ files_before) == 1
    warehouse.bars.upsert(bars(make_bar("a", JAN, amount=None)))
    assert rows(warehouse.bars.read(), "symbol", "amount") == [
        ("a", 0.0),
        ("a", None),
        ("new", 0.0),
    ]


def test_failing_batch_is_isolated_by_bisection():
    attempts = []

    def write(batches: range) -> None:
        attempts.append(batches)
        if 700 in batches:
            raise OSError("made-up fault")

    assert list(write_isolating_failures([range(1024)], write)) == [range(700, 701)]
    assert (
        len(attempts) == 21
        and sum(len(group) for group in attempts if 700 not in group) == 1023
    )


def test_all_valid_batches_are_written_despite_many_failures(caplog):
    written = []

    def write(batches: range) -> None:
        if any(batch % 20 == 0 for batch in batches):
            raise OSError("made-up fault")
        written.extend(batches)

    with caplog.at_level("CRITICAL"):
        assert len(write_isolating_failures([range(1000)], write)) == 50
    assert written == [batch for batch in range(1000) if batch % 20]


def test_storage_outage_fails_fast_without_bisection(warehouse):
    attempts = []

    def write(batches: range) -> None:
        attempts.append(batches)
        raise OSError("made-up outage")

    assert (
        warehouse.navs.folder.is_writable()
        and list(Path(warehouse.navs.path).iterdir()) == []
    )
    Path(warehouse.bars.path).write_text("a file where the table's folder belongs")
    groups = [range(500), range(500, 1000)]
    assert (
        list(write_isolating_failures(groups, write, warehouse.bars.folder.is_writable))
        == groups
    )
    assert attempts == groups[:1]


def test_files_are_sorted_by_symbol_and_date(warehouse, bars):
    warehouse.bars.upsert(
        bars(make_bar("b", MON), make_bar("a", TUE), make_bar("a", MON))
    )
    (file,) = Path(warehouse.bars.path).rglob("*.parquet")
    assert [
        (row["symbol"], row["date"]) for row in pq.read_table(file).to_pylist()
    ] == [("a", MON), ("a", TUE), ("b", MON)]


def test_empty_null_key_and_failing_batches_leave_table_unchanged(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    files_before = list_data_files(warehouse.bars.path)
    assert not warehouse.bars.upsert(bars())
    with pytest.raises(ValueError, match="must have a date and a symbol"):
        warehouse.bars.upsert(bars(make_bar(None, MON)))
    with pytest.raises(PySparkException, match="task failed"):
        warehouse.bars.upsert(
            warehouse.bars.read().withColumn(
                "close", F.raise_error("task failed").cast("double")
            )
        )
    assert list_data_files(warehouse.bars.path) == files_before


def test_append_does_not_commit_orphaned_files_from_killed_run(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    bars(make_bar("a", TUE)).write.parquet(
        f"{warehouse.bars.path}/_temporary/0/task_0_0000_m_000000/month=2026-03"
    )
    warehouse.bars.upsert(bars(make_bar("a", TUE)))
    assert closes(warehouse) == [("a", MON, 4.0), ("a", TUE, 4.0)]


def test_recovers_interrupted_partition_overwrite(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", JAN)))
    for run_id, day in (("complete", JAN), ("complete", FEB), ("unfinished", MON)):
        bars(make_bar("a", day, 5.0)).write.parquet(
            f"{warehouse.bars.path}/.spark-staging-{run_id}/month={day:%Y-%m}"
        )
    Path(warehouse.bars.path, ".spark-staging-complete", "_SUCCESS").touch()
    with warehouse.exclusive():
        assert closes(warehouse) == [("a", JAN, 4.0), ("a", FEB, 5.0)]


def test_retraction_can_empty_a_partition(warehouse, bars):
    warehouse.bars.upsert(
        bars(
            make_bar("a", JAN),
            make_bar("a", FEB),
            make_bar("b", FEB),
            make_bar("a", MON),
        )
    )
    warehouse.bars.revise(
        bars(make_bar("c", MON)),
        withdrawn=bars(make_bar("a", JAN), make_bar("a", FEB), make_bar("a", MON)),
    )
    assert closes(warehouse) == [("b", FEB, 4.0), ("c", MON, 4.0)]


def test_read_range_is_half_open_and_prunes_partitions(warehouse, bars):
    warehouse.bars.upsert(
        bars(make_bar("a", JAN), make_bar("a", FEB), make_bar("a", MON))
    )
    block(f"{warehouse.bars.path}/month=2026-03")
    assert rows(warehouse.bars.read_range(JAN, FEB, ["date"])) == [(JAN,)]
    assert rows(warehouse.bars.read_range(FEB, date(2026, 3, 1), ["date"])) == [(FEB,)]
    assert rows(warehouse.bars.read_range(date(2020, 1, 1), date(2021, 1, 1))) == []


def test_dimension_upsert_preserves_symbols_missing_from_batch(spark, warehouse):
    warehouse.metadata.upsert(
        table_rows(
            spark,
            ETF_METADATA,
            {"symbol": "a", "name": "old"},
            {"symbol": "b", "name": "old"},
        )
    )
    warehouse.metadata.upsert(
        table_rows(spark, ETF_METADATA, {"symbol": "b", "name": "new"})
    )
    assert rows(warehouse.metadata.read(), "symbol", "name") == [
        ("a", "old"),
        ("b", "new"),
    ]


def test_failed_writes_are_staged_and_replayed_independently(warehouse, bars):
    staging = warehouse.staging(warehouse.bars)
    corrupt_file = block(f"{warehouse.bars.path}/month=2026-01")
    with pytest.raises(WriteFailed):
        warehouse.store(
            warehouse.bars, bars(make_bar("a", JAN, 1.0), make_bar("a", MON, 1.0))
        )
    staging.save(bars(make_bar("a", MON, 2.0)))
    staging.save(bars())

    assert warehouse.replay_staged() == ReplayResult(recovered=1, failed_batches=1)
    assert staging.pending().count() == 1

    corrupt_file.unlink()
    assert warehouse.replay_staged() == ReplayResult(recovered=2)
    assert closes(warehouse) == [("a", JAN, 1.0), ("a", MON, 2.0)]
    files_before = list_data_files(warehouse.root)
    assert warehouse.replay_staged() == ReplayResult()
    assert list_data_files(warehouse.root) == files_before


def test_incomplete_staged_batch_is_reported_and_not_partially_applied(warehouse, bars):
    staging = warehouse.staging(warehouse.bars)
    staging.save(bars(make_bar("a", MON), make_bar("b", MON)))
    (file,) = Path(warehouse.root, "staging").rglob("*.parquet")
    partial_batch = pq.read_table(file).slice(0, 1)
    file.write_text("made-up damage")
    assert staging.replay() == ReplayResult(failed_batches=1)
    pq.write_table(partial_batch, file.with_name("part-survivor.parquet"))
    assert staging.replay() == ReplayResult(failed_batches=1)
    assert closes(warehouse) == []


def test_staged_amounts_overwrite_per_fund_and_skip_unreadable_files(warehouse, bars):
    staged = warehouse.staged_amounts
    staged.write(
        bars(make_bar("a.SH", MON, amount=1.0), make_bar("b.SH", MON, amount=2.0))
    )
    staged.write(bars(make_bar("a.SH", MON, amount=3.0)))
    block(f"{staged.path}/file_key=c_SH").with_name("empty.parquet").touch()
    assert rows(staged.read()) == [(MON, "a.SH", 3.0), (MON, "b.SH", 2.0)]


def test_run_lock_is_exclusive_and_released_on_error(warehouse):
    with warehouse.exclusive(), pytest.raises(WarehouseBusy), warehouse.exclusive():
        pass
    with pytest.raises(ZeroDivisionError), warehouse.exclusive():
        raise ZeroDivisionError
    with warehouse.exclusive():
        pass


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    stale_lease = tmp_path / "run-killed"
    stale_lease.touch()
    os.utime(stale_lease, (time.time() - 1,) * 2)
    with exclusive_run(spark, str(tmp_path), wait_seconds=30, lease_seconds=2):
        time.sleep(2.2)
        with pytest.raises(WarehouseBusy), exclusive_run(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    assert [file.name for file in tmp_path.iterdir()] == [stale_lease.name]


def test_export_overwrites_previous_export(spark, warehouse, bars, tmp_path):
    export = Export(warehouse, str(tmp_path / "export"))
    warehouse.bars.upsert(
        bars(make_bar("a.SH", MON), make_bar("a.SH", JAN), make_bar("b:SZ", MON))
    )
    warehouse.metadata.upsert(
        table_rows(spark, ETF_METADATA, {"symbol": "a.SH"}, {"symbol": "b:SZ"})
    )
    export.write_all()
    assert sorted(
        str(Path(file).parent) for file in list_data_files(export.folder)
    ) == [
        "etf_daily/file_key=a_SH",
        "etf_daily/file_key=b_SZ",
        "etf_metadata/file_key=etf_metadata",
    ]

    warehouse.bars.revise(bars(), withdrawn=bars(make_bar("b:SZ", MON)))
    export.write(warehouse.bars)
    (file,) = Path(export.folder, "etf_daily").rglob("*.parquet")
    assert [
        tuple(row.values()) for row in pq.ParquetFile(file).read().to_pylist()
    ] == rows(warehouse.bars.read())
    manifest_counts = {
        name: (entry["record_count"], entry["file_count"])
        for name, entry in export.manifest()["tables"].items()
    }
    assert manifest_counts == {
        **{table.name: (0, 0) for table in warehouse.tables},
        "etf_daily": (2, 1),
        "etf_metadata": (2, 1),
    }


def test_failed_table_export_is_reported_and_omitted_from_manifest(
    warehouse, bars, tmp_path
):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    block(f"{warehouse.navs.path}/month=2026-01")
    export = Export(warehouse, str(tmp_path / "export"))
    assert [result.table_name for result in export.write_all() if result.error] == [
        "etf_nav"
    ]
    assert "etf_nav" not in export.manifest()["tables"]
    assert export.manifest()["tables"]["etf_daily"]["record_count"] == 1


def test_export_does_not_overwrite_non_export_data(warehouse, bars):
    warehouse.bars.upsert(bars(make_bar("a", MON)))
    assert (
        "not part of an export"
        in Export(warehouse, warehouse.root).write(warehouse.bars).error
    )
    assert closes(warehouse) == [("a", MON, 4.0)]


def test_scratch_dir_uses_shared_directory_and_cleans_up_only_its_own_files(spark):
    with ScratchDir(spark) as outer:
        saved_df = outer.save(spark.range(3))
        with ScratchDir(spark) as inner:
            inner.save(spark.range(1))
        assert inner.path.startswith(shared_folder(spark))
        assert not Path(inner.path).exists()
        assert saved_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
