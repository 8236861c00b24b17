"""Tests for Spark catalog registration: tables are registered once, and each write is visible to the next query."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import date

import pytest

from fundlake import Warehouse
from fundlake.schemas import ETF_DAILY, ETF_METADATA
from fundlake.warehouse import Layout
from fundlake.warehouse.external import NameConflictError
from tests.feeds import MON, make_bar
from tests.support import block, list_data_files, rows, table_rows

JAN = date(2026, 1, 30)
A, B = "159915.SZ", "510300.SH"


@pytest.fixture
def database(spark, tmp_path) -> Iterator[str]:
    name = f"funds_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'database'}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.mark.parametrize("layout", [Layout(), Layout(("510000",), buckets=2)])
def test_writes_are_visible_in_registered_tables(spark, warehouse, database, layout):
    def query_closes() -> list[tuple]:
        return rows(spark.sql(f"SELECT symbol, date, close FROM {database}.prices"))

    warehouse.name_tables(database, {"etf_daily": "prices"})
    assert query_closes() == [] and spark.table(f"{database}.etf_nav").columns == [
        *warehouse.navs.spec.columns,
        "month",
    ]

    writer = Warehouse(spark, warehouse.root)
    writer.plan_layout(lambda: layout)
    writer.bars.upsert(table_rows(spark, ETF_DAILY, make_bar(A, MON)))
    assert query_closes() == [(A, MON, 4.0)]
    writer.bars.upsert(
        table_rows(spark, ETF_DAILY, make_bar(A, MON, 5.0), make_bar(B, JAN))
    )
    assert query_closes() == [(A, MON, 5.0), (B, JAN, 4.0)]
    writer.bars.revise(
        table_rows(spark, ETF_DAILY),
        withdrawn=table_rows(spark, ETF_DAILY, make_bar(A, MON)),
    )
    assert query_closes() == [(B, JAN, 4.0)]
    for name in ("old", "new"):
        writer.metadata.upsert(
            table_rows(spark, ETF_METADATA, {"symbol": A, "name": name})
        )
        assert rows(spark.sql(f"SELECT name FROM {database}.etf_metadata")) == [(name,)]


def test_registration_copies_no_data_prunes_partitions_and_rejects_name_conflicts(
    spark, database, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    warehouse.bars.insert(
        table_rows(spark, ETF_DAILY, make_bar(A, JAN), make_bar(A, MON))
    )
    block(f"{warehouse.bars.path}/month=2026-01")
    files_before = list_data_files(warehouse.bars.path)
    assert warehouse.name_tables(database) == warehouse.name_tables(database)
    assert rows(
        spark.sql(f"SELECT date FROM {database}.etf_daily WHERE month = '2026-03'")
    ) == [(MON,)]
    with pytest.raises(NameConflictError):
        Warehouse(spark, str(tmp_path / "other")).name_tables(database)
    warehouse.drop_names()
    assert (
        not spark.catalog.tableExists(f"{database}.etf_daily")
        and list_data_files(warehouse.bars.path) == files_before
    )
