"""Tests that the symbol roster and turnover lookup refresh incrementally without rereading processed files."""

from __future__ import annotations

from datetime import date

from fundlake import Landing
from fundlake.schemas import ETF_DAILY
from tests.feeds import MON, TUE, amount, make_bar
from tests.support import list_data_files, rows, corrupt_files, table_rows

A = "510001"
JAN, FEB = date(2026, 1, 30), date(2026, 2, 27)


def test_roster_reads_only_modified_months(spark, warehouse):
    assert rows(warehouse.roster.symbols()) == []
    warehouse.bars.insert(
        table_rows(
            spark,
            ETF_DAILY,
            make_bar("old", JAN),
            make_bar("both", JAN),
            make_bar("young", MON),
        )
    )
    assert rows(warehouse.roster.symbols()) == [("both",), ("old",), ("young",)]
    corrupt_files(f"{warehouse.bars.path}/month=2026-01")
    warehouse.bars.insert(
        table_rows(spark, ETF_DAILY, make_bar("both", TUE), make_bar("new", TUE))
    )
    assert rows(warehouse.roster.symbols()) == [
        ("both",),
        ("new",),
        ("old",),
        ("young",),
    ]


def test_roster_drops_symbol_when_its_last_bar_is_deleted(spark, warehouse):
    deletes_df = table_rows(
        spark, ETF_DAILY, make_bar("stays", JAN), make_bar("goes", JAN)
    )
    warehouse.bars.insert(
        deletes_df.union(table_rows(spark, ETF_DAILY, make_bar("stays", FEB)))
    )
    assert rows(warehouse.roster.symbols()) == [("goes",), ("stays",)]
    warehouse.bars.revise(table_rows(spark, ETF_DAILY), deletes_df)
    assert rows(warehouse.roster.symbols()) == [("stays",)]


def test_turnover_lookup_decodes_files_once_and_ignores_duplicate_dates(
    warehouse, feeds
):
    amounts_lookup = warehouse.feed_amounts
    january_path = f"{warehouse.root}/lookups/turnover/amounts/month=2026-01"
    feeds.land(
        "amount_bars",
        amount(A, JAN, 1.0),
        amount(A, MON, None),
        amount(A, "never", 9.0),
    )
    amounts_lookup.catch_up(feeds.landing)
    files_before = list_data_files(january_path)
    corrupt_files(feeds.landing.path("amount_bars"))
    feeds.land(
        "amount_bars", amount(A, JAN, 7.0), amount(A, MON, 7.0), amount(A, TUE, 3.0)
    )
    amounts_lookup.catch_up(feeds.landing)
    assert rows(amounts_lookup.on([JAN, MON, TUE])) == [
        (A, JAN, 1.0),
        (A, MON, None),
        (A, TUE, 3.0),
    ]
    assert files_before and list_data_files(january_path) == files_before


def test_lowest_seq_takes_precedence_even_when_it_arrives_late(
    spark, warehouse, feeds, tmp_path
):
    warehouse.feed_amounts.catch_up(Landing(spark, str(tmp_path / "nothing")))
    assert rows(warehouse.feed_amounts.on([MON])) == []
    for seq in (20, 10):
        feeds.land("amount_bars", amount(A, MON, float(seq), seq=seq))
        warehouse.feed_amounts.catch_up(feeds.landing)
    assert rows(warehouse.feed_amounts.on([MON])) == [(A, MON, 10.0)]


def test_earlier_months_are_decoded_only_on_demand(warehouse, feeds):
    feeds.land(
        "amount_bars",
        amount(A, "2025-12-31", 1.0),
        amount(A, JAN, 2.0),
        amount(A, f" {MON}", 3.0),
    )
    warehouse.feed_amounts.catch_up(feeds.landing, since=FEB)
    assert {
        file[:13]
        for file in list_data_files(f"{warehouse.root}/lookups/turnover/amounts")
    } == {"month=2026-03"}
    warehouse.feed_amounts.catch_up(feeds.landing, since=JAN)
    corrupt_files(feeds.landing.path("amount_bars"))
    warehouse.feed_amounts.catch_up(feeds.landing, since=TUE)
    assert rows(warehouse.feed_amounts.on([JAN, MON])) == [(A, JAN, 2.0), (A, MON, 3.0)]
