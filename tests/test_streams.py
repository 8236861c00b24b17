"""Tests that streams converge to the same result regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundlake import Landing, Warehouse
from fundlake.plans.snapshot import import_snapshot
from fundlake.schemas import ETF_DAILY, LANDING_SCHEMAS
from fundlake.streaming.monitors import FailureBursts, FeedHealth, QualityGate
from fundlake.streaming.runner import Stream
from fundlake.streaming.tables import (
    AmountRepairStream,
    FactorStream,
    FundBarStream,
    IndexBarStream,
    NavStream,
    PremiumStream,
)
from fundlake.warehouse import Layout
from tests.feeds import (
    MON,
    TUE,
    Feeds,
    amount,
    make_response,
    make_bar,
    make_nav_page,
    make_quote,
)
from tests.support import block, list_data_files, rows, run_sql_file, table_rows

# SQL query name -> (stream class, streamed feeds, snapshot tables used as initial state).
CASES = {
    "stream_etf_bars": (FundBarStream, ["kline_payloads"], []),
    "stream_index_bars": (IndexBarStream, ["kline_payloads"], []),
    "stream_adjust_factors": (FactorStream, ["kline_payloads"], []),
    "stream_nav_upsert": (NavStream, ["nav_pages"], ["stored_nav"]),
    "stream_premium": (PremiumStream, ["kline_payloads", "nav_pages"], []),
    "stream_amount_repair": (AmountRepairStream, ["amount_bars"], ["stored_bars"]),
    "stream_quality_gate": (QualityGate, ["tabular_bars"], []),
    "stream_feed_health": (FeedHealth, ["kline_payloads"], []),
    "stream_failure_bursts": (FailureBursts, ["kline_payloads"], []),
}


def run_with_a_crash(
    spark,
    source: str,
    folder,
    kind: type[Stream],
    streamed: list[str],
    snapshot: list[str],
) -> Stream:
    """Stream the feeds in three random batches. The second batch fails after writing and is replayed on restart."""
    feeds = Feeds(spark, folder / "landing")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet") for name in LANDING_SCHEMAS
    }
    for name in tables.keys() - streamed:
        feeds.land_table(name, tables[name])
    import_snapshot(warehouse, feeds.landing, *snapshot)
    options = (
        {"earlier_bars": feeds.landing.stored_bars} if kind is FundBarStream else {}
    )

    class CrashingStream(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise OSError("made-up crash")

    def land_batch(batch_index: int) -> None:
        for name in streamed:
            feeds.land_table(
                name,
                tables[name].take(
                    np.random.default_rng(0).permutation(len(tables[name]))[
                        batch_index::3
                    ]
                ),
            )

    land_batch(0)
    kind(warehouse, feeds.landing, **options).catch_up()
    land_batch(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingStream(warehouse, feeds.landing, **options).catch_up()
    land_batch(2)
    stream = kind(warehouse, feeds.landing, **options)
    stream.catch_up()
    return stream


@pytest.fixture(scope="module")
def finished(spark, odd_market, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with ThreadPoolExecutor(len(CASES)) as pool:
        yield {
            name: pool.submit(
                run_with_a_crash,
                spark,
                odd_market,
                tmp_path_factory.mktemp(name),
                *case,
            )
            for name, case in CASES.items()
        }


def test_each_row_is_accepted_or_quarantined_exactly_once(finished, odd_market):
    stream = finished["stream_quality_gate"].result()
    expected_rows = run_sql_file(odd_market, "screened_tabular_rows").to_pylist()
    assert rows(stream.accepted(), "seq", "rule") == sorted(
        (row["seq"], None) for row in expected_rows if not row["rule"]
    )
    assert rows(stream.quarantined(), "seq", "rule") == sorted(
        (row["seq"], row["rule"]) for row in expected_rows if row["rule"]
    )


def test_amount_repair_updates_only_patched_amounts(finished):
    stream = finished["stream_amount_repair"].result()
    patches = {
        (day, symbol): amount for day, symbol, amount, _ in rows(stream.result())
    }
    original_rows = rows(stream.landing.stored_bars)
    assert rows(stream.warehouse.bars.read()) == [
        (*row[:7], patches.get(row[:2], row[7]), *row[8:]) for row in original_rows
    ]


def test_restart_without_new_files_is_noop(finished):
    stream = finished["stream_nav_upsert"].result()
    files_before = list_data_files(stream.warehouse.root)
    stream.catch_up()
    assert list_data_files(stream.warehouse.root) == files_before
    quarantined = rows(stream.warehouse.quarantine.read(), "seq", "pos")
    assert 0 < len(quarantined) == len(set(quarantined))


def test_late_corrections_retract_and_restore_next_day_bar(warehouse, feeds):
    stream = FundBarStream(warehouse, feeds.landing)
    feeds.land(
        "kline_payloads", make_quote("510001", MON, 4.0), make_quote("510001", TUE, 4.1)
    )
    assert rows(stream.catch_up(), "date", "close", "preclose") == [
        (MON, 4.0, None),
        (TUE, 4.1, 4.0),
    ]
    feeds.land("kline_payloads", make_quote("510001", MON, 2.0))
    assert rows(stream.catch_up(), "date", "close", "preclose") == [(MON, 2.0, None)]
    feeds.land("kline_payloads", make_quote("510001", MON, "--"))
    assert rows(stream.catch_up(), "date", "close", "preclose") == [(TUE, 4.1, None)]


def test_reads_feed_partitioned_by_trade_date(spark, warehouse, feeds, tmp_path):
    feeds.land(
        "kline_payloads", make_quote("510001", MON, 4.0), make_quote("510001", TUE, 4.1)
    )
    partitioned_landing = Landing(spark, str(tmp_path / "partitioned"))
    feeds.landing.quotes.write.parquet(
        partitioned_landing.path("kline_payloads"), partitionBy="start_date"
    )
    feeds.landing.calendar.write.parquet(partitioned_landing.path("trade_calendar"))
    assert rows(
        FundBarStream(warehouse, partitioned_landing).catch_up(), "date", "preclose"
    ) == [(MON, None), (TUE, 4.0)]


def test_premium_requires_close_and_nav_and_can_be_retracted(warehouse, feeds):
    stream = PremiumStream(warehouse, feeds.landing)
    feeds.land("nav_pages", make_nav_page("510001", MON, {MON: 4.0}))
    assert rows(stream.catch_up()) == []
    feeds.land("kline_payloads", make_quote("510001", MON, 4.04))
    assert rows(stream.catch_up(), "premium_rate") == [(1.0,)]
    feeds.land("nav_pages", make_nav_page("510001", TUE, {MON: 0.4}))
    assert rows(stream.catch_up()) == []


def test_late_closes_insert_update_and_retract_factors(warehouse, feeds):
    stream = FactorStream(warehouse, feeds.landing)
    warehouse.plan_layout(lambda: Layout(("510000",), buckets=2))
    feeds.land(
        "kline_payloads",
        make_quote("510001", MON, 2.0, "qfq"),
        make_quote("510001", TUE, 4.0),
        make_quote("159915", TUE, 4.0),
    )
    assert rows(stream.catch_up()) == [
        (TUE, "159915.SZ", 1.0, 1.0),
        (TUE, "510001.SH", 1.0, 1.0),
    ]
    feeds.land(
        "kline_payloads",
        make_quote("510001", MON, 4.0),
        make_quote("510001", TUE, 8.0, "hfq"),
        make_quote("159915", TUE, 0),
    )
    assert rows(stream.catch_up()) == [
        (MON, "510001.SH", 0.5, 1.0),
        (TUE, "510001.SH", 1.0, 2.0),
    ]


def test_duplicate_page_does_not_overwrite_correction(spark, warehouse, feeds):
    stream = AmountRepairStream(warehouse, feeds.landing)
    for stored_amount, expected in ((0.0, 400.0), (777.0, 777.0)):
        warehouse.bars.upsert(
            table_rows(
                spark, ETF_DAILY, make_bar("510001.SH", MON, amount=stored_amount)
            )
        )
        feeds.land("amount_bars", amount("510001", MON, 400.0))
        stream.catch_up()
        assert rows(warehouse.bars.read(), "amount") == [(expected,)]


def test_late_failure_merges_bursts_without_reading_unrelated_partitions(
    warehouse, feeds
):
    def make_failed_responses(*minute_offsets: int) -> list[dict]:
        start = datetime(2026, 2, 28, 23, 15, tzinfo=UTC)
        return [
            make_response(
                "510001", MON, None, fetched_at=start + timedelta(minutes=offset)
            )
            for offset in minute_offsets
        ]

    stream = FailureBursts(warehouse, feeds.landing)
    feeds.land("kline_payloads", *make_failed_responses(0, 0, 10, 70, 71, 72, 103))
    assert rows(stream.catch_up(), "failures") == [(3,), (3,)]
    feeds.land("kline_payloads", *make_failed_responses(40))
    for table in ("slots", "alerts"):
        block(f"{stream.folder}/{table}/month=2026-01")
    stream.start().awaitTermination()
    block(f"{stream.folder}/alerts/month=2026-01").unlink()
    assert rows(stream.catch_up(), "failures") == [(7,)]
