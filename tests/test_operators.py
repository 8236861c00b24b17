"""Test the job operators against hand-written cases and brute-force results."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from fundlake.operators import amounts, bars, factors
from fundlake.operators.calendar import (
    TradeDays,
    latest_trading_day,
    filter_trading_days,
    with_trading_days,
)
from fundlake.operators.components import connected_components
from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.premium import premiums
from fundlake.operators.series import asof_join, runs
from fundlake.operators.versions import earliest, latest
from fundlake.operators.worklists import count_fund_outcomes
from fundlake.schemas import ETF_DAILY
from fundlake.session import create_local_df
from fundlake.sources.quotes import decode_bars
from fundlake.sources.requests import filter_funds
from tests.feeds import FRI, MON, SAT, THU, TUE, WED, make_bar, history
from tests.support import rows, table_rows


def test_deduplication_keeps_whole_row_including_nulls(spark):
    records = [
        ("a", 2**62, 0, 1.0),
        ("a", 2**62, 1, None),
        ("a", 1, 9, 3.0),
        ("b", 1, 0, 4.0),
    ]
    df = create_local_df(
        spark, records, "key string, seq bigint, pos int, value double"
    ).repartition(3)
    assert rows(latest(df, ["key"], values=["value"])) == [("a", None), ("b", 4.0)]
    assert rows(earliest(df, ["key"])) == [("a", 1, 9, 3.0), ("b", 1, 0, 4.0)]


def test_history_derives_preclose_before_validation(feeds):
    feeds.land(
        "kline_payloads",
        history(
            "510300",
            {"x": 1, MON: 4.0, TUE: 4.1, WED: 4.05, THU: 2.03, FRI: 2.04, "y": 1},
        ),
    )
    validated_df = bars.validate_quote_history(
        decode_bars(filter_funds(feeds.landing.quotes))
    )
    assert rows(validated_df, "date", "preclose", "pct_chg", "rule") == [
        (MON, None, None, None),
        (TUE, 4.0, 2.5, None),
        (WED, 4.1, -1.2195, None),
        (THU, 4.05, -49.8765, "C5"),
        (FRI, 2.03, 0.4926, None),
        (None, None, None, "D1"),
        (None, None, None, "D1"),
    ]


def test_daily_preclose_only_uses_previous_trading_day(spark, feeds):
    quotes_df = create_local_df(
        spark,
        [("a", MON, 1, 1.0), ("a", TUE, 2, 2.0), ("a", THU, 3, 4.0)],
        "symbol string, date date, seq int, close double",
    )
    stored_df = table_rows(spark, ETF_DAILY, make_bar("a", MON, 1.5))
    days = TradeDays.among([TUE, THU], feeds.landing.calendar)
    assert rows(
        bars.with_calendar_preclose(quotes_df, stored_df, days), "date", "preclose"
    ) == [(TUE, 1.5), (THU, None)]
    assert rows(
        bars.with_calendar_preclose(quotes_df, stored_df, days, prefer_stored=False),
        "preclose",
    ) == [(1.0,), (None,)]


def test_daily_and_history_factors_treat_a_missing_series_differently(spark):
    closes = {
        "all": {"": 3.0, "qfq": 2.9, "hfq": 4.0},
        "no qfq": {"": 4.0, "hfq": 5.0},
        "zero": {"": 0.0, "qfq": 1.0, "hfq": 1.0},
    }
    records = [
        (symbol, MON, 1, 0, *close)
        for symbol, series in closes.items()
        for close in series.items()
    ]
    df = create_local_df(
        spark,
        records,
        "symbol string, date date, seq int, pos int, fq_type string, close double",
    )
    assert rows(factors.history_factors(df)) == [(MON, "all", 0.966667, 1.333333)]
    assert rows(factors.daily_factors(df)) == [
        (MON, "all", 0.966667, 1.333333),
        (MON, "no qfq", 1.0, 1.25),
    ]


def test_premium_limit_of_50_percent_is_inclusive(spark):
    pairs = [
        (4.04, 4.0),
        (3.96, 4.0),
        (1.5, 1.0),
        (0.5, 1.0),
        (1.501, 1.0),
        (1.0, 0.0),
        (None, 1.0),
        (-1.0, -1.0),
    ]
    df = create_local_df(
        spark,
        [(MON, str(n), *pair) for n, pair in enumerate(pairs)],
        "date date, symbol string, close double, nav double",
    )
    assert rows(premiums(df, df), "symbol", "premium_rate") == [
        ("0", 1.0),
        ("1", -1.0),
        ("2", 50.0),
        ("3", -50.0),
    ]


def test_repair_fills_only_zeros_while_enrichment_overwrites(spark):
    cases = {
        "1": (0.0, 9.0),
        "2": (7.0, 9.0),
        "3": (0.0, -1.0),
        "4": (None, 9.0),
        "5": (0.0, None),
    }
    stored_df = table_rows(
        spark,
        ETF_DAILY,
        make_bar("6.SH", MON),
        *(
            make_bar(f"{code}.SH", MON, amount=stored_amount)
            for code, (stored_amount, _) in cases.items()
        ),
    )
    feed_df = create_local_df(
        spark,
        [(code, MON, feed_amount) for code, (_, feed_amount) in cases.items()],
        "code string, date date, amount double",
    )
    assert rows(
        amounts.fill_zero_amounts(stored_df, feed_df).filter("amount <> 0"),
        "symbol",
        "amount",
    ) == [("1.SH", 9.0)]
    enriched = rows(amounts.with_feed_amount(stored_df, feed_df), "symbol", "amount")
    assert [amount for _, amount in enriched] == [9.0, 9.0, -1.0, 9.0, None, 0.0]


def test_calendar_lookups_at_lookback_boundary(spark):
    calendar_df = create_local_df(
        spark, [(MON, True), (TUE, False)], "date date, is_trading boolean"
    )
    days = [MON + timedelta(days=offset) for offset in (-1, 0, 9, 10, 11)]
    dates_df = create_local_df(spark, zip(days), "date date")
    assert rows(with_trading_days(dates_df, calendar_df)) == [
        (days[0], False, None, days[0]),
        (MON, True, None, MON),
        (days[2], False, MON, MON),
        (days[3], False, MON, days[3]),
        (days[4], False, None, days[4]),
    ]
    assert [latest_trading_day(calendar_df, day) for day in days] == [
        days[0],
        MON,
        MON,
        days[3],
        days[4],
    ]
    assert rows(filter_trading_days(dates_df, calendar_df)) == [(MON,)]


def test_trade_days_map_to_previous_trading_day(spark):
    first, second, third = (MON + timedelta(days=offset) for offset in (0, 10, 21))
    calendar_df = create_local_df(
        spark,
        [(day, True) for day in (third, first, second)],
        "date date, is_trading boolean",
    )
    days = TradeDays.among([SAT, third, second], calendar_df)
    assert rows(days.frame(spark)) == [(second, first), (third, None)]
    assert days.and_previous() == {first, second, third}
    assert list(days.affected_by({first})) == [second]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(0)
    keys = [
        (key, MON + timedelta(days=offset)) for key in "abc" for offset in range(40)
    ]
    left_rows = rng.sample(keys, 70)
    right_rows = [
        (*key, rng.choice([None, 1, 2, 3])) for key in rng.sample(keys[:80], 15)
    ]

    def get_value_as_of(key, day):
        return max(
            (
                (row_date, value)
                for row_key, row_date, value in right_rows
                if row_key == key and row_date <= day
            ),
            default=(None, None),
        )[1]

    joined_df = asof_join(
        create_local_df(spark, left_rows, "k string, date date"),
        create_local_df(spark, right_rows, "k string, date date, v int"),
        "k",
    )
    assert rows(joined_df) == [
        (*row, get_value_as_of(*row)) for row in sorted(left_rows)
    ]


def test_runs_end_on_side_change_or_null_but_span_date_gaps(spark):
    later_date = SAT + timedelta(days=30)
    sides = {MON: "up", TUE: None, WED: "up", THU: "down", FRI: "up", later_date: "up"}
    df = create_local_df(
        spark,
        [("a", *entry) for entry in sides.items()],
        "symbol string, date date, mark string",
    )
    actual = rows(runs(df, F.col("mark")), "start_date", "end_date", "side")
    assert actual == [
        (MON, MON, "up"),
        (WED, WED, "up"),
        (THU, THU, "down"),
        (FRI, later_date, "up"),
    ]


def test_global_row_number_spans_partitions(spark):
    shuffled_df = spark.range(100_000).selectExpr("(id * 7919) % 100000 AS value")
    numbered_df = with_global_row_number(shuffled_df, "place", F.desc("value"))
    assert len(numbered_df.inputFiles()) > 1
    assert rows(
        numbered_df.selectExpr(
            "count(*) AS n", "count_if(place <> 100000 - value) AS wrong"
        )
    ) == [(100_000, 0)]


def test_connected_components_of_long_shuffled_chain_and_star_graph(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fundlake.scratch.shared_folder", lambda _: str(tmp_path))
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    roots = dict(
        rows(connected_components(create_local_df(spark, edges, "a int, b int")))
    )
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 200), 100),
    }
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_fund_outcomes_count_all_failures_and_list_first_twenty(spark):
    funds = [(f"5100{n:02}", n == 0, n in (0, 1)) for n in reversed(range(30))]
    summary = count_fund_outcomes(
        create_local_df(spark, funds, "code string, finished boolean, loaded boolean")
    ).first()
    assert tuple(summary) == (30, 1, 1, 28, [f"5100{n:02}" for n in range(2, 22)])
