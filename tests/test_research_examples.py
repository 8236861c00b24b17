"""Test candles, indicators and premium analytics on synthetic funds with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pytest import approx

from fundlake.analytics import queries as analytics
from fundlake.sources.classification import UNCLASSIFIED
from tests.feeds import MON, make_bar
from tests.support import rows

A, B, C = "510001.SH", "510002.SH", "510003.SH"
FEB = date(2026, 2, 27)


def day(offset: int) -> date:
    return MON + timedelta(days=offset)


def land_premiums(feeds, rates_by_symbol: dict[str, list[float | None]]) -> None:
    """Write bars and NAVs of 100 for the given daily premium rates, starting Monday. A rate of None omits the NAV."""
    cases = [
        (symbol, day(offset), rate)
        for symbol, rates in rates_by_symbol.items()
        for offset, rate in enumerate(rates)
    ]
    feeds.land(
        "stored_bars",
        *(
            make_bar(symbol, bar_date, 100.0 + (rate or 0))
            for symbol, bar_date, rate in cases
        ),
    )
    navs = (
        {"symbol": symbol, "date": bar_date, "nav": 100.0}
        for symbol, bar_date, rate in cases
        if rate is not None
    )
    feeds.land("stored_nav", *navs)


def test_weekly_candles_span_months_and_missing_amount_makes_sum_null(spark, feeds):
    feeds.land(
        "stored_bars",
        make_bar(A, date(2026, 3, 29), 3.0, amount=30.0),
        make_bar(A, date(2026, 3, 30), 5.0, open=4.0, high=9.0, low=4.0, amount=50.0),
        make_bar(A, date(2026, 3, 31), 2.0, volume=0),
        make_bar(A, date(2026, 4, 1), 6.0),
    )
    assert rows(analytics.period_candles(spark, feeds.folder)) == [
        (A, "month", date(2026, 3, 1), 3.0, 9.0, 2.0, 2.0, 200, 80.0, 3),
        (A, "month", date(2026, 4, 1), 6.0, 6.0, 6.0, 6.0, 100, None, 1),
        (A, "week", date(2026, 3, 23), 3.0, 3.0, 3.0, 3.0, 100, 30.0, 1),
        (A, "week", date(2026, 3, 30), 4.0, 9.0, 2.0, 6.0, 200, None, 3),
    ]


def test_cumulative_value_resets_yearly_and_drawdown_is_relative_to_peak(spark, feeds):
    bars = [
        make_bar(A, day(offset), pct_chg=pct_chg)
        for offset, pct_chg in enumerate([50.0, None, -50.0, -100.0, 0.0])
    ]
    feeds.land(
        "stored_bars",
        *bars,
        make_bar(A, date(2025, 12, 31), pct_chg=-20.0),
        make_bar(B, MON, pct_chg=10.0),
    )
    assert rows(analytics.fund_performance(spark, feeds.folder)) == [
        (A, 2025, 1, approx(0.8), approx(0.8), None),
        (A, 2026, 3, approx(0.75), approx(0.5), approx(50 * math.sqrt(243))),
        (B, 2026, 1, approx(1.1), approx(1.0), None),
    ]


def test_rolling_indicators_require_twenty_bars_and_have_no_lookahead(spark, feeds):
    returns = {0: 1.0, 1: 3.0}
    rising_bars = (
        make_bar(
            A,
            day(7 * n),
            n + 1.0,
            pct_chg=returns.get(n),
            volume=2100 if n == 20 else 100,
        )
        for n in range(21)
    )
    feeds.land(
        "stored_bars", *rising_bars, *(make_bar(B, day(n), volume=0) for n in range(20))
    )
    indicators_df = analytics.rolling_indicators(spark, feeds.folder)
    assert indicators_df.count() == 41
    assert rows(indicators_df.dropna(how="all", subset=indicators_df.columns[2:])) == [
        (day(19), B, 4.0, 4.0, 4.0, None, None),
        (day(133), A, 10.5, 20.0, 1.0, approx(math.sqrt(2)), 1.0),
        (day(140), A, 11.5, 21.0, 2.0, None, 10.5),
    ]


def test_limit_streaks_span_date_gaps_but_end_on_side_change_or_missing_limit(
    spark, feeds
):
    closes = {0: 4.4, 9: 4.5, 10: 3.6, 12: 3.5, 13: 4.0, 14: 3.6}
    bars_with_limits = (
        make_bar(A, day(offset), close, limit_up=4.4, limit_down=3.6)
        for offset, close in closes.items()
    )
    feeds.land(
        "stored_bars",
        *bars_with_limits,
        make_bar(A, day(11), 3.0),
        make_bar(B, MON, limit_up=4.0, limit_down=4.0),
    )
    assert rows(analytics.limit_streaks(spark, feeds.folder)) == [
        (A, day(0), day(9), "up", 2, 4.5),
        (A, day(10), day(10), "down", 1, 3.6),
        (A, day(12), day(12), "down", 1, 3.5),
        (A, day(14), day(14), "down", 1, 3.6),
        (B, MON, MON, "up", 1, 4.0),
    ]


def test_rollup_counts_fund_with_duplicate_classifications_once_per_level(spark, feeds):
    categories = (
        {"category_pos": n, "etf_type": name, "mapping": [{"code": A}] * 2}
        for n, name in enumerate("xy")
    )
    feeds.land("classification", *categories)
    feeds.land(
        "stored_bars",
        make_bar(A, FEB, amount=5.0),
        make_bar(A, MON, amount=7.0),
        make_bar(B, MON, amount=-1.0),
    )
    assert rows(analytics.category_turnover_rollup(spark, feeds.folder)) == [
        ("month", "all", "2026-02", 1, 1, 100, 5.0, 1),
        ("month", "all", "2026-03", 2, 2, 200, 7.0, 1),
        ("total", "all", "all", 2, 3, 300, 12.0, 2),
        ("type", "y", "all", 1, 2, 200, 12.0, 2),
        ("type", UNCLASSIFIED, "all", 1, 1, 100, 0.0, 0),
        ("type_month", "y", "2026-02", 1, 1, 100, 5.0, 1),
        ("type_month", "y", "2026-03", 1, 1, 100, 7.0, 1),
        ("type_month", UNCLASSIFIED, "2026-03", 1, 1, 100, 0.0, 0),
    ]


def test_premium_extremes_keep_top_five_break_ties_by_symbol_and_skip_zero_and_out_of_range_rates(
    spark, feeds
):
    land_premiums(
        feeds,
        {
            name: [rate]
            for name, rate in zip("abcdefghij", [1, 2, 3, 9, 9, 50, 51, 0, -1, -4])
        },
    )
    assert rows(
        analytics.premium_extremes(spark, feeds.folder),
        "side",
        "place",
        "symbol",
        "premium_rate",
    ) == [
        ("discount", 1, "j", -4.0),
        ("discount", 2, "i", -1.0),
        ("premium", 1, "f", 50.0),
        ("premium", 2, "d", 9.0),
        ("premium", 3, "e", 9.0),
        ("premium", 4, "c", 3.0),
        ("premium", 5, "b", 2.0),
    ]


def test_premium_episodes_span_missing_rates_but_end_at_one_percent(spark, feeds):
    land_premiums(feeds, {A: [2, None, 5, 60, 3, 1, 2, 2, -2, -7, -3], B: [2, 2]})
    assert rows(analytics.premium_episodes(spark, feeds.folder)) == [
        (A, day(0), day(4), "premium", 3, 5.0),
        (A, day(8), day(10), "discount", 3, -7.0),
    ]


def test_premium_half_life_requires_gradual_mean_reversion(spark, feeds):
    # The next rate is 4 with probability 1/4 after a 0 and 3/4 after a 4, giving conditional means of 1 and 3.
    persistent_rates = [0, 0, 0, 0, 4, 4, 4, 4] * 4 + [0]
    land_premiums(
        feeds,
        {
            A: persistent_rates,
            B: [2, -2] * 15 + [None, 2],
            C: [1] * 30 + [2],
            "short": persistent_rates[:30],
        },
    )
    assert rows(analytics.forecast_premium(spark, feeds.folder)) == [
        (A, 32, approx(0.5), approx(1.0), approx(1.0), day(32), approx(1.0)),
        (B, 30, approx(-1.0), approx(0.0), None, day(31), approx(-2.0)),
    ]
