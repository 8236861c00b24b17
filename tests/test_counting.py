"""Tests that metrics observed during a write match query results and trigger no extra Spark job."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundlake import Landing
from fundlake.counting import materialize_with_counts
from fundlake.operators.quality import (
    RULES,
    WARNINGS,
    validate_fund_bars,
    summarize_quality,
)
from fundlake.operators.standardize import to_load_batch, drop_superseded
from fundlake.plans.outcome import QualityMetrics, materialize_validated_batch
from fundlake.schemas import ETF_DAILY
from fundlake.scratch import ScratchDir
from fundlake.session import create_local_df
from fundlake.sources.tabular import parse_fund_bars
from tests.feeds import MON, TUE, WED


def get_screened_bars(landing: Landing):
    return drop_superseded(
        to_load_batch(
            validate_fund_bars(parse_fund_bars(landing.tabular_bars)), ETF_DAILY
        )
    )


def test_load_metrics_match_daily_summary_and_need_only_the_write_job(
    spark, odd_market
):
    batch_df, quality = materialize_validated_batch(
        get_screened_bars(Landing(spark, odd_market))
    )
    daily_summary = summarize_quality(batch_df, ["date"]).collect()
    assert quality == QualityMetrics(
        input_count=sum(row.input_count for row in daily_summary),
        passed=Counter({row.date: row.pass_count for row in daily_summary}),
        drops={rule: sum(row[rule.lower()] for row in daily_summary) for rule in RULES},
        warnings={
            warning: sum(row[warning.lower()] for row in daily_summary)
            for warning in WARNINGS
        },
        lost_days=sorted(
            row.date
            for row in daily_summary
            if row.date and row.pass_count + row.v1 == 0
        ),
    )
    assert quality.superseded and quality.drop_count and all(quality.warnings.values())

    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    assert materialize_validated_batch(batch_df)[1] == quality
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_zero_turnover_day_has_no_warning_and_fully_rejected_day_is_reported(feeds):
    def make_row(symbol: str, day: date, amount: str, close: str = "4") -> dict:
        prices = dict.fromkeys(("open", "high", "low", "close"), close)
        return {
            "kind": "etf",
            "symbol": symbol,
            "date": str(day),
            **prices,
            "volume": "1",
            "amount": amount,
        }

    feeds.land(
        "tabular_bars",
        make_row("510001", MON, "0"),
        make_row("510002", MON, "0"),
        make_row("510003", MON, "7", close="0"),
    )
    feeds.land(
        "tabular_bars",
        *[make_row("510001", TUE, "0")] * 3,
        make_row("510002", TUE, "7"),
        make_row("510001", WED, "7", "0"),
    )
    quality = materialize_validated_batch(get_screened_bars(feeds.landing))[1]
    assert (quality.passed, quality.warnings, quality.lost_days) == (
        {MON: 2, TUE: 2},
        {"W1": 3, "W2": 0},
        [WED],
    )


@pytest.mark.parametrize(("count", "tracked"), [(0, 1000), (500, 1000), (500, 4)])
def test_counts_are_exact_beyond_tracked_group_limit(
    spark, monkeypatch, count, tracked
):
    monkeypatch.setattr("fundlake.counting.TRACKED_GROUPS", tracked)
    records = [
        (
            date.fromordinal(1 + n % 90 * 40_000),
            (None, True, False)[n % 3],
            n % 2 or None,
        )
        for n in range(count)
    ]
    input_df = create_local_df(spark, records, "day date, flag boolean, number bigint")
    with ScratchDir(spark) as scratch:
        materialized_df, counts, totals = materialize_with_counts(
            input_df,
            scratch,
            [*map(F.col, input_df.columns)],
            F.count("flag").alias("set"),
        )
        assert (materialized_df.columns, materialized_df.count()) == (
            input_df.columns,
            count,
        )
    assert counts == Counter(records) and totals == {
        "set": sum(flag is not None for _, flag, _ in records)
    }
