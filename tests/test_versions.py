"""Tests that hash-based deduplication selects the same record versions as sort-based deduplication."""

from __future__ import annotations

import random

import pytest

from fundlake import Landing
from fundlake.operators.quality import validate_fund_bars
from fundlake.operators.standardize import to_load_batch, drop_superseded
from fundlake.operators.versions import earliest, latest
from fundlake.schemas import ETF_DAILY
from fundlake.session import create_local_df
from fundlake.sources.tabular import parse_fund_bars
from tests.support import explain_plan, rows


@pytest.mark.parametrize("choose", [latest, earliest])
def test_selects_whole_rows_with_nulls_boundary_values_and_ties(spark, choose):
    rng = random.Random(1)
    seq_values = [None, -(2**63) + 1, -1, 0, 5, 2**63 - 1]
    records = [
        (
            f"key {key}",
            seq,
            rng.choice([None, rng.random()]),
            rng.choice([None, True, False]),
        )
        for key in range(200)
        for seq in rng.sample(seq_values, rng.randint(1, 4))
    ]
    tied_records = [("tied", 7, float(i), i % 2 == 0) for i in range(50)]
    input_df = create_local_df(
        spark,
        records + tied_records,
        "key string, seq bigint, close double, flag boolean",
    )
    hash_agg_df = choose(input_df, ["key"], ["seq"])
    sort_agg_df = choose(input_df, ["key"], ["seq", "key"])
    assert "SortAggregate" in explain_plan(sort_agg_df) and "Sort" not in explain_plan(
        hash_agg_df
    )
    *untied_rows, tied_row = rows(hash_agg_df)
    assert untied_rows == rows(sort_agg_df)[:-1] and tied_row in tied_records


def test_tabular_load_deduplicates_without_sorting(spark, sample):
    bars_df = validate_fund_bars(parse_fund_bars(Landing(spark, sample).tabular_bars))
    assert "Sort" not in explain_plan(
        drop_superseded(to_load_batch(bars_df, ETF_DAILY))
    )
