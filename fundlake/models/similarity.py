"""Fund-to-fund and fund-to-index correlation matching. All results are exact; see `tiles` for the cost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.models.matrices import (
    top_k_matches,
    component_roots,
    correlations,
    to_dense_matrix,
    return_correlations,
)
from fundlake.models.tiles import (
    BLOCK_SIZE,
    MATCH_SCHEMA,
    MIN_DAYS,
    merge_top_matches,
    packed,
    cross_join_tiles,
    self_join_tiles,
    deduplicate_series,
)
from fundlake.operators.components import connected_components
from fundlake.operators.skew import salted_join
from fundlake.scratch import materialize
from fundlake.session import run_in_parallel

MIN_GROUP_CORRELATION = 0.95


def group_correlated_funds(
    bars: DataFrame,
    threshold: float = MIN_GROUP_CORRELATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group funds into connected components, linking pairs whose return correlation is at least `threshold`.

    Each tile emits one edge per fund, to the root of its component in that tile. This preserves
    connectivity, but a thousand mutually correlated funds produce a thousand rows, not half a million.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        returns = to_dense_matrix(tile)
        is_left = np.asarray(tile["is_left"])
        is_right = np.asarray(tile["is_right"])
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(is_left, is_right)] = (
            correlations(returns[is_left], returns[is_right], MIN_DAYS)[0] >= threshold
        )
        return pa.table(
            {
                "symbol": tile["symbol"],
                "twin": tile["symbol"].take(component_roots(adjacency | adjacency.T)),
            }
        )

    series, duplicates = deduplicate_series(packed(bars, "pct_chg"))
    edges = self_join_tiles(series, block_size).applyInArrow(
        find_spanning_edges, "symbol string, twin string"
    )
    roots = connected_components(edges.union(duplicates)).withColumnRenamed(
        "node", "symbol"
    )
    funds = bars.groupBy("symbol").agg(
        F.expr("sum(CAST(volume AS decimal(19))) AS volume")
    )
    members = materialize(
        funds.join(roots, "symbol", "left").withColumn(
            "group_id", F.coalesce("root", "symbol")
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min_by(symbol, struct(-volume, symbol)) AS most_traded"),
    )
    with_group_stats = salted_join(members, group_stats, ["group_id"], by="symbol")
    return with_group_stats.select("symbol", "group_id", "group_size", "most_traded")


def best_matching_index(
    navs: DataFrame, index_bars: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the index whose returns correlate best with each fund's cumulative NAV returns."""

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        levels = to_dense_matrix(tile)
        fund_rows = np.flatnonzero(tile["is_left"])
        index_rows = np.flatnonzero(tile["is_right"])
        corr, day_counts = return_correlations(
            levels[fund_rows], levels[index_rows], MIN_DAYS
        )
        return top_k_matches(
            tile["symbol"].take(fund_rows),
            tile["symbol"].take(index_rows),
            corr,
            day_counts,
            1,
        )

    fund_levels, index_levels = run_in_parallel(
        navs.sparkSession,
        lambda: packed(navs.filter("acc_nav > 0"), "acc_nav"),
        lambda: deduplicate_series(packed(index_bars, "close"))[0],
    )
    candidates = cross_join_tiles(fund_levels, index_levels, block_size).applyInArrow(
        match_tile, MATCH_SCHEMA
    )
    return (
        merge_top_matches(candidates, 1)
        .drop("place")
        .withColumnRenamed("match", "index_symbol")
    )
