"""Exact weighted medians and other quantiles for many groups at once, without sorting their rows.

Each pass builds a weighted histogram with a few thousand bins over each group's remaining key range, then
narrows the range to the bin where the cumulative weight reaches the target. Map-side partial aggregation makes
this safe even when one group contains every row. A billion uniformly distributed keys take three passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir

BINS = 4096

# Roughly 20 MB at a dozen numeric columns per row.
MAX_BROADCAST_ROWS = 2**17


def broadcast_or_salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join the narrow `small_df` if its `max_rows` is within `MAX_BROADCAST_ROWS`, else use `salted_join`."""
    if max_rows <= MAX_BROADCAST_ROWS:
        return large_df.join(F.broadcast(small_df), list(keys), how)
    return salted_join(large_df, small_df, keys, by, how)


def find_weighted_splits(
    df: DataFrame, scratch: ScratchDir, num_bins: int = BINS
) -> DataFrame:
    """Compute one (node, cut, inclusive) split per node from (node, share, weight, key) rows, saved in `scratch`.

    `key` is a struct of non-negative bigints, `weight` is a positive integer, and `share` is positive and constant
    within a node. The keys below `cut`, plus `cut` itself if `inclusive`, form the sorted prefix whose weight is
    closest to that share of the node's total. Ties include `cut`.
    """
    fields = df.schema["key"].dataType.names
    bounds_df = df.groupBy("node").agg(
        F.expr("ceil(sum(weight) * min(share)) AS goal"),
        *_weight_and_bounds_aggs(fields),
    )
    while True:
        observation = Observation()
        metrics = ("count(*) AS nodes", "count_if(low <> high) AS unsettled")
        bounds_df = scratch.save(bounds_df.observe(observation, *map(F.expr, metrics)))
        if not observation.get["unsettled"]:
            return bounds_df.selectExpr(
                "node", "low AS cut", "2 * goal >= held AS inclusive"
            )
        bounds_df = _narrow_search_range(
            broadcast_or_salted_join(
                df, bounds_df, ["node"], observation.get["nodes"], by="key"
            ),
            fields,
            num_bins,
        )


def _narrow_search_range(
    df: DataFrame, fields: Sequence[str], num_bins: int
) -> DataFrame:
    """Narrow each node's key range to the bin that contains its target weight.

    Binning on the first field that still varies keeps the bins in key order, with non-overlapping bounds.
    """
    range_predicate = " AND ".join(
        f"key.{name} BETWEEN low.{name} AND high.{name}" for name in fields
    )
    when_clauses = " ".join(
        f"WHEN low.{name} < high.{name} THEN (key.{name} - low.{name}) DIV ((high.{name} - low.{name}) DIV {num_bins} + 1)"
        for name in fields
    )
    in_range_df = df.filter(range_predicate)
    histogram_df = in_range_df.groupBy(
        "node", "goal", F.expr(f"CASE {when_clauses} ELSE 0 END AS bin")
    ).agg(*_weight_and_bounds_aggs(fields))
    # Each window partition has at most `num_bins` rows.
    preceding_weight = F.sum("held").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("held")
    return (
        histogram_df.withColumn("goal", F.col("goal") - preceding_weight)
        .filter("goal BETWEEN 1 AND held")
        .drop("bin")
    )


def _weight_and_bounds_aggs(fields: Sequence[str]) -> list[Column]:
    min_exprs, max_exprs = (
        ", ".join(f"{agg_func}(key.{name}) AS {name}" for name in fields)
        for agg_func in ("min", "max")
    )
    return [
        F.expr("sum(weight) AS held"),
        F.expr(f"struct({min_exprs}) AS low"),
        F.expr(f"struct({max_exprs}) AS high"),
    ]
