"""Partition daily series across tasks for block matrix multiplication.

Funds are compared over their overlapping dates, which differ from pair to pair. No hash or index
can safely prune pairs under that measure, and a join on date would emit a row for every pair and
day. Instead, series are split into blocks of bounded size. A task multiplies a pair of blocks, a
*tile*, and reduces the product to a few rows per series before the next shuffle.

Compute cost grows with the product of the two input sizes, and shuffle size with that product divided
by the block size. Identical series are deduplicated, and a series is not replicated to blocks whose date
range overlaps too little with its own. The remaining cost is quadratic in the number of distinct
series that overlap in time.
"""

from __future__ import annotations

import json
import math
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.skew import salted_join
from fundlake.scratch import materialize
from fundlake.session import run_in_parallel

# Minimum number of overlapping days for a meaningful correlation.
MIN_DAYS = 40

# A block of this many ten-year series is a 20 MB matrix.
BLOCK_SIZE = 1000

# Schema of the matches emitted by each tile.
MATCH_SCHEMA = "symbol string, match string, correlation double, days bigint"

_MAX_TASKS = 50_000


def packed(df: DataFrame, value_col: str, min_days: int = MIN_DAYS) -> DataFrame:
    """Collect each symbol with at least `min_days` non-null values into one row of `days` and `values` arrays.

    `df` has one row per symbol and date, so the array length is bounded by the calendar.
    """
    points = F.collect_list(
        F.struct(F.unix_date("date").alias("day"), F.col(value_col).alias("value"))
    )
    series = (
        df.filter(F.isnotnull(value_col))
        .groupBy("symbol")
        .agg(F.sort_array(points).alias("points"))
    )
    eligible = series.filter(F.size("points") >= min_days)
    return materialize(
        eligible.selectExpr("symbol", "points.day AS days", "points.value AS values")
    )


def deduplicate_series(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop constant `packed` series and deduplicate the rest, keeping the smallest symbol.

    Return the distinct series and a (symbol, original) mapping for the duplicates.
    """
    digest = F.expr("sha2(to_json(struct(days, values)), 256) AS digest")
    digests = materialize(
        series.filter("array_min(values) < array_max(values)").select("symbol", digest)
    )
    canonical = digests.groupBy("digest").agg(F.min("symbol").alias("original"))
    duplicates = (
        salted_join(digests, canonical, ["digest"], by="symbol")
        .filter("symbol <> original")
        .drop("digest")
    )
    return (
        series.join(canonical.selectExpr("original AS symbol"), "symbol", "left_semi"),
        duplicates,
    )


def self_join_tiles(series: DataFrame, block_size: int = BLOCK_SIZE) -> GroupedData:
    """Build tiles that cover each comparable pair of series exactly once, with `is_left` and `is_right` flags."""
    blocks = _Blocks(series, block_size)
    tiled = blocks.facing(blocks).selectExpr(
        *series.columns,
        "least(own, other) AS row",
        "greatest(own, other) AS column",
        "own <= other AS is_left",
        "own >= other AS is_right",
    )
    return _group_by_tile(tiled, len(blocks) * (len(blocks) + 1) // 2)


def cross_join_tiles(
    left: DataFrame, right: DataFrame, block_size: int = BLOCK_SIZE
) -> GroupedData:
    """Build tiles that pair each left series with each comparable right series exactly once."""
    left_blocks, right_blocks = run_in_parallel(
        left.sparkSession,
        *(partial(_Blocks, side, block_size) for side in (left, right)),
    )
    left_tiled = left_blocks.facing(right_blocks).selectExpr(
        *left.columns, "own AS row", "other AS column", "true AS is_left"
    )
    right_tiled = right_blocks.facing(left_blocks).selectExpr(
        *left.columns, "other AS row", "own AS column", "false AS is_left"
    )
    return _group_by_tile(
        left_tiled.union(right_tiled).withColumn("is_right", F.expr("NOT is_left")),
        len(left_blocks) * len(right_blocks),
    )


def diagonal_tiles(
    series: DataFrame, positions: DataFrame, block_size: int = BLOCK_SIZE
) -> GroupedData:
    """Build tiles that pair each block only with itself. Blocks follow `positions`, a 1-based (symbol, position)."""
    blocks = positions.selectExpr("symbol", f"(position - 1) DIV {block_size} AS row")
    tiled = series.join(blocks, "symbol").selectExpr(
        "*", "row AS column", "true AS is_left", "true AS is_right"
    )
    return _group_by_tile(tiled, math.ceil(positions.count() / block_size))


def merge_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each symbol's top `k` `MATCH_SCHEMA` rows across tiles, ranked as `place`. Ties go to the smaller `match`."""
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "match")
    )
    ranked = matches.select(
        "symbol", rank.alias("place"), "match", "correlation", "days"
    )
    return ranked.filter(F.col("place") <= k)


class _Blocks:
    """Series sorted by last and first day and split into blocks, with the date range of each block."""

    def __init__(self, series: DataFrame, block_size: int) -> None:
        spans = series.selectExpr(
            "symbol", "array_min(days) AS first", "array_max(days) AS last"
        )
        numbered = with_global_row_number(spans, "place", "last", "first", "symbol")
        numbered = numbered.withColumn("own", F.expr(f"(place - 1) DIV {block_size}"))
        self._series = series.join(numbered, "symbol")
        self._spans = (
            numbered.groupBy("own")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .collect()
        )

    def __len__(self) -> int:
        return len(self._spans)

    def facing(self, other_blocks: _Blocks) -> DataFrame:
        """Replicate each series, with its `own` block ID, for every `other` block it overlaps by at least `MIN_DAYS`."""
        spans_json = F.lit(json.dumps([span.asDict() for span in other_blocks._spans]))
        spans = F.from_json(
            spans_json, "array<struct<own: bigint, first: int, last: int>>"
        )
        overlapping = f"filter(spans, span -> least(last, span.last) - greatest(first, span.first) + 1 >= {MIN_DAYS})"
        return self._series.withColumn("spans", spans).withColumn(
            "other", F.expr(f"explode({overlapping}.own)")
        )


def _group_by_tile(tiled: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by tile. Tiles are small but compute-heavy, so the partition count follows tile count, not data size."""
    return tiled.repartition(
        min(max(num_tiles, 1), _MAX_TASKS), "row", "column"
    ).groupBy("row", "column")
