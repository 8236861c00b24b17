"""Reports on restatements: values that a vendor changed after first delivering them.

Counting changes requires ordered deliveries, and the number of deliveries per key is unbounded.
To avoid skew, `seq` is split into ranges with similar response counts. Changes are counted within
each range and then across range boundaries, so no task has to hold all deliveries for a key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_bars, filter_unadjusted

_KEY = ["code", "date"]
_SEQ_RANGES_PER_CORE = 4


def find_restated_closes(payloads: DataFrame) -> DataFrame:
    """Return the unadjusted closes that changed between deliveries, with change counts."""
    return _find_restatements(
        decode_bars(_with_seq_range(filter_unadjusted(payloads))), "close"
    )


def find_restated_navs(pages: DataFrame) -> DataFrame:
    """Return the NAVs that changed between deliveries, with change counts."""
    return _find_restatements(extract_nav_rows(_with_seq_range(pages)), "nav")


def _with_seq_range(responses: DataFrame) -> DataFrame:
    """Add the `seq` range index as `stretch`, using quantiles because `seq` values are clustered with wide gaps."""
    num_ranges = (
        _SEQ_RANGES_PER_CORE * responses.sparkSession.sparkContext.defaultParallelism
    )
    quantiles = responses.approxQuantile(
        "seq", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol="seq", outputCol="stretch").transform(
        responses
    )


def _find_restatements(deliveries: DataFrame, value_col: str) -> DataFrame:
    initial_stats = {
        "versions": F.lit(1),
        "changes": F.lit(0),
        "first": F.col(value_col),
        "last": F.col(value_col),
    }
    segments = deliveries.filter(
        f"date IS NOT NULL AND {value_col} IS NOT NULL"
    ).withColumns(initial_stats)
    merged = _merge_history_segments(
        _merge_history_segments(segments, [*_KEY, "stretch"], ["seq", "pos"]),
        _KEY,
        ["stretch"],
    )
    return merged.filter("changes > 0").withColumnsRenamed(
        {"first": f"first_{value_col}", "last": f"last_{value_col}"}
    )


def _merge_history_segments(
    segments: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive history segments per key, counting a change at each boundary where the values differ."""
    boundary_changed = F.lag("last").over(
        Window.partitionBy(*keys).orderBy(*order_by)
    ) != F.col("first")
    return (
        segments.withColumns(
            {"changed": boundary_changed, "place": F.struct(*order_by)}
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("sum(changes) + count_if(changed) AS changes"),
            F.min_by("first", "place").alias("first"),
            F.max_by("last", "place").alias("last"),
        )
    )
