"""Collect row counts during a write, so that load metrics need no extra job or scan.

The metrics are collected in the write's final stage, where Spark counts each partition once regardless of
task retries. They therefore stay exact even after an executor is lost.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundlake.scratch import ScratchDir

# Observed metrics do not support grouping. `approx_top_k` can be observed, and is exact up to this many groups.
TRACKED_GROUPS = 1_000_000

_TYPE_PARSERS = {
    "date": date.fromisoformat,
    "bigint": int,
    "boolean": json.loads,
    "string": str,
}


def materialize_with_metrics(
    df: DataFrame, scratch: ScratchDir, *agg_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the values of the named aggregates observed during the write."""
    observation = Observation()
    return scratch.save(df.observe(observation, *agg_exprs)), observation.get


def materialize_with_counts(
    df: DataFrame, scratch: ScratchDir, group_cols: Sequence[Column], *agg_exprs: Column
) -> tuple[DataFrame, Counter[tuple], dict[str, Any]]:
    """Like `materialize_with_metrics`, but return (DataFrame, row counts by `group_cols`, metrics).

    The grouping columns must be low-cardinality dates, bigints, booleans or strings without spaces. If the
    observed counts do not sum to the total row count, they are recomputed from the materialized data.
    """
    parsers = [_TYPE_PARSERS[dtype] for _, dtype in df.select(*group_cols).dtypes]
    group_key = F.array_join(
        F.array(*(col.cast("string") for col in group_cols)), " ", ""
    )
    observation = Observation()
    counts_expr = F.expr(
        f"to_json(approx_top_k(_group, {TRACKED_GROUPS}, {TRACKED_GROUPS})) AS _groups"
    )
    observed_df = df.withColumn("_group", group_key).observe(
        observation, counts_expr, F.expr("count(*) AS _rows"), *agg_exprs
    )
    materialized_df = scratch.save(observed_df.drop("_group"))
    metrics = observation.get
    counts = {
        entry["item"]: entry["count"] for entry in json.loads(metrics.pop("_groups"))
    }
    if sum(counts.values()) != metrics.pop("_rows"):
        counts = dict(materialized_df.groupBy(group_key).count().collect())

    def parse_group_key(key: str) -> tuple:
        return tuple(
            parse(text) if text else None
            for parse, text in zip(parsers, key.split(" "), strict=True)
        )

    return (
        materialized_df,
        Counter({parse_group_key(key): count for key, count in counts.items()}),
        metrics,
    )
