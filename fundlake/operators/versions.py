"""Deduplicate rows by selecting one version per key.

A single key may have millions of versions. These functions use aggregates rather than windows, so
each task aggregates map-side and shuffles at most one row per key.

Spark uses hash aggregation only if the aggregation buffer is fixed-width, and otherwise sorts. So when there is
a single integer order column and all values are fixed-width, each value is aggregated separately. Two order
columns would need a 96-bit decimal, which is slower than sort aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_ORDER = ("seq", "pos")

_INTEGER_TYPES = {"int", "bigint"}
_FIXED_WIDTH_TYPES = _INTEGER_TYPES | {"double", "boolean", "date", "timestamp"}


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `values` (by default all columns) of each key's last row by `order`."""
    return _select_row_per_key(F.max_by, rows, keys, order, values)


def latest_with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the same rows as `latest`, plus `extra_aggs` computed over all versions of each key."""
    return _select_row_per_key(F.max_by, rows, keys, order, values, extra_aggs)


def earliest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `values` (by default all columns) of each key's first row by `order`."""
    return _select_row_per_key(F.min_by, rows, keys, order, values)


def _select_row_per_key(
    agg_func: Callable[[Column | str, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    if values is None:
        values = [name for name in rows.columns if name not in keys]
    dtypes = dict(rows.dtypes)
    if (
        len(order) == 1
        and dtypes.get(order[0]) in _INTEGER_TYPES
        and _FIXED_WIDTH_TYPES.issuperset(map(dtypes.get, values))
    ):
        # All values use the same comparisons, so they come from one row even on ties. Nulls sort first, as in a struct.
        sort_key = F.expr(f"coalesce({order[0]}, {-(2**63)}L)")
        return rows.groupBy(*keys).agg(
            *(agg_func(name, sort_key).alias(name) for name in values), *extra_aggs
        )
    selected_row = agg_func(F.struct(*values), F.struct(*order)).alias("chosen")
    grouped = rows.groupBy(*keys).agg(selected_row, *extra_aggs)
    return grouped.select(*keys, "chosen.*", *grouped.columns[len(keys) + 1 :])
