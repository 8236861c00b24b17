"""Row-level diff between two copies of a table, independent of their storage layouts.

A direct join would shuffle both copies in full. Instead, each task aggregates its row hashes into a checksum per
*bucket* (a month and a hash partition of the symbols), and only rows in mismatched buckets are joined. The number
of buckets is bounded by the date range. A checksum collision hides a difference with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_key
from fundlake.schemas import TableSpec
from fundlake.session import run_in_parallel
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable, Table

BUCKETS_PER_MONTH = 64
CHANGE_TYPES = ("added", "changed", "removed")


def find_changed_buckets(
    old: Table, new: Table, months: Collection[str] | None = None
) -> set[str]:
    """Return the IDs (`<month>/<number>`) of the buckets that differ between the tables.

    Each table is scanned once. Fact tables are restricted to `months` if given.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in old.spec.columns)}) AS digest"
    old_hashes, new_hashes = (
        _rows(table, months).select(
            _bucket_id(old.spec).alias("cell"),
            F.lit(sign).alias("sign"),
            F.expr(digest),
        )
        for table, sign in ((old, -1), (new, 1))
    )
    buckets = (
        old_hashes.union(new_hashes)
        .groupBy("cell")
        .agg(F.expr("sum(sign) <> 0 OR bit_xor(digest) <> 0 AS unequal"))
    )
    return {bucket for bucket, _ in buckets.filter("unequal").collect()}


def diff_rows(
    old: Table, new: Table, months: Collection[str] | None = None
) -> DataFrame:
    """Return one row per differing key, with its values in `new`, its `change` and its `changed_columns`.

    `change` is one of `CHANGE_TYPES`. `changed_columns` is a comma-separated list, or null unless both tables
    contain the key. Value comparisons are null-safe.
    """
    spec = old.spec
    buckets = find_changed_buckets(old, new, months)
    value_cols = [name for name in spec.columns if name not in spec.keys]

    def read_candidates(table: Table, alias: str) -> DataFrame:
        rows = _rows(table, {bucket.partition("/")[0] for bucket in buckets}).filter(
            _bucket_id(spec).isin(sorted(buckets))
        )
        return rows.select(*spec.keys, F.struct(*value_cols).alias(alias))

    diff = (
        read_candidates(old, "old")
        .join(read_candidates(new, "new"), list(spec.keys), "full")
        .filter("NOT old <=> new")
    )
    changed_col_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_cols
    )
    return diff.selectExpr(
        *spec.keys,
        "new.*",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_col_exprs})) AS changed_columns",
    )


def diff_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Run `diff_rows` on all six tables without writing anything.

    Returns (table_name, date, symbol, change, changed_columns).
    """

    def diff_table(old_table: Table, new_table: Table) -> DataFrame:
        date_expr = "date" if "date" in old_table.spec.keys else "date(NULL) AS date"
        key_exprs = f"'{old_table.name}' AS table_name", date_expr, "symbol"
        return diff_rows(old_table, new_table).selectExpr(
            *key_exprs, "change", "changed_columns"
        )

    diff_tasks = (
        partial(diff_table, *tables) for tables in zip(old.tables, new.tables)
    )
    return reduce(DataFrame.union, run_in_parallel(old.spark, *diff_tasks))


def _bucket_id(spec: TableSpec) -> Column:
    month = month_key("date") if "date" in spec.keys else F.lit("all")
    return F.concat_ws("/", month, F.pmod(F.xxhash64("symbol"), BUCKETS_PER_MONTH))


def _rows(table: Table, months: Collection[str] | None) -> DataFrame:
    return (
        table.read_months(set(months))
        if months is not None and isinstance(table, FactTable)
        else table.read()
    )
