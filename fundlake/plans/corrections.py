"""Propagate late-arriving and corrected bars to the bar table, the premiums and the export.

Corrections must be complete rows of their table, one per key. Each job holds an exclusive warehouse lock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.bars import recompute_successor_bars
from fundlake.operators.worklists import distinct_symbols
from fundlake.plans.loading import stored_premiums
from fundlake.scratch import ScratchDir, materialize
from fundlake.warehouse.export import Export
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import FactTable

_KEY = ["date", "symbol"]


def correct_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Upsert `bars` and recompute the previous close, percent change and price limits of their successors.

    A single upsert covers both, so each month is rewritten once. Returns the recomputed bars with `old_preclose`.
    """
    with warehouse.exclusive(), ScratchDir(warehouse.spark) as scratch:
        bars = scratch.save(bars)
        stored_bars = warehouse.bars.read_onward(bars).join(
            distinct_symbols(bars), "symbol", "left_semi"
        )
        unchanged = stored_bars.join(bars, _KEY, "left_anti").withColumn(
            "is_new", F.lit(False)
        )
        recomputed = materialize(
            recompute_successor_bars(
                unchanged.unionByName(bars.withColumn("is_new", F.lit(True)))
            )
        )
        passthrough_bars = bars.join(recomputed, _KEY, "left_anti")
        warehouse.store(
            warehouse.bars,
            passthrough_bars.unionByName(recomputed.select(*bars.columns)),
        )
    return recomputed


def reconcile_premiums(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Reconcile the premiums on or after `since` with the stored bars and NAVs, writing only the differences.

    Loads only upsert premiums, so a stale one would never be deleted if a corrected close or NAV put its
    rate out of range. Returns each `change` ('added', 'changed' or 'withdrawn') with its `old_rate`.
    """
    values = F.struct("close", "nav", "premium_rate")
    change_type_sql = "if(old IS NULL, 'added', if(premium_rate IS NULL, 'withdrawn', 'changed')) AS change"
    with warehouse.exclusive(), stored_premiums(warehouse, since) as expected_df:
        stored_df = warehouse.premiums.read_range(since).select(
            *_KEY, values.alias("old")
        )
        diff_df = expected_df.join(stored_df, _KEY, "full").filter(
            ~values.eqNullSafe(F.col("old"))
        )
        changes = materialize(
            diff_df.selectExpr(
                *expected_df.columns, "old.premium_rate AS old_rate", change_type_sql
            )
        )
        warehouse.premiums.revise(
            changes.filter("change <> 'withdrawn'"),
            changes.filter("change = 'withdrawn'"),
        )
    return changes


def upsert_and_export(
    warehouse: Warehouse, table: FactTable, updates: DataFrame, export: Export
) -> DataFrame:
    """Upsert `updates` and rewrite the export files of the symbols that changed.

    Rows identical to the stored ones are skipped for both the table and the export. Returns the number
    of keys `inserted` and `updated` for each changed symbol.
    """
    row_struct = F.struct(*table.spec.columns)
    with warehouse.exclusive():
        stored_df = table.read_near(updates).select(*_KEY, row_struct.alias("stored"))
        diff_df = updates.join(stored_df, _KEY, "left").filter(
            ~row_struct.eqNullSafe(F.col("stored"))
        )
        changes = materialize(
            diff_df.withColumn("is_new", F.isnull("stored")).drop("stored")
        )
        with export.following(table, distinct_symbols(changes)):
            table.upsert(changes)
    counts = [
        F.expr("count_if(is_new) AS inserted"),
        F.expr("count_if(NOT is_new) AS updated"),
    ]
    return changes.groupBy("symbol").agg(*counts)
