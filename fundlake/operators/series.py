"""Operators on daily time series: DataFrames with at most one row per instrument and date.

Such a series has at most 366 rows a year however often the instrument was fetched, so a window
partitioned by instrument is always small. Deduplicate the input first (see `versions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a window from the first row of a series to the current row."""
    return date_window(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def asof_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join each `left` row to its key's latest `right` row on or before its date. Unmatched rows get nulls.

    Both sides are unioned and the `right` values are forward-filled by date. That takes one shuffle,
    whereas a range join would compare each `left` row with every earlier `right` row.
    """
    value_columns = [name for name in right.columns if name not in (key, "date")]
    right_structs = right.select(key, "date", F.struct(*value_columns).alias("mark"))
    unioned = left.unionByName(right_structs, allowMissingColumns=True).withColumn(
        "is_row", F.isnull("mark")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("date", "is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = unioned.withColumn(
        "mark", F.last("mark", ignorenulls=True).over(fill_window)
    )
    return filled.filter("is_row").select(*left.columns, "mark.*")


def runs(df: DataFrame, side: Column, *aggs: Column) -> DataFrame:
    """Group each symbol's consecutive rows with equal `side` into runs, with start and end dates and `aggs`.

    A row with a null side ends the current run and is excluded.
    """
    numbered = df.withColumns(
        {"side": side, "place": F.row_number().over(date_window("symbol"))}
    )
    # Gaps and islands: the number of earlier rows on other sides is constant within a run and grows between runs.
    run_id = F.col("place") - F.row_number().over(date_window("symbol", "side"))
    grouped = (
        numbered.filter("side IS NOT NULL")
        .withColumn("run", run_id)
        .groupBy("symbol", "side", "run")
    )
    run_stats = grouped.agg(
        F.expr("min(date) AS start_date"), F.expr("max(date) AS end_date"), *aggs
    ).drop("run")
    leading_columns = ["symbol", "start_date", "end_date", "side"]
    return run_stats.select(*leading_columns, *run_stats.drop(*leading_columns).columns)
