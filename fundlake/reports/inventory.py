"""Inventory and profiling reports for the warehouse tables and their export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_key
from fundlake.session import run_in_parallel, create_local_df
from fundlake.warehouse import Export, Warehouse
from fundlake.warehouse.tables import FactTable, Table

_CHECKSUM_EXPRESSIONS = {
    "premium_rate": "abs(premium_rate)",
    "close": "close",
    "nav": "nav",
    "back_adjust": "back_adjust",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, exact distinct symbol count, date range and column names."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        return _ensure_date_column(df).agg(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS record_count"),
            F.expr("count(DISTINCT symbol) AS symbol_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.lit(",".join(df.columns)).alias("column_list"),
        )

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def column_inventory(warehouse: Warehouse) -> DataFrame:
    """List every column in the six tables' stored schemas, along with its table's row count."""
    schema_readers = [table.stored_schema for table in warehouse.tables]
    tables, *stored_schemas = run_in_parallel(
        warehouse.spark, warehouse.read_all, *schema_readers
    )
    columns = [
        (name, field.name, position, field.dataType.simpleString())
        for name, schema in zip(tables, stored_schemas)
        for position, field in enumerate(schema, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    columns_df = create_local_df(warehouse.spark, columns, schema)
    return columns_df.join(
        profile_tables(tables).selectExpr("table_name", "record_count AS table_rows"),
        "table_name",
    )


def export_inventory(export: Export, tables: Iterable[Table]) -> DataFrame:
    """Read back the export and return each file's row count and date range."""
    keys = ["table_name", "file_key", "file"]
    exported = [
        _ensure_date_column(export.read(table)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in tables
    ]
    grouped = reduce(
        DataFrame.union, (df.select(*keys, "date") for df in exported)
    ).groupBy(*keys)
    agg_exprs = [
        "count(*) AS record_count",
        "min(date) AS first_date",
        "max(date) AS last_date",
    ]
    return grouped.agg(*map(F.expr, agg_exprs)).drop("file")


def partition_inventory(table: FactTable, *extra_aggs: Column) -> DataFrame:
    """Count rows, symbols and files per physical partition (`month` and `codes` range), parsed from file paths."""
    pattern = r"/month=([^/]+)/(?:codes=([^/]+)/)?[^/]+$"
    month, codes = (
        F.nullif(F.regexp_extract(F.input_file_name(), pattern, group), F.lit(""))
        for group in (1, 2)
    )
    df = table.read().withColumns(
        {"month": month, "codes": codes, "file": F.input_file_name()}
    )
    agg_exprs = (
        "count(*) AS record_count",
        "count(DISTINCT symbol) AS symbols",
        "count(DISTINCT file) AS files",
    )
    grouped = df.fillna({"codes": table.folder.layout.ranges[0]}).groupBy(
        "month", "codes"
    )
    return grouped.agg(*map(F.expr, agg_exprs), *extra_aggs)


def month_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute checksums per table and month ('all' for undated rows) for comparing two copies of a warehouse.

    `value_sum` sums the first available of: absolute premium rate, close, NAV and backward adjustment factor.
    """

    def compute_checksums(name: str, df: DataFrame) -> DataFrame:
        value_expr = next(
            (
                expr
                for column, expr in _CHECKSUM_EXPRESSIONS.items()
                if column in df.columns
            ),
            "double(NULL)",
        )
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        month = F.coalesce(month_key("date"), F.lit("all")).alias("month")
        return (
            _ensure_date_column(df)
            .groupBy(F.lit(name).alias("table_name"), month)
            .agg(
                F.expr("count(*) AS record_count"),
                F.expr("count(DISTINCT symbol) AS symbols"),
                F.expr(f"{null_count_expr} AS null_cells"),
                F.expr(f"sum({value_expr}) AS value_sum"),
            )
        )

    return reduce(
        DataFrame.union, (compute_checksums(name, df) for name, df in tables.items())
    )


def totals_by_run(run_log: DataFrame) -> DataFrame:
    """Summarize each logged run: job outcomes, rows written and dropped, skipped and failed funds, and duration."""
    return run_log.groupBy("run_at", "entry_point", "trade_date").agg(
        F.expr("count(*) AS jobs"),
        F.expr("count_if(success) AS succeeded"),
        F.expr("count_if(NOT success) AS failed"),
        F.expr("sum(record_count) AS record_count"),
        F.expr("sum(drop_count) AS drop_count"),
        F.expr("sum(skipped_funds) AS skipped_funds"),
        F.expr("sum(failed_funds) AS failed_funds"),
        F.expr("max(run_seconds) AS elapsed_seconds"),
    )


def _ensure_date_column(df: DataFrame) -> DataFrame:
    return (
        df if "date" in df.columns else df.withColumn("date", F.lit(None).cast("date"))
    )
