"""Test helpers for comparing results and inspecting job output files."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundlake import Warehouse, catalog
from fundlake.schemas import LANDING_SCHEMAS, TableSpec
from fundlake.session import create_local_df


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config option for a `with` block and unset it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def table_rows(spark: SparkSession, spec: TableSpec, *records: dict) -> DataFrame:
    """Create a DataFrame with a warehouse table's schema, filling missing columns with null."""
    return create_local_df(
        spark,
        [[record.get(name) for name in spec.columns] for record in records],
        spec.schema,
    )


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: rows(df) for name, df in warehouse.read_all().items()}


def run_sql(folder: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB statement on the landing tables in `folder`. `overrides` replaces tables by name."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if name in overrides:
                connection.register(name, overrides[name])
            elif path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_file(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    return run_sql(folder, catalog.load_sql(name), **overrides)


def reference_upsert(target: pa.Table, updates: pa.Table) -> pa.Table:
    return pa.concat_tables(
        [
            target.join(
                updates.select(["date", "symbol"]),
                ["date", "symbol"],
                join_type="left anti",
            ),
            updates,
        ]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can affect the result.
    """
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{actual.column_names}: {got} != {wanted}"


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under `folder`.

    Spark generates new file names on each write, so an unchanged set means nothing was rewritten.
    """
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("*.parquet")}


def block(path: str) -> Path:
    """Write a deliberately invalid Parquet file to the directory `path` and return the file's path."""
    Path(path).mkdir(parents=True, exist_ok=True)
    file = Path(path, "part-damaged.parquet")
    file.write_text("not Parquet")
    return file


def corrupt_files(folder: str) -> None:
    """Zero out every Parquet file under `folder` so that reads fail, preserving names, sizes and modification times."""
    for file in Path(folder).rglob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return sorted(
        (tuple(map(strip_timezone, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
