"""Catalog of named queries and the reference SQL for many of them.

The SQL is an independent implementation of each query, written for DuckDB over views named after
the landed tables. Tests compare the Spark results against it. Each `sql/<name>.sql` holds one SELECT,
and a `-- uses: a, b` line declares the other files it depends on.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "streaming", "reports", "analytics", "models")


def queries(*packages: str) -> dict[str, Query]:
    """Return the `(spark, data_dir)` query functions in `packages`, keyed by name. Defaults to all `QUERY_PACKAGES`."""
    modules = [
        import_module(f"fundlake.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the SQL file `name` as a single statement, with its dependencies as CTEs."""
    return prepend_sql_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    sql_by_name = {
        name: path.read_text(encoding="utf-8")
        for name, path in find_sql_files().items()
    }
    dependency_graph = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        dependency_graph[name] = _parse_dependencies(sql_by_name[name])
        pending.extend(dependency_graph[name])
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"
        for name in TopologicalSorter(dependency_graph).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
