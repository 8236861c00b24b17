"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression to block predicate pushdown, without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse a payload for every reference. It cannot push the filter below a generator.
    """
    return F.explode(F.array(expr))
