"""Write and quarantine steps shared by all loads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from fundlake.operators.premium import premiums
from fundlake.operators.standardize import select_valid_rows
from fundlake.plans.outcome import (
    JobReport,
    QualityMetrics,
    log_report,
    materialize_validated_batch,
)
from fundlake.scratch import ScratchDir
from fundlake.session import run_in_parallel
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import ANY_SYMBOL, SymbolOverlap, Table


def load_rows(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    overlap: SymbolOverlap = ANY_SYMBOL,
) -> JobReport:
    """Upsert rows without applying data quality rules."""
    rows, write_counts = table.save_batch(
        rows.select(*table.spec.columns), ScratchDir(warehouse.spark)
    )
    warehouse.store(table, rows, write_counts, overlap)
    return JobReport(
        table.name,
        write_counts,
        rows,
        QualityMetrics(write_counts.total(), write_counts),
    )


def store_premiums(warehouse: Warehouse, bars: DataFrame, navs: DataFrame) -> JobReport:
    """Upsert the premium for each bar that has a matching NAV. An empty result is not a failure."""
    return log_report(load_rows(warehouse, warehouse.premiums, premiums(bars, navs)))


@contextmanager
def stored_premiums(
    warehouse: Warehouse, since: date = date.min
) -> Iterator[DataFrame]:
    """Yield the premiums computed from the stored bars and NAVs.

    The DataFrame is only valid inside the `with` block. Bucketed tables are joined without a shuffle.
    """
    with warehouse.bars.read_beside(warehouse.navs, since) as slices:
        yield reduce(DataFrame.union, (premiums(bars, navs) for bars, navs in slices))


def load_batch(
    warehouse: Warehouse, table: Table, job: str, batch: DataFrame
) -> JobReport:
    """Upsert a batch's valid rows, one per key, and quarantine the rejected rows under `job`.

    The batch is materialized before the table changes, so payloads are decoded once and the
    counts, the quarantine and the table all reflect the same rows.
    """
    return store_batch(warehouse, table, job, *materialize_validated_batch(batch))


def store_batch(
    warehouse: Warehouse,
    table: Table,
    job: str,
    batch: DataFrame,
    quality: QualityMetrics,
    overlap: SymbolOverlap = ANY_SYMBOL,
) -> JobReport:
    """Upsert valid rows and quarantine rejected rows for a batch that is already materialized and counted."""
    valid_rows = select_valid_rows(batch, table.spec)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.store(table, valid_rows, quality.passed, overlap),
        lambda: quarantine_rejects(warehouse, job, batch, quality),
    )
    return JobReport(table.name, quality.passed, valid_rows, quality)


def quarantine_rejects(
    warehouse: Warehouse, job: str, batch: DataFrame, quality: QualityMetrics
) -> None:
    if quality.drop_count:
        warehouse.quarantine.record(job, batch)
