"""Validate an export and restore it into a warehouse for migration, recovery or repartitioning."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import functions as F

from fundlake.plans.outcome import JobReport, attempt, log_run, log_report
from fundlake.scratch import ScratchDir
from fundlake.session import run_in_parallel
from fundlake.warehouse.export import ExportFolder
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import Table


class CorruptExportError(RuntimeError):
    """Raised when a table's exported files do not match the manifest or contain duplicate keys."""


def run_restore(warehouse: Warehouse, export_dir: str) -> list[JobReport]:
    """Create the six tables and restore them from `export_dir` without modifying the export.

    A table is restored only if `find_export_errors` finds nothing and its keys are unique. Otherwise it is
    reported as failed and left unchanged while the other tables continue. The restore is idempotent.
    """
    start_time = time.monotonic()
    export = ExportFolder(warehouse.spark, export_dir)
    with warehouse.exclusive():
        warehouse.plan_layout(lambda: _layout_for(export, warehouse.bars.name))
        warehouse.ensure_tables()
        jobs = (
            partial(attempt, table, partial(_restore_table, export, table))
            for table in warehouse.tables
        )
        reports = run_in_parallel(warehouse.spark, *jobs)
        log_run(warehouse, "restore", start_time, reports)
    return reports


def find_export_errors(export: ExportFolder, table_name: str) -> list[str]:
    """Return an exported table's errors: failed file checks, and file or row counts that differ from the manifest."""
    expected = export.manifest()["tables"].get(table_name)
    if expected is None:
        return ["the manifest does not list it"]
    agg_exprs = (
        F.count("*"),
        F.min("file_key"),
        F.count("listed_rows"),
        F.expr("coalesce(sum(listed_rows), 0)"),
    )
    status_rows = sorted(
        export.check(table_name).groupBy("status").agg(*agg_exprs).collect()
    )
    errors = [
        f"{file_count} files are {status}, first {first_key}"
        for status, file_count, first_key, *_ in status_rows
        if status != "ok"
    ]
    totals = {
        "file_count": sum(row[3] for row in status_rows),
        "record_count": sum(row[4] for row in status_rows),
    }
    return errors + [
        f"{name} is {total}, not {expected[name]}"
        for name, total in totals.items()
        if total != expected[name]
    ]


def _restore_table(export: ExportFolder, table: Table) -> JobReport:
    if errors := find_export_errors(export, table.name):
        raise CorruptExportError(
            f"The export of {table.name} is damaged: {'; '.join(errors)}."
        )
    with ScratchDir(table.spark) as scratch:
        batch_df, row_counts = table.save_batch(
            export.read(table).select(*table.spec.columns), scratch
        )
        if batch_df.select(*table.spec.keys).distinct().count() != row_counts.total():
            raise CorruptExportError(f"The export of {table.name} repeats a key.")
        return log_report(JobReport(table.name, table.upsert(batch_df, row_counts)))


def _layout_for(export: ExportFolder, table_name: str) -> Layout:
    codes_df = (
        export.index(table_name)
        .entries()
        .selectExpr("substring_index(file_key, '_', 1) AS code")
    )
    return Layout.for_import(
        codes_df, export.manifest()["tables"].get(table_name, {}).get("bytes", 0)
    )
