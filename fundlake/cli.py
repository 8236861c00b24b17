"""The command line. `@file` stands for the options written in that file.

The exit code is 0 on success, 1 if a job failed and 3 if another run is active.
"""

from __future__ import annotations

import logging
import shlex
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import catalog
from fundlake.analytics.queries import point_in_time_panel, research_panel
from fundlake.functions.prices import WIDE_BAND_PREFIXES
from fundlake.operators.bars import HISTORY_START
from fundlake.plans.corrections import (
    correct_bars,
    reconcile_premiums,
    upsert_and_export,
)
from fundlake.plans.gaps import run_gap_fill
from fundlake.plans.history import Span, run_backfill
from fundlake.plans.migration import MONTHS_PER_STEP, Migration, MigrationRefused
from fundlake.plans.outcome import JobReport
from fundlake.plans.progress import Batching
from fundlake.plans.restore import find_export_errors, run_restore
from fundlake.plans.schedule import run_schedule
from fundlake.plans.scope import Scope
from fundlake.plans.snapshot import SNAPSHOT_TABLES, import_snapshot
from fundlake.plans.tabular import run_file_load, run_tabular_loads
from fundlake.plans.turnover import run_amount_backfill
from fundlake.plans.update import run_daily_update
from fundlake.reports.inventory import profile_tables, totals_by_run
from fundlake.schemas import TABLES
from fundlake.scratch import materialize
from fundlake.session import build_session
from fundlake.sources.bar_files import audit_bar_files
from fundlake.sources.landing import Landing
from fundlake.sources.listings import FUND_CODE_PREFIXES
from fundlake.streaming.monitors import FailureBursts, FeedHealth, QualityGate
from fundlake.streaming.tables import TABLE_STREAMS
from fundlake.warehouse import Export, ExportFolder, Layout, Warehouse, WarehouseBusy
from fundlake.warehouse.comparison import diff_warehouses

STREAMS = {
    stream.name: stream
    for stream in (*TABLE_STREAMS, QualityGate, FeedHealth, FailureBursts)
}

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return (
            0
            if options.command(
                build_session(options.master, dict(options.conf)), options
            )
            else 1
        )
    except WarehouseBusy as busy:
        print(busy)
        return 3


def init(spark: SparkSession, options: Namespace) -> bool:
    """Create the tables that are missing, optionally from a snapshot of another warehouse."""
    warehouse = _warehouse(spark, options)
    with warehouse.exclusive():
        if options.cuts or options.buckets:
            layout = Layout(tuple(options.cuts), options.buckets)
            warehouse.plan_layout(lambda: layout)
            if warehouse.bars.folder.layout != layout:
                print(
                    "The tables have another layout already. Set up a new warehouse, and migrate to it."
                )
                return False
        if options.snapshot:
            snapshot = Landing(spark, options.snapshot)
            import_snapshot(warehouse, snapshot, *filter(snapshot.has, SNAPSHOT_TABLES))
        print("Created empty:", ", ".join(warehouse.ensure_tables()) or "nothing")
        if options.database:
            print(
                "Named:",
                ", ".join(
                    warehouse.name_tables(
                        options.database, dict(options.table_name)
                    ).values()
                ),
            )
    return True


def update(spark: SparkSession, options: Namespace) -> bool:
    """Bring all six tables up to date for the latest trading day."""
    warehouse = _warehouse(spark, options)
    landing = Landing(spark, options.landing)
    scope = replace(_build_scope(options), reload_bars=options.reload)
    outcome = run_daily_update(warehouse, landing, options.date, options.export, scope)
    print(
        f"Trade date {outcome.trade_date}",
        outcome.replay,
        *outcome.reports,
        *outcome.exports,
        sep="\n",
    )
    return outcome.success


def schedule(spark: SparkSession, options: Namespace) -> bool:
    """Load the trading days of a span that are not done yet."""
    warehouse = _warehouse(spark, options)
    landing = Landing(spark, options.landing)
    days = run_schedule(
        warehouse,
        landing,
        options.first,
        options.last,
        options.days_per_step,
        _build_scope(options),
    )
    _show(days.orderBy(F.desc("date")))
    return days.filter("NOT success").isEmpty()


def backfill(spark: SparkSession, options: Namespace) -> bool:
    """Load the history of all six tables, resuming from the ledger."""
    warehouse = _warehouse(spark, options)
    landing = Landing(spark, options.landing)
    span = Span(options.start, options.end, options.edition)
    scope = replace(_build_scope(options), validate_history=options.validate)
    return _print_reports(
        run_backfill(warehouse, landing, span, scope, Batching(options.batch_size))
    )


def repair_amounts(spark: SparkSession, options: Namespace) -> bool:
    """Fill the bar table's zero amounts from the turnover vendor's history."""
    print(
        run_amount_backfill(
            _warehouse(spark, options), Landing(spark, options.landing), options.resume
        )
    )
    return True


def fill_gaps(spark: SparkSession, options: Namespace) -> bool:
    """Fill the sessions that stored funds miss, from whichever price vendor has them."""
    scope = Scope(wide_band_prefixes=options.wide_prefixes)
    print(
        run_gap_fill(_warehouse(spark, options), Landing(spark, options.landing), scope)
    )
    return True


def refresh_premiums(spark: SparkSession, options: Namespace) -> bool:
    """Bring stored premiums into line with bars and NAVs that were corrected since."""
    _show(
        reconcile_premiums(_warehouse(spark, options), options.since)
        .groupBy("change")
        .count()
    )
    return True


def correct(spark: SparkSession, options: Namespace) -> bool:
    """Upsert corrected fund bars from Parquet, and recompute the bars that follow them."""
    warehouse = _warehouse(spark, options)
    _show(
        correct_bars(
            warehouse,
            spark.read.schema(warehouse.bars.spec.schema).parquet(options.rows),
        )
    )
    return True


def upsert(spark: SparkSession, options: Namespace) -> bool:
    """Upsert rows from Parquet into a fact table, and rewrite the exported files of the symbols that change."""
    warehouse = _warehouse(spark, options)
    table = {table.name: table for table in warehouse.facts}[options.table]
    rows = spark.read.schema(table.spec.schema).parquet(options.rows)
    _show(upsert_and_export(warehouse, table, rows, Export(warehouse, options.export)))
    return True


def load_tabular(spark: SparkSession, options: Namespace) -> bool:
    """Load the all-text feeds of fund bars, index bars and factors."""
    warehouse = _warehouse(spark, options)
    landing = Landing(spark, options.landing)
    return _print_reports(
        run_tabular_loads(
            warehouse, landing, Scope(wide_band_prefixes=options.wide_prefixes)
        )
    )


def load_files(spark: SparkSession, options: Namespace) -> bool:
    """Load a folder of CSV files of fund bars, with English or Chinese headers."""
    scope = Scope(wide_band_prefixes=options.wide_prefixes)
    return _print_reports(
        [
            run_file_load(
                _warehouse(spark, options), options.folder, not options.split, scope
            )
        ]
    )


def audit_files(spark: SparkSession, options: Namespace) -> bool:
    """Tell what each CSV file's header lacks or has in vain, and fail if one of the files cannot be loaded."""
    files = materialize(audit_bar_files(spark, options.folder))
    return (
        _write_or_show(files.orderBy("is_loadable", "file"), options.output)
        and files.filter("NOT is_loadable").isEmpty()
    )


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Merge the small files that the daily runs have added to the fact tables, in some months or in all."""
    warehouse = _warehouse(spark, options)
    with warehouse.exclusive():
        merged = warehouse.compact(options.months or None)
    print(
        *(
            f"{name}: {len(partitions)} partitions merged"
            for name, partitions in merged.items()
        ),
        sep="\n",
    )
    return True


def export(spark: SparkSession, options: Namespace) -> bool:
    """Export every table as one Parquet file per symbol, with a manifest."""
    warehouse = _warehouse(spark, options)
    with warehouse.exclusive():
        results = Export(warehouse, options.folder).write_all()
    print(*results, sep="\n")
    return not any(result.error for result in results)


def verify(spark: SparkSession, options: Namespace) -> bool:
    """Check every file of an export against the rows and the digest that its manifest lists."""
    found = {
        table.name: find_export_errors(ExportFolder(spark, options.folder), table.name)
        for table in TABLES
    }
    print(
        *(f"{name}: {'; '.join(listed) or 'ok'}" for name, listed in found.items()),
        sep="\n",
    )
    return not any(found.values())


def repair_export(spark: SparkSession, options: Namespace) -> bool:
    """Write again just the files of an export that fail their check."""
    warehouse = _warehouse(spark, options)
    exported = Export(warehouse, options.folder)
    with warehouse.exclusive():
        files = exported.repair()
        is_complete = len(exported.manifest()["tables"]) == len(warehouse.tables)
    _show(files.orderBy("repaired", "table_name", "file_key"))
    return is_complete and files.filter("NOT repaired").isEmpty()


def restore(spark: SparkSession, options: Namespace) -> bool:
    """Fill the tables from an export, each only if its files match the manifest."""
    return _print_reports(run_restore(_warehouse(spark, options), options.folder))


def migrate(spark: SparkSession, options: Namespace) -> bool:
    """Copy a warehouse in use to a new folder and layout, each time only what has changed since."""
    migration = Migration(
        _warehouse(spark, options),
        _open_other_warehouse(spark, options),
        options.months_per_step,
    )
    try:
        return _print_reports(
            migration.finish() if options.finish else migration.catch_up()
        )
    except MigrationRefused as refusal:
        print(refusal)
        return False


def compare(spark: SparkSession, options: Namespace) -> bool:
    """List the keys that another warehouse has added, changed or removed, and fail if there are any."""
    keys = materialize(
        diff_warehouses(
            _warehouse(spark, options), _open_other_warehouse(spark, options)
        )
    )
    return _write_or_show(keys, options.output) and keys.isEmpty()


def panel(spark: SparkSession, options: Namespace) -> bool:
    """Write or update the research panel, or the panel of what was known on each day, stored by month."""
    write = point_in_time_panel if options.as_known else research_panel
    print(f"The panel has {write(spark, options.data, options.folder).count()} rows.")
    return True


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Run one of the streams over the files that it has not seen yet."""
    warehouse = _warehouse(spark, options)
    landing = Landing(spark, options.landing)
    STREAMS[options.name](warehouse, landing, options.files_per_batch).start(
        options.every
    ).awaitTermination()
    return True


def status(spark: SparkSession, options: Namespace) -> bool:
    """Show the size of each table and the latest runs."""
    warehouse = _warehouse(spark, options)
    _show(profile_tables(warehouse.read_all()).drop("column_list"))
    _show(totals_by_run(warehouse.run_log.read()).orderBy(F.desc("run_at")))
    return True


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a Spark SQL statement over the six tables."""
    _warehouse(spark, options).register_views()
    return _write_or_show(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a data folder."""
    return _write_or_show(
        catalog.queries()[options.name](spark, options.data), options.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("fundlake", description=__doc__, fromfile_prefix_chars="@")
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], bool], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=shared
        )
        added.set_defaults(command=command)
        return added

    store, feeds, scope, bands, result, data = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("--warehouse", required=True, help="the warehouse's root folder")
    store.add_argument(
        "--table-folder",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER"),
    )
    feeds.add_argument("--landing", required=True, help="the folder of landed feeds")
    scope.add_argument(
        "--fund-prefixes", nargs="+", default=FUND_CODE_PREFIXES, metavar="DIGITS"
    )
    scope.add_argument(
        "--indices",
        nargs="+",
        metavar="CODE",
        help="dotted index codes; by default all that landed",
    )
    bands.add_argument(
        "--wide-prefixes",
        nargs="+",
        default=WIDE_BAND_PREFIXES,
        help="the codes of the 20%% band",
    )
    data.add_argument(
        "--data", required=True, help="a folder of landed feeds and snapshot tables"
    )
    result.add_argument(
        "--output", help="a new folder to write the whole result to as Parquet"
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    command = add(init, store)
    command.add_argument(
        "--snapshot", help="a folder with stored_bars.parquet and the like"
    )
    command.add_argument(
        "--cuts",
        nargs="+",
        default=(),
        metavar="CODE",
        help="the codes that begin a code range",
    )
    command.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="the buckets of each month and code range",
    )
    command.add_argument(
        "--database", help="name the tables in this database of Spark's catalog"
    )
    command.add_argument(
        "--table-name", nargs=2, action="append", default=[], metavar=("TABLE", "NAME")
    )
    command = add(update, store, feeds, scope, bands)
    command.add_argument(
        "--date", default=date.today(), help="the run date; by default today", **day
    )
    command.add_argument("--export", help="a folder to export to afterwards")
    command.add_argument(
        "--reload",
        action="store_true",
        help="replace the day's stored bars by the last delivery",
    )
    command = add(schedule, store, feeds, scope, bands)
    command.add_argument("--first", required=True, **day)
    command.add_argument("--last", default=date.today(), **day)
    command.add_argument("--days-per-step", type=int)
    command = add(backfill, store, feeds, scope, bands)
    command.add_argument("--start", default=HISTORY_START, **day)
    command.add_argument("--end", **day)
    command.add_argument(
        "--edition",
        default="",
        help="a new name, under which finished funds are loaded again",
    )
    command.add_argument(
        "--batch-size", type=int, default=Batching.size, help="funds to a batch"
    )
    command.add_argument(
        "--validate",
        action="store_true",
        help="drop bars that close outside their price limits",
    )
    add(repair_amounts, store, feeds).add_argument(
        "--resume", action="store_true", help="skip funds already staged"
    )
    add(fill_gaps, store, feeds, bands)
    add(refresh_premiums, store).add_argument("--since", default=date.min, **day)
    add(correct, store).add_argument("rows")
    command = add(upsert, store)
    command.add_argument("table")
    command.add_argument("rows")
    command.add_argument(
        "--export", required=True, help="the folder of the export to keep current"
    )
    add(load_tabular, store, feeds, bands)
    command = add(load_files, store, bands)
    command.add_argument("folder")
    command.add_argument(
        "--split",
        action="store_true",
        help="no cell holds a line break, so files may be split",
    )
    add(audit_files, result).add_argument("folder")
    add(compact, store).add_argument("months", nargs="*", metavar="YYYY-MM")
    add(export, store).add_argument("folder")
    add(verify).add_argument("folder")
    add(repair_export, store).add_argument("folder")
    add(restore, store).add_argument("folder")
    command = add(migrate, store)
    command.add_argument("other", help="the root folder of the new warehouse")
    command.add_argument(
        "--finish",
        action="store_true",
        help="hold the warehouse, and carry its bookkeeping over too",
    )
    command.add_argument(
        "--months-per-step",
        type=int,
        default=MONTHS_PER_STEP,
        help="the most that a stop can lose",
    )
    add(compare, store, result).add_argument(
        "other", help="the root folder of the other warehouse"
    )
    command = add(panel, data)
    command.add_argument("folder")
    command.add_argument(
        "--as-known",
        action="store_true",
        help="closes and NAVs without later corrections",
    )
    command = add(stream, store, feeds)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    command.add_argument("--files-per-batch", type=int)
    add(status, store)
    add(sql, store, result).add_argument("statement")
    command = add(query, data, result)
    command.add_argument(
        "name",
        choices=sorted(catalog.queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, dict(options.table_folder))


def _open_other_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.other, dict(options.table_folder))


def _build_scope(options: Namespace) -> Scope:
    wide = options.wide_prefixes
    return Scope(
        options.fund_prefixes,
        options.indices,
        start_from_listings=True,
        wide_band_prefixes=wide,
    )


def _print_reports(reports: Sequence[JobReport]) -> bool:
    print(*reports, sep="\n")
    return all(report.success for report in reports)


def _write_or_show(rows: DataFrame, output: str | None) -> bool:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)
    return True


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
