"""Expose each job as a query over a data directory.

Each query runs its job in a sandbox warehouse, seeded from the directory's snapshot tables as
needed, and returns the job's output or report. The data directory is never modified.
"""

from __future__ import annotations

import logging
import uuid
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates
from fundlake.functions.prices import PRICE_COLUMNS
from fundlake.operators.calendar import TradeDays
from fundlake.operators.quality import rejection, validate_fund_bars, summarize_quality
from fundlake.operators.versions import latest
from fundlake.operators.worklists import (
    distinct_codes,
    fetchable_codes,
    with_membership,
)
from fundlake.plans import (
    corrections,
    daily,
    dry_runs,
    gaps,
    history,
    metadata,
    tabular,
    turnover,
)
from fundlake.plans.loading import store_premiums
from fundlake.plans.migration import Migration
from fundlake.plans.progress import Batching, read_progress
from fundlake.plans.restore import run_restore
from fundlake.plans.schedule import run_schedule
from fundlake.plans.scope import Scope
from fundlake.plans.snapshot import (
    SNAPSHOT_TABLES,
    create_exported_sandbox,
    import_snapshot,
    create_partitioned_sandbox,
    create_sandbox,
)
from fundlake.plans.update import run_daily_update
from fundlake.reports.inventory import (
    column_inventory,
    export_inventory,
    month_checksums,
    partition_inventory,
    profile_tables,
    totals_by_run,
)
from fundlake.schemas import ETF_DAILY
from fundlake.scratch import materialize
from fundlake.session import estimated_bytes, run_in_parallel, create_local_df
from fundlake.sources.landing import Landing
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_bars
from fundlake.sources.requests import get_requested_dates
from fundlake.sources.tabular import (
    parse_bars,
    parse_fund_bars,
    parse_index_bars,
    parse_rows,
)
from fundlake.warehouse import Export, Warehouse
from fundlake.warehouse.comparison import CHANGE_TYPES, diff_warehouses
from fundlake.warehouse.staging import REPLAY_ORDER

log = logging.getLogger(__name__)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily update as of the latest quote request and return a summary per table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "stored_nav", "staged_bars")
    _run_last_daily_update(warehouse, landing)
    return _run_log_with_sizes(warehouse).select(
        "table_name",
        "trade_date",
        "success",
        "record_count",
        "table_rows",
        "elapsed_seconds",
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill, turnover repair and daily update on one warehouse and return totals per run."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "stored_nav", "progress_ledger")
    row_counts = []

    def record_row_count(run_name: str) -> None:
        row_counts.append(
            (
                run_name,
                sum(
                    run_in_parallel(
                        spark, *(df.count for df in warehouse.read_all().values())
                    )
                ),
            )
        )

    history.run_backfill(warehouse, landing)
    record_row_count("history_backfill")
    with suppress(turnover.RepairError):
        turnover.run_amount_backfill(warehouse, landing)
    record_row_count("amount_backfill")
    # Import the staged batches last so they are replayed by the daily update, not an earlier run.
    import_snapshot(warehouse, landing, "staged_bars")
    _run_last_daily_update(warehouse, landing)
    record_row_count("daily_update")
    totals_df = totals_by_run(warehouse.run_log.read()).withColumnRenamed(
        "entry_point", "run"
    )
    return totals_df.join(
        create_local_df(spark, row_counts, "run string, warehouse_rows bigint"), "run"
    ).select(
        "run",
        "jobs",
        "succeeded",
        "failed",
        "record_count",
        "warehouse_rows",
        "elapsed_seconds",
    )


def daily_missing_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds and indices missing a bar, factor or NAV, with the reason, per trading day in the requested range."""
    landing = Landing(spark, data_dir)
    requested_dates = get_requested_dates(landing.quotes) + get_requested_dates(
        landing.nav_pages
    )
    first_date = min(requested_dates, default=date.max)
    last_date = max(requested_dates, default=date.min)
    calendar = TradeDays.of(landing.calendar)
    days = calendar.only(day for day in calendar if first_date <= day <= last_date)
    missing_df = materialize(
        dry_runs.missing_instruments(landing, landing.stored_bars, days)
    )
    for day, table_name, count in sorted(
        missing_df.groupBy("date", "table_name").count().collect()
    ):
        log.info("On %s, %s lacks %d instruments.", day, table_name, count)
    return missing_df


def daily_etf_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund bars inserted by the daily job for all requested trading days."""
    landing = Landing(spark, data_dir)
    warehouse, days, funds_df = _prepare_daily_sandbox(
        landing, landing.quotes, "stored_bars"
    )
    return daily.load_fund_bars(warehouse, landing, days, funds_df).rows


def daily_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily bar job and count the new bars each rule would drop per trade date."""
    landing = Landing(spark, data_dir)
    days = TradeDays.among(get_requested_dates(landing.quotes), landing.calendar)
    stored_df = landing.stored_bars.filter(in_dates("date", days.and_previous()))
    validated_df = daily.validate_new_bars(
        landing.quotes, stored_df, days, fetchable_codes(landing.stored_bars)
    )
    counts_df = summarize_quality(validated_df, ["date"])
    return counts_df.select(
        "date", "input_count", "c1", "c2", "c3", "c5", "c7", "v1", "pass_count", "w2"
    )


def daily_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index bars written by the daily job for all requested trading days."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    daily.load_index_bars(warehouse, landing, get_requested_dates(landing.quotes))
    return warehouse.index_bars.read()


def daily_adjust_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment factors written by the daily job for all requested trading days."""
    landing = Landing(spark, data_dir)
    warehouse, days, funds_df = _prepare_daily_sandbox(landing, landing.quotes)
    daily.load_factors(warehouse, landing, days, funds_df)
    return warehouse.factors.read()


def daily_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net asset values written by the daily job for all requested trading days."""
    landing = Landing(spark, data_dir)
    warehouse, days, funds_df = _prepare_daily_sandbox(
        landing, landing.nav_pages, "stored_nav"
    )
    return daily.load_navs(warehouse, landing, days, funds_df).rows


def daily_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars and NAVs, then return the premiums for all requested trading days."""
    landing = Landing(spark, data_dir)
    warehouse, days, funds_df = _prepare_daily_sandbox(
        landing, landing.quotes, "stored_bars", "stored_nav"
    )
    run_in_parallel(
        spark,
        lambda: daily.load_fund_bars(warehouse, landing, days, funds_df),
        lambda: daily.load_navs(
            warehouse, landing, get_requested_dates(landing.nav_pages), funds_df
        ),
    )
    daily.load_premiums(warehouse, days)
    return warehouse.premiums.read()


def refresh_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fund dimension from the listings and classification data."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    metadata.load_metadata(warehouse, landing)
    return warehouse.metadata.read()


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's name and delisting date history, with a validity range per version."""
    landing = Landing(spark, data_dir)
    return metadata.write_listing_history(create_sandbox(landing), landing).read()


def scheduled_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schedule over the requested trade date range and return a summary per calendar day."""
    landing = Landing(spark, data_dir)
    warehouse, dates = run_in_parallel(
        spark,
        lambda: create_sandbox(landing, "stored_bars", "stored_nav"),
        lambda: get_requested_dates(landing.quotes),
    )
    return run_schedule(
        warehouse, landing, min(dates, default=date.max), max(dates, default=date.min)
    ).drop("success")


def replay_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches staged by failed writes and return the bar table."""
    warehouse = create_sandbox(Landing(spark, data_dir), "stored_bars", "staged_bars")
    warehouse.replay_staged()
    return warehouse.bars.read()


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the premiums and fund dimension, export the warehouse and return an inventory of the exported files."""
    warehouse, export = create_exported_sandbox(Landing(spark, data_dir))
    return export_inventory(export, warehouse.tables)


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a warehouse, restore it into an empty one and return monthly checksums of the restored tables."""
    landing = Landing(spark, data_dir)
    (_, export), restored = create_exported_sandbox(landing), create_sandbox(landing)
    run_restore(restored, export.folder)
    return month_checksums(restored.read_all())


def export_changed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bar table, upsert the staged bars and re-export only the changed symbols."""
    landing = Landing(spark, data_dir)
    warehouse = create_partitioned_sandbox(landing, "stored_bars")
    export = Export(warehouse, f"{warehouse.root}/export")
    export.write(warehouse.bars)
    changes_df = corrections.upsert_and_export(
        warehouse, warehouse.bars, _latest_staged_bars(landing), export
    )
    return changes_df.join(
        export.read(warehouse.bars)
        .groupBy("symbol")
        .agg(F.expr("count(*) AS record_count")),
        "symbol",
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged bars and return the subsequent bars that were recomputed as a result."""
    landing = Landing(spark, data_dir)
    recomputed_df = corrections.correct_bars(
        create_sandbox(landing, "stored_bars"), _latest_staged_bars(landing)
    )
    return recomputed_df.select(
        "date",
        "symbol",
        "close",
        "old_preclose",
        "preclose",
        "pct_chg",
        "limit_up",
        "limit_down",
    )


def refresh_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premium inserts, updates and deletes required after upserting the staged bars."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "stored_nav")
    run_in_parallel(
        spark,
        lambda: store_premiums(warehouse, landing.stored_bars, landing.stored_nav),
        lambda: warehouse.bars.upsert(_latest_staged_bars(landing)),
    )
    return corrections.reconcile_premiums(warehouse).drop("close", "nav")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the backfill of all six tables and return a summary per table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "stored_nav", "progress_ledger")
    history.run_backfill(warehouse, landing)
    return _run_log_with_sizes(warehouse).select(
        "table_name", "record_count", "table_rows", "symbols", "first_date", "last_date"
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the batched backfill of bars, factors and NAVs and return the latest progress per job and fund."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "stored_nav", "progress_ledger")
    jobs = history.backfill_fund_bars, history.backfill_factors, history.backfill_navs
    run_in_parallel(spark, *(partial(job, warehouse, landing) for job in jobs))
    return read_progress(warehouse)


def history_etf_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars backfilled for funds not marked as finished in the ledger."""
    landing = Landing(spark, data_dir)
    return history.backfill_fund_bars(
        create_sandbox(landing, "stored_bars", "progress_ledger"), landing
    ).rows


def history_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the index table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    history.backfill_index_bars(warehouse, landing)
    return warehouse.index_bars.read()


def history_adjust_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment factors backfilled for funds not marked as finished in the ledger."""
    landing = Landing(spark, data_dir)
    return history.backfill_factors(
        create_sandbox(landing, "progress_ledger"), landing
    ).rows


def history_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NAVs backfilled for funds not marked as finished in the ledger."""
    landing = Landing(spark, data_dir)
    return history.backfill_navs(
        create_sandbox(landing, "stored_nav", "progress_ledger"), landing
    ).rows


def history_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the premium table from all stored bars and NAVs."""
    landing = Landing(spark, data_dir)
    return store_premiums(
        create_sandbox(landing), landing.stored_bars, landing.stored_nav
    ).rows


def rebuild_bucketed_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the premium table from identically bucketed bars and NAVs, which join without a shuffle."""
    warehouse = create_partitioned_sandbox(
        Landing(spark, data_dir), "stored_bars", "stored_nav"
    )
    history.rebuild_premiums(warehouse)
    return warehouse.premiums.read()


def reload_fund_history(
    spark: SparkSession, data_dir: str, batching: Batching = Batching(5, 4)
) -> DataFrame:
    """Backfill bars into a new warehouse, repair their turnover, reload them and return partition statistics.

    The reload resets every amount to 0. Each commit rewrites the partitions in its own code range.
    """
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    history.backfill_fund_bars(warehouse, landing, batching=batching)
    turnover.run_amount_backfill(warehouse, landing)
    history.backfill_fund_bars(
        warehouse, landing, history.Span(edition="reload"), batching=batching
    )
    return partition_inventory(
        warehouse.bars, F.expr("count_if(amount = 0) AS zero_amounts")
    ).drop("files")


def migrate_warehouse(
    spark: SparkSession, data_dir: str, batching: Batching = Batching(5, 4)
) -> DataFrame:
    """Migrate a warehouse to code range partitions and return change counts per pass and month.

    The first pass is a full copy. The source then replays its staged bars, and the final pass copies only
    those changes.
    """
    landing = Landing(spark, data_dir)
    source = create_sandbox(landing, *SNAPSHOT_TABLES)
    target = create_sandbox(landing)
    source.ensure_tables()
    target.plan_layout(
        lambda: batching.layout(
            distinct_codes(landing.stored_bars), estimated_bytes(landing.stored_bars)
        )
    )
    migration = Migration(source, target)
    migration.catch_up()
    source.replay_staged()
    if failures := [
        report.failure for report in migration.finish() if not report.success
    ]:
        raise RuntimeError(" ".join(failures))
    return migration.log.read().select("is_final", "table_name", "month", *CHANGE_TYPES)


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a warehouse's staged bars and return the keys and columns that differ from a baseline copy."""
    landing = Landing(spark, data_dir)
    baseline, current = run_in_parallel(
        spark,
        lambda: create_sandbox(landing, "stored_bars", "stored_nav"),
        lambda: create_sandbox(landing, "stored_bars", "stored_nav", "staged_bars"),
    )
    current.replay_staged()
    return diff_warehouses(baseline, current)


def fill_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing trading sessions for stored funds and return each gap with its new bar and source vendor, if any."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars")
    gaps_df = gaps.run_gap_fill(warehouse, landing).holes
    return gaps_df.join(warehouse.bars.read(), list(ETF_DAILY.keys), "left")


def backfill_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funds that are finished, would load or would fail per resumable job, and list the first failures."""
    landing = Landing(spark, data_dir)
    return history.preview_backfill(landing, landing.ledger)


def stage_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return turnover for stored funds not marked as staged in the ledger."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "progress_ledger")
    turnover.stage_amounts(warehouse, landing, distinct_codes(landing.stored_bars))
    return warehouse.staged_amounts.read()


def amount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the turnover repair and return the bar table with repaired rows flagged."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars")
    repair_report = turnover.run_amount_backfill(warehouse, landing)
    return with_membership(
        warehouse.bars.read(), repair_report.rows.select(*ETF_DAILY.keys), "repaired"
    )


def backfill_repair_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill, the turnover repair and the daily job for all requested days, then return the bar table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing, "stored_bars", "progress_ledger")
    history.backfill_fund_bars(warehouse, landing)
    turnover.run_amount_backfill(warehouse, landing)
    daily.load_fund_bars(warehouse, landing, get_requested_dates(landing.quotes))
    return warehouse.bars.read()


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse with two existing tables and return the columns and sizes of all six.

    Initialization runs twice to exercise idempotency.
    """
    warehouse = create_sandbox(Landing(spark, data_dir), "stored_bars", "stored_nav")
    warehouse.ensure_tables()
    warehouse.ensure_tables()
    return column_inventory(warehouse)


def query_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six tables once and query their monthly checksums by name before and after writing to them."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(
        landing, "stored_bars", "stored_nav", "staged_bars", "progress_ledger"
    )
    catalog_names = warehouse.name_tables(
        names={
            table.name: f"{table.name}_{uuid.uuid4().hex}" for table in warehouse.tables
        }
    )

    def compute_checksums(stage: str) -> DataFrame:
        tables = {
            table: spark.sql(f"SELECT * FROM {name}")
            for table, name in catalog_names.items()
        }
        return materialize(
            month_checksums(tables)
            .select(F.lit(stage).alias("stage"), "*")
            .drop("null_cells")
        )

    def load_indices() -> None:
        with suppress(tabular.NoValidRowsError):
            tabular.load_index_table(warehouse, parse_index_bars(landing.tabular_bars))

    try:
        before_df = compute_checksums("before")
        warehouse.replay_staged()
        run_in_parallel(
            spark,
            lambda: history.backfill_navs(warehouse, landing),
            load_indices,
            lambda: tabular.load_factor_table(
                warehouse, parse_rows(landing.tabular_factors)
            ),
            lambda: metadata.load_metadata(warehouse, landing),
        )
        history.rebuild_premiums(warehouse)
        return before_df.union(compute_checksums("after"))
    finally:
        warehouse.drop_names()


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 12, 15),
    end: date = date(2026, 2, 1),
    columns: tuple[str, ...] = ("date", "symbol", "close", "amount"),
) -> DataFrame:
    """Read the selected bar columns from `start` (inclusive) to `end` (exclusive), pruning other months' partitions."""
    return create_sandbox(Landing(spark, data_dir), "stored_bars").bars.read_range(
        start, end, columns
    )


def tabular_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three tabular feeds and return the run log's written and dropped row counts per table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    tabular.run_tabular_loads(warehouse, landing)
    return warehouse.run_log.read().select(
        "table_name", "success", "record_count", "drop_count"
    )


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bulk load's input row count against its kept, dropped and superseded rows."""
    landing = Landing(spark, data_dir)
    return dry_runs.reconcile_row_counts(landing, landing.ledger)


def load_tabular_etf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tabular feed's fund rows with all quality rules applied and return the bar table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    tabular.load_fund_table(warehouse, parse_fund_bars(landing.tabular_bars))
    return warehouse.bars.read()


def load_tabular_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tabular feed's index rows and return the index table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    tabular.load_index_table(warehouse, parse_index_bars(landing.tabular_bars))
    return warehouse.index_bars.read()


def load_tabular_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor-supplied adjustment factors and return the factor table."""
    landing = Landing(spark, data_dir)
    warehouse = create_sandbox(landing)
    tabular.load_factor_table(warehouse, parse_rows(landing.tabular_factors))
    return warehouse.factors.read()


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the tabular feed's rows that fail validation and return the quarantine records."""
    landing = Landing(spark, data_dir)
    quarantine = create_sandbox(landing).quarantine
    validated_df = validate_fund_bars(parse_bars(landing.tabular_bars))
    quarantine.record(
        tabular.BAR_FEED, validated_df.withColumn("rejection", rejection(validated_df))
    )
    return quarantine.of(tabular.BAR_FEED).drop("job", "pos")


def validated_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily premium to NAV directly from the feed rows that pass all quality rules."""
    landing = Landing(spark, data_dir)
    bars_df = parse_fund_bars(landing.tabular_bars)
    return tabular.compute_validated_premiums(
        create_sandbox(landing), bars_df, landing.nav_pages
    )


def decode_kline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all quote payloads into a materialized table of typed, uncleaned bars with lineage columns."""
    bars_df = decode_bars(Landing(spark, data_dir).quotes)
    return materialize(
        bars_df.select(
            "seq", "pos", "code", "fq_type", "date", *PRICE_COLUMNS, "volume"
        )
    )


def decode_nav_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all NAV pages into a materialized table of typed, uncleaned rows with lineage columns."""
    navs_df = extract_nav_rows(Landing(spark, data_dir).nav_pages)
    return materialize(navs_df.select("seq", "pos", "code", "date", "nav", "acc_nav"))


def _run_last_daily_update(warehouse: Warehouse, landing: Landing) -> None:
    run_date = landing.quotes.agg(F.max("end_date")).first()[0] or date.today()
    run_daily_update(
        warehouse,
        landing,
        run_date,
        f"{warehouse.root}/export",
        Scope(start_from_listings=True),
    )


def _prepare_daily_sandbox(
    landing: Landing, responses_df: DataFrame, *snapshot_tables: str
) -> tuple[Warehouse, TradeDays, DataFrame]:
    """Return a sandbox warehouse, the trading days with daily requests in `responses_df`, and the stored fund codes."""
    warehouse, days, funds_df = run_in_parallel(
        landing.spark,
        lambda: create_sandbox(landing, *snapshot_tables),
        lambda: TradeDays.among(get_requested_dates(responses_df), landing.calendar),
        lambda: materialize(fetchable_codes(landing.stored_bars)),
    )
    return warehouse, days, funds_df


def _latest_staged_bars(landing: Landing) -> DataFrame:
    return latest(landing.staged_bars, ETF_DAILY.keys, REPLAY_ORDER).select(
        *ETF_DAILY.columns
    )


def _run_log_with_sizes(warehouse: Warehouse) -> DataFrame:
    sizes_df = profile_tables(warehouse.read_all()).withColumnsRenamed(
        {"record_count": "table_rows", "symbol_count": "symbols"}
    )
    return warehouse.run_log.read().join(sizes_df, "table_name")
