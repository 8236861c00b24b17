"""Load the fund dimension (SCD Type 1) and its listing history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.versions import latest
from fundlake.plans.loading import load_rows
from fundlake.plans.outcome import JobReport, log_report
from fundlake.schemas import TableSpec
from fundlake.sources.classification import with_category
from fundlake.sources.landing import Landing
from fundlake.sources.listings import (
    FUND_CODE_PREFIXES,
    get_latest_listings,
    parse_fund_listings,
)
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import DimensionTable

LISTING_HISTORY = TableSpec(
    "listing_history",
    "symbol string, valid_from date, valid_to date, name string, delist_date date",
    keys=("symbol", "valid_from"),
)


def load_metadata(
    warehouse: Warehouse,
    landing: Landing,
    prefixes: Sequence[str] = FUND_CODE_PREFIXES,
    required: bool = True,
) -> JobReport:
    """Upsert every listed fund with its category. If `required` is set, an empty result is reported as a failure."""
    funds = with_category(
        get_latest_listings(landing.listings, prefixes), landing.classification
    )
    report = load_rows(warehouse, warehouse.metadata, funds)
    if required and not report.record_count:
        report = replace(report, error="The listings hold no fund.")
    return log_report(report)


def listing_versions(listings: DataFrame) -> DataFrame:
    """Collapse a fund's consecutive snapshots with the same name and delisting date into one SCD Type 2 row.

    `valid_to` is the next version's `valid_from`, and null for the current version.
    """
    snapshots = latest(
        parse_fund_listings(listings),
        ["symbol", "snapshot_date"],
        ["seq"],
        ["name", "delist_date"],
    )
    symbol_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    tracked_attrs = F.struct("name", "delist_date")
    changes = snapshots.withColumn(
        "unchanged", F.lag(tracked_attrs).over(symbol_window).eqNullSafe(tracked_attrs)
    ).filter("NOT unchanged")
    validity_cols = {
        "valid_from": F.col("snapshot_date"),
        "valid_to": F.lead("snapshot_date").over(symbol_window),
    }
    return changes.withColumns(validity_cols).select(*LISTING_HISTORY.columns)


def write_listing_history(warehouse: Warehouse, landing: Landing) -> DimensionTable:
    """Rebuild the `listing_history` table from all snapshots."""
    table = DimensionTable(
        warehouse.spark, LISTING_HISTORY, f"{warehouse.root}/{LISTING_HISTORY.name}"
    )
    table.folder.overwrite(listing_versions(landing.listings))
    return table
