"""Initialize a warehouse from a snapshot of another warehouse."""

from __future__ import annotations

from fundlake.operators.worklists import distinct_codes
from fundlake.plans.loading import store_premiums
from fundlake.plans.metadata import load_metadata
from fundlake.scratch import ScratchDir
from fundlake.session import estimated_bytes, run_in_parallel
from fundlake.sources.landing import Landing
from fundlake.warehouse.export import Export
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.store import Warehouse

SNAPSHOT_TABLES = ("stored_bars", "stored_nav", "staged_bars", "progress_ledger")


def import_snapshot(warehouse: Warehouse, landing: Landing, *table_names: str) -> None:
    """Import the given `SNAPSHOT_TABLES` as is, without revalidating them.

    If the warehouse has no layout yet, one is derived from the snapshot's bars.
    """
    if "stored_bars" in table_names:
        _plan_layout(warehouse, landing)
    importers = {
        "stored_bars": lambda: warehouse.bars.fill(landing.stored_bars),
        "stored_nav": lambda: warehouse.navs.fill(landing.stored_nav),
        "staged_bars": lambda: warehouse.staging(warehouse.bars).add(
            landing.staged_bars
        ),
        "progress_ledger": lambda: warehouse.ledger.append(landing.ledger),
    }
    run_in_parallel(warehouse.spark, *(importers[name] for name in table_names))


def create_sandbox(landing: Landing, *table_names: str) -> Warehouse:
    """Create a temporary warehouse seeded with the given snapshot tables, for trial runs of a job."""
    warehouse = Warehouse(landing.spark, ScratchDir(landing.spark).path)
    import_snapshot(warehouse, landing, *table_names)
    return warehouse


def create_partitioned_sandbox(landing: Landing, *table_names: str) -> Warehouse:
    """Create a sandbox with the code ranges and buckets of a backfilled warehouse, regardless of snapshot size."""
    warehouse = create_sandbox(landing)
    bars = landing.read("stored_bars")
    layout = Layout.fitted(distinct_codes(bars), estimated_bytes(bars))
    warehouse.plan_layout(lambda: Layout(layout.cuts, max(layout.buckets, 1)))
    import_snapshot(warehouse, landing, *table_names)
    return warehouse


def create_exported_sandbox(landing: Landing) -> tuple[Warehouse, Export]:
    """Create and export a sandbox with the stored bars and NAVs, their premiums and the metadata dimension."""
    warehouse = create_sandbox(landing)
    _plan_layout(warehouse, landing)
    run_in_parallel(
        landing.spark,
        lambda: import_snapshot(warehouse, landing, "stored_bars", "stored_nav"),
        lambda: store_premiums(warehouse, landing.stored_bars, landing.stored_nav),
        lambda: load_metadata(warehouse, landing),
    )
    export = Export(warehouse, f"{warehouse.root}/export")
    export.write_all()
    return warehouse, export


def _plan_layout(warehouse: Warehouse, landing: Landing) -> None:
    bars = landing.read("stored_bars")
    warehouse.plan_layout(lambda: Layout.for_bars(bars))
