"""Storage layer: the six warehouse tables, their operational metadata and the export."""

from fundlake.warehouse.export import Export, ExportFolder
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.lock import WarehouseBusy
from fundlake.warehouse.store import Warehouse, WriteFailed

__all__ = [
    "Export",
    "ExportFolder",
    "Layout",
    "Warehouse",
    "WarehouseBusy",
    "WriteFailed",
]
