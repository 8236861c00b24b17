"""A lease-based lock that prevents concurrent runs from writing to the same warehouse."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fundlake.files import TempPath, StoragePath

LEASE_SECONDS = 300.0


class WarehouseBusy(RuntimeError):
    """Raised when another run holds the warehouse lock."""


@contextmanager
def exclusive_run(
    spark: SparkSession,
    folder: str,
    wait_seconds: float = 0.0,
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Lock the warehouse for a `with` block, or raise `WarehouseBusy` after `wait_seconds`.

    A heartbeat thread renews the holder's lease file. The lease of a killed run expires
    after `lease_seconds` and is then ignored.
    """
    app_id = spark.sparkContext.applicationId
    stop_event = threading.Event()
    lease = _acquire(spark, folder, time.monotonic() + wait_seconds, lease_seconds)

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.write_text(app_id)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.remove()


def _acquire(
    spark: SparkSession, folder: str, deadline: float, lease_seconds: float
) -> TempPath:
    """Write a lease file, then check for other active leases. Racing runs may both back off, but never both proceed."""
    while True:
        lease = TempPath(spark, folder, "run")
        lease.write_text(spark.sparkContext.applicationId)
        renewal_times = StoragePath(spark, folder).child_times()
        now = renewal_times.pop(lease.name)
        active_leases = [
            name
            for name, last_renewed in renewal_times.items()
            if now - last_renewed < lease_seconds
        ]
        if not active_leases:
            return lease
        lease.remove()
        if time.monotonic() >= deadline:
            raise WarehouseBusy(f"Another run holds {folder}/{active_leases[0]}.")
        time.sleep(random.uniform(0.5, 2))
