"""Repartitioning of small feeds so that decoding uses every core."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundlake.session import estimated_bytes

# Below this many compressed bytes per core, a scan's row groups cannot be distributed evenly.
_EVEN_SCAN_BYTES_PER_CORE = 4 * 2**20


def repartition_if_small(feed: DataFrame) -> DataFrame:
    """Repartition a small feed across all cores. Large and streaming feeds are returned unchanged.

    Spark splits scans by compressed size, so a single task can receive a few megabytes of text
    that take seconds to decode.
    """
    if feed.isStreaming:
        return feed
    num_cores = feed.sparkSession.sparkContext.defaultParallelism
    return (
        feed.repartition(num_cores, "seq")
        if estimated_bytes(feed) < num_cores * _EVEN_SCAN_BYTES_PER_CORE
        else feed
    )
