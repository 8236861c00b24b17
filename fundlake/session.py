"""Spark session configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Lets tables that are bucketed by symbol join on date and symbol without a shuffle.
CO_PARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Each Arrow batch sent to Python has several off-heap copies, so Spark's 64 MB default is too large.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}

# A cluster may not have all its cores yet when the first table is opened.
MIN_LISTING_TASKS = 16

# These settings only improve performance or readability. They do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, listing a directory is faster than launching a job. Opening an output file also
# costs more than writing its data, so small shuffles should still use every core.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("fundlake").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply performance or memory settings without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing tasks. Spark's default of one task per directory costs far more than the listing itself."""
    num_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    set_conf_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def submit_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Submit a Spark action from a background thread that inherits the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    futures = [submit_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_file_task_count(spark: SparkSession) -> int:
    """Return the task count for a file-per-symbol directory. A default scan would launch a task every few files."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from its file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@cache
def parsed_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameter or report rows that can be read without a Python worker."""
    struct = parsed_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
