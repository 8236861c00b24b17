"""Table partitioning and bucketing, and writer options shared across the warehouse.

    etf_daily/month=2026-03/codes=510300/part-*_00002.parquet

Month partitions limit the data touched by daily loads and date-filtered queries. Code ranges do the same for
per-fund work, such as a backfill commit or an export of a few symbols. Buckets subdivide a range by a hash of the
symbol, which lets Spark join identically bucketed tables without a shuffle.
"""

from __future__ import annotations

import json
import math
import secrets
from bisect import bisect_right
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fundlake.functions.symbols import is_raw_code
from fundlake.operators.worklists import distinct_codes
from fundlake.session import estimated_bytes, get_file_task_count

FUNDS_PER_BATCH = 50
MAX_RANGES = 16

# Each range has a file per month. Below this size, the file overhead outweighs the gain from partition pruning.
MIN_PARTITION_BYTES = 2**20

# Assumed history length when the months have not been counted.
TYPICAL_HISTORY_MONTHS = 120

# Over ten years, a bucket of this size yields a file of about 35 MB per month.
BUCKET_BYTES = 4 * 2**30

# Files under this size are worth compacting.
SMALL_FILE_BYTES = 8 * 2**20

# A daily file holds each symbol once, so Parquet writes no dictionary that could be used to filter by symbol.
SYMBOL_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#symbol": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#symbol": "10",
    "parquet.bloom.filter.max.bytes": str(2**15),
}

_FIRST_RANGE = "0"


@dataclass(frozen=True)
class Layout:
    """A table's range partitioning and bucketing.

    `cuts` are the codes at which a new range begins. Empty `cuts` disables ranges, and 0 `buckets` disables bucketing.
    """

    cuts: tuple[str, ...] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if (
            self.ranges != sorted(set(self.ranges))
            or not all(map(str.isdecimal, self.cuts))
            or self.buckets < 0
        ):
            raise ValueError(
                "Cuts must be rising strings of digits, and buckets must not be negative."
            )

    @classmethod
    def fitted(
        cls,
        codes_df: DataFrame,
        table_bytes: int,
        batch_size: int = FUNDS_PER_BATCH,
        max_ranges: int = MAX_RANGES,
    ) -> Layout:
        """Split the codes into equal, batch-aligned ranges and derive the bucket count from `table_bytes`."""
        if max_ranges < 2:
            return cls()
        # Safe to collect: there are at most a million six-digit codes.
        sorted_codes = sorted(
            codes_df.select("code")
            .filter(is_raw_code("code"))
            .distinct()
            .toArrow()["code"]
            .to_pylist()
        )
        range_size = batch_size * max(
            math.ceil(len(sorted_codes) / (batch_size * max_ranges)), 1
        )
        boundaries = tuple(sorted_codes[range_size::range_size])
        return (
            cls(boundaries, table_bytes // (BUCKET_BYTES * (len(boundaries) + 1)) + 1)
            if boundaries
            else cls()
        )

    @classmethod
    def for_import(
        cls,
        codes_df: DataFrame,
        table_bytes: int,
        num_months: int = TYPICAL_HISTORY_MONTHS,
    ) -> Layout:
        """Choose a layout for a single-pass load, capping the range count to avoid undersized partitions.

        A backfill needs no such cap, since it writes separate files for each commit anyway.
        """
        range_limit = table_bytes // (max(num_months, 1) * MIN_PARTITION_BYTES)
        return cls.fitted(
            codes_df, table_bytes, max_ranges=min(range_limit, MAX_RANGES)
        )

    @classmethod
    def for_bars(cls, bars_df: DataFrame) -> Layout:
        """Apply `for_import` to stored bars. Skip the scan if they are too small to fill two ranges of one month."""
        table_bytes = estimated_bytes(bars_df)
        if table_bytes < 2 * MIN_PARTITION_BYTES:
            return cls()
        num_months = bars_df.select(F.trunc("date", "month")).distinct().count()
        return cls.for_import(distinct_codes(bars_df), table_bytes, num_months)

    @classmethod
    def from_json(cls, text: str) -> Layout:
        data = json.loads(text)
        return cls(tuple(data["cuts"]), data["buckets"])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def ranges(self) -> list[str]:
        """The ranges, each named by its first code. The outer ones are unbounded, so every symbol has a range."""
        return [_FIRST_RANGE, *self.cuts]

    def ranges_between(self, low: str, high: str) -> list[str]:
        return self.ranges[
            bisect_right(self.cuts, low) : bisect_right(self.cuts, high) + 1
        ]

    def range_of_symbol(self, column: str = "symbol") -> Column:
        when_clauses = "".join(
            f"WHEN {column} >= '{boundary}' THEN '{boundary}' "
            for boundary in reversed(self.cuts)
        )
        return (
            F.expr(f"CASE {when_clauses}ELSE '{_FIRST_RANGE}' END")
            if when_clauses
            else F.lit(_FIRST_RANGE)
        )


def one_file_per_key(df: DataFrame, key: Column) -> DataFrameWriter:
    """Return a writer that produces one `file_key=<key>/part-*.parquet` file per key, sorted by date.

    An instrument has one row per date, so no file is large. The file count does not depend
    on the task count, which is therefore fixed rather than scaled down for small inputs.
    """
    sort_cols = [name for name in ("date", "symbol") if name in df.columns]
    repartitioned_df = df.withColumn("file_key", key).repartition(
        get_file_task_count(df.sparkSession), "file_key"
    )
    return repartitioned_df.sortWithinPartitions(
        "file_key", *sort_cols
    ).write.partitionBy("file_key")


def isolated_commit_options() -> dict[str, str]:
    """Return the writer option that makes an append commit only its own files.

    By default, all appends to a directory share `_temporary/0` and commit everything in it,
    including output from the completed tasks of an earlier run that was killed.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))}
