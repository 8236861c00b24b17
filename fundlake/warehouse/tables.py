"""Keyed tables on plain Parquet. An upsert rewrites only the partitions in which a value changes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.counting import materialize_with_counts
from fundlake.functions.dates import format_month_key, in_dates, in_date_range
from fundlake.schemas import TableSpec
from fundlake.scratch import ScratchDir
from fundlake.session import run_in_parallel, parsed_schema
from fundlake.warehouse.folders import CODE_RANGE_COLUMN, TableFolder
from fundlake.warehouse.layout import SMALL_FILE_BYTES

# Rows written per date. A table without dates has the single key None.
WriteCounts = Counter[date | None]

# The min and max symbol of the existing rows that a batch may replace, or None if all its keys are new.
SymbolOverlap = tuple[str, str] | None
ANY_SYMBOL: SymbolOverlap = ("", "\U0010ffff")


class _UpsertEffect(NamedTuple):
    """Per-partition flags for whether a batch has new keys, existing keys, and existing keys with changed values."""

    adds: bool
    repeats: bool
    changes: bool


class Table(ABC):
    """Base class for fact and dimension tables. Partition columns are hidden from readers."""

    # The top-level partition column, the SQL expression that derives it, and its value for an empty table.
    partitioning: tuple[str, str, str]

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        self.folder = TableFolder(spark, spec, path, *self.partitioning)

    @property
    def name(self) -> str:
        return self.spec.name

    def create(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        return self.folder.create()

    def read(self) -> DataFrame:
        return self.folder.read()

    def stored_schema(self) -> StructType:
        """Return the schema stored in the Parquet files."""
        return self.spark.read.parquet(self.path).drop(*self.folder.levels).schema

    def insert(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self.folder.append(df)

    def fill(self, df: DataFrame) -> None:
        """Bulk load `df`: insert in a single pass if the table does not exist yet, otherwise upsert."""
        if self.folder.partitions():
            self.upsert(df)
        else:
            self.insert(df)

    def save_batch(
        self, df: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, WriteCounts]:
        """Materialize `df` for `upsert`, checking for null keys and counting rows per date in the same pass."""
        materialized_df, counts, totals = materialize_with_counts(
            df, scratch, [self._date()], self._keyless()
        )
        self._refuse_if(totals["keyless"])
        return materialized_df, Counter(
            {day: count for (day,), count in counts.items()}
        )

    @abstractmethod
    def upsert(
        self,
        df: DataFrame,
        counted: WriteCounts | None = None,
        overlap: SymbolOverlap = ANY_SYMBOL,
    ) -> WriteCounts:
        """Replace whole rows by key and insert new keys. `df` must have unique keys and is scanned more than once.

        Callers that have already validated the keys can pass per-date row counts as `counted` to skip one scan.
        An `overlap` within one code range skips another. If `overlap` is None, the table is not read at all.
        """

    def _count(self, df: DataFrame) -> WriteCounts:
        daily_stats = (
            df.groupBy(self._date()).agg(F.count("*"), self._keyless()).collect()
        )
        self._refuse_if(any(has_null_keys for *_, has_null_keys in daily_stats))
        return Counter({day: count for day, count, _ in daily_stats})

    def _date(self) -> Column:
        return F.col("date") if "date" in self.spec.keys else F.lit(None).cast("date")

    def _keyless(self) -> Column:
        return F.expr(
            f"bool_or({' OR '.join(f'{key} IS NULL' for key in self.spec.keys)}) AS keyless"
        )

    def _refuse_if(self, has_null_keys: bool) -> None:
        if has_null_keys:
            raise ValueError(
                f"Rows for {self.name} must have a {' and a '.join(self.spec.keys)}."
            )

    def _compared(self, existing_df: DataFrame, df: DataFrame) -> DataFrame:
        """Flag each row of `df` with whether its key `is_new` and whether it `differs` from the existing row."""
        keys = list(self.spec.keys)
        row_struct = f"struct({', '.join(self.spec.columns)})"
        joined_df = self._conformed(df).join(
            existing_df.selectExpr(*keys, f"{row_struct} AS stored"), keys, "left"
        )
        return joined_df.selectExpr(
            "*", "stored IS NULL AS is_new", f"{row_struct} <> stored AS differs"
        )

    def _replacing(self, existing_df: DataFrame, df: DataFrame) -> DataFrame:
        return existing_df.join(df, list(self.spec.keys), "left_anti").unionByName(
            self._conformed(df)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(parsed_schema(self.spec.schema))


class FactTable(Table):
    """A fact table partitioned by month and code range, with each file sorted by symbol and date.

    Reads and writes are pruned to the relevant partitions.
    """

    partitioning = ("month", "date_format(date, 'yyyy-MM')", "0000-00")

    def month_versions(self, months: Collection[str] | None = None) -> dict[str, str]:
        """Return a digest of each month's file names, computed on the executors. Every write creates new names."""
        digest = F.expr("concat_ws('-', month, count(*), hex(bit_xor(xxhash64(path))))")
        files_df = self.folder.files(
            None if months is None else self.folder.partitions(months)
        )
        return dict(files_df.groupBy("month").agg(digest).collect())

    def read_months(self, months: set[str]) -> DataFrame:
        return self.folder.read(self.folder.partitions(months))

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self.read_months(_months(days)).filter(in_dates("date", days))

    def read_around(self, days: Collection[date]) -> DataFrame:
        """Read `days` and possibly other dates in the same months. This avoids a long IN list before a join."""
        return self.read_months(_months(days)).filter(_date_range_filter(days))

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the dates and symbols in `keys` map to."""
        return self.folder.read(self._partitions_near(keys))

    def read_onward(self, keys: DataFrame) -> DataFrame:
        """Like `read_near`, but also read all later months of the same code ranges to cover each key's later rows."""
        range_starts_df = keys.groupBy(self.folder.layout.range_of_symbol()).agg(
            F.min(self.folder.partition_of_row())
        )
        # A partition name is the month followed by the code range, if the layout has ranges.
        first_by_range = {
            first.partition("/")[2]: first for _, first in range_starts_df.collect()
        }
        candidates = (
            (name, first_by_range.get(name.partition("/")[2]))
            for name in self.folder.partitions()
        )
        return self.folder.read(
            {name for name, first in candidates if first and name >= first}
        )

    def read_spans(self, spans_df: DataFrame) -> DataFrame:
        """Read every code range that overlaps any `low` to `high` symbol interval in `spans_df`."""
        layout = self.folder.layout
        bounds = (
            spans_df.select(*map(layout.range_of_symbol, ("low", "high")))
            .distinct()
            .collect()
        )
        ranges = {
            name for low, high in bounds for name in layout.ranges_between(low, high)
        }
        return self.folder.read(self.folder.partitions(ranges=ranges))

    def read_range(
        self, start: date, end: date | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read rows from `start` (inclusive) to `end` (exclusive), so that adjacent ranges do not overlap."""
        last = end - timedelta(days=1) if end else date.max
        return (
            self.folder.read(self._between(start, last))
            .filter(in_date_range("date", start, last))
            .select(*columns)
        )

    @contextmanager
    def read_symbols(self, symbols: Collection[str]) -> Iterator[DataFrame]:
        """Yield the full history of a few symbols. The DataFrame is valid only inside the `with` block.

        Only the matching code ranges are listed and only the matching buckets opened. The filter is pushed down to
        Parquet, which skips row groups by dictionary or Bloom filter, and pages by their min and max symbol.
        """
        layout = self.folder.layout
        symbol_filter = F.col("symbol").isin(sorted(symbols))
        ranges = {
            name for symbol in symbols for name in layout.ranges_between(symbol, symbol)
        }
        partitions = self.folder.partitions(ranges=ranges)
        if not layout.buckets:
            yield self.folder.read(partitions).filter(symbol_filter)
            return
        with self.folder.read_bucketed(partitions) as df:
            yield df.filter(symbol_filter).select(*self.spec.columns)

    @contextmanager
    def read_beside(
        self, other: FactTable, start: date = date.min
    ) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
        """Yield both tables from `start` on as pairs of slices covering the same symbols, valid in the `with` block.

        If the tables share a bucketed layout, there is one pair per code range, allowing a bucketed join without a
        shuffle. A single join of the full tables would have only as many tasks as one range has buckets.
        """
        layout = self.folder.layout
        if not layout.buckets or layout != other.folder.layout:
            yield [(self.read_range(start), other.read_range(start))]
            return
        in_period = in_date_range("date", start, date.max)
        predicates = (
            [in_period & (F.col(CODE_RANGE_COLUMN) == name) for name in layout.ranges]
            if layout.cuts
            else [in_period]
        )
        with (
            self.folder.read_bucketed(self._between(start, date.max)) as left_df,
            other.folder.read_bucketed(other._between(start, date.max)) as right_df,
        ):
            yield [
                (left_df.filter(predicate), right_df.filter(predicate))
                for predicate in predicates
            ]

    def upsert(
        self,
        df: DataFrame,
        counted: WriteCounts | None = None,
        overlap: SymbolOverlap = ANY_SYMBOL,
        all_differ: bool = False,
    ) -> WriteCounts:
        """Upsert `df`. Set `all_differ` to skip change detection when every row is known to have changed."""
        counts = self._count(df) if counted is None else counted
        if counts and all_differ:
            self.folder.overwrite(
                self._replacing(self.folder.read(self._rivals(df, counts, overlap)), df)
            )
        else:
            self._combine(df, counts, overlap, self._replacing)
        return counts

    def merge(
        self,
        df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        counted: WriteCounts | None = None,
    ) -> WriteCounts:
        """Like `upsert`, but `resolve` picks between the existing and the incoming row for each key."""
        counts = self._count(df) if counted is None else counted
        self._combine(
            df,
            counts,
            ANY_SYMBOL,
            lambda old, new: resolve(old.unionByName(self._conformed(new))),
        )
        return counts

    def revise(self, df: DataFrame, withdrawn: DataFrame) -> WriteCounts:
        """Delete the keys in `withdrawn` and upsert `df`, rewriting each partition at most once."""
        keys = list(self.spec.keys)
        counts, with_deletes = run_in_parallel(
            self.spark,
            lambda: self._count(df),
            lambda: self._partitions_holding(withdrawn),
        )

        def apply_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self._replacing(
                existing_df.join(withdrawn, keys, "left_anti"), new_df
            )

        emptied = with_deletes and with_deletes - self._partitions_of(
            apply_changes(self.folder.read(with_deletes), df)
        )
        self._combine(df, counts, ANY_SYMBOL, apply_changes, with_deletes)
        for partition in emptied:
            self.folder.clear(partition)
        return counts

    def compact(self, months: Collection[str] | None = None) -> set[str]:
        """Compact and sort the partitions in `months` (default all) with too many small files, and return their names.

        One small file per bucket is allowed, so a partition produced by a single write is skipped.
        """
        small_files_df = self.folder.files(self.folder.partitions(months)).filter(
            F.col("length") < SMALL_FILE_BYTES
        )
        fragmented_df = (
            small_files_df.groupBy("partition")
            .count()
            .filter(F.col("count") > max(self.folder.layout.buckets, 1))
        )
        if to_compact := {name for name, _ in fragmented_df.collect()}:
            self.folder.overwrite(self.folder.read(to_compact))
        return to_compact

    def _combine(
        self,
        df: DataFrame,
        days: Collection[date],
        overlap: SymbolOverlap,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        also_rewrite: Iterable[str] = (),
    ) -> None:
        """Rewrite the partitions where `df` changes an existing row, and only append new keys to the others.

        Detecting changes first keeps a daily load, a new fund's backfill or a rerun from rewriting the table.
        Existing rows outside `overlap` are excluded from all joins.
        """
        folder = self.folder
        candidates = self._rivals(df, days, overlap)
        writes = []
        in_overlap = _in_overlap(overlap)
        effects = (
            self._effects(
                folder.read(candidates).filter(_date_range_filter(days) & in_overlap),
                df,
            )
            if candidates
            else {}
        )
        to_rewrite = {name for name, effect in effects.items() if effect.changes}.union(
            also_rewrite
        )
        if to_rewrite:
            existing_df = folder.read(to_rewrite)
            merged_df = merge_fn(
                existing_df.filter(in_overlap), self._inside(df, to_rewrite)
            )
            writes.append(
                partial(
                    folder.overwrite,
                    merged_df.unionByName(existing_df.filter(~in_overlap)),
                )
            )
        if (
            to_append := {name for name, effect in effects.items() if effect.adds}
            - to_rewrite
        ):
            overlap_df = folder.read(
                {name for name in to_append if effects[name].repeats}
            ).filter(in_overlap)
            writes.append(
                partial(
                    self.insert,
                    self._inside(df, to_append).join(
                        overlap_df, [*self.spec.keys], "left_anti"
                    ),
                )
            )
        elif days and not candidates:
            writes.append(partial(self.insert, df))
        run_in_parallel(self.spark, *writes)

    def _rivals(
        self, df: DataFrame, days: Collection[date], overlap: SymbolOverlap
    ) -> set[str]:
        """Return existing partitions that may hold a key of `df`. The batch is cheaper to scan than a code range."""
        ranges = self.folder.layout.ranges_between(*overlap) if overlap else []
        candidates = self.folder.partitions(_months(days), ranges) if ranges else set()
        return (
            candidates & self._partitions_of(df)
            if candidates and len(ranges) > 1
            else candidates
        )

    def _effects(
        self, existing_df: DataFrame, df: DataFrame
    ) -> dict[str, _UpsertEffect]:
        by_partition = self._compared(existing_df, df).groupBy(
            self.folder.partition_of_row()
        )
        effects_df = by_partition.agg(
            *map(
                F.expr,
                ("bool_or(is_new)", "bool_or(NOT is_new)", "count_if(differs) > 0"),
            )
        )
        return {name: _UpsertEffect(*effect) for name, *effect in effects_df.collect()}

    def _partitions_holding(self, df: DataFrame) -> set[str]:
        """Return the partitions that contain at least one key of `df`."""
        candidates = self._partitions_near(df)
        return candidates and self._partitions_of(
            self.folder.read(candidates).join(df, list(self.spec.keys), "left_semi")
        )

    def _partitions_near(self, df: DataFrame) -> set[str]:
        existing = self.folder.partitions()
        return existing and existing & self._partitions_of(df)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in df.select(self.folder.partition_of_row())
            .distinct()
            .collect()
        }

    def _inside(self, df: DataFrame, partitions: set[str]) -> DataFrame:
        return df.filter(self.folder.partition_of_row().isin(sorted(partitions)))

    def _between(self, first: date, last: date) -> set[str]:
        low, high = (f"month={format_month_key(day)}" for day in (first, last))
        return {
            name
            for name in self.folder.partitions()
            if low <= name.split("/")[0] <= high
        }


class DimensionTable(Table):
    """A dimension table with one row per fund. It uses a single partition so that only complete data is swapped in."""

    partitioning = ("version", "'current'", "current")

    def upsert(
        self,
        df: DataFrame,
        counted: WriteCounts | None = None,
        overlap: SymbolOverlap = ANY_SYMBOL,
    ) -> WriteCounts:
        counts = self._count(df) if counted is None else counted
        if (
            counts
            and not self._compared(self.read(), df)
            .filter("is_new OR differs")
            .isEmpty()
        ):
            self.folder.overwrite(self._replacing(self.read(), df))
        return counts


def _months(days: Iterable[date]) -> set[str]:
    return {format_month_key(day) for day in days}


def _in_overlap(overlap: SymbolOverlap) -> Column:
    """Build a predicate for the rows a batch may replace. It is never null, so its negation matches all other rows."""
    if overlap in (None, ANY_SYMBOL):
        return F.lit(overlap is not None)
    return F.col("symbol").isNotNull() & F.col("symbol").between(*overlap)


def _date_range_filter(days: Collection[date]) -> Column:
    return in_date_range(
        "date", min(days, default=date.max), max(days, default=date.min)
    )
