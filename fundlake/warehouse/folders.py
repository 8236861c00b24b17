"""A table's directory: its partitions, its single write path, and the catalog tables kept in sync with it.

Partitions are replaced through Spark's dynamic partition overwrite: tasks write to a staging directory, and the
affected partitions are swapped in once all tasks have succeeded. A lost executor or a failed job therefore never
leaves a partition partially written. A directory must have only one writer at a time.

Three small metadata files are stored alongside the partitions: `_layout.json`, `_names` and `_version`.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.files import BINARY_FILE_SCHEMA, TempPath, StoragePath
from fundlake.schemas import TableSpec
from fundlake.session import (
    CO_PARTITION_SETTINGS,
    create_local_df,
    parsed_schema,
    set_conf_defaults,
)
from fundlake.warehouse.external import ExternalTable
from fundlake.warehouse.layout import (
    SYMBOL_BLOOM_FILTER_OPTIONS,
    Layout,
    isolated_commit_options,
)

CODE_RANGE_COLUMN = "codes"


class TableFolder:
    """Parquet files under `path`, partitioned by `partition_column`.

    If the layout has code ranges, `CODE_RANGE_COLUMN` is a second partition column. `value` is the SQL expression
    for a row's `partition_column`, and `placeholder_value` names the partition that holds the schema of an empty
    table. A partition is identified by its relative path, such as `month=2026-03/codes=510300`.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        partition_column: str,
        value: str,
        placeholder_value: str,
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._path = path
        self._level = partition_column
        self._value = value
        self._empty_partition = f"{partition_column}={placeholder_value}"
        self._layout: Layout | None = None
        self._turn = threading.Lock()

    @property
    def layout(self) -> Layout:
        if self._layout is None and (layout_json := self._note("_layout.json")):
            self._layout = Layout.from_json(layout_json)
        return self._layout or Layout()

    @property
    def levels(self) -> list[str]:
        return [self._level, CODE_RANGE_COLUMN] if self.layout.cuts else [self._level]

    def is_laid_out(self) -> bool:
        """Return whether the layout is fixed, because one was set or the table already has data."""
        top_level_partitions = {
            partition.split("/")[0] for partition in self.partitions()
        }
        return bool(
            top_level_partitions - {self._empty_partition} or self._note("_layout.json")
        )

    def lay_out(self, layout: Layout) -> None:
        """Set the layout. Changing the layout of a populated table requires an export and a restore."""
        if self.is_laid_out():
            raise ValueError(f"The layout of {self._path} is fixed already.")
        was_created = bool(self.partitions())
        if was_created:
            # The schema placeholder file must be at the same partition depth as future data files.
            self._overwrite_with_nothing(self._empty_partition)
        self._file("_layout.json").write_text(layout.to_json())
        for table in self._named():
            table.drop()
            table.declare(self._spec.schema, self.levels)
        if was_created:
            self._write_schema()

    def create(self) -> bool:
        if self.partitions():
            return False
        self._write_schema()
        return True

    def recover(self) -> None:
        """Recover partitions that a killed run deleted but had not yet replaced, then sync the catalog tables.

        Spark marks its staging directory with `_SUCCESS` once the new partitions in it are complete.
        """
        for success_marker in StoragePath(self._spark, self._path).children(
            ".spark-staging-*/_SUCCESS"
        ):
            staging_dir = success_marker.removesuffix("/_SUCCESS")
            for partition in (
                set(self._file(staging_dir).children(self._pattern()))
                - self.partitions()
            ):
                with self._changing():
                    self._file(f"{staging_dir}/{partition}").move_to(
                        self._file(partition)
                    )
        self._update_names()

    def version(self) -> str | None:
        """Return a token that is replaced before every write, so an unchanged token means none has started since."""
        return self._note("_version") or None

    def is_writable(self) -> bool:
        """Attempt a small write to distinguish a storage outage from a data error."""
        probe = TempPath(self._spark, self._path, "_probe")
        try:
            probe.write_text("")
            probe.remove()
        except Py4JJavaError:
            return False
        return True

    def partitions(
        self,
        values: Collection[str] | None = None,
        ranges: Collection[str] | None = None,
    ) -> set[str]:
        """List the stored partitions, optionally filtered by first-level `values` and second-level code `ranges`."""
        filters = {self._level: values, CODE_RANGE_COLUMN: ranges}

        def matches_filters(partition: str) -> bool:
            partition_spec = (segment.split("=", 1) for segment in partition.split("/"))
            return all(
                filters[column] is None or value in filters[column]
                for column, value in partition_spec
            )

        return set(
            filter(
                matches_filters,
                StoragePath(self._spark, self._path).children(self._pattern()),
            )
        )

    def partition_of_row(self) -> Column:
        return _partition_name(self._placement())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given stored partitions, or all by default. Files in other partitions are not listed."""
        return self._scan("parquet", self._spec.schema, partitions).drop(*self.levels)

    def files(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the `path`, `length`, `partition` and partition columns of the files that `read` would open."""
        partition_name = _partition_name(
            {column: F.col(column) for column in self.levels}
        ).alias("partition")
        return self._scan("binaryFile", BINARY_FILE_SCHEMA, partitions).select(
            "path", "length", partition_name, *self.levels
        )

    @contextmanager
    def read_bucketed(self, partitions: Collection[str]) -> Iterator[DataFrame]:
        """Like `read`, but bucket-aware and keeping the partition columns. Only valid inside the `with` block."""
        set_conf_defaults(self._spark, CO_PARTITION_SETTINGS)
        with self._bucketed_table() as table:
            table.update(
                [
                    name
                    for name in partitions
                    if not name.startswith(self._empty_partition)
                ]
            )
            yield self._spark.table(table.name)

    def append(self, df: DataFrame) -> None:
        self._write(df, "append", isolated_commit_options())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in `df`."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def clear(self, partition: str) -> None:
        """Truncate a partition. `overwrite` cannot do this, as it skips partitions with no incoming rows."""
        if not self._file(self._empty_partition).exists():
            self._write_schema()
        with self._changing():
            self._overwrite_with_nothing(partition)

    def add_name(self, name: str) -> None:
        """Register the directory as an external table. All subsequent writers keep the catalog entry in sync."""
        table = ExternalTable(self._spark, name, self._path)
        registered_names = self._note("_names").splitlines()
        if not table.is_declared():
            # Omit bucketing, as the bucket count would limit the parallelism of user queries.
            table.declare(self._spec.schema, self.levels)
        if name not in registered_names:
            self._file("_names").write_text("\n".join([*registered_names, name]))
        table.update(self.partitions())

    def drop_names(self) -> None:
        for table in self._named():
            table.drop()
        self._file("_names").write_text("")

    def _scan(
        self, file_format: str, schema: str, partitions: Collection[str] | None
    ) -> DataFrame:
        paths = (
            [self._path]
            if partitions is None
            else [f"{self._path}/{name}" for name in sorted(partitions)]
        )
        schema = ", ".join([schema, *(f"{column} string" for column in self.levels)])
        if not paths or not StoragePath(self._spark, self._path).exists():
            return create_local_df(self._spark, [], schema)
        return self._spark.read.load(paths, file_format, schema, basePath=self._path)

    def _write(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        partition_cols = self._placement()
        num_buckets = self.layout.buckets
        output_df = df.to(parsed_schema(self._spec.schema)).withColumns(partition_cols)
        # Unlike a repartition, a rebalance splits a large partition across tasks and files.
        with self._changing():
            if num_buckets:
                bucket_id = F.expr(f"pmod(hash(symbol), {num_buckets})")
                rebalanced_df = (
                    output_df.withColumn("bucket", bucket_id)
                    .hint("rebalance", *partition_cols, "bucket")
                    .drop("bucket")
                )
                with self._bucketed_table(
                    SYMBOL_BLOOM_FILTER_OPTIONS | dict(options)
                ) as table:
                    rebalanced_df.write.mode(mode).insertInto(table.name)
            else:
                sort_cols = sorted(self._spec.keys, key=lambda key: key == "date")
                rebalanced_df = output_df.hint(
                    "rebalance", *partition_cols
                ).sortWithinPartitions(*partition_cols, *sort_cols)
                rebalanced_df.write.options(
                    **SYMBOL_BLOOM_FILTER_OPTIONS, **options
                ).parquet(self._path, mode, list(partition_cols))

    def _write_schema(self) -> None:
        """Write a zero-row placeholder file so any Parquet reader can infer the schema of an empty table."""
        first_range = (
            f"/{CODE_RANGE_COLUMN}={self.layout.ranges[0]}" if self.layout.cuts else ""
        )
        with self._changing():
            self._nothing().write.parquet(
                f"{self._path}/{self._empty_partition}{first_range}", "append"
            )

    def _overwrite_with_nothing(self, partition: str) -> None:
        """Truncate with an empty partitioned write, as an unpartitioned one would leave a file with no bucket ID."""
        writer = (
            self._nothing()
            .withColumn(CODE_RANGE_COLUMN, F.lit(""))
            .write.option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{self._path}/{partition}", "overwrite", CODE_RANGE_COLUMN)

    @contextmanager
    def _bucketed_table(
        self, options: Mapping[str, str] | None = None
    ) -> Iterator[ExternalTable]:
        """Temporarily register the directory as a table, since Spark only supports bucketing through its catalog."""
        table = ExternalTable(self._spark, f"fundlake_{uuid.uuid4().hex}", self._path)
        table.declare(self._spec.schema, self.levels, self.layout.buckets, options)
        try:
            yield table
        finally:
            table.drop()

    @contextmanager
    def _changing(self) -> Iterator[None]:
        with self._turn:
            self._file("_version").write_text(uuid.uuid4().hex)
        yield
        self._update_names()

    def _update_names(self) -> None:
        with self._turn:
            for table in self._named():
                table.update(self.partitions())

    def _named(self) -> list[ExternalTable]:
        """Return the tables listed in `_names` that exist in this session's catalog."""
        tables = (
            ExternalTable(self._spark, name, self._path)
            for name in self._note("_names").splitlines()
        )
        return [table for table in tables if table.is_declared()]

    def _placement(self) -> dict[str, Column]:
        return dict(
            zip(self.levels, (F.expr(self._value), self.layout.range_of_symbol()))
        )

    def _pattern(self) -> str:
        return "/".join(f"{column}=*" for column in self.levels)

    def _nothing(self) -> DataFrame:
        return create_local_df(self._spark, [], self._spec.schema)

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/{name}")

    def _note(self, name: str) -> str:
        file = self._file(name)
        return file.read_text() if file.exists() else ""


def _partition_name(partition_values: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{column}="), value)
            for column, value in partition_values.items()
        ),
    )
