"""Export for downstream consumers: one Parquet file per table and symbol, plus a manifest.

    <folder>/manifest.json                                  totals per table
    <folder>/manifest_files/etf_daily/part-*.json           row count and digest per file
    <folder>/etf_daily/file_key=514321_SH/part-*.parquet
    <folder>/etf_metadata/file_key=etf_metadata/part-*.parquet

All manifest statistics are computed from the written files.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import islice, product
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.files import StoragePath
from fundlake.functions.symbols import file_key
from fundlake.schemas import TABLES
from fundlake.scratch import ScratchDir, materialize
from fundlake.session import (
    get_file_task_count,
    run_in_parallel,
    limit_listing_parallelism,
)
from fundlake.warehouse.file_index import FileIndex
from fundlake.warehouse.layout import one_file_per_key
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import DimensionTable, FactTable, Table

log = logging.getLogger(__name__)

# Maximum number of changed symbols to push down as a scan filter. Larger sets use an equivalent join on code ranges.
PUSHED_SYMBOLS = 300

# Paths that a completed or interrupted export leaves in a table's data directory and file index directory.
_EXPORT_GLOB = "{file_key=*,_SUCCESS,_temporary,.spark-staging-*}"
_INDEX_GLOB = "{part-*.json,_SUCCESS,_temporary}"

# Stop Hadoop from writing a hidden checksum file next to each local file. The manifest already stores digests.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_STAT_FIELDS = ("record_count", "file_count", "bytes", "version")


@dataclass(frozen=True)
class ExportResult:
    table_name: str
    record_count: int = 0
    file_count: int = 0
    bytes: int = 0
    error: str | None = None
    version: str | None = None

    def __str__(self) -> str:
        outcome = (
            f"FAILED: {self.error}"
            if self.error
            else f"{self.record_count} rows in {self.file_count} files"
        )
        return f"export of {self.table_name}: {outcome}"


class ExportFolder:
    """Read-only view of an export for consumers without warehouse access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        limit_listing_parallelism(spark)
        self._spark = spark
        self._manifest = StoragePath(spark, f"{folder}/manifest.json")
        self.folder = folder

    def manifest(self) -> dict[str, Any]:
        return (
            json.loads(self._manifest.read_text())
            if self._manifest.exists()
            else {"tables": {}}
        )

    def index(self, table_name: str) -> FileIndex:
        return FileIndex(
            self._spark,
            f"{self.folder}/{table_name}",
            f"{self.folder}/manifest_files/{table_name}",
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's exported rows, adding each row's source `file` and `file_key`."""
        reader = self._spark.read.schema(table.spec.schema)
        rows = reader.parquet(f"{self.folder}/{table.name}", recursiveFileLookup=True)
        with_file_info = rows.withColumns(
            {"file": F.col("_metadata.file_path"), "file_key": _file_key(table)}
        )
        return with_file_info.coalesce(get_file_task_count(self._spark))

    def check(self, table_name: str) -> DataFrame:
        """Run `FileIndex.check` on one table, ignoring its index entries if the table is not in the manifest."""
        index = self.index(table_name)
        return index.check(
            index.entries().filter(F.lit(table_name in self.manifest()["tables"]))
        )

    def check_all(self, table_names: Collection[str] | None = None) -> DataFrame:
        """Run `check` on the given tables, or on all tables by default.

        Adds `table_name` and `table_ok`, which is true if all of the table's files passed.
        """
        checks = (
            self.check(table.name).select(F.lit(table.name).alias("table_name"), "*")
            for table in TABLES
        )
        table_filter = (
            F.lit(True)
            if table_names is None
            else F.col("table_name").isin(sorted(table_names))
        )
        files = materialize(reduce(DataFrame.union, checks).filter(table_filter))
        invalid_tables = [
            name
            for (name,) in files.filter("status <> 'ok'")
            .select("table_name")
            .distinct()
            .collect()
        ]
        return files.withColumn("table_ok", ~F.col("table_name").isin(invalid_tables))


class Export(ExportFolder):
    """Writes and maintains a warehouse's export in `folder`."""

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse

    def write_all(self) -> list[ExportResult]:
        """Overwrite the export of every table. Failed tables are reported and omitted from the manifest."""
        return self._replace(self._warehouse.tables, {})

    def write(self, table: Table) -> ExportResult:
        """Overwrite the export of one table."""
        return self._replace([table], {})[0]

    def current_tables(self) -> list[Table]:
        """Return the tables that have not been written since their last export, without listing their files."""
        exported = {
            (name, entry.get("version") or "")
            for name, entry in self.manifest()["tables"].items()
        }
        return [
            table
            for table in self._warehouse.tables
            if (table.name, table.folder.version()) in exported
        ]

    def refresh(self, changes: Mapping[Table, DataFrame | None]) -> list[ExportResult]:
        """Refresh the export incrementally and return a result for every table.

        Up-to-date tables are skipped. If a table was up to date before the rows in `changes` were
        upserted, only the files for their symbols are rewritten. All other tables are exported in full.
        """
        entries = self.manifest()["tables"]
        current = self.current_tables()
        stale = [table for table in self._warehouse.tables if table not in current]
        results = dict(zip(stale, self._replace(stale, changes)))
        for table in current:
            results[table] = ExportResult(
                table.name, **{name: entries[table.name][name] for name in _STAT_FIELDS}
            )
        return [results[table] for table in self._warehouse.tables]

    @contextmanager
    def following(self, table: Table, symbols: DataFrame) -> Iterator[None]:
        """Wrap an update to the rows of `symbols` and re-export only the affected files on exit.

        The table is removed from the manifest during the update. If an interrupted run left it unlisted,
        or it was never exported, the next call exports it in full.
        """
        was_current = table in self.current_tables()
        self._update_manifest(without=[table])
        yield
        self._update_manifest([self._write(table, symbols if was_current else None)])

    def repair(self) -> DataFrame:
        """Re-export the files that fail their integrity check.

        Returns one row per failed file: `table_name`, `file_key`, `fault`, the current `record_count` and `repaired`.
        Files whose key is not in the warehouse are only reported. A table is exported in full if it is stale or its
        index entries do not match the manifest totals, e.g. when a file was lost together with its entry.
        """
        entries = self.manifest()["tables"]
        current = self.current_tables()
        invalid_files = (
            self.check_all()
            .filter("status <> 'ok'")
            .selectExpr("table_name", "file_key", "status AS fault")
        )
        invalid_tables = {
            name for (name,) in invalid_files.select("table_name").distinct().collect()
        }
        symbols_by_table = {
            table: self._symbols_in(table, invalid_files)
            for table in current
            if table.name in invalid_tables
        }
        self._replace(list(symbols_by_table), symbols_by_table)
        complete = [
            table
            for table in current
            if self.index(table.name).adds_up_to(entries[table.name])
        ]
        self._replace(
            [table for table in self._warehouse.tables if table not in complete], {}
        )
        rechecked = self.check_all(invalid_tables).selectExpr(
            "table_name", "file_key", "found_rows AS record_count", "status"
        )
        report = invalid_files.join(rechecked, ["table_name", "file_key"], "left")
        return report.withColumn(
            "repaired", F.expr("coalesce(status = 'ok', true)")
        ).drop("status")

    def _symbols_in(self, table: Table, files: DataFrame) -> DataFrame | None:
        """Return the stored symbols that map to `files` (table_name, file_key), or None for a dimension table."""
        if isinstance(table, DimensionTable):
            return None
        with _ExportFiles(files.filter(F.col("table_name") == table.name)).rows_in(
            table
        ) as rows:
            return materialize(rows.select("symbol").distinct())

    def _replace(
        self, tables: Sequence[Table], changes: Mapping[Table, DataFrame | None]
    ) -> list[ExportResult]:
        self._update_manifest(without=tables)
        results = run_in_parallel(
            self._spark,
            *(partial(self._attempt, table, changes.get(table)) for table in tables),
        )
        self._update_manifest(result for result in results if result.error is None)
        return results

    def _attempt(self, table: Table, symbols: DataFrame | None) -> ExportResult:
        try:
            return self._write(table, symbols)
        except Exception as error:
            log.exception("The export of %s failed.", table.name)
            return ExportResult(table.name, error=str(error))

    def _write(self, table: Table, symbols: DataFrame | None) -> ExportResult:
        version = table.folder.version()
        index = self.index(table.name)
        if symbols is None or isinstance(table, DimensionTable):
            self._refuse_foreign_files(f"{self.folder}/{table.name}", _EXPORT_GLOB)
            self._refuse_foreign_files(index.path, _INDEX_GLOB)
            self._write_files(table, table.read(), "static")
            totals = index.write(index.describe())
        else:
            with ScratchDir(self._spark) as scratch:
                totals = index.write(
                    scratch.save(self._write_symbols(table, symbols, index))
                )
        return ExportResult(table.name, version=version, **totals)

    def _write_symbols(
        self, table: Table, symbols: DataFrame, index: FileIndex
    ) -> DataFrame:
        """Overwrite the files for `symbols` and return all index entries. Only the rewritten files are rescanned."""
        stale = _ExportFiles(symbols.select(file_key("symbol").alias("file_key")))
        with stale.rows_in(table) as rows:
            self._write_files(table, rows, "dynamic")
        return (
            index.entries()
            .join(stale.keys, "file_key", "left_anti")
            .unionByName(index.describe(stale.chosen))
        )

    def _write_files(self, table: Table, rows: DataFrame, overwrite_mode: str) -> None:
        writer = one_file_per_key(rows, _file_key(table)).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.options(**_NO_CHECKSUM_FILE_OPTIONS).parquet(
            f"{self.folder}/{table.name}", "overwrite"
        )

    def _refuse_foreign_files(self, path: str, allowed_glob: str) -> None:
        """Raise if `path` contains non-export files, so that a mistyped path cannot overwrite unrelated data."""
        folder = StoragePath(self._spark, path)
        if folder.count_children() > folder.count_children(allowed_glob):
            raise FileExistsError(f"{path} holds files that are not part of an export.")

    def _update_manifest(
        self, results: Iterable[ExportResult] = (), without: Iterable[Table] = ()
    ) -> None:
        """Remove the tables in `without` from the manifest and record `results`.

        A table is listed only while its files are complete and up to date.
        """
        now = datetime.now(UTC).isoformat()
        excluded = {table.name for table in without}
        tables = {
            name: entry
            for name, entry in self.manifest()["tables"].items()
            if name not in excluded
        }
        for result in results:
            tables[result.table_name] = {
                **{name: getattr(result, name) for name in _STAT_FIELDS},
                "output_dir": f"{self.folder}/{result.table_name}",
                "file_list": self.index(result.table_name).path,
                "last_updated": now,
            }
        manifest = {
            "generated_at": now,
            "db_path": self._warehouse.root,
            "tables": tables,
        }
        self._manifest.write_text(json.dumps(manifest, indent=2))


class _ExportFiles:
    """A subset of a table's exported files, identified by a DataFrame with a `file_key` column."""

    def __init__(self, files: DataFrame) -> None:
        self.keys = files.select("file_key").distinct()
        self._named = [key for (key,) in self.keys.take(PUSHED_SYMBOLS + 1)]
        self._symbols = list(
            islice(_symbols_for_file_keys(self._named), 3 * PUSHED_SYMBOLS + 1)
        )
        self._are_few = (
            len(self._named) <= PUSHED_SYMBOLS
            and len(self._symbols) <= 3 * PUSHED_SYMBOLS
        )

    def chosen(self, rows: DataFrame) -> DataFrame:
        if self._are_few:
            return rows.filter(F.col("file_key").isin(self._named))
        # Broadcast the keys (one short string per instrument) to avoid shuffling rows or files.
        return rows.join(F.broadcast(self.keys), "file_key", "left_semi")

    @contextmanager
    def rows_in(self, table: FactTable) -> Iterator[DataFrame]:
        """Yield the stored rows that map to these files.

        Of the symbols that share a file key, the dotted form sorts first, so it is the lower bound of the range.
        """
        ranges = self.keys.selectExpr(
            "translate(file_key, '_', '.') AS low", "file_key AS high"
        )
        with (
            table.read_symbols(self._symbols)
            if self._are_few
            else nullcontext(table.read_spans(ranges))
        ) as rows:
            yield self.chosen(rows.withColumn("file_key", file_key("symbol")))


def _file_key(table: Table) -> Column:
    """Return the file key expression. The dimension table has only one row per fund, so it uses a single file."""
    return (
        F.lit(table.name) if isinstance(table, DimensionTable) else file_key("symbol")
    )


def _symbols_for_file_keys(keys: Iterable[str]) -> Iterator[str]:
    """Yield every possible symbol that maps to one of the file keys."""
    for key in keys:
        yield from map(
            "".join,
            product(*("_.:" if character == "_" else character for character in key)),
        )
