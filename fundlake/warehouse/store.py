"""The warehouse: six keyed tables and their operational state under one root directory."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlake import schemas
from fundlake.session import run_in_parallel, limit_listing_parallelism
from fundlake.warehouse.amounts import StagedAmounts
from fundlake.warehouse.external import quote_identifier
from fundlake.warehouse.journals import Journal, Ledger, Quarantine
from fundlake.warehouse.layout import Layout
from fundlake.warehouse.lock import exclusive_run
from fundlake.warehouse.lookups import FeedAmounts, SymbolIndex
from fundlake.warehouse.staging import ReplayResult, Staging
from fundlake.warehouse.tables import (
    ANY_SYMBOL,
    DimensionTable,
    FactTable,
    SymbolOverlap,
    Table,
    WriteCounts,
)

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_at timestamp, entry_point string, trade_date date, table_name string, success boolean, record_count bigint, "
    "drop_count bigint, skipped_funds bigint, failed_funds bigint, error string, elapsed_seconds double, "
    "input_count bigint, run_seconds double"
)
DAY_LOG_SCHEMA = (
    "run_at timestamp, date date, ran boolean, success boolean, etf_rows bigint, index_rows bigint, "
    "factor_rows bigint, nav_rows bigint, premium_rows bigint, answers bigint"
)
DAY_STARTS_SCHEMA = "date date, table_name string, row_count bigint"
PROGRESS_LOG_SCHEMA = "run_at timestamp, job string, code string, batch int, record_count bigint, first_date date, last_date date"


class WriteFailed(RuntimeError):
    """A write failed, and its rows were staged for the next run."""


class Warehouse:
    """The tables under `root`. `folders` maps table names to custom directory names."""

    def __init__(
        self, spark: SparkSession, root: str, folders: Mapping[str, str] | None = None
    ) -> None:
        def get_table_path(spec: schemas.TableSpec) -> str:
            return f"{root}/{(folders or {}).get(spec.name, spec.name)}"

        limit_listing_parallelism(spark)
        self.spark = spark
        self.root = root
        self.bars = FactTable(
            spark, schemas.ETF_DAILY, get_table_path(schemas.ETF_DAILY)
        )
        self.index_bars = FactTable(
            spark, schemas.INDEX_DAILY, get_table_path(schemas.INDEX_DAILY)
        )
        self.factors = FactTable(
            spark, schemas.ADJUST_FACTOR, get_table_path(schemas.ADJUST_FACTOR)
        )
        self.navs = FactTable(spark, schemas.ETF_NAV, get_table_path(schemas.ETF_NAV))
        self.premiums = FactTable(
            spark, schemas.ETF_PREMIUM, get_table_path(schemas.ETF_PREMIUM)
        )
        self.metadata = DimensionTable(
            spark, schemas.ETF_METADATA, get_table_path(schemas.ETF_METADATA)
        )
        self.facts = (
            self.bars,
            self.index_bars,
            self.factors,
            self.navs,
            self.premiums,
        )
        self.tables = (*self.facts, self.metadata)

        self.ledger = Ledger(spark, f"{root}/progress_ledger")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.run_log = Journal(spark, f"{root}/run_log", RUN_LOG_SCHEMA)
        self.day_log = Journal(spark, f"{root}/day_log", DAY_LOG_SCHEMA)
        self.day_starts = Journal(spark, f"{root}/day_starts", DAY_STARTS_SCHEMA)
        self.progress_log = Journal(spark, f"{root}/progress_log", PROGRESS_LOG_SCHEMA)
        self.staged_amounts = StagedAmounts(spark, f"{root}/staged_amounts")
        self.roster = SymbolIndex(self.bars, f"{root}/lookups/roster")
        self.feed_amounts = FeedAmounts(spark, f"{root}/lookups/turnover")
        self._staging = {
            table: Staging(table, f"{root}/staging/{table.name}", self.ledger)
            for table in self.tables
        }
        self._planning = threading.Lock()

    def plan_layout(self, layout_fn: Callable[[], Layout]) -> None:
        """Apply the layout from `layout_fn` to the four fund fact tables, unless any already has rows or a layout."""
        tables = self.bars, self.factors, self.navs, self.premiums
        with self._planning:
            if (
                not any(table.folder.is_laid_out() for table in tables)
                and (layout := layout_fn()) != Layout()
            ):
                run_in_parallel(
                    self.spark,
                    *(partial(table.folder.lay_out, layout) for table in tables),
                )

    def ensure_tables(self) -> list[str]:
        """Create any missing tables and return their names. Existing tables are unchanged."""
        created = run_in_parallel(self.spark, *(table.create for table in self.tables))
        return [table.name for table, is_new in zip(self.tables, created) if is_new]

    def name_tables(
        self, database: str | None = None, names: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Register the six tables in Spark's catalog as partitioned external tables and return their qualified names.

        `names` overrides the default table names. Registration is idempotent and copies no data. Afterwards,
        every completed write is visible to the next query, regardless of which `Warehouse` instance made it.
        Partition columns follow the data columns, and filtering on `month` enables partition pruning.
        """
        self.ensure_tables()
        database = database or self.spark.catalog.currentDatabase()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        sql_names = {
            table.name: f"{database}.{(names or {}).get(table.name, table.name)}"
            for table in self.tables
        }
        for table in self.tables:
            table.folder.add_name(sql_names[table.name])
        return sql_names

    def drop_names(self) -> None:
        """Drop the tables from the catalog without deleting their files."""
        for table in self.tables:
            table.folder.drop_names()

    @contextmanager
    def exclusive(self, wait_seconds: float = 0.0) -> Iterator[None]:
        """Lock the warehouse for a `with` block. Raise `WarehouseBusy` if it is still locked after `wait_seconds`."""
        with exclusive_run(self.spark, f"{self.root}/active_runs", wait_seconds):
            for table in self.tables:
                table.folder.recover()
            yield

    def staging(self, table: Table) -> Staging:
        return self._staging[table]

    def store(
        self,
        table: Table,
        df: DataFrame,
        counted: WriteCounts | None = None,
        overlap: SymbolOverlap = ANY_SYMBOL,
    ) -> WriteCounts:
        """Upsert `df`. On failure, stage its rows for replay and raise `WriteFailed`."""
        try:
            return table.upsert(df, counted, overlap)
        except Exception as error:
            batch = self.staging(table).save(df.select(*table.spec.columns))
            raise WriteFailed(
                f"Could not write {table.name}; its rows are staged as {batch}: {error}"
            ) from error

    def replay_staged(self) -> ReplayResult:
        """Upsert the batches that earlier runs failed to write, for all tables."""
        results = run_in_parallel(
            self.spark, *(staging.replay for staging in self._staging.values())
        )
        total = ReplayResult(
            sum(r.recovered for r in results), sum(r.failed_batches for r in results)
        )
        log.info("%s", total)
        return total

    def compact(self, months: Collection[str] | None = None) -> dict[str, set[str]]:
        """Compact small files in `months` (e.g. '2026-03'; default all). Return the compacted partitions by table."""
        compacted = run_in_parallel(
            self.spark, *(partial(table.compact, months) for table in self.facts)
        )
        return {
            table.name: partitions for table, partitions in zip(self.facts, compacted)
        }

    def take_over_bookkeeping(self, other: Warehouse) -> None:
        """Copy the state needed to resume jobs from `other`: logs, quarantine, staged rows and ledger.

        The copy is idempotent. The ledger is copied last so that it never records work whose rows are still missing.
        """
        copy_tasks = (
            partial(target.take_over, source)
            for target, source in zip(self._records(), other._records())
        )
        run_in_parallel(self.spark, *copy_tasks)
        self.ledger.take_over(other.ledger)

    def read_all(self) -> dict[str, DataFrame]:
        """Return the current contents of the six tables, keyed by table name."""
        dfs = run_in_parallel(self.spark, *(table.read for table in self.tables))
        return {table.name: df for table, df in zip(self.tables, dfs)}

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view. Unlike `name_tables`, this writes nothing."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def _records(self) -> tuple[Journal | Staging | StagedAmounts | FeedAmounts, ...]:
        journals = (
            self.quarantine,
            self.run_log,
            self.day_log,
            self.day_starts,
            self.progress_log,
        )
        return (
            *journals,
            *self._staging.values(),
            self.staged_amounts,
            self.feed_amounts,
        )
