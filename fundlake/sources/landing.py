"""Readers for the landing zone, where the fetchers write raw vendor data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundlake.files import StoragePath
from fundlake.functions.numbers import finite
from fundlake.schemas import LANDING_SCHEMAS
from fundlake.session import create_local_df
from fundlake.sources.classification import read_classification_file

log = logging.getLogger(__name__)

_OPTIONAL_BAR_NUMBERS = ("amount", "preclose", "pct_chg", "limit_up", "limit_down")


@dataclass(frozen=True)
class Landing:
    """A landing zone with one Parquet file or directory, `<name>.parquet`, per table in `schemas.LANDING_SCHEMAS`.

    In addition to the vendor feeds, it may contain a warehouse snapshot: `stored_bars`, `stored_nav`,
    `staged_bars` and `progress_ledger`.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(self.path(name))

    def files(self, name: str) -> DataFrame:
        """List each file's `path`, `length` and `modified` time in epoch microseconds, without opening it."""
        if not self.has(name):
            log.warning("Nothing has landed at %s.", self.path(name))
            return create_local_df(
                self.spark, [], "path string, length bigint, modified bigint"
            )
        files_df = self.spark.read.format("binaryFile").load(self.path(name))
        return files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime) AS modified"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream in which each micro-batch contains only new files."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if StoragePath(self.spark, self.path(name)).is_file():
            # A streaming source accepts a single file only as a glob pattern, so wrap the name in braces.
            return reader.parquet(self.path(f"{{{name}}}"))
        return reader.parquet(self.path(name))

    @property
    def quotes(self) -> DataFrame:
        return self.read("kline_payloads")

    @property
    def nav_pages(self) -> DataFrame:
        return self.read("nav_pages")

    @property
    def amount_bars(self) -> DataFrame:
        """The optional turnover feed. If it is missing, bars are loaded with an amount of 0."""
        if self.has("amount_bars"):
            return self.read("amount_bars")
        log.warning("There is no turnover feed at %s.", self.path("amount_bars"))
        return create_local_df(self.spark, [], LANDING_SCHEMAS["amount_bars"])

    @property
    def tabular_bars(self) -> DataFrame:
        return self.read("tabular_bars")

    @property
    def tabular_factors(self) -> DataFrame:
        return self.read("tabular_factors")

    @property
    def listings(self) -> DataFrame:
        return self.read("listings")

    @property
    def calendar(self) -> DataFrame:
        return self.read("trade_calendar")

    @property
    def classification(self) -> DataFrame:
        """The classification table, else the hand-kept `classification.yaml`, else no categories."""
        if self.has("classification"):
            return self.read("classification")
        return read_classification_file(
            self.spark, f"{self.folder}/classification.yaml"
        )

    @property
    def stored_bars(self) -> DataFrame:
        return self._read_finite("stored_bars", _OPTIONAL_BAR_NUMBERS)

    @property
    def staged_bars(self) -> DataFrame:
        return self._read_finite("staged_bars", _OPTIONAL_BAR_NUMBERS)

    @property
    def stored_nav(self) -> DataFrame:
        return self._read_finite("stored_nav", ("acc_nav",))

    @property
    def ledger(self) -> DataFrame:
        return self.read("progress_ledger")

    def _read_finite(self, name: str, numeric_cols: tuple[str, ...]) -> DataFrame:
        """Read a snapshot, nulling non-finite values in `numeric_cols`. Some tools write missing numbers as NaN."""
        return self.read(name).withColumns(
            {column: finite(column) for column in numeric_cols}
        )
