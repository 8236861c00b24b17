"""Staging area used between the two phases of the turnover repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.files import StoragePath, read_if_present
from fundlake.functions.symbols import file_key
from fundlake.session import get_file_task_count
from fundlake.warehouse.layout import one_file_per_key

_SCHEMA = "date date, symbol string, amount double"


class StagedAmounts:
    """Turnover history staged as one Parquet file per fund."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, amounts: DataFrame) -> None:
        """Overwrite the partitions of the funds in `amounts`, so that staging is idempotent."""
        writer = one_file_per_key(
            amounts.select("date", "symbol", "amount"), file_key("symbol")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )

    def take_over(self, source: StagedAmounts) -> None:
        if StoragePath(self.spark, source.path).exists():
            self.write(source.read())

    def read(self) -> DataFrame:
        """Read all staged amounts, skipping empty and corrupt files."""
        options = {
            "ignoreCorruptFiles": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.parquet",
        }
        return read_if_present(self.spark, self.path, _SCHEMA, **options).coalesce(
            get_file_task_count(self.spark)
        )
