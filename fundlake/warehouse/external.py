"""Register warehouse directories as external tables in the Spark catalog.

Creating or dropping an external table does not modify its files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import SparkSession

from fundlake.files import StoragePath

_LOCATION_PROPERTY = "fundlake.location"


class NameConflictError(RuntimeError):
    """Raised when the name is already used by another catalog object."""


class ExternalTable:
    """Catalog table `name` (optionally `database.table`) backed by the partitioned Parquet directory `path`."""

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self._spark = spark
        self._location = StoragePath(spark, path).qualified()
        self.name = quote_identifier(name)

    def is_declared(self) -> bool:
        """Return whether the table exists in the catalog and points to this location."""
        if not self._spark.catalog.tableExists(self.name):
            return False
        return (
            dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _LOCATION_PROPERTY
            )
            == self._location
        )

    def declare(
        self,
        schema: str,
        partition_cols: Sequence[str],
        num_buckets: int = 0,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table, partitioned by `partition_cols`. `options` are passed to Spark's reader and writer."""
        if self._spark.catalog.tableExists(self.name):
            raise NameConflictError(
                f"{self.name} already names something other than {self._location}."
            )
        bucket_clause = (
            f"CLUSTERED BY (symbol) SORTED BY (symbol, date) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        self._spark.sql(
            f"""CREATE TABLE {self.name} ({schema}) USING parquet
            PARTITIONED BY ({", ".join(f"{column} string" for column in partition_cols)}) {bucket_clause}
            {f"OPTIONS ({_format_properties(options)})" if options else ""}
            LOCATION {_sql_literal(self._location)} TBLPROPERTIES ({_format_properties({_LOCATION_PROPERTY: self._location})})"""
        )

    def update(self, partitions: Collection[str]) -> None:
        """Register any `partitions` (`column=value/...`) missing from the catalog and refresh cached file listings."""
        registered = {
            name
            for (name,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if missing := sorted(set(partitions) - registered):
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, missing))}"
            )
        self._spark.catalog.refreshTable(self.name)

    def drop(self) -> None:
        self._spark.sql(f"DROP TABLE {self.name}")


def quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_literal(value)}' for name, value in partition_spec)})"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
