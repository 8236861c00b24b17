"""The manifest's index of a table's exported files, and validation of the files against it.

Each entry holds a file's key, name, row count, size and SHA-256 checksum, so `sha256sum` can verify a copy
without Spark. Executors read the files and write the index as JSON lines; no entry is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.files import BINARY_FILE_SCHEMA, StoragePath
from fundlake.session import (
    ARROW_BATCH_SETTINGS,
    get_file_task_count,
    create_local_df,
    set_conf_defaults,
)

ENTRY_SCHEMA = (
    "file_key string, file string, record_count bigint, bytes bigint, sha256 string"
)

# On a local disk Hadoop refuses to read a file that fails its hidden checksum. Such files must be validated too.
_SKIP_CHECKSUM_OPTIONS = {
    "fs.file.impl.disable.cache": "true",
    "fs.file.checksum.verify": "false",
}


class FileIndex:
    """An index, stored at `path`, of the files in `folder`, which has one `file_key=<key>` directory per file."""

    def __init__(self, spark: SparkSession, folder: str, path: str) -> None:
        self._spark = spark
        self._folder = folder
        self.path = path

    def entries(self) -> DataFrame:
        """Read the index entries, dropping malformed lines."""
        if not StoragePath(self._spark, self.path).exists():
            return create_local_df(self._spark, [], ENTRY_SCHEMA)
        return (
            self._spark.read.schema(ENTRY_SCHEMA)
            .options(**_SKIP_CHECKSUM_OPTIONS)
            .json(self.path)
            .dropna()
        )

    def describe(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Build index entries from the current files. `key_filter` can restrict them to some `file_key` values."""
        if not StoragePath(self._spark, self._folder).count_children("file_key=*"):
            return create_local_df(self._spark, [], ENTRY_SCHEMA)

        def read_footer_row_counts(contents: pa.Array) -> pa.Array:
            from pyarrow import parquet

            footers = (
                parquet.read_metadata(pa.BufferReader(content.as_buffer()))
                for content in contents
            )
            return pa.array((footer.num_rows for footer in footers), pa.int64())

        set_conf_defaults(self._spark, ARROW_BATCH_SETTINGS)
        files_df = self._spark.read.schema(
            f"{BINARY_FILE_SCHEMA}, file_key string"
        ).load(self._folder, "binaryFile")
        name_exprs = "coalesce(file_key, '') AS file_key", "_metadata.file_name AS file"
        contents_df = key_filter(
            files_df.selectExpr(*name_exprs, "length", "content")
        ).coalesce(get_file_task_count(self._spark))
        return contents_df.select(
            "file_key",
            "file",
            F.arrow_udf(read_footer_row_counts, "bigint")("content").alias(
                "record_count"
            ),
            F.col("length").alias("bytes"),
            F.sha2("content", 256).alias("sha256"),
        )

    def write(self, entries_df: DataFrame) -> dict[str, int]:
        """Overwrite the index and return its total `record_count`, `file_count` and `bytes`."""
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}" for name in ("record_count", "bytes")
        )
        observation = Observation()
        entries_df.observe(
            observation, F.expr("count(*) AS file_count"), *map(F.expr, sum_exprs)
        ).write.json(self.path, "overwrite")
        return observation.get

    def adds_up_to(self, totals: Mapping[str, int]) -> bool:
        """Return whether the index matches the `file_count` and `record_count` previously returned by `write`."""
        file_count, record_count = (
            self.entries()
            .selectExpr("count(*)", "coalesce(sum(record_count), 0)")
            .first()
        )
        return (file_count, record_count) == (
            totals["file_count"],
            totals["record_count"],
        )

    def check(self, entries_df: DataFrame) -> DataFrame:
        """Return `status`, `listed_rows` and `found_rows` for each `file_key` in `entries_df` or in storage.

        The status is the first match among 'missing' (no non-empty file), 'unreadable', 'unlisted', 'altered' and
        'ok'. A key with more than one file counts as altered. Each file is read once, and nothing is written.
        """
        actual_df = (
            self._files()
            .groupBy("file_key")
            .agg(
                F.expr("if(bool_and(rows IS NOT NULL), sum(rows), NULL) AS found_rows"),
                F.expr("if(count(*) = 1, min(digest), 'several') AS digest"),
            )
        )
        status_expr = """CASE
            WHEN digest IS NULL THEN 'missing'
            WHEN found_rows IS NULL THEN 'unreadable'
            WHEN sha256 IS NULL THEN 'unlisted'
            WHEN found_rows <> record_count OR digest <> sha256 THEN 'altered'
            ELSE 'ok'
        END AS status"""
        joined_df = entries_df.join(actual_df, "file_key", "full")
        return joined_df.selectExpr(
            "file_key", status_expr, "record_count AS listed_rows", "found_rows"
        )

    def _files(self) -> DataFrame:
        """Return each file's key, `digest` and readable `rows`. Files outside a key directory are keyed by name."""
        if not StoragePath(self._spark, self._folder).exists():
            return create_local_df(
                self._spark, [], "file_key string, digest string, rows bigint"
            )

        def count_readable_rows(contents: pa.Array) -> pa.Array:
            from pyarrow import parquet

            def try_count_rows(content: pa.Scalar) -> int | None:
                try:
                    return (
                        parquet.ParquetFile(pa.BufferReader(content.as_buffer()))
                        .read(use_threads=False)
                        .num_rows
                    )
                except (pa.ArrowException, OSError, ValueError):
                    return None

            return pa.array(map(try_count_rows, contents), pa.int64())

        set_conf_defaults(self._spark, ARROW_BATCH_SETTINGS)
        files_df = self._spark.read.options(
            recursiveFileLookup=True, **_SKIP_CHECKSUM_OPTIONS
        ).load(self._folder, "binaryFile")
        escaped_key_expr = (
            "nullif(regexp_extract(path, '/file_key=([^/]+)/[^/]+$'), '')"
        )
        key_expr = f"try_url_decode(replace(replace({escaped_key_expr}, '+', '%2B'), '__HIVE_DEFAULT_PARTITION__'))"
        contents_df = files_df.selectExpr(
            f"coalesce({key_expr}, _metadata.file_name) AS file_key", "content"
        )
        return contents_df.coalesce(get_file_task_count(self._spark)).select(
            "file_key",
            F.sha2("content", 256).alias("digest"),
            F.arrow_udf(count_readable_rows, "bigint")("content").alias("rows"),
        )
