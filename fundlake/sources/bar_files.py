"""Readers for directories of CSV bar files whose headers differ in language, column order and column count.

Executors map each file's fields using its own header, so the query plan is independent of the files and headers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.prices import PRICE_COLUMNS
from fundlake.session import ARROW_BATCH_SETTINGS, set_conf_defaults
from fundlake.sources.tabular import HEADER_MAPPING, parse_rows

COLUMNS = (
    "seq",
    "symbol",
    "date",
    *PRICE_COLUMNS,
    "volume",
    "amount",
    "preclose",
    "pct_chg",
    "is_st",
)

# Matches a comma and captures the quoted or unquoted field after it.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def read_bar_files(
    spark: SparkSession, directory: str, multiline: bool = True
) -> DataFrame:
    """Read every UTF-8 `*.csv` under `directory` into one typed, uncleaned DataFrame of `COLUMNS` and `date_text`.

    A file's header is its first non-blank line. Missing columns are null, duplicate columns resolve to the first
    occurrence, and rows may have more or fewer fields than the header. Each file is read once, by one task.

    Pass `multiline=False` if no field contains a line break and some files are too large for one task. Spark
    then splits them, at the cost of an extra scan for the headers.
    """
    raw_df = (
        _read_whole_files(spark, directory)
        if multiline
        else _read_split_files(spark, directory)
    )
    key_cols = {
        "seq": F.expr("try_cast(seq AS bigint)"),
        "symbol": F.expr("nullif(symbol, '')"),
    }
    return parse_rows(raw_df).withColumns(key_cols).select(*COLUMNS, "date_text")


def audit_bar_files(spark: SparkSession, directory: str) -> DataFrame:
    """Report issues per `file` that `read_bar_files` ignores, such as a misspelled header that yields a null column.

    - `missing_columns`: comma-separated `COLUMNS` that are absent from the header;
    - `ignored_headers`: comma-separated header names that are unrecognized or duplicate an earlier column;
    - `is_loadable`: whether the header has the symbol, date and all prices, without which every row is rejected;
    - `record_count`: non-blank data rows, and `misshapen_rows`: those whose field count differs from the header's.

    Each file is read once and aggregated within its task to one row per field count. Blank files are omitted.
    """
    records = _records(spark, directory).withColumn(
        "line", F.monotonically_increasing_id()
    )
    non_blank = records.filter("exists(map_values(cells), cell -> trim(cell) <> '')")
    field_count_stats = non_blank.groupBy("file", F.size("cells")).agg(
        *map(
            F.expr,
            ("count(*) AS rows", "min(line) AS line", "min_by(cells, line) AS cells"),
        )
    )
    file_stats = field_count_stats.groupBy("file").agg(
        F.expr("min_by(cells, line) AS header"),
        F.expr("sum(rows) - 1 AS record_count"),
        F.expr("sum(rows) - min_by(rows, line) AS misshapen_rows"),
    )
    ordered_names = F.expr(
        "transform(sequence(0, size(header) - 1), place -> header[concat('_c', place)])"
    )
    trimmed_names = F.transform(
        ordered_names, lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    )
    with_names = file_stats.withColumn(
        "names", F.filter(trimmed_names, lambda name: name != "")
    )
    resolved = with_names.withColumns(
        {
            "columns": _normalize_column_names(F.col("names")),
            "known": F.lit(list(COLUMNS)),
        }
    )
    is_ignored = "NOT array_contains(known, columns[place]) OR array_position(columns, columns[place]) <= place"
    return resolved.select(
        "file",
        F.expr("array_join(array_except(known, columns), ',') AS missing_columns"),
        F.expr(
            f"array_join(filter(names, (name, place) -> {is_ignored}), ',') AS ignored_headers"
        ),
        (
            F.size(F.array_except(F.lit(["symbol", "date", *PRICE_COLUMNS]), "columns"))
            == 0
        ).alias("is_loadable"),
        "record_count",
        "misshapen_rows",
    )


def _files(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)


def _records(spark: SparkSession, directory: str) -> DataFrame:
    """Read every record, including headers, as a `file` path and a `cells` map keyed by `_c0`, `_c1` and so on."""
    # A variant allows any number of fields. Reading the header as data prevents numeric type inference.
    reader = _files(spark).options(singleVariantColumn="record")
    records = reader.csv(directory, "record variant", escape='"', multiLine=True)
    return records.selectExpr(
        "_metadata.file_path AS file", "CAST(record AS map<string, string>) AS cells"
    )


def _read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files without splitting. A task sees each file's records in order, so it only tracks the current header."""
    columns = list(COLUMNS)
    header_mapping = dict(HEADER_MAPPING)

    def map_fields_by_header(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_file, field_keys = None, {}
        for batch in batches:
            file_starts = np.flatnonzero(np.diff(batch["file"].to_numpy())) + 1
            for start, end in pairwise([0, *file_starts.tolist(), len(batch)]):
                while start < end and batch["file"][start] != current_file:
                    header = [
                        (key, (name or "").strip())
                        for key, name in batch["cells"][start].as_py()
                    ]
                    reversed_header = sorted(
                        header, key=lambda field: -int(field[0].removeprefix("_c"))
                    )
                    field_keys = {
                        header_mapping.get(name, name): key
                        for key, name in reversed_header
                        if name
                    }
                    current_file, start = (
                        batch["file"][start] if field_keys else None
                    ), start + 1
                if records := batch["cells"][start:end]:
                    arrays = [
                        pc.map_lookup(records, field_keys.get(name, ""), "first")
                        for name in columns
                    ]
                    yield pa.record_batch(arrays, columns)

    set_conf_defaults(spark, ARROW_BATCH_SETTINGS)
    with_file_hash = _records(spark, directory).withColumn("file", F.xxhash64("file"))
    return with_file_hash.mapInArrow(
        map_fields_by_header, ", ".join(f"{name} string" for name in columns)
    )


def _read_split_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files in splits, joining in the column positions because only a file's first split contains its header."""
    lines = (
        _files(spark)
        .text(directory)
        .filter("trim(value) <> ''")
        .withColumn("file", F.col("_metadata.file_path"))
    )
    first_split = lines.filter("_metadata.file_block_start = 0").withColumn(
        "line", F.monotonically_increasing_id()
    )
    names = _normalize_column_names(_cells("header"))
    positions = F.transform(
        F.lit(list(COLUMNS)), lambda name: F.array_position(names, name).cast("int") - 1
    )
    headers = (
        first_split.groupBy("file")
        .agg(F.min_by("value", "line").alias("header"))
        .withColumn("places", positions)
    )
    records = (
        lines.join(headers, "file")
        .filter("value <> header")
        .withColumn("cells", with_pushdown_barrier(_cells("value")))
    )
    return records.selectExpr(
        *(
            f"nullif(get(cells, places[{i}]), '') AS {name}"
            for i, name in enumerate(COLUMNS)
        )
    )


def _normalize_column_names(names: Column) -> Column:
    header_mapping = F.map_from_arrays(
        F.lit(list(HEADER_MAPPING)), F.lit(list(HEADER_MAPPING.values()))
    )
    return F.transform(
        names, lambda name: F.coalesce(header_mapping[F.trim(name)], F.trim(name))
    )


def _cells(line_col: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), line_col), F.lit(_CSV_FIELD_PATTERN), 1
        ),
        unquote,
    )
