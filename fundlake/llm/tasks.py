"""Run vectorized Arrow kernels over a text column in chunks of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.arrays import iter_chunk_slices

# A chunk's intermediate arrays take roughly 30 times its input size.
CHUNK_BYTES = 2**20

# A batch sent to Python has several off-heap copies in memory, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(
        F.make_valid_utf8(F.col(column_name).cast("string")), F.lit("")
    ).alias(column_name)


def document_key() -> Column:
    """Return a compact key for joining results back to documents, even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def row_id() -> Column:
    """Return a unique row id. It is only stable once the rows have been written."""
    return F.monotonically_increasing_id().alias("row")


def hash_to_unit_interval(column_name: str) -> Column:
    """Hash the column to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column_name), 11) / 2**53


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF that produces one result of DDL type `return_type` per input value.

    `values` defaults to the text column. It may contain strings, or structs whose first field dominates their size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_releasing_memory(batches):
            payload = batch.field(0) if pa.types.is_struct(batch.type) else batch
            for chunk in iter_chunk_slices(_estimate_byte_sizes(payload), chunk_bytes):
                yield kernel(batch[chunk])

    _limit_arrow_batch_size(SparkSession.active())
    # Marking the UDF nondeterministic stops Spark from inlining it into every filter and field that uses its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        text_or_empty() if values is None else values
    )


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.StructArray],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to any number of output rows. Chunk size is estimated from the first column."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_releasing_memory(batches):
            for chunk in iter_chunk_slices(
                _estimate_byte_sizes(batch.column(0)), chunk_bytes
            ):
                yield pa.RecordBatch.from_struct_array(kernel(batch[chunk]))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Call `kernel` with batches of complete, sorted groups and their start offsets.

    Batching avoids one call per group when there are many small groups. The caller must bound the group size,
    and keys must be numeric.
    """

    def iter_complete_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        pending_group = []
        for batch in _iter_releasing_memory(batches):
            for chunk in iter_chunk_slices(
                sum(map(_estimate_byte_sizes, batch.columns)), CHUNK_BYTES
            ):
                buffered = pa.concat_batches([*pending_group, batch[chunk]])
                key_changed = np.any(
                    [np.diff(buffered[key].to_numpy()) for key in keys], axis=0
                )
                offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
                pending_group = [buffered[offsets[-1] :]]
                if len(offsets) > 1:
                    yield buffered[: offsets[-1]], offsets
        yield from ((group, np.array([0, len(group)])) for group in pending_group)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, offsets in iter_complete_groups(batches):
            yield pa.RecordBatch.from_struct_array(kernel(groups, offsets))

    _limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_batches, schema)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield all batches, then release unused Arrow memory.

    Python workers are reused, so memory left in the pool would add to the next task's footprint.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy() + 8
    if pa.types.is_list(values.type):
        return (
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            + 8
        )
    return np.full(len(values), 8)
