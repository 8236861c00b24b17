"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

See Friedman, Bentley and Finkel, "An Algorithm for Finding Best Matches in Logarithmic Expected Time" (1977).
Each document is a point weighted by its byte size. Nodes are split at the weighted median of their widest
dimension until each leaf is the size of one shard, which colocates documents with similar metadata. A node covers
`leaves` consecutive shards starting at `node`. For an odd count, the split moves off the median proportionally.

Texts are read once and never shuffled. All nodes of a level are split together, using only built-in functions.
Split points are broadcast on levels with few nodes, and shuffle-joined on the wide levels of a very large tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from fundlake.functions.columns import ColumnOrName, as_column
from fundlake.functions.numbers import finite
from fundlake.llm.selection import broadcast_or_salted_join, find_weighted_splits
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize
from fundlake.session import get_shuffle_partitions

# Each dimension is scaled to integers in [0, _SCALE] so that ranges are comparable across dimensions.
_SCALE = 2**52


@dataclass(frozen=True)
class Sharding:
    """Sharding options: a fixed number of `shards`, or enough to keep the mean shard size within `target_bytes`.

    dimensions: metadata columns or expressions. Numeric and temporal values keep their order, and other types
        are hashed. Nulls are treated as the minimum. If dimensions are equally wide, the first one is split.
    slack: duplicate texts stay in one shard if their total size is at most this fraction of a shard's bytes.
        Larger duplicate groups remain adjacent, but may span a shard boundary.
    """

    dimensions: Sequence[ColumnOrName] = ("lang", "source", "n_chars")
    shards: int | None = None
    target_bytes: int = 2**30
    slack: float = 0.02

    def __post_init__(self) -> None:
        if (
            not self.dimensions
            or self.target_bytes < 1
            or self.shards is not None
            and self.shards < 1
        ):
            raise ValueError(
                "Sharding needs a dimension, and a number of shards or bytes above 0."
            )


def assign_shards(docs_df: DataFrame, config: Sharding = Sharding()) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (zero-based position in the shard, by id).

    A document's size is its UTF-8 length plus one separator byte; null text is treated as empty. Shard sizes deviate
    from the mean by at most the largest document or the slack, whichever is greater. A very long text or a small
    input can therefore leave a shard empty. Metadata ties are broken by hashes of the text and the id, so the result
    is independent of input partitioning. Duplicate rows and rows with a null id each get their own slot.
    Other columns are ignored, and empty input produces empty output.
    """
    return _compute_assignments(docs_df, F.col("doc_id"), config).withColumnRenamed(
        "identity", "doc_id"
    )


def write_shards(
    docs_df: DataFrame, output_path: str, config: Sharding = Sharding()
) -> DataFrame:
    """Write all columns to `shard=<n>/` partitions in slot order, and return document and byte counts per shard.

    `output_path` must not exist yet. Input columns named `shard` or `slot` are replaced. A large shard is written
    by multiple tasks, producing multiple files.
    """
    doc_key = F.struct(
        "doc_id", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("content")
    )
    assignments_df = _compute_assignments(docs_df, doc_key, config)
    deduplicated_df = docs_df.select(
        doc_key.alias("identity"), F.struct("*").alias("doc")
    ).dropDuplicates(["identity"])
    data_columns = [
        F.col("doc")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in ("shard", "slot")
    ]
    sharded_df = salted_join(
        assignments_df, deduplicated_df, ["identity"], by="slot"
    ).select(*data_columns, "slot", "shard")
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)
    return assignments_df.groupBy("shard").agg(
        F.expr("count(*) AS documents"), F.expr("sum(size) AS bytes")
    )


def _compute_assignments(
    docs_df: DataFrame, doc_key: Column, config: Sharding
) -> DataFrame:
    axes = [f"axis{i}" for i in range(len(config.dimensions))]
    with ScratchDir(docs_df.sparkSession) as scratch:
        metrics_df = scratch.save(
            _measure_documents(docs_df, doc_key, dict(zip(axes, config.dimensions)))
        )
        total_bytes, *axis_bounds = metrics_df.agg(
            F.sum("size"), *(F.array(F.min(axis), F.max(axis)) for axis in axes)
        ).first()
        num_shards = config.shards or max(
            math.ceil((total_bytes or 0) / config.target_bytes), 1
        )
        scaled_df = metrics_df.withColumns(
            {
                axis: _min_max_scale(axis, *bounds)
                for axis, bounds in zip(axes, axis_bounds)
            }
        )
        points_df = _colocate_duplicates(
            scaled_df, axes, config.slack * (total_bytes or 0) / num_shards
        )
        points_df = points_df.withColumns(
            {"node": F.lit(0), "leaves": F.lit(num_shards)}
        )
        for level in range((num_shards - 1).bit_length() if total_bytes else 0):
            points_df = _split_nodes(scratch.save(points_df), axes, 2**level, scratch)
        leaves_df = points_df.selectExpr(
            "identity", "size", "text_crc32", "node AS shard", "text_hash", "row"
        )
        return _with_slots(leaves_df, num_shards)


def _measure_documents(
    docs_df: DataFrame, doc_key: Column, dimensions: dict[str, ColumnOrName]
) -> DataFrame:
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    metrics_df = docs_df.select(
        doc_key.alias("identity"),
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text_bytes), 1).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        *(as_column(dimension).alias(axis) for axis, dimension in dimensions.items()),
    )
    return metrics_df.withColumns(
        {
            axis: _to_numeric(F.col(axis), metrics_df.schema[axis].dataType)
            for axis in dimensions
        }
    )


def _to_numeric(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType | BooleanType):
        return finite(column.cast("double"))
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return column.cast("timestamp").cast("double")
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _min_max_scale(
    axis: str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale an axis to integers in [0, `_SCALE`]. Values are halved first so that subtraction cannot overflow."""
    half_range = 0 if min_value is None else max_value / 2 - min_value / 2
    normalized = (
        (F.col(axis) / 2 - min_value / 2) / half_range if half_range else F.lit(0.0)
    )
    return (F.coalesce(normalized, F.lit(0.0)) * _SCALE).cast("bigint")


def _colocate_duplicates(
    points_df: DataFrame, axes: Sequence[str], max_bytes: float
) -> DataFrame:
    """Give duplicate texts their group's minimum on each axis, and flag groups over `max_bytes` as `divisible`."""
    groups_df = points_df.groupBy("text_hash").agg(
        F.struct(*(F.min(axis).alias(axis) for axis in axes)).alias("corner"),
        F.expr("count(*) AS copies"),
        F.expr("sum(size) AS bytes"),
    )
    joined_df = salted_join(
        points_df, groups_df.filter("copies > 1"), ["text_hash"], by="row", how="left"
    )
    colocated_df = joined_df.withColumns(
        {axis: F.coalesce(f"corner.{axis}", axis) for axis in axes}
    )
    return colocated_df.select(
        *points_df.columns,
        F.coalesce(F.col("bytes") > max_bytes, F.lit(False)).alias("divisible"),
    )


def _split_nodes(
    points_df: DataFrame, axes: Sequence[str], max_nodes: int, scratch: ScratchDir
) -> DataFrame:
    """Split one tree level of at most `max_nodes` nodes, assigning each point to a child node."""
    widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
    split_axes_df = scratch.save(
        points_df.groupBy("node").agg(
            F.array_position(widths, F.array_max(widths)).alias("widest")
        )
    )
    split_key = F.struct(
        F.element_at(F.array(*axes), F.col("widest").cast("int")).alias("place"),
        "text_hash",
        F.expr("if(divisible, shiftrightunsigned(xxhash64(identity), 1), 0) AS member"),
        F.expr("if(divisible, row, 0) AS repeat"),
    )
    with_axis_df = broadcast_or_salted_join(
        points_df, split_axes_df, ["node"], max_nodes, by="row"
    )
    keyed_df = with_axis_df.withColumns(
        {"key": split_key, "lower": F.expr("int(leaves DIV 2)")}
    )
    weighted_df = keyed_df.filter("leaves > 1").selectExpr(
        "node", "lower / leaves AS share", "size AS weight", "key"
    )
    with_split_df = broadcast_or_salted_join(
        keyed_df,
        find_weighted_splits(weighted_df, scratch),
        ["node"],
        max_nodes,
        by="row",
        how="left",
    )
    # A leaf has a null `cut` and `lower` = 0, so it takes the right branch and stays unchanged.
    is_left = "key < cut OR key = cut AND inclusive"
    child_exprs = {
        "node": f"if({is_left}, node, node + lower)",
        "leaves": f"if({is_left}, lower, leaves - lower)",
    }
    return with_split_df.withColumns(
        {name: F.expr(expr) for name, expr in child_exprs.items()}
    ).select(*points_df.columns)


def _with_slots(points_df: DataFrame, num_shards: int) -> DataFrame:
    """Add `slot`, the zero-based row number within each shard.

    A global sort spreads each shard over many partitions. Row ids are consecutive within a partition, so only
    one offset per (shard, partition) is needed to convert them to slots.
    """
    id_columns = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        points_df.orderBy("shard", "identity", "text_hash", "row").withColumns(
            id_columns
        )
    )
    partition_stats_df = sorted_df.groupBy("shard", "part").agg(
        F.expr("count(*) AS rows"), F.expr("min(row) AS first_row")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("rows")
    offsets_df = partition_stats_df.select(
        "shard", "part", (preceding_rows - F.col("first_row")).alias("shift")
    )
    # The number of (shard, partition) pairs is less than the shard count plus the partition count.
    joined_df = broadcast_or_salted_join(
        sorted_df,
        offsets_df,
        ["shard", "part"],
        num_shards + get_shuffle_partitions(points_df.sparkSession),
        by="row",
    )
    return joined_df.selectExpr(
        "identity", "size", "text_crc32", "shard", "row + shift AS slot"
    )
