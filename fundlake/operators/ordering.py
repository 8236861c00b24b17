"""Global row numbering without moving the DataFrame into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName
from fundlake.scratch import materialize
from fundlake.session import create_local_df


def with_global_row_number(
    df: DataFrame, output_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add a 1-based row number as `output_col`, ordered by `order_by`. The ordering must have no ties.

    Sorting range-partitions the rows, and generated IDs are consecutive within a partition, so only
    a per-partition offset is needed.
    """
    id_columns = {
        "part": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("row_id"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    ]
    # Safe to broadcast: one row per partition.
    joined = sorted_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "part int, shift bigint")
        ),
        "part",
    )
    return joined.select(*df.columns, F.expr(f"row_id + shift AS {output_col}"))
