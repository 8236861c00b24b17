"""Key salting to spread hot keys over several tasks. It changes partitioning, never join results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import get_shuffle_partitions

SALT_COLUMN = "_lane"

_SLOTS_PER_PARTITION = 16
_SALTS_PER_PARTITION = 2
_MIN_ROWS_PER_SALT = 100


class SaltPlan:
    """The number of salts each key of `rows` needs so that no salted key exceeds half an average partition.

    Rows are counted per hash bucket. The collected counts and the hot buckets embedded in the query
    plan are therefore bounded by the number of shuffle partitions, regardless of key cardinality.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        typed_keys = [F.col(key).cast(rows.schema[key].dataType) for key in keys]
        bucket = F.pmod(
            F.xxhash64(*typed_keys), F.lit(num_partitions * _SLOTS_PER_PARTITION)
        )
        bucket_counts = sorted(rows.groupBy(bucket).count().collect())
        rows_per_salt = max(
            sum(count for _, count in bucket_counts)
            / (num_partitions * _SALTS_PER_PARTITION),
            _MIN_ROWS_PER_SALT,
        )
        buckets_by_num_salts = defaultdict(list)
        for bucket_id, count in bucket_counts:
            if count > rows_per_salt:
                buckets_by_num_salts[math.ceil(count / rows_per_salt)].append(bucket_id)
        # Joining to a table of hot buckets would distort a small side's size estimate and prevent its auto-broadcast.
        branches = (
            F.when(bucket.isin(bucket_ids), num_salts)
            for num_salts, bucket_ids in buckets_by_num_salts.items()
        )
        self._keys = list(keys)
        self._lanes = F.coalesce(*branches, F.lit(1)).cast("bigint")

    def deal(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing the column `by`."""
        return rows.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(by), self._lanes))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return rows.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        return (
            self.deal(skewed_df, by)
            .join(self.copy(lookup_df), [*self._keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join. `skewed_df` may have any skew, but `lookup_df` must have few rows per key.

    The rows of a hot key are salted by hashing the column `by`. The keys of `skewed_df` are scanned twice.
    """
    return SaltPlan(skewed_df, keys).join(skewed_df, lookup_df, by, how)
