"""Audit filter overlap by computing what each filter would remove in every possible filter order.

The filters that a document fails form a *bitmask*, which determines its outcome at every step of every order.
Each mask is mapped to a packed integer with a 64-bit counter per outcome, so summing a partition's integers
adds all counters at once. Counters cannot overflow into each other, since each is bounded by the partition's
document count (times the number of orders, for `shapley`). One integer holds all 600 steps of five filters.
With more filters, each batch of orders gets its own integer, so memory does not grow factorially.

Texts are read once and never shuffled. Each task pre-aggregates its documents by mask, so at most one row per
mask reaches the final sum, regardless of partition size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.tasks import row_id, text_or_empty
from fundlake.operators.skew import SaltPlan
from fundlake.scratch import materialize

# Each filter's failure condition, as a SQL predicate over `text` and `words`: too short, repetitive, too much
# uppercase, or unwanted symbols.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"
TAGS = ("good", "toxic")

_OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")
_COUNTER_DTYPE = np.dtype("<i8")
_ORDERS_PER_BATCH = 120


class PackedCounters:
    """Packed outcome counters for the given filter `orders` (all by default). Filter `i` is bit `i` of a mask."""

    def __init__(self, num_filters: int, orders: Sequence[Sequence[int]] = ()) -> None:
        self.orders = np.array(orders or list(permutations(range(num_filters))))
        self._all_orders = math.factorial(num_filters)
        self._packed: dict[int, int] = {}

    def packed(self, mask: int) -> int:
        """Return the packed outcomes for a single document with the given mask."""
        if mask not in self._packed:
            fails = (mask >> self.orders & 1).astype(bool)
            cumulative_fails = fails.cumsum(axis=1)
            removed = fails & (cumulative_fails == 1)
            # Each failed filter is the first to fail in the same number of orders.
            shapley = fails * (self._all_orders // max(mask.bit_count(), 1))
            fields = [
                cumulative_fails == 0,
                removed,
                fails & ~removed,
                fails & (mask.bit_count() == 1),
                shapley,
            ]
            self._packed[mask] = int.from_bytes(
                np.array(fields, _COUNTER_DTYPE).tobytes(), "little"
            )
        return self._packed[mask]

    def total(
        self, documents_by_mask: Iterable[tuple[int, int]]
    ) -> dict[str, np.ndarray]:
        """Return each outcome's total at every step, given (mask, document count) pairs."""
        mask_counts = list(documents_by_mask)
        if (
            sum(count for _, count in mask_counts) * self._all_orders
            > np.iinfo(_COUNTER_DTYPE).max
        ):
            raise OverflowError("The counts of one part do not fit into 64 bits.")
        packed_sum = sum(count * self.packed(mask) for mask, count in mask_counts)
        fields = np.frombuffer(
            packed_sum.to_bytes(
                len(_OUTCOMES) * self.orders.size * _COUNTER_DTYPE.itemsize, "little"
            ),
            _COUNTER_DTYPE,
        )
        return dict(zip(_OUTCOMES, fields.reshape(len(_OUTCOMES), -1)))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    partition_col: str = "source",
    text_filters: Mapping[str, str] = TEXT_FILTERS,
) -> DataFrame:
    """Run `audit_orders` on the output of `evaluate_filters`, counting the labelled documents lost at each step."""
    return audit_orders(
        evaluate_filters(docs, labels, partition_col, text_filters),
        [*text_filters, DUPLICATE_FILTER],
        TAGS,
    )


def evaluate_filters(
    docs: DataFrame,
    labels: DataFrame,
    partition_col: str = "source",
    text_filters: Mapping[str, str] = TEXT_FILTERS,
) -> DataFrame:
    """Return each row's `doc_id`, `part`, one failure flag per filter, and the `good` and `toxic` label flags.

    A document fails `DUPLICATE_FILTER` if a document with a smaller ID, in any partition, has the same text by
    SHA-256. Rows that share an ID are therefore not duplicates of each other, and a row with a null ID neither is
    nor has a duplicate. Null text and partition values are treated as empty strings, and texts are evaluated in
    full. If a document has several labels (doc_id, quality, toxic), any 1 sets the flag; null labels are ignored.
    Other columns are ignored, and either table may be empty.
    """
    texts = docs.select(
        "doc_id", text_or_empty(partition_col).alias("part"), text_or_empty()
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    failures = F.struct(
        *(F.expr(predicate).alias(name) for name, predicate in text_filters.items())
    ).alias("fails")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    evaluated = materialize(
        tokenized.select("doc_id", "part", failures, digest, row_id())
    )

    id_ranges = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    tags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    with_first_id = SaltPlan(evaluated, ["digest"]).join(
        evaluated, id_ranges.filter("first_id < last_id"), by="row", how="left"
    )
    tagged = SaltPlan(evaluated, ["doc_id"]).join(
        with_first_id, tags, by="row", how="left"
    )
    flags = {
        DUPLICATE_FILTER: F.expr("doc_id > first_id"),
        **{tag: F.col(tag) for tag in TAGS},
    }
    null_safe_flags = (
        flag.eqNullSafe(True).alias(name) for name, flag in flags.items()
    )
    return tagged.select("doc_id", "part", "fails.*", *null_safe_flags)


def audit_orders(
    failures: DataFrame, filters: Sequence[str], tags: Sequence[str] = ()
) -> DataFrame:
    """Return metrics per `part`, `filter_order` and `step`, including zeros, from a boolean column per filter and tag.

    `filter_order` concatenates the filter names, separated by `>` unless all are single letters. Steps start at 1.

    - `kept`: documents remaining after the step, and `removed`: documents dropped by it;
    - `redundant`: documents that fail the step's filter but were already removed;
    - `unique_fails`: documents that fail only this filter;
    - `<tag>_lost`: removed documents that have the tag;
    - `shapley`: the filter's removals summed over all orders. Divide by the number of orders for the Shapley value.

    Null flags are treated as false and a null `part` as an empty string. Every row is counted, and empty input
    yields empty output. Five filters produce 600 rows per partition, and seven produce 35,280.
    """
    if not filters:
        raise ValueError("There is no filter to audit.")
    mask = sum(
        F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    ).alias("mask")
    counts = F.array(F.count("*"), *map(F.count_if, tags)).alias("counts")
    mask_counts = failures.groupBy(text_or_empty("part"), mask).agg(counts)
    masks_by_partition = mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "counts")).alias("masks")
    )
    loss_cols = [f"{tag}_lost" for tag in tags]
    metrics = [*_OUTCOMES[:-1], *loss_cols, _OUTCOMES[-1]]

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partitions in map(pa.RecordBatch.to_pylist, batches):
            for orders in batched(permutations(range(len(filters))), _ORDERS_PER_BATCH):
                yield from compute_order_metrics(partitions, orders)

    def compute_order_metrics(
        partitions: list[dict], orders: Sequence[Sequence[int]]
    ) -> Iterator[pa.RecordBatch]:
        counters = PackedCounters(len(filters), orders)
        separator = _separator(filters)
        order_names = pa.array(
            [
                separator.join(filters[bit] for bit in order)
                for order in orders
                for _ in order
            ]
        )
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        for partition in partitions:
            outcomes, *tag_totals = (
                counters.total(
                    (entry["mask"], entry["counts"][count_index])
                    for entry in partition["masks"]
                )
                for count_index in range(1 + len(tags))
            )
            outcomes |= {
                loss_col: totals["removed"]
                for loss_col, totals in zip(loss_cols, tag_totals)
            }
            keys = {
                "part": pa.repeat(partition["part"], len(steps)),
                "filter_order": order_names,
                "step": steps,
            }
            yield pa.record_batch(
                keys | {metric: outcomes[metric] for metric in metrics}
            )

    metrics_schema = ", ".join(f"`{metric}` bigint" for metric in metrics)
    return masks_by_partition.mapInArrow(
        audit_batches, f"part string, filter_order string, step int, {metrics_schema}"
    )


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total `cost` of each `filter_order` across all partitions, sorted by cost and then by name.

    All orders keep the same documents, but a filter incurs a cost only for the documents that reach it. `costs`
    must contain every filter's per-document cost, in any unit. An empty audit yields empty output.
    """
    filter_name = F.split("filter_order", _separator(costs))[F.col("step") - 1]
    cost_map = F.map_from_arrays(
        F.lit(list(costs)), F.lit([float(cost) for cost in costs.values()])
    )
    unit_cost = F.coalesce(
        cost_map[filter_name],
        F.raise_error(F.concat(F.lit("No cost is given for the filter "), filter_name)),
    )
    order_costs = audit.groupBy("filter_order").agg(
        F.sum(unit_cost * F.expr("kept + removed")).alias("cost")
    )
    return order_costs.orderBy("cost", "filter_order")


def _separator(filters: Iterable[str]) -> str:
    return ">" if max(map(len, filters)) > 1 else ""
