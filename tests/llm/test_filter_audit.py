"""Test the filter audit against a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.errors import SparkRuntimeException

from fundlake.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    audit_orders,
    compute_order_costs,
)
from fundlake.session import create_local_df
from tests.llm.corpus import with_clashing_columns, with_edge_case_rows

DOCUMENTS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"


def failed(doc_id: int | None, text: str, records: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in records
        ),
    }
    return {name for name, has_failed in failure_flags.items() if has_failed}


def reference_filter_audit(records: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    docs = [
        (source or "", doc_id, failed(doc_id, text or "", records))
        for doc_id, text, source in records
    ]
    steps, shapley = [], Counter()
    for partition, order in product({doc[0] for doc in docs}, permutations("ABCDE")):
        remaining = partition_docs = [doc[1:] for doc in docs if doc[0] == partition]
        for step, name in enumerate(order, start=1):
            removed, remaining = [
                doc_id for doc_id, failures in remaining if name in failures
            ], [d for d in remaining if name not in d[1]]
            redundant = sum(name in failures for _, failures in partition_docs) - len(
                removed
            )
            unique = sum(failures == {name} for _, failures in partition_docs)
            removed_by_label = (
                sum(doc_id in labelled_ids for doc_id in removed)
                for labelled_ids in (quality_ids, toxic_ids)
            )
            steps.append(
                (
                    partition,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                )
            )
            shapley[partition, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def run_filter_audit(spark, records: list[tuple], labels: list[tuple]) -> list[tuple]:
    input_dfs = (
        with_clashing_columns(create_local_df(spark, *table))
        for table in ((records, DOCUMENTS), (labels, LABELS))
    )
    return sorted(map(tuple, audit_filters(*input_dfs).collect()))


def test_audit_matches_reference_for_all_masks_thresholds_and_edge_cases(spark):
    def make_text(
        num_words: int, num_distinct: int, uppercase: bool = False, symbol: str = ""
    ) -> str:
        return (
            " ".join(
                f"{'W' if uppercase else 'w'}{i % num_distinct}"
                for i in range(num_words)
            )
            + symbol
        )

    texts = [
        make_text(*params)
        for params in product((49, 50), (3, 50), (False, True), ("", "|"))
    ] * 2
    texts += [
        make_text(100, 64),
        make_text(100, 65),
        "A" + "é" * 19,
        "A" + "é" * 18,
        "É" * 9,
    ]
    records = [
        (*row, ("web", "", None, "books")[i % 4])
        for i, row in enumerate(with_edge_case_rows(texts))
    ]
    records.append((None, texts[0], "web"))
    labels = [(doc_id, doc_id % 2, doc_id % 3 or None) for doc_id in range(0, 60, 3)]
    labels += [(1, 1, 0), (1, 1, 1), (1, 0, 0), (None, 1, 1), (2, None, 1)]
    assert (
        len(
            {
                frozenset(failed(doc_id, text or "", records))
                for doc_id, text, _ in records
            }
        )
        == 32
    )
    assert run_filter_audit(spark, records, labels) == reference_filter_audit(
        records, labels
    )


def test_empty_documents_or_labels(spark):
    assert run_filter_audit(spark, [], [(1, 1, 1)]) == []
    assert run_filter_audit(spark, [(1, None, None)], []) == reference_filter_audit(
        [(1, None, None)], []
    )


def test_audits_custom_flag_columns(spark):
    records = [("x", True, True), ("x", None, True), ("x", False, False)]
    flags_df = create_local_df(spark, records, "part string, ads boolean, spam boolean")
    assert sorted(map(tuple, audit_orders(flags_df, ["ads", "spam"]).collect())) == [
        ("x", "ads>spam", 1, 2, 1, 0, 0, 1),
        ("x", "ads>spam", 2, 1, 1, 1, 1, 3),
        ("x", "spam>ads", 1, 1, 2, 0, 1, 3),
        ("x", "spam>ads", 2, 1, 0, 1, 0, 1),
    ]


def test_multi_integer_counters_and_order_costs_with_six_filters(spark):
    rng = random.Random(1)
    costs = dict(zip("abcdef", (1, 2, 2, 7, 30, 0.5)))
    failures_per_doc = [
        {name for name in costs if rng.random() < 0.25} for _ in range(40)
    ]
    records = [
        ("x", *(name in failures for name in costs)) for failures in failures_per_doc
    ]
    schema = ", ".join(["part string", *(f"{name} boolean" for name in costs)])
    audit_df = audit_orders(create_local_df(spark, records, schema), list(costs))

    steps = []
    shapley = Counter()
    order_costs = Counter()
    for order in map("".join, permutations(costs)):
        remaining = failures_per_doc
        for step, name in enumerate(order, start=1):
            input_count, remaining = len(remaining), [
                failures for failures in remaining if name not in failures
            ]
            steps.append((order, step, len(remaining), input_count - len(remaining)))
            shapley[name] += input_count - len(remaining)
            order_costs[order] += input_count * costs[name]
    actual = sorted(
        map(
            tuple,
            audit_df.select(
                "filter_order", "step", "kept", "removed", "shapley"
            ).collect(),
        )
    )
    assert actual == [(*row, shapley[row[0][row[1] - 1]]) for row in steps]
    assert list(map(tuple, compute_order_costs(audit_df, costs).collect())) == sorted(
        order_costs.items(), key=lambda row: row[::-1]
    )
    with pytest.raises(
        SparkRuntimeException, match="No cost is given for the filter f"
    ):
        compute_order_costs(audit_df, dict.fromkeys("abcde", 1)).collect()


def test_large_counts_do_not_overflow_into_adjacent_fields():
    counters, large_count = PackedCounters(5), 10**15
    unit_totals, large_totals = (
        counters.total((mask, doc_count) for mask in range(32))
        for doc_count in (1, large_count)
    )
    assert all(
        (large_totals[name] == large_count * unit_totals[name]).all()
        for name in unit_totals
    )
    with pytest.raises(OverflowError):
        counters.total([(1, 2**60)])
