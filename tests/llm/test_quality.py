"""Test text statistics against a pure-Python reference, and the rule learner on data generated from known rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm.decision_list import learn_decision_list
from fundlake.llm.quality import classify_quality, learn_rules, compute_text_statistics
from fundlake.session import create_local_df
from tests.llm.corpus import (
    documents,
    sort_records,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
    words,
)


def labels(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, quality int")
    )


def reference_quality_metrics(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_only_base_rules_apply_without_labels(spark):
    phrase = "a b c d e"
    texts = [
        f"{phrase} {generate_text(40, 1)} {phrase}",
        f"{phrase} {generate_text(39, 1)} {phrase}",
        phrase,
        phrase,
        "<a> & #b| 100%",
    ]
    records = with_edge_case_rows(texts)
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = (
        classify_quality(documents(spark, records), labels(spark, []))
        .select(*columns)
        .collect()
    )
    assert sort_records(actual) == sort_records(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in records
    )


def test_learner_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 8000))))
    is_good = ~((features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9))
    noisy_labels = is_good ^ (rng.random(8000) < 0.03)
    model = learn_decision_list(
        {name: values[:6000] for name, values in features.items()}, noisy_labels[:6000]
    )
    holdout_df = spark.createDataFrame(pa.table({**features, "good": is_good})[6000:])
    assert holdout_df.filter(model.keeps() == holdout_df.good).count() > 0.98 * 2000
    assert model.keeps_rest
    assert {"a", "b", "c"} <= {
        condition.feature for rule in model.rules for condition in rule.conditions
    }


def reference_sequential_covering(rows):
    """Run brute-force sequential covering on (row_id, is_good, values) rows, yielding the IDs each rule covers."""

    def filter_rows(subset, *conditions):
        return [
            row
            for row in subset
            if all(
                (row[2][feature] > threshold) == above
                for feature, above, threshold in conditions
            )
        ]

    def count_bad(subset):
        return sum(not is_good for _, is_good, _ in subset)

    def foil_gain(condition):
        matched = filter_rows(grow_set, condition)
        return count_bad(matched) and count_bad(matched) * math.log2(
            count_bad(matched) * len(grow_set) / (len(matched) * count_bad(grow_set))
        )

    def score_rule(rule):
        matched = filter_rows(prune_set, *rule)
        return (2 * count_bad(matched) - len(matched)) / (len(matched) + 2)

    while True:
        grow_set, prune_set, full_rule = (
            [row for row in rows if row[0] % 3 < 2],
            [row for row in rows if row[0] % 3 == 2],
            [],
        )
        while 0 < count_bad(grow_set) < len(grow_set):
            distinct_values = (
                sorted(set(column)) for column in zip(*(row[2] for row in grow_set))
            )
            thresholds = (
                [(low + high) / 2 for low, high in zip(values, values[1:])]
                for values in distinct_values
            )
            candidates = [
                (feature, above, threshold)
                for feature, values in enumerate(thresholds)
                for above in (False, True)
                for threshold in values
            ]
            if max(map(foil_gain, candidates), default=0) <= 0:
                break
            full_rule.append(max(candidates, key=foil_gain))
            grow_set = filter_rows(grow_set, full_rule[-1])
        rule = max(
            (full_rule[: size + 1] for size in range(len(full_rule))),
            key=score_rule,
            default=[],
        )
        holdout_matches = filter_rows(prune_set, *rule)
        if not rule or 2 * count_bad(holdout_matches) - len(
            holdout_matches
        ) <= 2 * math.sqrt(len(holdout_matches)):
            return
        covered = {row_id for row_id, *_ in filter_rows(rows, *rule)}
        yield covered
        rows = [row for row in rows if row[0] not in covered]


@pytest.mark.parametrize("seed", range(5))
def test_learner_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    x, y, z = values = rng.integers(0, 8, (3, 900)).astype(float)
    is_good = ~((x > 5) & (y < 3) | (z < 1) | (y > 6) & (z > 3)) ^ (
        rng.random(900) < 0.05
    )
    features = dict(zip("xyz", values))
    uncovered = np.ones(900, bool)
    actual = []
    for rule in learn_decision_list(features, is_good).rules:
        covered = uncovered & np.all(
            [condition.holds(features) for condition in rule.conditions], axis=0
        )
        actual.append(set(np.flatnonzero(covered)))
        uncovered &= ~covered
    assert actual == list(
        reference_sequential_covering(
            list(zip(range(900), is_good.tolist(), values.T.tolist()))
        )
    )
    assert len(actual) >= 3


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list({"a": rng.random(3000)}, rng.random(3000) < 0.8).sql()
        == "true"
    )
    assert (
        learn_decision_list({"a": np.ones(100)}, np.arange(100) % 2 == 0).sql()
        == "true"
    )


def test_rejects_unlabeled_low_quality_documents_and_reports_rule(spark):
    def make_text(doc_id):
        separator = {0: "### ", 1: " "}.get(doc_id % 5)
        return (
            separator.join(words(30, doc_id)).upper()
            if separator
            else generate_text(20 + doc_id % 50, doc_id)
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    label_rows = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(300)] + [
        (2, 0),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    for row in (
        classify_quality(docs, labels(spark, label_rows))
        .filter("doc_id >= 300")
        .collect()
    ):
        assert row.kept == (row.doc_id % 5 > 1) == (row.rule is None)
    capped_model = learn_rules(
        compute_text_statistics(docs), labels(spark, label_rows), max_training_rows=90
    )
    assert 0 < sum(rule.bad + rule.good for rule in capped_model.rules) < 90


def test_empty_input(spark):
    assert (
        classify_quality(documents(spark, []), labels(spark, [(1, 0)])).collect() == []
    )
