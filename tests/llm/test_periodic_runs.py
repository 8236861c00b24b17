"""Test the recompression grammar and periodic run detection against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm.periodic_runs import (
    RepetitionConfig,
    collapse_runs,
    find_runs,
    runs_of,
    summarize_runs,
)
from fundlake.llm.recompression import BACKWARD, FORWARD, Grammar
from fundlake.session import create_local_df
from tests.llm.corpus import (
    documents,
    sort_records,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)

# Repeating short phrases over a small alphabet produces overlapping and nested runs.
PERIODIC_TEXTS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9)), max_size=6
).map(lambda parts: "".join(phrase * repeats for phrase, repeats in parts))
NESTED_PERIODIC_TEXTS = st.tuples(
    PERIODIC_TEXTS, PERIODIC_TEXTS, st.integers(1, 5), PERIODIC_TEXTS
).map(lambda p: p[0] + p[1] * p[2] + p[3])


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: list[str], repetition: RepetitionConfig = RepetitionConfig()
) -> list[tuple[int, int, int]]:
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // repetition.min_periods + 1):
        bounds = np.flatnonzero(
            np.diff(ids[:-period] == ids[period:], prepend=False, append=False)
        ).reshape(-1, 2)
        min_length = max(repetition.min_words, repetition.min_periods * period)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= min_length
        ].tolist():
            segment = words[start : end + period]
            if not any(
                segment[shift:] == segment[:-shift] for shift in range(1, period)
            ):
                runs.append((start, len(segment), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def summary(text: str | None) -> tuple:
    runs = reference_periodic_runs(tokenize(text))
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(
        tokenize(text), runs
    )
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
    )


@settings(deadline=None, max_examples=60)
@given(NESTED_PERIODIC_TEXTS, st.randoms(use_true_random=False))
def test_longest_common_extensions_match_brute_force(letters, rng):
    sequence = [0, *map(ord, letters), 1]
    pairs = [
        random.Random(rng.random()).sample(range(len(sequence)), 2) for _ in range(40)
    ]
    grammar, (left, right) = Grammar(np.array(sequence)), np.array(pairs).T
    for direction, step in ((FORWARD, 1), (BACKWARD, -1)):
        comparisons = [
            map(int.__eq__, sequence[i::step], sequence[j::step]) for i, j in pairs
        ]
        assert grammar.extensions(left, right, direction).tolist() == [
            sum(takewhile(bool, matches)) for matches in comparisons
        ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(NESTED_PERIODIC_TEXTS, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(2, 5),
)
def test_runs_match_brute_force(texts, min_words, min_periods):
    repetition = RepetitionConfig(min_words, min_periods)
    for letters, actual in zip(
        texts, runs_of(pa.array(map(" ".join, texts)), repetition).to_pylist()
    ):
        expected_runs = reference_periodic_runs(list(letters), repetition)
        assert [tuple(run.values()) for run in actual["runs"]] == expected_runs
        assert actual["collapsed"] == collapsed(list(letters), expected_runs)


def test_repetitive_text_compresses_to_small_grammar():
    previous, fibonacci = [2], [2, 3]
    while len(fibonacci) < 100_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert Grammar(np.array([0, *fibonacci, 1])).size < 300


def test_long_runs_and_periods_are_not_truncated():
    phrase = " ".join(map(str, range(30_000)))
    actual = runs_of(
        pa.array(["go " * 400_000, f"so {f'{phrase} ' * 4}0 1 end"]), RepetitionConfig()
    ).to_pylist()
    assert [tuple(run.values()) for row in actual for run in row["runs"]] == [
        (0, 400_000, 1),
        (1, 120_002, 30_000),
    ]
    assert [row["collapsed"] for row in actual] == ["go", f"so {phrase} end"]


def test_summarize_runs_handles_edge_cases_and_ties(spark):
    tied_text = "a a a a a a a a x b c b c b c b c"
    records = with_edge_case_rows(
        [
            tied_text,
            "a a a a a",
            "a a a a a",
            "A a A a\tA\na A  a",
            f"{generate_text(7, 1)} " * 9,
        ]
    )
    actual = sort_records(summarize_runs(documents(spark, records)).collect())
    assert actual == sort_records((doc_id, *summary(text)) for doc_id, text in records)
    assert actual[0][1:6] == (2, 0, 8, 1, 8000)


def test_collapse_runs_only_modifies_texts_with_runs(spark):
    docs = documents(
        spark,
        [(1, "well, " + "I said  " * 5 + "no"), (2, "two  spaces\nstay"), (3, None)],
    )
    result = collapse_runs(docs)
    assert result.columns == docs.columns
    assert [row[1] for row in sort_records(result.collect())] == [
        "well, I said no",
        "two  spaces\nstay",
        None,
    ]


def test_empty_input_and_invalid_config(spark):
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        RepetitionConfig(min_periods=1)


def test_collapse_runs_with_keep_layout_preserves_whitespace(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " Título\n\n\tgo on go on\ngo on go on go\n\n  the  end\n",
        "no\t\tloop ",
    ]
    texts += [
        "".join(rng.choice("aaé") + rng.choice([" ", "\n", "\t "]) for _ in range(200))
        for _ in range(40)
    ]
    docs = with_clashing_columns(
        create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    )
    results = collapse_runs(docs, keep_layout=True), collapse_runs(docs)
    with_layout, without_layout = (
        [row.text for row in result.orderBy("doc_id").collect()] for result in results
    )
    assert with_layout[:4] == [
        None,
        "",
        " Título\n\n\tgo on\n\n  the  end\n",
        "no\t\tloop ",
    ]
    assert [text.split() for text in with_layout[4:]] == [
        text.split() for text in without_layout[4:]
    ]
    assert collapse_runs(docs.limit(0), keep_layout=True).collect() == []
