"""Tests comparing winnowing and match extension with a brute-force lookup of every n-gram."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm.decontamination import drop_contaminated, find_overlap, winnow
from fundlake.llm.words import Words
from fundlake.operators.skew import salted_join
from fundlake.session import create_local_df
from tests.llm.corpus import (
    documents,
    sort_records,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
    words,
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window):
    ngram_index = defaultdict(set)
    for item_id, item in items:
        item_tokens = tokenize(item)
        for i in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index[tuple(item_tokens[i : i + window])].add(item_id)
    doc_tokens = tokenize(text)
    hits = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for i in range(len(doc_tokens) - size + 1):
            if matched_ids := ngram_index.get(tuple(doc_tokens[i : i + size])):
                hits.update(range(i, i + size))
                item_ids |= matched_ids - {None}
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return (
        len(doc_tokens),
        len(hits),
        sorted(item_ids),
        spans,
        bool(hits) and 20 * len(hits) >= len(doc_tokens),
    )


def test_winnowing_covers_every_window_with_sparse_fingerprints():
    positions, _ = winnow(Words(pa.array([generate_text(5000, 1)])), 13)
    assert (
        np.diff(positions, prepend=-1, append=5000 - 6).max() <= 7
        and len(positions) < 0.3 * 5000
    )


@pytest.mark.parametrize("window", [13, 6])
def test_overlap_matches_reference_across_passage_lengths_and_edge_cases(spark, window):
    rng = random.Random(window)
    passages = [words(size, seed=1000 + size) for size in [*range(1, 18), 40]]
    passages += [rng.choices("ab", k=30), ["same"] * 20]
    items = list(enumerate(map(" ".join, passages)))
    items += [
        items[15],
        (3, items[16][1]),
        (None, generate_text(13, 7)),
        (50, None),
        (51, " ?! "),
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        excerpt = passage[
            rng.choice([0, 0, 1]) : len(passage) - rng.choice([0, 0, 1, 4])
        ]
        return rng.choice([" ", ", ", "\n"]).join(excerpt).upper()

    texts = [
        f"{sample_fragment()} {generate_text(rng.choice([0, 1, 30, 900]), seed)} {sample_fragment()}"
        for seed in range(150)
    ]
    records = with_edge_case_rows(
        [
            *texts,
            " ".join(rng.choices("ab", k=3000)),
            "same " * 400,
            generate_text(13, 7),
        ]
    )
    actual = find_overlap(
        documents(spark, records), benchmark(spark, items), window
    ).collect()
    assert sort_records(actual) == sort_records(
        (doc_id, *reference_contamination(text, items, window))
        for doc_id, text in records
    )


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    prefix, join_row_counts = generate_text(11, 0), []

    def join_and_count(*args, **kwargs):
        join_row_counts[-1] += (joined_df := salted_join(*args, **kwargs)).count()
        return joined_df

    monkeypatch.setattr("fundlake.llm.decontamination.salted_join", join_and_count)
    for size in (200, 400):
        join_row_counts.append(0)
        items = [
            (seed, f"{prefix} {generate_text(9, 5000 + seed)}") for seed in range(size)
        ]
        texts = [
            *(
                f"{generate_text(9, seed)} {prefix} {generate_text(9, 1000 + seed)}"
                for seed in range(1, size)
            ),
            items[7][1],
        ]
        actual = (
            find_overlap(documents(spark, enumerate(texts)), benchmark(spark, items))
            .filter("n_hit > 0")
            .collect()
        )
        assert sort_records(actual) == [
            (size - 1, *reference_contamination(texts[-1], items, 13))
        ]
    assert 0 < join_row_counts[1] < min(2.3 * join_row_counts[0], 20 * 400)


def test_drop_contaminated_preserves_rows_below_threshold(spark):
    item = generate_text(13, 1)
    records = [
        (1, f"{generate_text(247, 2)} {item}"),
        (1, f"{generate_text(248, 2)} {item}"),
        (None, item),
        (None, None),
        (None, None),
    ]
    docs_df = documents(spark, records)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert sort_records(clean_df.select("doc_id", "text").collect()) == [
        records[1],
        (None, None),
        (None, None),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    assert find_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, 0, [], [], False)]
    assert (
        find_overlap(documents(spark, []), benchmark(spark, [(1, "a b")])).collect()
        == []
    )
