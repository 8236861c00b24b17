"""Test the Jaccard join against an all-pairs comparison, and MinHash pruning against its error bound."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from fundlake.llm.minhash import BayesianMinHash, posterior_tail_probability
from fundlake.llm.shingles import Shingles
from tests.llm.corpus import (
    documents,
    sort_records,
    generate_text,
    with_edge_case_rows,
    words,
)


def tokenize(text):
    return tuple(re.findall(r"[^ \t-\r]+", text.lower()))


def edited(original, num_edits, seed):
    tokens = list(original)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def records():
    """Build a corpus of near-duplicate test cases.

    Includes many variants near the threshold, a transitive chain, exact duplicates, texts sharing a passage,
    a pair with similarity exactly 0.8, and a pair of long near-duplicates.
    """
    near_threshold = [edited(words(150, 1), seed % 4, seed) for seed in range(160)]
    chain = [
        " ".join(words(400, 2)[start : start + 100]) for start in range(0, 300, 10)
    ]
    shared_prefix = [
        f"{generate_text(60, 3)} {generate_text(40, seed)}" for seed in range(100, 140)
    ]
    boundary_cases = [" ".join(words(size, 4)) for size in (44, 36, 35)]
    others = [
        "Short  TEXT",
        "short text",
        "short text too",
        edited(words(30_000, -1), 50, 1),
    ]
    texts = [
        *near_threshold,
        *chain,
        *shared_prefix,
        *boundary_cases,
        *others,
        *[generate_text(20, 5)] * 150,
    ]
    random.Random(0).shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def truth(records):
    """Return the document IDs per distinct text, and every text pair with Jaccard similarity of at least 0.8."""
    ids_by_text = {}
    for doc_id, text in records:
        if doc_id is not None and text is not None:
            ids_by_text.setdefault(tokenize(text), []).append(doc_id)
    shingles = {
        min(doc_ids): {text[i : i + 5] for i in range(max(len(text) - 4, 1))}
        for text, doc_ids in ids_by_text.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return {min(doc_ids): doc_ids for doc_ids in ids_by_text.values()}, [
        pair for pair in pairs if pair[2] >= 0.8
    ]


def build_adjacency_list(nodes, pairs):
    return {
        node: [a + b - node for a, b, _ in pairs if node in (a, b)] for node in nodes
    }


def find_component_roots(nodes, pairs):
    adjacency, roots = build_adjacency_list(nodes, pairs), dict(zip(nodes, nodes))
    for _ in range(40):
        roots = {
            node: min(roots[neighbor] for neighbor in [node, *adjacency[node]])
            for node in nodes
        }
    return roots


def test_finds_all_pairs_at_or_above_threshold(spark, records, truth):
    assert 0.8 in {jaccard for _, _, jaccard in truth[1]}
    assert sorted(find_similar_pairs(documents(spark, records)).collect()) == truth[1]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_texts=8, block_shingles=2000)],
)
def test_clusters_and_link_counts_are_independent_of_block_size(
    spark, records, truth, similarity
):
    members, pairs = truth
    adjacency, roots, expected = (
        build_adjacency_list(members, pairs),
        find_component_roots(members, pairs),
        {},
    )
    for node, doc_ids in members.items():
        link_count = (
            len(doc_ids)
            - 1
            + sum(len(members[neighbor]) for neighbor in adjacency[node])
        )
        expected |= dict.fromkeys(
            doc_ids, (roots[node], link_count, len(doc_ids) - 1, len(adjacency[node]))
        )
    actual = cluster_near_duplicates(documents(spark, records), similarity).collect()
    assert sort_records(actual) == sort_records(
        (doc_id, *expected.get(doc_id, (doc_id, 0, 0, 0))) for doc_id, _ in records
    )


def test_deduplication_finds_cross_block_links(spark):
    """Deduplicate two chains. Tiny blocks isolate nearly every text, so most links span block-local clusters."""
    texts = [
        " ".join(words(160, seed)[start : start + 100])
        for seed in (1, 2)
        for start in range(0, 60, 10)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(block_texts=1, block_shingles=5),
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 6]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    records = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, other_text),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = documents(spark, records)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_records(deduplicated_df.select("doc_id", "text").collect()) == [
        records[0],
        *records[3:],
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**11 * (1 - grid) ** 5
    assert posterior_tail_probability(0.8, 11, 16) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


def test_false_negative_rate_at_threshold_is_bounded():
    minhash = BayesianMinHash(0.8, SimilarityConfig().tolerance)
    survival_probs = np.ones(1)
    for num_hashes in range(1, max(minhash.least_agreements) + 1):
        survival_probs = np.convolve(survival_probs, [0.2, 0.8])
        survival_probs[: minhash.least_agreements.get(num_hashes, 0)] = 0
    assert 1 - survival_probs.sum() + (1 - 0.8**4) ** minhash.bands < 1e-6


def test_signatures_estimate_similarity_and_prune_dissimilar_pairs():
    texts = [
        " ".join(words(204, seed)[:size])
        for seed in range(100)
        for size in (204, 164, 64)
    ]
    minhash = BayesianMinHash(0.8, 1e-7)
    shingles = Shingles(pa.array(texts), 5)
    signatures = minhash.sign(shingles.hashes(), shingles.offsets)
    base_indices = np.arange(0, 300, 3)
    agreement = (
        signatures.view(np.uint16)[base_indices]
        == signatures.view(np.uint16)[base_indices + 1]
    ).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015) and agreement.std() < 0.045
    assert [
        len(minhash.prune(signatures, base_indices, base_indices + offset)[0])
        for offset in (1, 2)
    ] == [100, 0]
