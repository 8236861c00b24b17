"""Test the lattice against brute-force segmentation, and document scores against reference token counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm.lattice import Lattice, LongLattice, PieceVocabulary, read_pieces
from fundlake.llm.likelihood import PRIOR_ENDS, PRIOR_PIECES, score_documents
from fundlake.llm.queries import PIECES_FILE
from fundlake.llm.tasks import tokenizer_file
from tests.llm.corpus import documents, sort_records, generate_text, with_edge_case_rows

SMALL_VOCABULARY = PieceVocabulary(
    {
        b" ": 3,
        b" a": 5,
        b"a": 4,
        b"b": 2,
        b"ab": 6,
        b"aba": 1,
        b"bb": 2,
        "é".encode(): 3,
        b"b a": 9,
    }
)


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(tokenizer_file(PIECES_FILE))


def segmentations(data: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces.to_pylist())
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(data[len(piece) :])
    ] or [[]]


def tokens(text):
    return [
        word.encode().lower().decode() for word in re.findall(r"[^ \t-\r]+", text or "")
    ] + [None]


def test_lattice_matches_sum_over_all_segmentations():
    words = ["ababab", "b", "abbéaba", "z", "aab"]
    counts = np.array([2, 1, 3, 5, 1])
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY, np.log(SMALL_VOCABULARY.prior))
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY))
    for word, count in zip(words, counts):
        paths = [
            (path, SMALL_VOCABULARY.prior[path].prod())
            for path in segmentations(f" {word}".encode())
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / marginals[-1])
    assert lattice.log_marginals() == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(counts) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    (actual,) = Lattice(
        pa.array(["z" * 5000]), SMALL_VOCABULARY, np.log(SMALL_VOCABULARY.prior)
    ).log_marginals()
    assert actual == pytest.approx(
        math.log(SMALL_VOCABULARY.prior[ord(" ")])
        + 5000 * math.log(SMALL_VOCABULARY.prior[ord("z")])
    )


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_chunked_lattice_matches_full_lattice(monkeypatch, stretch):
    monkeypatch.setattr("fundlake.llm.lattice._STRETCH_BYTES", stretch)
    word = "ababbbéabaz" * 20
    counts = np.array([3])
    piece_log_probs = np.log(SMALL_VOCABULARY.prior)
    full = Lattice(pa.array([word]), SMALL_VOCABULARY, piece_log_probs)
    chunked = LongLattice(word, SMALL_VOCABULARY, piece_log_probs)
    assert chunked.log_marginals() == pytest.approx(full.log_marginals())
    assert chunked.expected_uses(counts) == pytest.approx(full.expected_uses(counts))


@pytest.mark.parametrize("frequent_words", [0, 100_000])
def test_edge_case_scores_match_reference_with_and_without_broadcast_words(
    spark, pieces, frequent_words
):
    records = with_edge_case_rows(
        [
            *(generate_text(40, seed) for seed in range(12)),
            "THE The the " * 300,
            "é=ab" * 600,
        ]
    )
    scores_df = score_documents(
        documents(spark, records), pieces, F.col("doc_id") % 3 == 1, 0, frequent_words
    )
    is_held_out = {
        doc_id: doc_id is not None and doc_id % 3 == 1 for doc_id, _ in records
    }
    counts = Counter(
        token
        for doc_id, text in records
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    piece_log_probs = np.log(pieces.prior * PRIOR_PIECES / (PRIOR_PIECES + PRIOR_ENDS))

    for row, (doc_id, text) in zip(
        sort_records(scores_df.collect()), sort_records(records), strict=True
    ):
        doc_tokens = tokens(text)
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        score = (
            Lattice(pa.array(doc_tokens[:-1]), pieces, piece_log_probs)
            .log_marginals()
            .sum()
            if doc_tokens[:-1]
            else 0
        )
        score = score / math.log(10) + math.log10(
            PRIOR_ENDS / (PRIOR_PIECES + PRIOR_ENDS)
        )
        assert row[:5] == (
            doc_id,
            is_held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row[5:] == pytest.approx((baseline, score))


def test_training_improves_unseen_text_score_and_ignores_held_out_documents(
    spark, pieces
):
    def compute_scores(extra_records, iterations):
        records = [
            *enumerate(generate_text(300, seed) for seed in range(30)),
            (100, generate_text(100, 99)),
            *extra_records,
        ]
        scores_df = score_documents(
            documents(spark, records), pieces, F.col("doc_id") >= 100, iterations
        )
        return {row.doc_id: row.score for row in scores_df.collect()}

    untrained = compute_scores([], 0)
    trained = compute_scores([], 2)
    with_noise = compute_scores([(101, generate_text(100, 99)[::-1])], 2)
    assert untrained[100] < trained[100] < 0
    assert (
        with_noise[100] == pytest.approx(trained[100])
        and with_noise[101] < 1.2 * with_noise[100]
    )


def test_empty_training_set_and_empty_input(spark, pieces):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), pieces, F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert score_documents(documents(spark, []), pieces).collect() == []
