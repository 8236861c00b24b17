"""Test the CRF against brute-force label enumeration, and its accuracy on unseen text in synthetic languages."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm.crf import WordFeatures, forward_backward, compute_gradients, train
from fundlake.llm.language import fit_languages, identify_languages, filter_by_language
from fundlake.session import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_records,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)


def make_labelled_df(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a roughly 10% sample of a corpus with one rare language."""
    languages = ["north"] * 600 + ["south"] * 300 + ["east"] * 12
    records = [
        (language, generate_text(80, seed, language))
        for seed, language in enumerate(languages)
    ]
    return fit_languages(
        make_labelled_df(
            spark, [*records, (None, "no label"), ("void", None), ("digits", "1 2")]
        ),
        90,
    )


def marginals(emissions, start_mask, transitions):
    forward, backward = forward_backward(emissions, start_mask, transitions)
    weights = forward * emissions * backward
    return weights / weights.sum(axis=1, keepdims=True)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.random((8, 3))
    transitions = rng.random((3, 3))
    expected = np.zeros((8, 3))
    for start, end in pairwise([0, 5, 6, 8]):
        for labels in product(range(3), repeat=end - start):
            transition_weight = np.prod(
                [transitions[pair] for pair in pairwise(labels)]
            )
            expected[range(start, end), labels] += (
                emissions[range(start, end), labels].prod() * transition_weight
            )
    actual = marginals(emissions, np.isin(np.arange(8), [0, 5, 6]), transitions)
    assert actual == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_evidence_propagates_across_long_sequence():
    emissions = np.ones((2000, 2))
    transitions = np.array([[0.9999, 0.0001], [0.0001, 0.9999]])
    emissions[0, 1] = 0
    actual = marginals(emissions, np.arange(2000) == 0, transitions)
    assert actual[:, 0] == pytest.approx(0.5 + 0.5 * 0.9998 ** np.arange(2000))


def test_gradients_match_finite_differences():
    vocabulary = pa.array(["ab", "éb", "c"])
    ids = np.array([0, 1, 0, 2, 0])
    labels = np.array([0, 1, 0, 1, 0])
    small_model = train(vocabulary, ids, 1 - labels, ["one", "other"])

    def log_likelihood():
        scores = WordFeatures(vocabulary, small_model.lexicons).scores(
            small_model.weights.astype(float)
        )[ids]
        path_scores = {
            path: scores[range(5), path].sum()
            + sum(float(small_model.transitions[pair]) for pair in pairwise(path))
            for path in product(range(2), repeat=5)
        }
        return path_scores[tuple(labels)] - np.logaddexp.reduce(
            list(path_scores.values())
        )

    for params, gradients in zip(
        (small_model.weights, small_model.transitions),
        compute_gradients(small_model, vocabulary, ids, labels),
    ):
        for index in np.argsort(-np.abs(gradients), axis=None)[:4]:
            baseline = log_likelihood()
            params.flat[index] += 1e-3
            assert (log_likelihood() - baseline) / 1e-3 == pytest.approx(
                gradients.flat[index], abs=0.02
            )
            params.flat[index] -= 1e-3


def test_language_and_score_match_expected_label_proportions(spark, model):
    # Scale down the weights so that every label sequence has non-negligible probability.
    weak_model = replace(model, weights=model.weights / 8)
    num_languages = len(model.languages)
    language_pairs = enumerate(product(SYLLABLES, repeat=2))
    texts = [
        f"{generate_text(1 + seed % 3, seed, first_lang)} {generate_text(2, -seed, second_lang)}"
        for seed, (first_lang, second_lang) in language_pairs
    ]
    actual = sort_records(
        identify_languages(documents(spark, enumerate(texts)), weak_model).collect()
    )
    for text, (_, language, score, _) in zip(texts, actual, strict=True):
        scores = WordFeatures(pa.array(text.split()), weak_model.lexicons).scores(
            weak_model.weights.astype(float)
        )
        weighted_counts = 0
        for labels in product(range(num_languages), repeat=len(scores)):
            path_score = (
                scores[range(len(scores)), labels].sum()
                + weak_model.transitions[labels[:-1], labels[1:]].sum()
            )
            weighted_counts += np.exp(path_score) * np.bincount(
                labels, minlength=num_languages
            )
        assert language == model.languages[weighted_counts.argmax()]
        assert score == pytest.approx(
            weighted_counts.max() / weighted_counts.sum(), abs=1e-4
        )
    assert min(score for *_, score, _ in actual) < 0.9


def test_classifies_unseen_texts_and_locates_language_switch(spark, model):
    languages = [*SYLLABLES] * 20
    first = generate_text(30, 5000, "south")
    second = generate_text(10, 5001, "north")
    texts = [
        generate_text(6, 2000 + seed, language)
        for seed, language in enumerate(languages)
    ]
    texts.append(f"{first}. {second.upper()}")
    *monolingual, mixed = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert (
        model.languages == sorted(SYLLABLES)
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )
    assert [row.lang_pred for row in monolingual] == languages
    assert (mixed.lang_pred, mixed.score) == ("south", pytest.approx(0.75, abs=0.02))
    assert mixed.segments == [
        (0, len(first), "south"),
        (len(first) + 2, len(texts[-1]), "north"),
    ]


def test_edge_case_rows(spark, model):
    records = with_edge_case_rows(["😀 ½ — 7"])
    actual = identify_languages(documents(spark, records), model).collect()
    for (_, language, score, _), (_, text) in zip(
        sort_records(actual), sort_records(records), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0.33 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_filter_requires_majority_language_and_fills_missing_labels(spark, model):
    even_mix = " ".join(generate_text(20, 1, language) for language in SYLLABLES)
    docs_df = make_labelled_df(
        spark,
        [
            (None, generate_text(9, 1, "east")),
            ("given", generate_text(9, 1)),
            ("north", even_mix),
            ("north", "?"),
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.lang for row in filtered_df.collect()
    ) == ["east", "given"]
    assert [
        row.lang
        for row in filter_by_language(docs_df, model, languages=["east"]).collect()
    ] == ["east"]


def frequent_words(text):
    return {word for word, count in Counter(text.split()).items() if count > 2}


def test_training_on_few_long_texts_does_not_truncate(spark):
    texts = {
        language: generate_text(3000, 1, language) for language in sorted(SYLLABLES)
    }
    fitted_model = fit_languages(make_labelled_df(spark, [*texts.items()] * 2))
    assert [set(lexicon.to_pylist()) for lexicon in fitted_model.lexicons] == [
        *map(frequent_words, texts.values())
    ]


def test_character_limit_samples_fewer_texts_without_truncating(spark):
    short_text = generate_text(100, 1, "east")
    long_text = generate_text(3000, 1, "south")
    north_texts = [
        "".join(f"w{text:02}{word} " * 20 for word in range(10)) for text in range(40)
    ]
    docs_df = make_labelled_df(
        spark,
        [
            ("east", short_text),
            ("south", long_text),
            *(("north", text) for text in north_texts),
        ],
    )
    east, north, south = fit_languages(
        docs_df, max_characters=len(short_text) + 2 * 8000
    ).lexicons
    assert (set(east.to_pylist()), set(south.to_pylist())) == (
        frequent_words(short_text),
        frequent_words(long_text),
    )
    assert list(Counter(word[:3] for word in north.to_pylist()).values()) == [10] * 8


def test_training_supports_hundreds_of_labels(spark):
    records = [(f"lang{i:03}", f"word{i}x " * 6) for i in range(300)]
    docs_df = documents(spark, enumerate(text for _, text in records)).coalesce(1)
    actual = sorted(
        identify_languages(
            docs_df, fit_languages(make_labelled_df(spark, records))
        ).collect()
    )
    assert [row.lang_pred for row in actual] == [language for language, _ in records]


def test_ties_are_broken_alphabetically(spark, model):
    uniform_model = replace(
        model,
        weights=np.zeros_like(model.weights),
        transitions=np.zeros_like(model.transitions),
    )
    (row,) = identify_languages(
        documents(spark, [(1, "any «words»")]), uniform_model
    ).collect()
    assert (row.lang_pred, row.score, row.segments) == (
        "east",
        pytest.approx(1 / 3, abs=1e-4),
        [(0, 10, "east")],
    )


def test_training_on_single_language_or_empty_input(spark):
    def fit_and_predict(records, texts):
        predictions_df = identify_languages(
            documents(spark, enumerate(texts)),
            fit_languages(make_labelled_df(spark, records)),
        )
        return [(row.lang_pred, row.score) for row in predictions_df.collect()]

    assert fit_and_predict([("only", "word")], ["other"]) == [("only", 1.0)]
    assert fit_and_predict([], ["other"]) == [("und", 0.0)]
    assert fit_and_predict([], []) == []


def test_filter_on_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs_df = make_labelled_df(spark, [(None, "wörd"), (None, "1 2"), (None, None)])
    assert [
        row.text
        for row in filter_by_language(docs_df, fit_languages(docs_df)).collect()
    ] == ["wörd"]
