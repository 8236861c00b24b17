"""Test PII detection against reference regexes, and disclosure scores on corpora with known results.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm.entities import find_entities_batch, find_entities, passes_luhn
from fundlake.llm.privacy import (
    RedactionPolicy,
    find_sensitive_spans,
    find_sensitive_terms,
    redact_documents,
)
from fundlake.session import create_local_df
from tests.llm.corpus import documents, sort_records, generate_text, with_edge_case_rows

REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate, _: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"@.-+ _(é0a",
    "b.c",
    "@x.y",
    "1.2",
    "255",
    "256",
    "0001",
    "4111 1111",
    "11111111",
    "0000000",
    "+1 555",
]


def reference_pii_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_entities_match_reference_patterns(text):
    assert [
        entity[:3] for entity in find_entities_batch(pa.array([text])).get(0, [])
    ] == reference_pii_spans(text)


def test_luhn_checksum():
    assert (
        passes_luhn("4111111111111111")
        and passes_luhn("378282246310005")
        and not passes_luhn("4111111111111112")
    )


def test_long_runs_take_linear_time():
    assert [
        entity.kind
        for entity in find_entities(f"{'a' * 10**6} {'1' * 10**6}.1.1.1 a@b.c")
    ] == ["email"]


def test_sensitive_spans_match_reference_on_edge_cases(spark):
    records = with_edge_case_rows(
        [
            "é😀 10.0.0.1@a.bc, +1 (555) 010-9999 or 4111-1111-1111-1111",
            "+00000000000000",
        ]
    )
    actual = find_sensitive_spans(documents(spark, records)).collect()
    spans = sort_records(
        (row.doc_id, [span[:3] for span in row.spans]) for row in actual
    )
    assert spans == sort_records(
        (doc_id, reference_pii_spans(text or "")) for doc_id, text in records
    )


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with known co-occurrences between terms and email addresses.

    Zorblat always occurs with the same address, and Quuxton usually does. Copyson occurs only in
    duplicate documents, and `visit` is common throughout the corpus.
    """
    with_email = [
        f"{generate_text(12, seed)} visit Zorblat of Quuxton at Z@example.org {generate_text(12, -seed)}"
        for seed in range(1, 7)
    ]
    duplicates = ["visit Copyson at c@example.org"] * 9
    return [
        *with_email,
        *duplicates,
        "é Quuxton!",
        *(f"{generate_text(30, seed)} visit of at" for seed in range(100, 284)),
    ]


def test_disclosure_is_fraction_of_information_revealed(spark, texts):
    actual = find_sensitive_terms(documents(spark, enumerate(texts))).collect()
    expected_score = math.log((6 / 7) / (6 / 200)) / -math.log(6 / 200)
    assert {row.term: (row.disclosure, row.replacement) for row in actual} == {
        "zorblat": (1.0, ""),
        "quuxton": (pytest.approx(expected_score), "<name>"),
    }


def test_redaction_replaces_only_entities_and_sensitive_terms(spark, texts):
    records = [
        *enumerate(texts),
        (15, texts[15]),
        (None, "Zorblat"),
        (900, None),
        (901, ""),
        (902, "+00000000000000."),
    ]
    records.append((903, "“Quuxton” is Quuxton’s name—Zorblat\u00a0said"))
    taxonomy = create_local_df(
        spark,
        [("Quuxton", "a town"), ("Quuxton", "Zorblat")],
        "term string, broader string",
    )
    terms = find_sensitive_terms(documents(spark, enumerate(texts)), taxonomy=taxonomy)
    docs = documents(spark, records)
    redacted = redact_documents(docs, terms)

    def reference_redact(text):
        for pattern, replacement in {
            "Zorblat": "",
            "Quuxton": "a town",
            r"\w@example.org": "<email>",
            r"\+0+": "<phone>",
        }.items():
            text = text and re.sub(pattern, replacement, text)
        return text

    assert redacted.columns == docs.columns
    assert sort_records(redacted.select("doc_id", "text").collect()) == sort_records(
        (doc_id, reference_redact(text)) for doc_id, text in records
    )
    assert find_sensitive_spans(docs.filter("doc_id = 15"), terms).first().spans == [
        (2, 9, "term", "a town")
    ]


def test_redacts_name_in_signature_shared_by_distinct_documents(spark):
    # The signature is synthetic.
    signature = "with kind regards from all of us here, Zorblat z@example.org please do not print this note at all"
    signed = [f"{generate_text(30, seed)} {signature}" for seed in range(5)]
    unsigned = [
        f"{generate_text(30, seed)} {signature.replace('Zorblat z@example.org', '')}"
        for seed in range(5, 60)
    ]
    redacted = redact_documents(documents(spark, enumerate([*signed, *unsigned])))
    expected = [
        text.replace("Zorblat z@example.org", " <email>")
        for text in [*signed, *unsigned]
    ]
    assert sort_records(redacted.select("doc_id", "text").collect()) == list(
        enumerate(expected)
    )


def test_disclosure_ignores_distance_between_term_and_address(spark):
    """Zorblat is always far from the address, Quuxton is in half of its documents, and one document is duplicated."""
    # The bylines and contact lines are synthetic.
    far_texts = [
        f"By Zorblat of Quuxton {generate_text(40, seed)} write to z@example.org"
        for seed in range(3)
    ]
    near_texts = [
        f"By Zorblat of {generate_text(40, seed)} write to Quuxton z@example.org"
        for seed in range(3, 6)
    ]
    other_texts = [
        f"By {generate_text(40, seed)} of write to" for seed in range(6, 100)
    ]
    actual = find_sensitive_terms(
        documents(
            spark, enumerate([*far_texts, far_texts[0], *near_texts, *other_texts])
        )
    ).collect()
    assert {row.term: row.disclosure for row in actual} == {
        "zorblat": 1.0,
        "quuxton": 1.0,
    }


@pytest.mark.parametrize("first_part", [3, 100])
def test_disclosure_matches_document_frequency_reference(
    spark, monkeypatch, first_part
):
    monkeypatch.setattr("fundlake.llm.privacy._FIRST_PART_DOCUMENTS", first_part)
    # Each synthetic address appears in every nth document. Two always co-occur, and one is too rare to be scored.
    intervals = {
        "a@example.org": 4,
        "b@example.org": 4,
        "c@example.org": 7,
        "d@example.org": 20,
        "e@example.org": 30,
    }
    corpus = [
        (
            generate_text(60, seed),
            tuple(email for email in intervals if seed % intervals[email] == 0),
        )
        for seed in range(60)
    ]
    corpus += corpus[:9]
    expected = {}
    for address in intervals:
        address_texts = [text for text, addresses in corpus if address in addresses]
        for term in set(" ".join(address_texts).split()):
            cooccurrences = [text for text in address_texts if term in text.split()]
            if len(set(cooccurrences)) >= 3:
                doc_freq = sum(term in text.split() for text, _ in corpus)
                score = 1 - math.log(doc_freq / len(cooccurrences)) / math.log(
                    len(corpus) / len(address_texts)
                )
                expected[term] = max(score, expected.get(term, score))

    docs = documents(
        spark,
        enumerate(
            " ".join([text, *addresses, *addresses]) for text, addresses in corpus
        ),
    )
    actual = {
        row.term: row.disclosure
        for row in find_sensitive_terms(
            docs, RedactionPolicy(generalise_at=0.1)
        ).collect()
    }
    assert actual and actual == pytest.approx(
        {term: score for term, score in expected.items() if score >= 0.1}
    )


def test_disclosure_matches_set_based_reference_for_overlapping_address_lists(spark):
    rng = random.Random(1)
    # Synthetic directories. A member's name always co-occurs with their address, and their town usually does.
    postings = [
        {doc_id for doc_id in range(30) if rng.random() < 0.5} for _ in range(300)
    ]
    terms = {f"name{n}": doc_ids for n, doc_ids in enumerate(postings)}
    terms |= {
        f"town{n}": doc_ids ^ {rng.randrange(30), rng.randrange(30)}
        for n, doc_ids in enumerate(postings)
    }
    inverted_index = terms | {
        f"member{n}@example.org": doc_ids for n, doc_ids in enumerate(postings)
    }
    texts = [
        " ".join(word for word, doc_ids in inverted_index.items() if doc_id in doc_ids)
        for doc_id in range(100)
    ]
    scores = {
        term: max(
            1 - math.log(len(term_docs) / len(term_docs & doc_ids), 100 / len(doc_ids))
            for doc_ids in postings
            if len(term_docs & doc_ids) >= 3
        )
        for term, term_docs in terms.items()
    }
    actual = {
        row.term: row.disclosure
        for row in find_sensitive_terms(documents(spark, enumerate(texts))).collect()
    }
    assert actual == pytest.approx(
        {term: score for term, score in scores.items() if score >= 0.95}
    )
    assert 300 < len(actual) < 600


def test_entity_in_every_document_yields_no_sensitive_terms(spark):
    docs = documents(
        spark,
        [
            (seed, f"{generate_text(5, seed)} write to all@example.org")
            for seed in range(9)
        ],
    )
    assert (
        find_sensitive_terms(docs, RedactionPolicy(generalise_at=0.1)).collect() == []
    )


def test_empty_input(spark):
    assert find_sensitive_spans(documents(spark, [])).collect() == []
