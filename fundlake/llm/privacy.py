"""Redact personally identifiable information (PII) and the correlated terms that could disclose it.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (JASIST
2016). A protected entity c has information content IC(c) = -log p(c), of which a term t reveals
PMI(c; t) = log(p(c | t) / p(c)). The ratio PMI / IC is the term's *disclosure* score: 0 if the two are
independent, 1 if the term never occurs without the entity. For example, masking an address achieves little
if a rare name that always co-occurs with it is left in the text.

Probabilities are fractions of all documents, and co-occurrence is measured at document level. The texts are
scanned in four passes and never shuffled: to detect entities, extract terms from documents with recurring
entities, compute those terms' document frequencies, and locate the sensitive terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import hash_strings, group_by_parent_index, record
from fundlake.llm.bloom import build_bloom_filter
from fundlake.llm.entities import ENTITY_KINDS, Entity, find_entities_batch
from fundlake.llm.tasks import (
    document_key,
    hash_to_unit_interval,
    map_chunks,
    apply_text_kernel,
    row_id,
    text_or_empty,
    unique_column_name,
)
from fundlake.llm.words import unicode_words
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize

TERM = "term"

# Performance tuning only: these control how early common terms are pruned and do not affect results.
_FIRST_PART_DOCUMENTS = 4096
_BATCH_GROWTH_FACTOR = 16

# 64-bit signature of a set of texts, in which each text sets one bit. If another set's signature lacks
# one of these bits, that set is missing at least one of the texts.
_SIGNATURE_EXPR = "bit_or(shiftleft(1L, int(context & 63)))"

_SPAN_TYPE = "struct<start: bigint, end: bigint, kind: string, replacement: string>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "replacement": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds at or above which a term is generalised (`generalise_at`) or removed (`remove_at`).

    A term co-occurs with an entity if a document contains both, at any distance. They must co-occur in at
    least `min_contexts` distinct texts, since exact duplicates of a document add no evidence.
    """

    generalise_at: float = 0.95
    remove_at: float = 1.0
    min_contexts: int = 3

    @property
    def least(self) -> float:
        return min(self.generalise_at, self.remove_at)


class _Terms:
    """Term index for a batch of texts. Terms are the lowercased words that do not overlap any entity."""

    def __init__(self, texts: pa.Array, entities: dict[int, list[Entity]]) -> None:
        self.words = unicode_words(texts)
        lowercased = pc.utf8_lower(self.words.vocabulary).dictionary_encode()
        self.vocabulary, self.ids = (
            lowercased.dictionary,
            lowercased.indices.to_numpy()[self.words.ids],
        )
        self.hashes = hash_strings(self.vocabulary).view(np.int64)
        self.is_term = np.ones(len(self.words), bool)
        for text_index, text_entities in entities.items():
            offset = self.words.offsets[text_index]
            starts, ends = self.words.spans(
                np.arange(offset, self.words.offsets[text_index + 1])
            )
            for entity in text_entities:
                first_word = offset + ends.searchsorted(entity.start, "right")
                self.is_term[first_word : offset + starts.searchsorted(entity.end)] = (
                    False
                )

    def occurrences(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Return the positions of the terms selected by `vocabulary_mask`."""
        return np.flatnonzero(vocabulary_mask[self.ids] & self.is_term)


def find_sensitive_terms(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return (term, hash, disclosure, replacement) for terms that reach a disclosure threshold for any entity.

    The replacement is empty for terms to be removed. Otherwise it is the `broader` term from `taxonomy`
    (term, broader), falling back to `<number>` or `<name>` if that is missing or also sensitive.
    Entities present in every document carry no information and are ignored.
    """
    n_docs = docs.count()
    with ScratchDir(docs.sparkSession) as scratch:
        entities = scratch.save(
            _find_recurring_entities(docs, policy.min_contexts).filter(
                F.col("with_entity") < n_docs
            )
        )
        entity_texts = scratch.save(_find_texts_with_entities(docs, entities))
        candidates = _find_candidate_terms(docs, entity_texts, n_docs, policy, scratch)
        # A term in exactly the same documents as an entity fully discloses it, so skip its co-occurrence counts.
        entity_keys = entities.selectExpr(
            "with_entity AS with_term", "contexts", "fingerprint"
        )
        exact_matches, unmatched = (
            candidates.join(entity_keys, entity_keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        pairs = _count_cooccurrences(
            entity_texts, unmatched, entities, n_docs, policy, scratch
        )
        scored = pairs.select(
            "term",
            "hash",
            _disclosure_score("with_both", "with_entity", n_docs).alias("disclosure"),
        )
        scored = scored.filter(F.col("disclosure") >= policy.least).union(
            exact_matches.select("term", "hash", F.lit(1.0))
        )
        terms = materialize(
            scored.groupBy("term", "hash").agg(F.max("disclosure").alias("disclosure"))
        )

    generalised = F.when(F.col("term").rlike("^[0-9]+$"), "<number>").otherwise(
        "<name>"
    )
    if taxonomy is not None:
        safe_taxonomy = taxonomy.join(
            terms.selectExpr("term AS risky"),
            F.expr("lower(broader) = risky"),
            "left_anti",
        )
        broader_terms = safe_taxonomy.groupBy(F.lower("term").alias("term")).agg(
            F.min("broader").alias("broader")
        )
        terms = terms.join(broader_terms, "term", "left")
        generalised = F.coalesce("broader", generalised)
    replacement = F.when(F.col("disclosure") >= policy.remove_at, "").otherwise(
        generalised
    )
    return terms.select("term", "hash", "disclosure", replacement.alias("replacement"))


def find_sensitive_spans(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return `doc_id` and the `spans` (start, end, kind, replacement) of entities and sensitive terms for each row.

    Offsets are in code points. Spans are sorted by start, then by kind in `ENTITY_KINDS` order. `terms` defaults
    to `find_sensitive_terms(docs)`. Null or empty text has no spans. Duplicate rows are preserved and count as
    documents, but not as distinct contexts. Other columns are ignored, and empty input gives empty output.
    """
    scanned, term_spans = _scan(
        docs, find_sensitive_terms(docs) if terms is None else terms
    )
    spans = F.concat("entities", F.coalesce("terms", F.array()))
    kinds = F.lit(list(ENTITY_KINDS))
    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            span.start, F.array_position(kinds, span.kind), span.alias("span")
        ),
    )
    return scanned.join(term_spans, "row", "left").select(
        "key.doc_id", F.sort_array(sortable_spans)["span"].alias("spans")
    )


def redact_documents(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Replace the spans from `find_sensitive_spans` in `text`, preserving all rows and columns.

    Each entity is replaced with a placeholder for its kind, such as `<email>`. Overlapping entities are merged
    and use the first one's placeholder. Everything else, including null text, is unchanged.
    """
    temp_name = unique_column_name(docs, "revealed")
    _, term_spans = _scan(docs, find_sensitive_terms(docs) if terms is None else terms)
    term_spans = materialize(
        term_spans.select(F.struct("found_key", "terms").alias(temp_name)).distinct()
    )
    joined = docs.join(
        term_spans, document_key() == F.col(temp_name)["found_key"], "left"
    )
    redacted_text = apply_text_kernel(
        _redact_batch,
        "string",
        F.struct(text_or_empty(), F.col(temp_name)["terms"].alias("terms")),
    )
    return joined.withColumn("text", F.coalesce(redacted_text, "text")).drop(temp_name)


def _hash_mentions(
    entities: dict[int, list[Entity]],
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the text index and entity digest for each distinct (text, entity) pair."""
    mentions = sorted(
        {
            (text_index, f"{entity.kind}:{entity.value}")
            for text_index, text_entities in entities.items()
            for entity in text_entities
        }
    )
    digests = pa.array(
        [xxhash.xxh3_128_digest(entity_key.encode()) for _, entity_key in mentions],
        pa.binary(),
    )
    return np.array([text_index for text_index, _ in mentions], np.int64), digests


def _find_recurring_entities(docs: DataFrame, min_contexts: int) -> DataFrame:
    """Find entities in at least `min_contexts` distinct texts. Rarer ones cannot meet the co-occurrence threshold.

    Entities that occur in exactly the same texts have the same disclosure score for every term, so they are
    deduplicated. This avoids pairing every entry in a long address list with each of its terms.
    """

    def extract_mentions(chunk: pa.RecordBatch) -> pa.StructArray:
        parent_indices, digests = _hash_mentions(find_entities_batch(chunk["text"]))
        text_indices, parent_indices = np.unique(parent_indices, return_inverse=True)
        text_hashes = hash_strings(chunk["text"].take(text_indices)).view(np.int64)
        return record(
            entity=digests,
            hash=hash_strings(digests).view(np.int64),
            context=text_hashes[parent_indices],
        )

    mentions = map_chunks(
        docs.select(text_or_empty()),
        extract_mentions,
        "entity binary, hash bigint, context bigint",
    )
    entity_stats = mentions.groupBy("entity", "hash").agg(
        F.expr("count(*) AS with_entity"),
        F.expr("count(DISTINCT context) AS contexts"),
        F.expr("bit_xor(DISTINCT context) AS fingerprint"),
        F.expr(f"{_SIGNATURE_EXPR} AS entity_bits"),
    )
    return entity_stats.filter(F.col("contexts") >= min_contexts).dropDuplicates(
        ["with_entity", "contexts", "fingerprint"]
    )


def _find_texts_with_entities(
    docs: DataFrame, recurring_entities: DataFrame
) -> DataFrame:
    """Return the recurring `entities`, all `terms` and number of `copies` for each distinct text with such an entity.

    The result may include Bloom filter false positives.
    """
    bloom_filter = build_bloom_filter(recurring_entities.select("hash"))

    def extract_entities_and_terms(chunk: pa.RecordBatch) -> pa.StructArray:
        entities = find_entities_batch(chunk["text"])
        parent_indices, digests = _hash_mentions(entities)
        matches = np.flatnonzero(bloom_filter.admits(hash_strings(digests)))
        text_indices, parent_indices = np.unique(
            parent_indices[matches], return_inverse=True
        )
        texts = chunk["text"].take(text_indices)
        terms = _Terms(
            texts,
            {
                i: entities[text_index]
                for i, text_index in enumerate(text_indices.tolist())
            },
        )
        vocab_size = len(terms.vocabulary)
        term_parent_indices, term_ids = np.divmod(
            np.unique((terms.words.owners * vocab_size + terms.ids)[terms.is_term]),
            vocab_size,
        )
        return record(
            context=hash_strings(texts).view(np.int64),
            entities=group_by_parent_index(
                parent_indices, len(texts), digests.take(matches)
            ),
            terms=group_by_parent_index(
                term_parent_indices,
                len(texts),
                record(
                    term=terms.vocabulary.take(term_ids), hash=terms.hashes[term_ids]
                ),
            ),
        )

    schema = "context bigint, entities array<binary>, terms array<struct<term: string, hash: bigint>>"
    by_context = map_chunks(
        docs.select(text_or_empty()), extract_entities_and_terms, schema
    ).groupBy("context")
    return by_context.agg(
        *(F.first(name).alias(name) for name in ("entities", "terms")),
        F.count("*").alias("copies"),
    )


def _disclosure_score(
    joint_count_col: str, entity_count_col: str, n_docs: int
) -> Column:
    residual_information = (
        f"ln(greatest(with_term, {joint_count_col}) / {joint_count_col})"
    )
    return F.expr(
        f"1 - try_divide({residual_information}, ln({n_docs} / {entity_count_col}))"
    )


def _find_candidate_terms(
    docs: DataFrame,
    entity_texts: DataFrame,
    n_docs: int,
    policy: RedactionPolicy,
    scratch: ScratchDir,
) -> DataFrame:
    """Find potentially sensitive terms, with document counts overall (`with_term`) and with any entity (`with_any`).

    A term's disclosure is bounded by its score for an entity that occurs in exactly the `with_any` documents.
    This upper bound only decreases as the term's count grows, so common terms can be pruned after each batch.
    """
    terms = (
        entity_texts.selectExpr("context", "copies", "inline(terms)")
        .groupBy("term", "hash")
        .agg(
            F.expr("sum(copies) AS with_any"),
            F.expr("count(*) AS contexts"),
            F.expr("bit_xor(context) AS fingerprint"),
            F.expr(f"{_SIGNATURE_EXPR} AS term_bits"),
        )
    )
    terms = scratch.save(
        terms.filter(F.col("contexts") >= policy.min_contexts).withColumn(
            "with_term", F.lit(0)
        )
    )
    for batch in _iter_growing_batches(docs, n_docs):
        term_counts = terms.join(
            _compute_document_frequencies(batch, terms), "term", "left"
        )
        term_counts = term_counts.withColumn(
            "with_term", F.expr("with_term + coalesce(texts, 0)")
        ).drop("texts")
        terms = scratch.save(
            term_counts.filter(
                _disclosure_score("with_any", "with_any", n_docs) >= policy.least
            )
        )
    return terms


def _count_cooccurrences(
    entity_texts: DataFrame,
    terms: DataFrame,
    entities: DataFrame,
    n_docs: int,
    policy: RedactionPolicy,
    scratch: ScratchDir,
) -> DataFrame:
    """Count the shared documents (`with_both`) for each (term, entity) pair that could meet the policy thresholds.

    Other pairs are pruned inside the join using their counts and signatures, so they are never materialised.
    Salting spreads texts with many terms across tasks.
    """
    occurrences = entity_texts.selectExpr(
        "context", "copies", "explode(terms.term) AS term"
    )
    mentions = entity_texts.selectExpr("context", "explode(entities) AS entity")
    needed_share = F.expr(
        f"pow(with_entity / {n_docs}, {1 - policy.least}) * (1 - 1e-9) AS needed_share"
    )
    entity_stats = entities.select("entity", "with_entity", "entity_bits", needed_share)
    occurrences = scratch.save(salted_join(occurrences, terms, ["term"], by="context"))
    mentions = scratch.save(
        salted_join(mentions, entity_stats, ["entity"], by="context")
    )
    max_overlap_expr = "least(with_any - bit_count(term_bits & ~entity_bits), with_entity - bit_count(entity_bits & ~term_bits))"
    joined = salted_join(occurrences, mentions, ["context"], by="term")
    candidates = joined.filter(
        f"{max_overlap_expr} >= greatest(with_term * needed_share, {policy.min_contexts})"
    )
    pairs = candidates.groupBy("term", "hash", "with_term", "entity", "with_entity")
    return pairs.agg(
        F.expr("sum(copies) AS with_both"), F.count("*").alias("n")
    ).filter(f"n >= {policy.min_contexts}")


def _iter_growing_batches(docs: DataFrame, n_docs: int) -> Iterator[DataFrame]:
    """Split all `n_docs` documents by text hash into disjoint batches of geometrically increasing size."""
    position = hash_to_unit_interval("text") * n_docs
    start = 0
    end = _FIRST_PART_DOCUMENTS
    while end < n_docs:
        yield docs.filter((position >= start) & (position < end))
        start, end = end, end * _BATCH_GROWTH_FACTOR
    yield docs.filter(position >= start)


def _compute_document_frequencies(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the documents containing each candidate term. The result may include Bloom filter false positives."""
    bloom_filter = build_bloom_filter(candidates.select("hash"))

    def count_documents(chunk: pa.RecordBatch) -> pa.StructArray:
        terms = _Terms(chunk["text"], find_entities_batch(chunk["text"]))
        positions = terms.occurrences(bloom_filter.admits(terms.hashes))
        term_text_keys = pc.unique(
            terms.ids[positions].astype(np.int64) * len(chunk)
            + terms.words.owners[positions]
        ).to_numpy()
        counts = np.bincount(term_text_keys // len(chunk))
        return record(
            term=terms.vocabulary.take(np.flatnonzero(counts)), texts=counts[counts > 0]
        )

    partial_counts = map_chunks(
        docs.select(text_or_empty()), count_documents, "term string, texts bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _scan(docs: DataFrame, sensitive_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return entity spans (`entities`) for every row, and sensitive term spans (`terms`) for rows that have any."""
    bloom_filter = build_bloom_filter(sensitive_terms.select("hash"))

    def locate_spans(texts: pa.Array) -> pa.StructArray:
        entities = find_entities_batch(texts)
        terms = _Terms(texts, entities)
        positions = terms.occurrences(bloom_filter.admits(terms.hashes))
        starts, ends = terms.words.spans(positions)
        candidates = record(
            term=terms.vocabulary.take(terms.ids[positions]), start=starts, end=ends
        )
        return record(
            entities=pa.array(
                [
                    _entities_to_spans(entities.get(text_index, []))
                    for text_index in range(len(texts))
                ],
                _SPANS_ARROW_TYPE,
            ),
            suspects=group_by_parent_index(
                terms.words.owners[positions], len(texts), candidates
            ),
        )

    schema = f"entities array<{_SPAN_TYPE}>, suspects array<struct<term: string, start: bigint, end: bigint>>"
    located = docs.select(
        document_key().alias("key"),
        apply_text_kernel(locate_spans, schema).alias("found"),
    )
    scanned = materialize(located.select(row_id(), "key", "found.*"))
    candidates = scanned.selectExpr("row", "key AS found_key", "inline(suspects)")
    confirmed = salted_join(
        candidates, sensitive_terms.select("term", "replacement"), ["term"], by="row"
    )
    spans = F.expr(
        f"sort_array(collect_list(struct(start, end, '{TERM}' AS kind, replacement))) AS terms"
    )
    return scanned, confirmed.groupBy("row", "found_key").agg(spans)


def _entities_to_spans(entities: list[Entity]) -> list[tuple[int, int, str, str]]:
    return [
        (entity.start, entity.end, entity.kind, f"<{entity.kind}>")
        for entity in entities
    ]


def _redact_batch(rows: pa.StructArray) -> pa.StringArray:
    """Return the redacted text for each row, or null if there is nothing to redact."""
    texts, terms = rows.flatten()
    spans = {
        text_index: _entities_to_spans(entities)
        for text_index, entities in find_entities_batch(texts).items()
    }
    for text_index in np.flatnonzero(
        terms.is_valid().to_numpy(zero_copy_only=False)
    ).tolist():
        spans.setdefault(text_index, []).extend(
            tuple(span.values()) for span in terms[text_index].as_py()
        )
    redacted = {
        text_index: _replace_spans(texts[text_index].as_py(), text_spans)
        for text_index, text_spans in spans.items()
    }
    return pa.array(map(redacted.get, range(len(texts))), pa.string())


def _replace_spans(text: str, spans: list[tuple[int, int, str, str]]) -> str:
    parts, cursor = [], 0
    for start, end, _, replacement in sorted(spans, key=lambda span: span[0]):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
