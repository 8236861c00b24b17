"""Detect benchmark contamination in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003). In every sequence of t consecutive words, the k-gram
with the minimum hash is selected as a fingerprint, so two texts that share such a sequence also share a
fingerprint in it. The k-gram text is the join key. Each candidate match is extended in both directions to the
bounds of a benchmark window around that fingerprint, and is kept only if it equals a window. The result is
therefore exact, and a question stem shared by a thousand items costs no more per document than a single item.

Each fingerprint stores the few context words needed for extension, and a Bloom filter of the benchmark's
fingerprints drops nearly all non-matching ones during the scan. Full document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import group_by_parent_index, record
from fundlake.llm.bloom import BloomFilter, build_bloom_filter
from fundlake.llm.tasks import (
    document_key,
    apply_text_kernel,
    row_id,
    text_or_empty,
    unique_column_name,
)
from fundlake.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize

WINDOW = 13
CONTAMINATED_PERCENT = 5

_FINGERPRINT_TYPE = "struct<guarantee: bigint, hash: bigint, position: bigint, before: string, gram: string, after: string>"
_FINGERPRINTS_SCHEMA = f"n_words bigint, prints array<{_FINGERPRINT_TYPE}>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the items (item_id, text) of a benchmark.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows
    are its word n-grams of length `window_size`, or the entire item if it is shorter. Returns doc_id, n_words and:

    - `spans`: the maximal word ranges (start, end) covered by matching windows, with `n_hit` their total length;
    - `item_ids`: the sorted, distinct ids of the items that contain those windows;
    - `contaminated`: whether there are matches and they cover at least `min_percent` percent of the words.

    Null text has no words, and an item with no words has no windows. An item with a null id still matches but
    is omitted from `item_ids`. Duplicate items count once, while duplicate documents each get an output row.
    Other columns are ignored, and either input may be empty.
    """
    overlap_df = _compute_overlap(docs, benchmark, window_size, min_percent)
    return overlap_df.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` that `find_overlap` flags as contaminated, preserving all columns."""
    key_col = unique_column_name(docs, "contaminated")
    contaminated_df = (
        _compute_overlap(docs, benchmark, window_size, min_percent)
        .filter("contaminated")
        .select(F.col("key").alias(key_col))
    )
    return docs.join(
        materialize(contaminated_df), document_key() == F.col(key_col), "left_anti"
    )


def winnow(words: Words, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams in each window of `guarantee` words within a text.

    All ties are kept, so the selection does not depend on anything outside the window.
    """
    kgram_hashes = ngram_hashes(words.hashes, _kgram_size(guarantee)) | np.uint64(2**63)
    n_windows = max(len(words) - guarantee + 1, 0)
    shifts = [
        slice(shift, shift + n_windows)
        for shift in range(guarantee - _kgram_size(guarantee) + 1)
    ]
    min_hashes = kgram_hashes[:n_windows] * (
        words.owners[:n_windows] == words.owners[guarantee - 1 :]
    )
    for shift in shifts:
        np.minimum(min_hashes, kgram_hashes[shift], out=min_hashes)
    is_selected = np.zeros(len(kgram_hashes), bool)
    for shift in shifts:
        is_selected[shift] |= kgram_hashes[shift] == min_hashes
    positions = np.flatnonzero(is_selected)
    return positions, kgram_hashes[positions]


def _kgram_size(guarantee: int | np.ndarray) -> int | np.ndarray:
    return (guarantee + 1) // 2


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _build_fingerprints(
    words: Words, selected: dict[int, tuple[np.ndarray, np.ndarray]], window_size: int
) -> pa.StructArray:
    """Return each text's word count and the fingerprints selected per guarantee threshold, with their context words."""
    guarantees = np.repeat(
        list(selected), [len(positions) for positions, _ in selected.values()]
    )
    positions, hashes = map(np.concatenate, zip(*selected.values()))
    order = np.argsort(positions, kind="stable")
    guarantees = guarantees[order]
    starts = positions[order]
    hashes = hashes[order]
    text_indices = words.owners[starts]
    ends = starts + _kgram_size(guarantees)
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]
    max_lengths = np.minimum(2 * guarantees - 1, window_size)
    fingerprints = record(
        guarantee=guarantees,
        hash=hashes.view(np.int64),
        position=starts - text_starts,
        before=words.joined(np.maximum(ends - max_lengths, text_starts), starts),
        gram=words.joined(starts, ends),
        after=words.joined(ends, np.minimum(starts + max_lengths, text_ends)),
    )
    return record(
        n_words=words.counts,
        prints=group_by_parent_index(text_indices, len(words.counts), fingerprints),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Pair each benchmark fingerprint with every window that contains it.

    For an item shorter than `window_size`, the guarantee threshold is its length rounded down to a power of two.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        words, selected = _tokenize(texts), {}
        guarantees = np.where(
            words.counts >= window_size,
            window_size,
            2 ** np.log2(np.maximum(words.counts, 1)).astype(int),
        )
        for guarantee in np.unique(guarantees).tolist():
            positions, hashes = winnow(words, guarantee)
            matches_guarantee = guarantees[words.owners[positions]] == guarantee
            selected[guarantee] = (
                positions[matches_guarantee],
                hashes[matches_guarantee],
            )
        return _build_fingerprints(words, selected, window_size)

    fingerprinted_df = benchmark.select(
        "item_id",
        apply_text_kernel(
            compute_fingerprints, _FINGERPRINTS_SCHEMA, text_or_empty()
        ).alias("found"),
    )
    exploded_df = fingerprinted_df.selectExpr(
        "item_id",
        f"least(found.n_words, {window_size}) AS needed",
        "inline(found.prints)",
    )
    offsets_df = exploded_df.withColumn(
        "lead", F.expr("explode(sequence(0, needed - size(split(gram, ' '))))")
    )
    return (
        _with_passage(offsets_df)
        .select("item_id", "guarantee", "hash", "gram", "lead", "needed", "passage")
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame,
    window_size: int,
    guarantees: Sequence[int],
    bloom_filter: BloomFilter,
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        words, selected = _tokenize(texts), {}
        for guarantee in guarantees:
            positions, hashes = winnow(words, guarantee)
            is_candidate = bloom_filter.admits(hashes)
            selected[guarantee] = positions[is_candidate], hashes[is_candidate]
        return _build_fingerprints(words, selected, window_size)

    fingerprinted_df = docs.select(
        document_key().alias("key"),
        apply_text_kernel(compute_fingerprints, _FINGERPRINTS_SCHEMA).alias("found"),
    )
    return fingerprinted_df.select(row_id(), "key", "found.*")


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch:
        windows_df = scratch.save(_build_benchmark_windows(benchmark, window_size))
        guarantees = windows_df.agg(F.collect_set("guarantee")).first()[0] or [
            window_size
        ]
        fingerprinted_df = materialize(
            _fingerprint_documents(
                docs,
                window_size,
                guarantees,
                build_bloom_filter(windows_df.select("hash")),
            )
        )
        exploded_df = fingerprinted_df.selectExpr("row", "inline(prints)").drop("hash")
        window_bounds_df = windows_df.select(
            "guarantee", "gram", "lead", "needed"
        ).distinct()
        candidates_df = _with_passage(
            salted_join(exploded_df, window_bounds_df, ["guarantee", "gram"], by="row")
        )
        candidates_df = scratch.save(
            candidates_df.selectExpr(
                "row", "position - lead AS start", "needed", "passage"
            )
        )
        passages_df = windows_df.groupBy("passage").agg(
            F.collect_set("item_id").alias("item_ids")
        )
        matches_df = (
            salted_join(candidates_df, passages_df, ["passage"], by="row")
            .groupBy("row")
            .agg(
                F.expr(
                    "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
                ),
                F.expr("collect_set(struct(start, start + needed AS end)) AS spans"),
            )
        )
        matches_df = materialize(_merge_spans(matches_df))
    joined_df = fingerprinted_df.join(matches_df, "row", "left").selectExpr(
        "key",
        "n_words",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )
    overlap_df = joined_df.withColumn(
        "n_hit",
        F.expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"),
    )
    return overlap_df.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _with_passage(fingerprints_df: DataFrame) -> DataFrame:
    """Add `passage`, the `needed` words starting `lead` words before the k-gram. Drop rows with too little context."""
    before, gram, after = (
        f"array_remove(split({name}, ' '), '')" for name in ("before", "gram", "after")
    )
    in_bounds_df = fingerprints_df.filter(
        f"lead <= size({before}) AND needed - lead <= size({gram}) + size({after})"
    )
    words_expr = f"slice(concat({before}, {gram}, {after}), int(size({before}) - lead + 1), int(needed))"
    return in_bounds_df.withColumn("passage", F.expr(f"array_join({words_expr}, ' ')"))


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    bounds_df = matches_df.selectExpr(
        "row",
        "item_ids",
        "sort_array(spans.start) AS starts",
        "sort_array(spans.end) AS ends",
    )
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends_expr = (
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    )
    spans_expr = (
        f"zip_with({starts_expr}, {ends_expr}, (start, end) -> struct(start, end))"
    )
    return bounds_df.selectExpr("row", "item_ids", f"{spans_expr} AS spans")
