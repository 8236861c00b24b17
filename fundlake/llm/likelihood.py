"""Score documents by their likelihood under a unigram subword model, marginalized over all segmentations.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices, which are
computed once per distinct word. Pieces come from an existing vocabulary whose scores serve as the prior;
expectation-maximization adapts them to the training documents.

The word table grows with the corpus, so it stays distributed. Tasks look up a bounded set of
frequent words locally, and only the remaining words are joined to the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fundlake.llm.arrays import group_by_parent_index, record, sum_segments
from fundlake.llm.lattice import PieceVocabulary, build_lattices
from fundlake.llm.tasks import map_chunks, apply_text_kernel, row_id, text_or_empty
from fundlake.llm.words import Words
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize

MAX_FREQUENT_WORDS = 500_000
_MAX_FREQUENT_WORD_LENGTH = 64

# Strength of the prior, as pseudocounts of vocabulary pieces and end-of-document tokens.
PRIOR_PIECES = 10_000
PRIOR_ENDS = 10

_TEXT_CHUNK_BYTES = 4 * 2**20
_LATTICE_CHUNK_BYTES = 256 * 2**10


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column | None = None,
    iterations: int = 2,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every document.

    Text is split on ASCII whitespace with A-Z lowercased, and one end-of-document token is appended.
    Returns `doc_id`, `held_out` and:

    - `score`: the log10 probability of the tokens, marginalized over all segmentations;
    - `base_score`: a baseline log10 probability from whole-token counts with add-one smoothing;
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`.

    With `iterations=0` or no training data, the vocabulary's scores are used unchanged. `frequent_words` limits the
    lookup table sent to tasks and does not affect the result. Null or empty text has only the end token.
    Duplicate rows are each trained on and scored, other columns are ignored, and empty input produces empty output.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    docs = docs.select(text_or_empty(), "doc_id", is_held_out.alias("held_out"))
    num_train_docs = docs.filter("NOT held_out").count()
    with ScratchDir(docs.sparkSession) as scratch:
        counts_df = scratch.save(count_words(docs))
        histogram = counts_df.groupBy(F.expr("floor(log2(seen)) AS octave")).agg(
            F.expr("count(*) AS words"),
            F.expr("count_if(trained > 0) AS known"),
            F.expr("sum(trained) AS tokens"),
        )
        histogram = sorted(histogram.collect(), reverse=True)
        piece_log_probs, end_log_prob = fit_pieces(
            counts_df, num_train_docs, vocabulary, iterations
        )
        word_scores_df = scratch.save(
            _score_words(counts_df, vocabulary, piece_log_probs)
        )
        doc_totals_df = materialize(
            _sum_over_words(
                docs,
                word_scores_df,
                _collect_frequent_words(word_scores_df, histogram, frequent_words),
                scratch,
            )
        )

    train_tokens = num_train_docs + sum(bucket.tokens for bucket in histogram)
    distinct_tokens = (num_train_docs > 0) + sum(bucket.known for bucket in histogram)
    token_count = F.col("n_words") + 1
    base_score = (
        F.col("log_count")
        + math.log10(num_train_docs + 1)
        - token_count * math.log10(train_tokens + distinct_tokens + 1)
    )
    return doc_totals_df.select(
        "doc_id",
        "held_out",
        token_count.alias("n_tokens"),
        (F.col("known") + int(num_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("log_marginal") + end_log_prob / math.log(10)).alias("score"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in all documents (`seen`) and in the training documents (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> pa.StructArray:
        words = Words(pc.ascii_lower(batch["text"]))
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        total_counts, train_counts = (
            np.bincount(ids, minlength=len(words.vocabulary))
            for ids in (words.ids, words.ids[~is_held_out])
        )
        return record(word=words.vocabulary, seen=total_counts, trained=train_counts)

    schema = "word string, seen bigint, trained bigint"
    partial_counts_df = map_chunks(
        docs.select("text", "held_out"), count_batch, schema, _TEXT_CHUNK_BYTES
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def fit_pieces(
    counts_df: DataFrame,
    num_train_docs: int,
    vocabulary: PieceVocabulary,
    iterations: int,
) -> tuple[np.ndarray, float]:
    """Run EM and return the natural log probabilities of the pieces and the end token, normalized jointly."""
    piece_counts = PRIOR_PIECES * vocabulary.prior
    end_count = PRIOR_ENDS
    for _ in range(iterations):
        expected_counts = _compute_expected_counts(
            counts_df,
            vocabulary,
            np.log(piece_counts / (piece_counts.sum() + end_count)),
        )
        piece_counts = PRIOR_PIECES * vocabulary.prior + expected_counts
        end_count = PRIOR_ENDS + num_train_docs
    total = piece_counts.sum() + end_count
    return np.log(piece_counts / total), math.log(end_count / total)


def _compute_expected_counts(
    counts_df: DataFrame, vocabulary: PieceVocabulary, piece_log_probs: np.ndarray
) -> np.ndarray:
    def compute_batch_counts(batch: pa.RecordBatch) -> pa.StructArray:
        lattices = build_lattices(batch["word"], vocabulary, piece_log_probs)
        word_counts = batch["trained"].to_numpy()
        piece_counts = sum(
            lattice.expected_uses(word_counts[indices]) for indices, lattice in lattices
        )
        return record(
            piece=np.flatnonzero(piece_counts), uses=piece_counts[piece_counts > 0]
        )

    train_counts_df = counts_df.filter("trained > 0").select("word", "trained")
    partial_counts_df = map_chunks(
        train_counts_df,
        compute_batch_counts,
        "piece bigint, uses double",
        _LATTICE_CHUNK_BYTES,
    )
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(vocabulary)
    )


def _score_words(
    counts_df: DataFrame, vocabulary: PieceVocabulary, piece_log_probs: np.ndarray
) -> DataFrame:
    def score_batch(words: pa.Array) -> pa.Array:
        log_marginals = np.empty(len(words))
        for indices, lattice in build_lattices(words, vocabulary, piece_log_probs):
            log_marginals[indices] = lattice.log_marginals()
        return pa.array(log_marginals / math.log(10))

    return counts_df.withColumn(
        "log_marginal",
        apply_text_kernel(score_batch, "double", F.col("word"), _LATTICE_CHUNK_BYTES),
    )


def _compute_word_contributions(word_scores_df: DataFrame) -> DataFrame:
    """Return the amounts that each occurrence of a word adds to its document's totals."""
    return word_scores_df.selectExpr(
        "word",
        "bigint(trained > 0) AS known",
        "log10(trained + 1) AS log_count",
        "log_marginal",
    )


def _collect_frequent_words(
    word_scores_df: DataFrame, histogram: list[Row], limit: int
) -> pa.Table:
    """Collect short words from the top log2 frequency buckets that fit in `limit`, excluding words seen only once."""
    cumulative_sizes = np.cumsum([bucket.words for bucket in histogram])
    min_bucket = min(
        (
            bucket.octave
            for bucket, size in zip(histogram, cumulative_sizes)
            if size <= limit
        ),
        default=64,
    )
    predicate = f"floor(log2(seen)) >= {max(min_bucket, 1)} AND octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    return _compute_word_contributions(word_scores_df.filter(predicate)).toArrow()


def _sum_over_words(
    docs: DataFrame,
    word_scores_df: DataFrame,
    lookup_table: pa.Table,
    scratch: ScratchDir,
) -> DataFrame:
    frequent_words = lookup_table["word"].combine_chunks()
    contributions = {
        name: np.append(lookup_table[name].to_numpy(), 0)
        for name in lookup_table.column_names[1:]
    }

    def compute_partial_sums(texts: pa.Array) -> pa.StructArray:
        words = Words(pc.ascii_lower(texts))
        lookup_indices = (
            pc.index_in(words.strings, frequent_words)
            .fill_null(len(frequent_words))
            .to_numpy()
        )
        rare_positions = np.flatnonzero(lookup_indices == len(frequent_words))
        sums = {
            name: sum_segments(values[lookup_indices], words.offsets)
            for name, values in contributions.items()
        }
        rare_words = group_by_parent_index(
            words.owners[rare_positions], len(texts), words.strings.take(rare_positions)
        )
        return record(n_words=words.counts, **sums, rare=rare_words)

    return_type = "n_words bigint, known bigint, log_count double, log_marginal double, rare array<string>"
    partial_sums_df = docs.withColumn(
        "sums",
        apply_text_kernel(
            compute_partial_sums, return_type, F.col("text"), _TEXT_CHUNK_BYTES
        ),
    )
    partial_sums_df = scratch.save(
        partial_sums_df.select(row_id(), "doc_id", "held_out", "sums.*")
    )
    rare_words_df = salted_join(
        partial_sums_df.select("row", F.explode("rare").alias("word")),
        _compute_word_contributions(word_scores_df),
        ["word"],
        by="row",
    )
    rare_sums_df = rare_words_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in contributions)
    )
    total_exprs = (
        f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in contributions
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").selectExpr(
        "doc_id", "held_out", "n_words", *total_exprs
    )
