"""Filter documents using threshold rules on text statistics, learned from labelled examples.

The texts are read once, without a shuffle. The learned rules are a plain `CASE` expression over the statistics.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import get_byte_buffers, factorize, record, sum_segments
from fundlake.llm.decision_list import DecisionList, learn_decision_list
from fundlake.llm.tasks import hash_to_unit_interval, apply_text_kernel
from fundlake.llm.words import Words, ngram_ids
from fundlake.scratch import materialize

MAX_TRAINING_ROWS = 100_000

# Baseline checks, applied regardless of the learned rules: a document fails if it has too few words
# or too high a percentage of its words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
_COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = (*_RATIOS, "n_words")


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Compute statistics for all documents, learn rules from the labelled ones, and apply the rules.

    See `compute_text_statistics`, `learn_rules` and `apply_rules`. Duplicate rows are preserved, and empty input
    gives empty output. A task holds each text whole and needs about 30 times its size in memory.
    """
    statistics = materialize(compute_text_statistics(docs))
    return apply_rules(statistics, learn_rules(statistics, labels, max_training_rows))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, counts over the full text, and their ratios for each row. A zero denominator gives 0.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored, and
    `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words covered by a 5-gram
    that occurs more than once in the text. Null text is treated as empty, and other columns are ignored.
    """
    counts = apply_text_kernel(_count, ", ".join(f"{name} bigint" for name in _COUNTS))
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in _RATIOS.items()
    }
    return (
        docs.select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
        .withColumns(ratios)
    )


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn a decision list from at most `max_training_rows` labelled documents, sampled by a hash of `doc_id`.

    `labels` has columns (doc_id, quality), where 0 means low quality. Null labels are ignored, and conflicts
    resolve to the highest label. Without labels, the decision list is empty and keeps every document.
    """
    binary_labels = (
        labels.groupBy("doc_id")
        .agg(F.expr("max(int(quality)) > 0 AS good"))
        .filter("good IS NOT NULL")
    )
    labelled = statistics.join(binary_labels, "doc_id").select(
        hash_to_unit_interval("doc_id").alias("lot"), "good", *FEATURES
    )
    # orderBy + limit sends every task's top rows to a single place, so filter most rows out by hash first.
    sample_fraction = (2 * max_training_rows + 100) / max(labelled.count(), 1)
    sample = (
        labelled.filter(F.col("lot") < sample_fraction)
        .orderBy(*labelled.columns)
        .limit(max_training_rows)
        .toArrow()
    )
    features = {name: sample[name].to_numpy().astype(float) for name in FEATURES}
    return learn_decision_list(features, sample["good"].to_numpy().astype(bool))


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed` (too short or repetitive), `kept`, and the first learned `rule` that rejects the row."""
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.keeps(),
            "rule": rules.reason(),
        }
    )


def _count(texts: pa.Array) -> pa.StructArray:
    counts = _count_words(texts) | _count_lines(texts) | _count_characters(texts)
    return record(**{name: counts[name] for name in _COUNTS})


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    ids = _assign_per_text_ids(words)
    ngrams = ngram_ids(ids, REPEAT_WINDOW)
    is_repeated = np.bincount(ngrams)[ngrams] > 1
    in_repeated_ngram = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeated_ngram[shift : shift + len(is_repeated)] |= is_repeated
    return {
        "n_words": words.counts,
        "word_chars": sum_segments(
            pc.utf8_length(words.strings).to_numpy(), words.offsets
        ),
        "n_distinct_words": sum_segments(_is_first_occurrence(ids), words.offsets),
        "n_repeat_words": sum_segments(in_repeated_ngram, words.offsets),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words(texts, separators=b"\n")
    is_nonblank = ~pc.ascii_is_space(lines.strings).to_numpy(zero_copy_only=False)
    is_duplicate = is_nonblank & ~_is_first_occurrence(_assign_per_text_ids(lines))
    return {
        "n_lines": sum_segments(is_nonblank, lines.offsets),
        "n_dup_lines": sum_segments(is_duplicate, lines.offsets),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_byte_buffers(texts)
    byte_to_class = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _assign_per_text_ids(words: Words) -> np.ndarray:
    """Assign a dense id to each (text, word) pair, so an n-gram that crosses a text boundary never matches another."""
    return factorize(words.owners * len(words.vocabulary) + words.ids)


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each dense id."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
