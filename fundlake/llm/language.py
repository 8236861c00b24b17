"""Word-level language identification, with support for mixed-language documents.

The model is fitted on a bounded sample. It is then applied to every word of every text, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fundlake.llm.arrays import (
    group_by_parent_index,
    sizes_to_offsets,
    record,
    sum_segments,
)
from fundlake.llm.crf import LanguageModel, train
from fundlake.llm.tasks import (
    CHUNK_BYTES,
    hash_to_unit_interval,
    apply_text_kernel,
    text_or_empty,
    unique_column_name,
)
from fundlake.llm.words import unicode_words
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir
from fundlake.session import create_local_df

UNDETERMINED = "und"

MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_CHARACTERS = 4_000_000

MIN_SCORE = 0.5


class _AlphabeticWords:
    """Lowercased words that contain at least one letter. `positions` holds their indices in `words`."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = unicode_words(texts)
        self.vocabulary = pc.utf8_lower(self.words.vocabulary)
        has_letter = pc.utf8_is_alpha(self.vocabulary).to_numpy(zero_copy_only=False)
        non_alpha_ids = np.flatnonzero(~has_letter)
        has_letter[non_alpha_ids] = pc.match_substring_regex(
            self.vocabulary.take(non_alpha_ids), r"\pL"
        ).to_numpy(zero_copy_only=False)
        self.positions = np.flatnonzero(has_letter[self.words.ids])
        self.ids, self.owners = (
            self.words.ids[self.positions],
            self.words.owners[self.positions],
        )
        self.offsets = np.searchsorted(self.positions, self.words.offsets)


def fit_languages(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_characters: int = MAX_TRAINING_CHARACTERS,
) -> LanguageModel:
    """Train on a sample of texts labeled by `lang`. Rows with a null label or no letters are ignored.

    The sample has at most `max_documents` distinct texts, roughly balanced across languages. If these exceed
    `max_characters`, each language gets an equal character budget and contributes the texts that fit, or its
    shortest text if none do. Unused budget is redistributed to the other languages. Texts are never truncated.

    Sampling uses a hash of the text, so the model is independent of IDs and partitioning. The number of labels
    is unbounded, but each label in the sample adds half a megabyte to the model.
    """
    labeled_df = (
        docs.filter("lang IS NOT NULL")
        .select(text_or_empty("lang"), text_or_empty())
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    sample = _sample_training_texts(
        labeled_df.withColumn("lot", hash_to_unit_interval("text")),
        max_documents,
        max_characters,
    )

    words = _AlphabeticWords(sample["text"].combine_chunks())
    has_words = np.diff(words.offsets) > 0
    languages, labels = np.unique(
        sample["lang"].to_numpy()[has_words], return_inverse=True
    )
    return train(
        words.vocabulary,
        words.ids,
        np.repeat(labels, np.diff(words.offsets)[has_words]),
        languages.tolist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word from `text` alone. Return `doc_id` and these columns for each row:

    - `lang_pred`: the language with the largest share of words, with ties broken alphabetically;
    - `score`: the expected fraction of words in that language;
    - `segments`: spans (start, end, lang) of consecutive words with the same predicted language, in code points.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with a score of at least `min_score`.

    All columns are preserved, and a null or missing `lang` is filled with the prediction. An empty model has no
    basis for rejecting a text, so it keeps every text that contains a letter unless `languages` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "identified")
    prediction = F.col(temp_col)
    existing_lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    is_allowed = prediction["lang_pred"].isin(
        sorted(
            set(model.languages if languages is None else languages) - {UNDETERMINED}
        )
    )
    filtered_df = docs.withColumn(temp_col, _predict_language(model)).filter(
        is_allowed & (prediction["score"] >= min_score)
    )
    return filtered_df.withColumn(
        "lang", F.coalesce(existing_lang, prediction["lang_pred"])
    ).drop(temp_col)


def _sample_training_texts(
    labeled_df: DataFrame, max_documents: int, max_characters: int
) -> pa.Table:
    """Sample each language's distinct texts by lowest hash (`lot`), budgeting on lengths before shuffling any text."""
    with ScratchDir(labeled_df.sparkSession) as scratch:
        metadata_df = scratch.save(
            labeled_df.select(
                "lang", "lot", F.length("text").cast("bigint").alias("length")
            ).distinct()
        )
        with_counts_df = salted_join(
            metadata_df, metadata_df.groupBy("lang").count(), ["lang"], by="lot"
        )
        # lot * count estimates a text's rank in a random ordering of its language's texts.
        candidates = (
            with_counts_df.orderBy(F.expr("lot * count"), "lang")
            .select(*metadata_df.columns)
            .limit(max_documents)
            .collect()
        )
    by_language = defaultdict(list)
    for row in candidates:
        by_language[row.lang].append(row)
    total_lengths = np.array(
        [sum(row.length for row in rows) for rows in by_language.values()], np.int64
    )
    selected_rows = chain.from_iterable(
        map(
            _take_within_budget,
            by_language.values(),
            _allocate_budget(total_lengths, max_characters),
        )
    )
    selected_df = create_local_df(
        labeled_df.sparkSession, selected_rows, "lang string, lot double, length bigint"
    )
    sample_df = labeled_df.join(
        F.broadcast(selected_df), ["lot", "lang"], "left_semi"
    ).distinct()
    return sample_df.toArrow().sort_by(
        [(name, "ascending") for name in ("lot", "lang", "text")]
    )


def _take_within_budget(texts: list[Row], share: int) -> list[Row]:
    selected = []
    for text in texts:
        if text.length <= share:
            selected.append(text)
            share -= text.length
    return selected or [min(texts, key=lambda text: text.length)]


def _allocate_budget(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Cap `sizes` at the largest common limit that keeps their sum within `budget` (max-min fair allocation)."""
    caps = (budget - sizes_to_offsets(np.sort(sizes))[:-1]) // np.arange(
        len(sizes), 0, -1
    )
    return np.minimum(sizes, caps.max(initial=0))


def _predict_language(model: LanguageModel) -> Column:
    language_codes = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        words = _AlphabeticWords(texts)
        is_doc_start = np.diff(words.owners, prepend=-1) > 0
        word_counts = np.diff(words.offsets)
        if model.languages and len(words.ids):
            marginals = model.marginals(words.vocabulary, words.ids, is_doc_start)
        else:
            marginals = np.zeros((len(words.ids), 1))
        scores = (
            sum_segments(marginals.astype(float), words.offsets)
            / np.maximum(word_counts, 1)[:, None]
        ).round(5)
        return record(
            lang_pred=language_codes.take(
                np.where(word_counts > 0, scores.argmax(axis=1), len(model.languages))
            ),
            score=scores.max(axis=1),
            segments=_build_segments(
                words, marginals.argmax(axis=1), is_doc_start, language_codes
            ),
        )

    return_type = "lang_pred string, score double, segments array<struct<start: bigint, end: bigint, lang: string>>"
    # Intermediate arrays have one column per language, so reduce the chunk size as the language count grows.
    return apply_text_kernel(
        predict_batch,
        return_type,
        chunk_bytes=CHUNK_BYTES * 8 // max(len(model.languages), 8),
    )


def _build_segments(
    words: _AlphabeticWords,
    labels: np.ndarray,
    is_doc_start: np.ndarray,
    language_codes: pa.Array,
) -> pa.ListArray:
    boundaries = np.flatnonzero(
        np.append(is_doc_start | (np.diff(labels, prepend=-1) != 0), True)
    )
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    segments = record(
        start=words.words.spans(words.positions[first_indices])[0],
        end=words.words.spans(words.positions[last_indices])[1],
        lang=language_codes.take(labels[first_indices]),
    )
    return group_by_parent_index(
        words.owners[first_indices], len(words.offsets) - 1, segments
    )
