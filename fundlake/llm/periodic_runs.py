"""Detect and collapse periodic runs in text, such as the output of a model stuck in a repetition loop.

In a run of period q, every word except the last q equals the word q positions later. The minimum run length
guarantees a number of consecutive matches, so a grid with that step must hit one of them. The grids for all
periods total about n log n points. Longest-common-extension queries on the text's grammar extend each match
in both directions, which gives the exact run boundaries.

No shuffle is needed. A task holds 1 MB of text, or a single longer text, plus about 40 times that in arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import (
    build_list_array,
    group_by_parent_index,
    sizes_to_offsets,
    ranges,
    record,
    sum_segments,
    iter_chunk_slices,
)
from fundlake.llm.recompression import BACKWARD, Grammar
from fundlake.llm.tasks import apply_text_kernel, unique_column_name
from fundlake.llm.words import Words

_GRID_POINTS_PER_BATCH = 2**17

_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RepetitionConfig:
    """Run thresholds: at least `min_words` words and at least `min_periods` repetitions of the smallest period."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("A run must hold its period at least twice.")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_periods * periods)


def find_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` (start, length, period) and the `collapsed` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are maximal, are sorted by
    start and period, and may overlap or nest. The collapsed text drops every word that falls after the first
    period of any run and joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. Each text is searched in full, for every
    period. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", _detect_runs(repetition).alias("found")).select(
        "doc_id", "found.*"
    )


def collapse_runs(
    docs: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    keep_layout: bool = False,
) -> DataFrame:
    """Collapse the runs in `text`, preserving all rows and columns. Texts without runs are unchanged.

    With `keep_layout`, only the dropped words and their leading whitespace are removed, so a single run does
    not strip paragraph breaks and indentation from the whole text.
    """
    if keep_layout:
        collapsed_text = apply_text_kernel(
            partial(_remove_repeats_batch, repetition=repetition), "string"
        )
        return docs.withColumn("text", F.coalesce(collapsed_text, "text"))
    temp_name = unique_column_name(docs, "found")
    result = F.col(temp_name)
    text = F.when(F.size(result["runs"]) > 0, result["collapsed"]).otherwise(
        F.col("text")
    )
    return (
        docs.withColumn(temp_name, _detect_runs(repetition))
        .withColumn("text", text)
        .drop(temp_name)
    )


def summarize_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Summarise `find_runs` in fixed-size columns: run count, longest run, and digests of the runs and collapsed text.

    Ties for the longest run are broken by earliest start, then smallest period. The longest-run columns are
    null for texts without runs.
    """
    longest_run_expr = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run AS run))).run"
    runs_csv_expr = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    return (
        find_runs(docs, repetition)
        .withColumn("longest", F.expr(longest_run_expr))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2({runs_csv_expr}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def runs_of(texts: pa.Array, repetition: RepetitionConfig) -> pa.StructArray:
    """Compute the `find_runs` columns for a chunk of texts, using one shared grammar."""
    words = Words(texts)
    # Surround each text with unique sentinels so that extensions cannot cross text boundaries.
    sentinels = len(words.vocabulary) + np.arange(len(texts) + 1)
    text_starts = words.offsets[:-1] + np.arange(1, len(texts) + 1)
    starts, lengths, periods = _search_runs(
        np.insert(words.ids, words.offsets, sentinels),
        text_starts,
        words.counts,
        repetition,
    )
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    starts -= text_starts[text_indices]

    start_counts, end_counts = (
        np.bincount(
            words.offsets[text_indices] + starts + offset, minlength=len(words) + 1
        )
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    return record(
        n_words=words.counts,
        runs=group_by_parent_index(
            text_indices,
            len(texts),
            record(start=starts, length=lengths, period=periods),
        ),
        collapsed=pc.binary_join(
            build_list_array(
                sizes_to_offsets(sum_segments(keep_mask, words.offsets)),
                words.strings.filter(keep_mask),
            ),
            " ",
        ),
    )


def _detect_runs(repetition: RepetitionConfig) -> Column:
    return apply_text_kernel(partial(runs_of, repetition=repetition), _RUNS_SCHEMA)


def _remove_repeats_batch(
    texts: pa.Array, repetition: RepetitionConfig
) -> pa.StringArray:
    """Return each text with its repeats removed, or null if it has no runs."""
    runs_per_text = runs_of(texts, repetition).field("runs").to_pylist()
    return pa.array(
        (
            _remove_repeats(text.as_py(), runs) if runs else None
            for text, runs in zip(texts, runs_per_text)
        ),
        pa.string(),
    )


def _remove_repeats(text: str, runs: list[dict[str, int]]) -> str:
    word_ends = [word.end() for word in _WORD.finditer(text)]
    parts = []
    cursor = 0
    for start, stop in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        parts.append(text[cursor : word_ends[start - 1]])
        cursor = max(cursor, word_ends[stop - 1])
    return "".join([*parts, text[cursor:]])


def _search_runs(
    sequence: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    repetition: RepetitionConfig,
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start and period."""
    grammar = Grammar(sequence)
    run_batches = [np.zeros((3, 0), np.int64)]
    for positions, periods in _iter_grid_batches(text_starts, word_counts, repetition):
        matches = np.flatnonzero(sequence[positions] == sequence[positions + periods])
        positions = positions[matches]
        periods = periods[matches]
        backward_lengths = grammar.extensions(
            positions - 1, positions + periods - 1, BACKWARD
        )
        lengths = (
            backward_lengths
            + grammar.extensions(positions, positions + periods)
            + periods
        )
        candidates = np.stack([positions - backward_lengths, lengths, periods])[
            :, lengths >= repetition.shortest(periods)
        ]
        run_batches.append(_deduplicate_runs(candidates))
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_grid_batches(
    text_starts: np.ndarray, word_counts: np.ndarray, repetition: RepetitionConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (positions, periods) to probe, with smaller periods first within each text."""
    max_periods = word_counts // repetition.min_periods
    periods = ranges(np.ones_like(max_periods), max_periods)
    steps = repetition.shortest(periods) - periods
    counts = (np.repeat(word_counts, max_periods) - periods) // steps
    grid_starts = np.repeat(text_starts, max_periods) + steps - 1
    for batch in iter_chunk_slices(counts, _GRID_POINTS_PER_BATCH):
        start, step, period = (
            np.repeat(values[batch], counts[batch])
            for values in (grid_starts, steps, periods)
        )
        yield start + step * ranges(np.zeros_like(counts[batch]), counts[batch]), period


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, length), keeping the first occurrence.

    A run is also detected at multiples of its period. The first occurrence has the smallest period.
    """
    return runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
