"""Detect license notices in documents by patience alignment against templates.

Each template is aligned only against windows that contain enough of its words to reach the minimum
coverage. This prefilter has no false negatives and is vectorized across texts. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.license_tags import TAG_PREFILTER_PATTERN, find_license_tags
from fundlake.llm.license_templates import CATEGORIES, TEMPLATES, Template
from fundlake.llm.patience import align
from fundlake.llm.tasks import apply_text_kernel
from fundlake.llm.words import Words, unicode_words

MIN_COVERAGE = 0.75

# Maximum ratio of notice length to template length in words, allowing for inserted names and dates.
_MAX_SPAN_RATIO = 1.5

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    """A template match, with its first and last word indices, aligned word count and coverage."""

    first: int
    last: int
    aligned: int
    coverage: float
    template: Template


class _Pattern:
    """A template encoded as word IDs. `word_to_id` is shared by all patterns and is extended in place."""

    def __init__(
        self, template: Template, word_to_id: dict[str, int], min_coverage: float
    ) -> None:
        parts = _tokenize(pa.array(re.split(r"[\[\]]", template.text)))
        self.template = template
        self._min_coverage = min_coverage
        self.words = [
            word_to_id.setdefault(word, len(word_to_id))
            for word in parts.strings.to_pylist()
        ]
        self.phrases = [
            range(*parts.offsets[part : part + 2])
            for part in range(1, len(parts.counts), 2)
        ]
        if not self.words or not all(self.phrases):
            raise ValueError(
                f"A template of {template.license}, or a phrase in it, has no words."
            )
        self.required = {
            self.words[position] for phrase in self.phrases for position in phrase
        }
        self.needed = max(math.ceil(min_coverage * len(self.words) - 1e-9), 1)
        self.width = math.ceil(_MAX_SPAN_RATIO * len(self.words))

    def matches(
        self,
        word_ids: np.ndarray,
        candidate_positions: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield matches from the windows that contain enough template words, including all required words.

        `word_ids` spans all texts, `candidate_positions` indexes the in-vocabulary words to consider, and
        `text_ends` holds the end offset of each candidate's text.
        """
        in_template = np.isin(word_ids[candidate_positions], self.words)
        starts = candidate_positions[in_template]
        ends = np.minimum(starts + self.width, text_ends[in_template])
        can_match = (
            np.searchsorted(starts, ends) - np.arange(len(starts)) >= self.needed
        )
        for word_id in self.required:
            positions = starts[word_ids[starts] == word_id]
            can_match &= np.searchsorted(positions, ends) > np.searchsorted(
                positions, starts
            )
        for start, end in zip(starts[can_match].tolist(), ends[can_match].tolist()):
            if match := self.aligned_with(word_ids[start:end].tolist(), start):
                yield match

    def aligned_with(self, window: list[int], start: int) -> _Match | None:
        """Align the template against `window` and return the match, if any.

        Both insertions and deletions reduce coverage, which affects short templates the most.
        """
        alignment = dict(align(self.words, window))
        if len(alignment) < self.needed or not all(
            _is_contiguous(phrase, alignment) for phrase in self.phrases
        ):
            return None
        first, last = min(alignment), max(alignment)
        coverage = len(alignment) / (
            len(self.words)
            + max(alignment[last] - alignment[first] - (last - first), 0)
        )
        match = _Match(
            start + alignment[first],
            start + alignment[last],
            len(alignment),
            coverage,
            self.template,
        )
        return match if coverage >= self._min_coverage - 1e-9 else None


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find notices that match at least `min_coverage` of a template's words, in order and within a bounded window.

    Matching ignores case and punctuation. Each output row has `doc_id`, all `notices` (license, category,
    coverage, start, end) in text order with code point offsets, and the `license`, `category` and `coverage` of
    the governing notice. That is the most restrictive one, with ties broken by highest coverage, then earliest
    position. A bare "all rights reserved" governs only if no license is granted. If there is no notice,
    `license` and `category` are null and `coverage` is 0.

    Overlaps are resolved by most aligned words, then highest coverage, shortest span and template order.
    Tags (see `license_tags`) also count as notices and take precedence over overlapping template matches.
    Null text is treated as empty. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    word_to_id: dict[str, int] = {}
    patterns = [_Pattern(template, word_to_id, min_coverage) for template in templates]
    vocabulary = pa.array(list(word_to_id), pa.string())

    def scan_batch(texts: pa.Array) -> pa.ListArray:
        words = _tokenize(texts)
        word_ids = pc.index_in(words.strings, vocabulary).fill_null(-1).to_numpy()
        candidate_positions = _find_candidate_words(word_ids, patterns, len(vocabulary))
        text_ends = words.offsets[words.owners[candidate_positions] + 1]
        present_ids = set(np.unique(word_ids[candidate_positions]).tolist())
        candidate_patterns = [
            pattern for pattern in patterns if pattern.required <= present_ids
        ]
        matches = [
            match
            for pattern in candidate_patterns
            for match in pattern.matches(word_ids, candidate_positions, text_ends)
        ]
        return _build_notices(_resolve_overlaps(matches, len(words)), words, texts)

    return_type = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"
    scanned_df = docs.select(
        "doc_id", apply_text_kernel(scan_batch, return_type).alias("notices")
    )
    non_proprietary_categories = F.lit(list(CATEGORIES[:-1]))
    ranked_notices = F.transform(
        "notices",
        lambda notice: F.struct(
            F.array_position(non_proprietary_categories, notice.category),
            notice.coverage,
            -notice.start,
            notice.alias("one"),
        ),
    )
    resolved_df = scanned_df.withColumn("governing", F.array_max(ranked_notices)["one"])
    return resolved_df.selectExpr(
        "doc_id",
        "governing.license",
        "governing.category",
        "coalesce(governing.coverage, 0) AS coverage",
        "notices",
    )


def _tokenize(texts: pa.Array) -> Words:
    return unicode_words(pc.ascii_lower(texts))


def _find_candidate_words(
    word_ids: np.ndarray, patterns: Sequence[_Pattern], vocabulary_size: int
) -> np.ndarray:
    """Return the positions of in-vocabulary words that are near the rarest required word of any template."""
    known_positions = np.flatnonzero(word_ids >= 0)
    if not all(pattern.required for pattern in patterns):
        return known_positions
    counts = np.bincount(word_ids[known_positions], minlength=vocabulary_size)
    seeds = known_positions[
        np.isin(
            word_ids[known_positions],
            [min(pattern.required, key=counts.item) for pattern in patterns],
        )
    ]
    max_width = max((pattern.width for pattern in patterns), default=0)
    return known_positions[
        np.searchsorted(seeds, known_positions + max_width)
        > np.searchsorted(seeds, known_positions - max_width)
    ]


def _is_contiguous(phrase: range, alignment: dict[int, int]) -> bool:
    return (
        all(position in alignment for position in phrase)
        and alignment[phrase[-1]] - alignment[phrase[0]] == len(phrase) - 1
    )


def _resolve_overlaps(matches: list[_Match], word_count: int) -> list[_Match]:
    """Greedily select non-overlapping matches, best first, and return them in text order."""
    is_covered = np.zeros(word_count, bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (-match.aligned, -match.coverage, match.last - match.first),
    ):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected)


def _build_notices(
    matches: list[_Match], words: Words, texts: pa.Array
) -> pa.ListArray:
    """Combine each text's license tags with the template matches that do not overlap a tag."""
    first_indices, last_indices = (
        np.array([match[field] for match in matches], np.int64) for field in (0, 1)
    )
    spans = zip(
        words.owners[first_indices].tolist(),
        words.spans(first_indices)[0].tolist(),
        words.spans(last_indices)[1].tolist(),
    )
    notices = [[] for _ in range(len(texts))]
    for match, (text_index, start, end) in zip(matches, spans):
        notices[text_index].append(
            (
                match.template.license,
                match.template.category,
                match.coverage,
                start,
                end,
            )
        )
    for text_index in np.flatnonzero(
        pc.match_substring_regex(texts, TAG_PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ).tolist():
        text = texts[text_index].as_py()
        tags = [
            (*license_fields, 1.0, start, end)
            for *license_fields, start, end in find_license_tags(text)
        ]
        in_tag = np.zeros(len(text), bool)
        for *_, start, end in tags:
            in_tag[start:end] = True
        non_overlapping = [
            notice
            for notice in notices[text_index]
            if not in_tag[notice[3] : notice[4]].any()
        ]
        notices[text_index] = sorted(
            tags + non_overlapping, key=lambda notice: notice[3]
        )
    return pa.array(notices, pa.list_(_NOTICE_TYPE))
