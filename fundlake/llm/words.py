"""Vectorized word tokenization, and hashes and integer ids for word n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm.arrays import (
    get_byte_buffers,
    factorize,
    hash_strings,
    build_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    build_string_array,
)

# Word separator bytes. All are ASCII, so multi-byte characters are never split.
SPACES = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio: an odd multiplier that mixes its input across all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, in order. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: bytes = SPACES) -> None:
        self._data, self._bounds = get_byte_buffers(texts)
        raw_bytes = self._data.tobytes()
        is_word_byte = np.frombuffer(
            raw_bytes.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(raw_bytes) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._bounds] = False
        self._starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.counts = np.diff(self.offsets)
        self.strings = build_string_array(
            sizes_to_offsets(self._ends - self._starts),
            raw_bytes.translate(None, separators),
        )

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    @property
    def vocabulary(self) -> pa.StringArray:
        """The distinct words. Expensive operations run once on these and are mapped back through `ids`."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Join the words in each [start, end) range with single spaces."""
        lengths = ends - starts
        return pc.binary_join(
            build_list_array(
                sizes_to_offsets(lengths), self.strings.take(ranges(starts, lengths))
            ),
            " ",
        )

    def spans(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the selected words within their texts, in code points."""
        text_starts = self._code_points(self._bounds[self.owners[word_indices]])
        return (
            self._code_points(self._starts[word_indices]) - text_starts,
            self._code_points(self._ends[word_indices]) - text_starts,
        )

    def _code_points(self, byte_positions: np.ndarray) -> np.ndarray:
        return byte_positions - np.searchsorted(
            self._continuation_bytes, byte_positions
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._data & 0xC0 == 0x80)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()


def unicode_words(texts: pa.Array) -> Words:
    """Tokenize into runs of Unicode letters, numbers, marks and joiners, so any quote or dash separates words."""
    # Replace each character with exactly one space to preserve code point offsets.
    return Words(
        pc.replace_substring_regex(
            texts, r"[^\x00-\x7f\pL\pN\pM\x{200c}\x{200d}]", " "
        ),
        NOT_ALPHANUMERIC,
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `size` hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for shift in range(size):
        combined += hashes[shift : shift + num_ngrams]
        combined *= GOLDEN_RATIO_64
    return combined


def ngram_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """Return an id for each sliding window of `size` ids. Windows share an id if and only if they are equal."""
    width = 1
    while width < size:
        shift = min(width, size - width)
        ids = factorize(ids[:-shift] * (ids.max(initial=0) + 1) + ids[shift:])
        width = width + shift
    return ids
