"""Word n-gram (shingle) sets for a batch of texts: hashed for sketching, and exact for comparison."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fundlake.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from fundlake.llm.words import Words, ngram_hashes, ngram_ids


class Shingles:
    """N-grams of `size` lowercased words, split on ASCII whitespace. A shorter text yields a single shingle."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self._words = Words(pc.utf8_lower(texts))
        self._size = size
        self._padded_offsets = sizes_to_offsets(np.maximum(self._words.counts, size))
        self.counts = np.diff(self._padded_offsets) - size + 1
        self.offsets = sizes_to_offsets(self.counts)
        self._starts = ranges(self._padded_offsets[:-1], self.counts)

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each text after normalizing case and whitespace."""
        normalized = pc.binary_join(
            build_list_array(self._words.offsets, self._words.strings), " "
        ).cast(pa.binary())
        return pa.array(
            map(xxhash.xxh3_128_digest, normalized.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

    def hashes(self) -> np.ndarray:
        return ngram_hashes(self._padded(self._words.hashes), self._size)[self._starts]

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity for each pair of text indices. Pairs must be sorted by `left`."""
        shingle_ids = ngram_ids(self._padded(self._words.ids + 1), self._size)[
            self._starts
        ]
        in_left_set = np.zeros(shingle_ids.max() + 1, bool)
        keys = np.sort(
            offsets_to_parent_indices(self.offsets) * len(in_left_set) + shingle_ids
        )
        text_indices, distinct_ids = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], len(in_left_set)
        )
        set_sizes = np.bincount(text_indices)
        shingle_sets = np.split(distinct_ids, np.cumsum(set_sizes)[:-1])

        intersection_sizes = np.zeros(len(left), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            left_set, candidates = shingle_sets[left[start]], right[start:end]
            in_left_set[left_set] = True
            is_shared = in_left_set[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            intersection_sizes[start:end] = np.add.reduceat(
                is_shared, sizes_to_offsets(set_sizes[candidates])[:-1], dtype=np.int32
            )
            in_left_set[left_set] = False
        return intersection_sizes / (
            set_sizes[left] + set_sizes[right] - intersection_sizes
        )

    def _padded(self, values: np.ndarray) -> np.ndarray:
        """Right-pad the per-word values with zeros for texts shorter than the shingle size."""
        pad_lengths = np.diff(self._padded_offsets) - self._words.counts
        return np.insert(values, np.repeat(self._words.offsets[1:], pad_lengths), 0)
