"""A run-length grammar built by recompression, for longest-common-extension (LCE) queries.

See Jeż, "Recompression" (JACM 2016), and I, "Longest Common Extensions with Recompression" (CPM 2017). Two
steps alternate until one symbol remains. Block compression replaces each maximal repetition of a symbol with
a nonterminal. Pair compression partitions the symbols into left and right sets and replaces each adjacent
left-right pair with a nonterminal. Both steps are local, so equal substrings compress to the same symbols
except near their boundaries. A query therefore takes time logarithmic in the length of the match.
"""

from __future__ import annotations

import numpy as np

from fundlake.llm.arrays import factorize, ranges

FORWARD, BACKWARD = 0, 1


class Grammar:
    """Run-length grammar for a sequence of small non-negative integers that starts and ends with unique sentinels.

    Each symbol has a `_length` and a `_child` at either end, repeated `_power` times (once for a pair).
    `_top` is the highest symbol that starts (or ends) at a position, and `_copies` counts it and the equal
    siblings that follow (or precede) it. Together they replace an explicit traversal stack.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.size = int(sequence.max()) + 1
        self._limit = self.size + len(sequence)
        self._length, self._power = np.ones((2, self._limit), np.int32)
        self._child = np.zeros((2, self._limit), np.int32)
        self._top = np.tile(sequence.astype(np.int32), (2, 1))
        self._copies = np.ones_like(self._top)

        # Randomness only affects how fast the sequence shrinks: by a quarter per round on average.
        symbols = sequence.astype(np.int64)
        bounds = np.arange(len(sequence) + 1)
        rng = np.random.default_rng(0)
        while len(symbols) > 1:
            symbols, bounds = self._compress_blocks(symbols, bounds)
            symbols, bounds = self._compress_pairs(symbols, bounds, rng)

    def extensions(
        self, left: np.ndarray, right: np.ndarray, direction: int = FORWARD
    ) -> np.ndarray:
        """Return the length of the longest common extension in `direction` for each pair of distinct positions.

        Matching symbols are skipped whole, as many times as both repeat. On a mismatch, the longer one is expanded.
        """
        top = self._top[direction]
        copies_at = self._copies[direction]
        child = self._child[direction]
        match_lengths, pending, positions = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            np.stack([left, right]),
        )
        symbols, copies = top[positions], copies_at[positions]
        while len(pending):
            is_match = symbols[0] == symbols[1]
            lengths = self._length[symbols]
            steps = is_match * lengths[0] * copies.min(axis=0)
            match_lengths[pending] += steps
            positions += steps if direction == FORWARD else -steps
            max_lengths = lengths.max(axis=0)
            should_expand = lengths == max_lengths
            copies = np.where(
                is_match,
                copies_at[positions],
                np.where(should_expand, self._power[symbols], copies),
            )
            symbols = np.where(
                is_match,
                top[positions],
                np.where(should_expand, child[symbols], symbols),
            )
            active = np.flatnonzero(is_match | (max_lengths > 1))
            pending, positions, symbols, copies = (
                array.take(active, -1)
                for array in (pending, positions, symbols, copies)
            )
        return match_lengths

    def _compress_blocks(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.ones(len(bounds), bool)
        is_boundary[1:-1] = symbols[1:] != symbols[:-1]
        block_starts = np.flatnonzero(is_boundary[:-1] > is_boundary[1:])
        run_lengths = (
            np.flatnonzero(is_boundary[:-1] < is_boundary[1:]) + 1 - block_starts
        )
        member_indices = ranges(block_starts, run_lengths)
        self._copies[FORWARD, bounds[member_indices]] = (
            np.repeat(block_starts + run_lengths, run_lengths) - member_indices
        )
        self._copies[BACKWARD, bounds[member_indices + 1] - 1] = (
            member_indices - np.repeat(block_starts, run_lengths) + 1
        )
        nonterminals = self._define(
            symbols, bounds, block_starts, block_starts + run_lengths, run_lengths
        )
        self._power[nonterminals] = run_lengths
        return symbols[is_boundary[:-1]], bounds[is_boundary]

    def _compress_pairs(
        self, symbols: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        is_left = (symbols + 1) * (rng.integers(-(2**63), 2**63) | 1) < 0
        pair_starts = np.flatnonzero(is_left[:-1] > is_left[1:])
        self._define(
            symbols, bounds, pair_starts, pair_starts + 2, symbols[pair_starts + 1]
        )
        keep_mask = np.ones(len(bounds), bool)
        keep_mask[pair_starts + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        return symbols[keep_indices[:-1]], bounds[keep_indices]

    def _define(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        start_indices: np.ndarray,
        stop_indices: np.ndarray,
        secondary_keys: np.ndarray,
    ) -> np.ndarray:
        """Define a nonterminal for each span and write it over the span's first entry in `symbols`.

        Spans with the same first symbol and secondary key (run length or right symbol) share a nonterminal.
        """
        nonterminals = self.size + factorize(
            symbols[start_indices] * self._limit + secondary_keys
        )
        self.size = max(self.size, int(nonterminals.max(initial=0)) + 1)
        starts = bounds[start_indices]
        ends = bounds[stop_indices]
        self._length[nonterminals] = ends - starts
        for direction, child_indices, positions in (
            (FORWARD, start_indices, starts),
            (BACKWARD, stop_indices - 1, ends - 1),
        ):
            self._child[direction][nonterminals] = symbols[child_indices]
            self._top[direction][positions] = nonterminals
            self._copies[direction][positions] = 1
        symbols[start_indices] = nonterminals
        return nonterminals
