"""MinHash signatures and Bayesian pruning of candidate pairs by Jaccard similarity.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(VLDB 2012). Two signatures match at each position with probability equal to the similarity. Given
m matches in n hashes and a uniform prior, the posterior of the similarity is Beta(m + 1, n - m + 1).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Each band packs four 16-bit hash values into one 64-bit integer.
ROWS_PER_BAND = 4
HASHES_PER_ROUND = 16


def posterior_tail_probability(
    threshold: float, num_matches: int, num_hashes: int
) -> float:
    """Return the posterior P(similarity >= `threshold`), evaluating the Beta tail as a binomial sum."""
    trials = num_hashes + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


@dataclass(frozen=True)
class BayesianMinHash:
    """MinHash LSH for pairs with similarity of at least `threshold`, with a false negative rate near `tolerance`."""

    threshold: float
    tolerance: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the tolerance in (0, 1)."
            )

    @cached_property
    def bands(self) -> int:
        """Number of bands needed for a pair at the threshold to be missed with probability at most `tolerance`."""
        band_miss_prob = max(1 - self.threshold**ROWS_PER_BAND, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))

    @cached_property
    def least_agreements(self) -> dict[int, int]:
        """Minimum matches for a pair to remain a candidate, keyed by the number of hashes compared.

        Every round can wrongly prune a similar pair, so the tolerance is split across rounds.
        """
        total_hashes = self.bands * ROWS_PER_BAND
        round_ends = [
            *range(HASHES_PER_ROUND, total_hashes, HASHES_PER_ROUND),
            total_hashes,
        ]
        round_tolerance = self.tolerance / len(round_ends)
        return {
            n: next(
                (
                    m
                    for m in range(n)
                    if posterior_tail_probability(self.threshold, m, n)
                    >= round_tolerance
                ),
                n,
            )
            for n in round_ends
        }

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one banded signature per segment of 64-bit hashes. Segments must be non-empty."""
        elements = (hashes >> 32).astype(np.uint32) | 1
        multipliers = (
            np.random.PCG64(0).random_raw(self.bands * ROWS_PER_BAND).astype(np.uint32)
            | 1
        )
        signatures = np.empty((len(offsets) - 1, len(multipliers)), np.uint16)
        permuted = np.empty_like(elements)
        for column, multiplier in enumerate(multipliers):
            signatures[:, column] = (
                np.minimum.reduceat(
                    np.multiply(elements, multiplier, out=permuted), offsets[:-1]
                )
                >> 1
            )
        return signatures.view(np.int64)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures in rounds, pruning each candidate pair once it is unlikely to meet the threshold."""
        hashes = signatures.view(np.uint16)
        match_counts = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_agreements.items():
            round_hashes = np.ascontiguousarray(hashes[:, start:end])
            match_counts += np.count_nonzero(
                round_hashes.take(left, axis=0) == round_hashes.take(right, axis=0),
                axis=1,
            )
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
            start = end
        return left, right
