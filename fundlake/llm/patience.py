"""Patience alignment of two word sequences.

Words that occur exactly once in both sequences are anchors. The longest order-preserving subsequence of
anchors is matched, then each gap between them is aligned the same way, since a word that is common overall
can be unique within a gap. Unlike longest common subsequence, this avoids spurious matches on stop words
such as "the" and "of".
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the (left, right) positions of matching words, increasing in both sequences."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        if (
            left_range
            and right_range
            and (anchors := _find_anchors(left, right, left_range, right_range))
        ):
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence that increases in the second element, using patience sorting.

    `pairs` must already be increasing in the first element.
    """
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_range: range,
    right_range: range,
) -> list[Pair]:
    """Find order-preserving anchors within the given ranges.

    If no shared word is unique, fall back to the rarest shared words and pair their occurrences in order.
    """
    left_index = _index_positions(left, left_range)
    right_index = _index_positions(right, right_range)
    shared = [
        (positions, right_index[word])
        for word, positions in left_index.items()
        if word in right_index
    ]
    min_count = min(
        (len(left_pos) + len(right_pos) for left_pos, right_pos in shared), default=0
    )
    pairs = (
        pair
        for left_pos, right_pos in shared
        if len(left_pos) + len(right_pos) == min_count
        for pair in zip(left_pos, right_pos)
    )
    return longest_increasing_subsequence(sorted(pairs))


def _index_positions(
    words: Sequence[Hashable], index_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in index_range:
        positions[words[position]].append(position)
    return positions
