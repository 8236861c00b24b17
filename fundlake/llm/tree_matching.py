"""Align the DOM trees of two pages using simple tree matching.

See Yang, "Identifying Syntactic Differences Between Two Programs" (1991), and Zhai and Liu, "Web Data
Extraction Based on Partial Tree Alignment" (WWW 2005). Identical subtrees share an id and skip comparison,
and only children with the same label are compared. Trees may be arbitrarily deep.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Generator

import numpy as np

from fundlake.llm.dom import SubtreeRegistry, Shape, short_hash

# The size of the maximum matching that preserves labels, parents and order, and a map of matched child indices.
Matching = tuple[int, dict[int, int]]

# Below this subtree size, recomputing a match is cheaper than memoizing every pair.
_MEMO_NODE_THRESHOLD = 16


class _Matcher(SubtreeRegistry):
    def __init__(self) -> None:
        super().__init__()
        self._known: dict[tuple[int, int], Matching] = {}

    def match(self, left_id: int, right_id: int) -> Matching:
        """Match two subtrees, solving the subproblems `_steps` yields with an explicit stack instead of recursion."""
        stack = [self._steps(left_id, right_id)]
        result = None
        while stack:
            try:
                stack.append(self._steps(*stack[-1].send(result)))
                result = None
            except StopIteration as stop:
                stack.pop()
                result = stop.value
        return result

    def _steps(
        self, left_id: int, right_id: int
    ) -> Generator[tuple[int, int], Matching, Matching]:
        """Fill the dynamic programming table row by row, keeping only two bits per cell for backtracking."""
        left_children = self.children[left_id]
        right_children = self.children[right_id]
        if self.labels[left_id] != self.labels[right_id]:
            return 0, {}
        if left_id == right_id:
            return self.sizes[left_id], {i: i for i in range(len(left_children))}
        if (left_id, right_id) in self._known:
            return self._known[left_id, right_id]
        columns = defaultdict(lambda: defaultdict(list))
        for i, child_id in enumerate(right_children):
            columns[self.labels[child_id]][child_id].append(i)
        rows = [
            i
            for i, child_id in enumerate(left_children)
            if self.labels[child_id] in columns
        ]
        if not rows:
            return 1, {}
        columns = {
            label: {
                child_id: np.array(indices)
                for child_id, indices in indices_by_id.items()
            }
            for label, indices_by_id in columns.items()
        }
        scores = np.zeros(len(right_children) + 1, int)
        backpointers = []
        for row in rows:
            prev_scores = scores.copy()
            match_scores = np.zeros(len(right_children), int)
            for child_id, indices in columns[self.labels[left_children[row]]].items():
                match_scores[indices] = (yield left_children[row], child_id)[0]
            np.maximum.accumulate(
                np.maximum(prev_scores[1:], prev_scores[:-1] + match_scores),
                out=scores[1:],
            )
            backpointers.append(
                (
                    row,
                    _to_bitmask(scores[1:] > prev_scores[1:]),
                    _to_bitmask(scores[1:] > scores[:-1]),
                )
            )
        matching = int(scores[-1]) + 1, _backtrack(
            backpointers, len(right_children) - 1
        )
        if min(self.sizes[left_id], self.sizes[right_id]) >= _MEMO_NODE_THRESHOLD:
            self._known[left_id, right_id] = matching
        return matching


def match_trees(left: Shape, right: Shape) -> Matching:
    matcher = _Matcher()
    return matcher.match(matcher.of_shape(left), matcher.of_shape(right))


def assign_node_slots(shape: Shape, pattern: Shape | None) -> list[int]:
    """Return a slot id for each node in preorder. Corresponding nodes on different pages get the same id.

    A node that matches a `pattern` node is identified by that match. An unmatched node is identified by its
    parent, its label and the number of preceding unmatched siblings with the same label.
    """
    matcher, slots = _Matcher(), []
    stack = [
        (matcher.of_shape(shape), matcher.of_shape(pattern) if pattern else None, 0)
    ]
    while stack:
        subtree_id, pattern_id, slot = stack.pop()
        slots.append(slot)
        matches = {} if pattern_id is None else matcher.match(subtree_id, pattern_id)[1]
        unmatched_counts = Counter()
        child_entries = []
        for i, child_id in enumerate(matcher.children[subtree_id]):
            label = matcher.labels[child_id]
            unmatched_counts[label] += i not in matches
            pattern_child_id = (
                matcher.children[pattern_id][matches[i]] if i in matches else None
            )
            child_entries.append(
                (
                    child_id,
                    pattern_child_id,
                    short_hash(
                        f"{slot} {matches.get(i, -unmatched_counts[label])} {label}"
                    ),
                )
            )
        stack += reversed(child_entries)
    return slots


def _backtrack(backpointers: list[tuple[int, int, int]], column: int) -> dict[int, int]:
    matches = {}
    while backpointers and column >= 0:
        row, exceeds_above, exceeds_left = backpointers[-1]
        if not exceeds_above >> column & 1:
            backpointers.pop()
        elif not exceeds_left >> column & 1:
            column -= 1
        else:
            matches[row], column = column, column - 1
            backpointers.pop()
    return matches


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
