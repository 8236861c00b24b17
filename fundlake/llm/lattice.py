"""Lattices of all possible segmentations of words into pieces from a subword vocabulary.

See Kudo, "Subword Regularization" (ACL 2018). Pieces are drawn independently, so a word's
probability is the sum over its segmentations of the product of their pieces' probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import exp, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from fundlake.llm.arrays import get_byte_buffers, offsets_to_parent_indices

# SentencePiece's marker for the leading space of a word.
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Words longer than this are processed individually, in chunks. The threshold does not affect the result.
_LONG_WORD_BYTES = 2**11
_STRETCH_BYTES = 2**14


class PieceVocabulary:
    """Subword pieces as bytes, with `prior` probabilities and a lookup trie. Includes all single-byte pieces."""

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        weights = dict.fromkeys(
            (bytes([code]) for code in range(256)), min(weights.values())
        ) | dict(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())
        self.pieces = pa.array(list(weights), pa.binary())
        self.longest = max(map(len, weights))
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = sorted(
            {piece[:size] for piece in weights for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # Each trie node is keyed by its incoming arc: the parent node and a byte.
        self._arcs = pa.array(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array(
            [piece_ids.get(prefix, len(piece_ids)) for prefix in prefixes], np.int32
        )

    def __len__(self) -> int:
        return len(self.prior)

    def endings(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return a matrix of piece IDs indexed by end position and length.

        Entry [i, n] is the piece of n + 1 bytes that ends at byte i within a single word, or `len(self)` if none.
        """
        columns = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = (
                pc.index_in(nodes * 256 + data[positions], self._arcs)
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            columns.append(np.full(len(data), len(self), np.int32))
            columns[-1][positions] = self._piece_at[nodes]
            can_extend = (nodes > 0) & (positions + 1 < word_ends[positions])
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        return np.stack(columns, axis=1)


def read_pieces(path: str) -> PieceVocabulary:
    """Load the vocabulary of a SentencePiece model.

    Unigram scores are log probabilities and are used directly. BPE scores are negated ranks and are
    converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    are_ranks = np.array_equal(scores, scores.round())
    raw_weights = (
        1 / (1 + np.minimum(-scores, len(scores))) if are_ranks else np.exp(scores)
    )
    weights = Counter()
    for piece_id, weight in zip(piece_ids, raw_weights.tolist()):
        weights[
            model.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ").encode()
        ] += weight
    return PieceVocabulary(weights)


class Lattice:
    """Segmentation lattices for a batch of space-prefixed words, with forward probabilities in log space.

    There is a node before each word and after each of its bytes. Each step advances all words by one byte.
    """

    def __init__(
        self,
        words: pa.Array,
        vocabulary: PieceVocabulary,
        log_probabilities: np.ndarray,
    ) -> None:
        data, offsets = get_byte_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        word_indices = offsets_to_parent_indices(offsets)
        sizes = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + sizes
        self._longest_first = self._first[np.argsort(-sizes, kind="stable")]
        self._reaching = np.cumsum(np.bincount(sizes)[::-1])[::-1].tolist()
        piece_ids = vocabulary.endings(data, offsets[1:][word_indices])
        self._pieces = np.insert(piece_ids, offsets[:-1], len(vocabulary), axis=0)
        self._piece_count = len(vocabulary)

        # Entry [node, n] is the log probability of all paths whose last piece has n + 1 bytes and ends at the node.
        self._arrivals = np.append(log_probabilities, -np.inf)[self._pieces]
        self._forward = np.zeros(len(self._pieces))
        for nodes, sources in self._steps(range(1, len(self._reaching))):
            incoming_log_probs = (
                self._arrivals[nodes, : sources.shape[1]] + self._forward[sources]
            )
            self._arrivals[nodes, : sources.shape[1]] = incoming_log_probs
            self._forward[nodes] = np.logaddexp.reduce(incoming_log_probs, axis=1)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._forward[self._last]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
        arc_probs = np.exp(self._arrivals - self._forward[:, None])
        flow = np.zeros(len(arc_probs))
        flow[self._last] = word_counts
        for nodes, sources in self._steps(range(len(self._reaching) - 1, 0, -1)):
            flow[sources] += arc_probs[nodes, : sources.shape[1]] * flow[nodes, None]
        return np.bincount(self._pieces.ravel(), (arc_probs * flow[:, None]).ravel())[
            : self._piece_count
        ]

    def _steps(self, depths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes at each depth (byte offset within a word) and their candidate predecessors."""
        lengths = np.arange(1, self._pieces.shape[1] + 1)
        for depth in depths:
            nodes = self._longest_first[: self._reaching[depth]] + depth
            yield nodes, nodes[:, None] - lengths[:depth]


class LongLattice:
    """A memory-efficient `Lattice` for one very long word, such as encoded data or text without spaces.

    Arcs are computed chunk by chunk and then discarded, so only two numbers are stored per byte of the word.
    """

    def __init__(
        self, word: str, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
    ) -> None:
        self._data = np.frombuffer(f" {word}".encode(), np.uint8)
        self._vocabulary = vocabulary
        self._log_probabilities = log_probabilities
        self._starts = range(0, len(self._data), _STRETCH_BYTES)
        self._forward = np.append(0.0, np.full(len(self._data), -np.inf))
        forward = memoryview(self._forward)
        for sources, targets, pieces in map(self._arcs, self._starts):
            for source, target, weight in zip(
                sources.tolist(), targets.tolist(), log_probabilities[pieces].tolist()
            ):
                incoming = forward[source] + weight
                accumulated = forward[target]
                forward[target] = max(incoming, accumulated) + log1p(
                    exp(-abs(incoming - accumulated))
                )

    def log_marginals(self) -> np.ndarray:
        return self._forward[-1:]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        expected_counts = np.zeros(len(self._vocabulary))
        flow = np.append(np.zeros(len(self._data)), word_counts)
        flow_view = memoryview(flow)
        for sources, targets, pieces in map(self._arcs, reversed(self._starts)):
            arc_probs = np.exp(
                self._forward[sources]
                + self._log_probabilities[pieces]
                - self._forward[targets]
            )
            for source, target, arc_prob in zip(
                *(values[::-1].tolist() for values in (sources, targets, arc_probs))
            ):
                flow_view[source] += arc_prob * flow_view[target]
            expected_counts += np.bincount(
                pieces, arc_probs * flow[targets], len(expected_counts)
            )
        return expected_counts

    def _arcs(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source, target and piece ID of each arc ending in the chunk at `start`, ordered by target."""
        overlap = min(start, self._vocabulary.longest - 1)
        data = self._data[start - overlap : start + _STRETCH_BYTES]
        piece_ids = self._vocabulary.endings(data, np.full(len(data), len(data)))[
            overlap:
        ]
        last_indices, extra_bytes = np.nonzero(piece_ids < len(self._vocabulary))
        return (
            start + last_indices - extra_bytes,
            start + last_indices + 1,
            piece_ids[last_indices, extra_bytes],
        )


def build_lattices(
    words: pa.Array, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Yield (word indices, lattice) pairs that together cover all `words`."""
    is_short = pc.binary_length(words).to_numpy() <= _LONG_WORD_BYTES
    if is_short.any():
        yield np.flatnonzero(is_short), Lattice(
            words.filter(is_short), vocabulary, log_probabilities
        )
    for index in np.flatnonzero(~is_short).tolist():
        yield np.array([index]), LongLattice(
            words[index].as_py(), vocabulary, log_probabilities
        )
