"""A linear-chain conditional random field (CRF) for word-level language identification.

See Lafferty, McCallum and Pereira (ICML 2001), and King and Abney, "Labeling the Languages of Words in
Mixed-Language Documents using Weakly Supervised Methods" (NAACL 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm.arrays import get_byte_buffers, offsets_to_parent_indices, ranges

# Bit width for feature hashing. Index 0 means "no feature" and has zero weight.
_FEATURE_BITS = 17
_GRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (3, 4, 5)
_LEXICON_WORDS = 2000

_CHUNK_WORDS = 256

# Mean length of a training segment in words, and number of segments per mini-batch.
_SEGMENT_WORDS = 16
_SEGMENTS_PER_STEP = 400
_MIN_STEPS = 60
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.3
_DECAY = 0.05


class WordFeatures:
    """Features for distinct words: byte n-grams at each position, prefixes, suffixes and lexicon membership."""

    def __init__(self, words: pa.Array, lexicons: Sequence[pa.Array]) -> None:
        data, self._offsets = get_byte_buffers(
            pc.binary_join_element_wise("", words, "", " ")
        )
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        self._owners = offsets_to_parent_indices(self._offsets)
        remaining_bytes = (ends[self._owners] - np.arange(len(data))).astype(np.int32)
        padded = np.append(data, np.zeros(max(_AFFIX_SIZES), np.uint8))
        hashes = np.ones(len(data), np.uint32)
        self._of_bytes, self._of_words = [], []
        for size in range(1, max(_AFFIX_SIZES) + 2):
            hashes = (hashes ^ padded[size - 1 : size - 1 + len(data)]) * np.uint32(
                0x9E3779B1
            )
            features = (hashes >> (32 - _FEATURE_BITS)) * (remaining_bytes >= size)
            if size in _GRAM_SIZES:
                self._of_bytes.append(features)
            if size - 1 in _AFFIX_SIZES:
                self._of_words += (
                    features[starts],
                    features[np.maximum(ends - size, starts)],
                )
        in_lexicon = [
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            for lexicon in lexicons
        ]
        self._listed = np.array(in_lexicon, np.float32).reshape(
            len(lexicons), len(words)
        )

    @property
    def hashed(self) -> np.ndarray:
        """The sorted, distinct hashed feature indices across all words."""
        is_present = np.zeros(2**_FEATURE_BITS, bool)
        for features in (*self._of_bytes, *self._of_words):
            is_present[features] = True
        return np.flatnonzero(is_present)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and label."""
        ngram_scores = sum(
            weights.take(features, axis=0) for features in self._of_bytes
        )
        affix_scores = sum(
            weights.take(features, axis=0) for features in self._of_words
        )
        lexicon_scores = self._listed.T @ weights[2**_FEATURE_BITS :]
        return (
            np.add.reduceat(ngram_scores, self._offsets[:-1], axis=0)
            + affix_scores
            + lexicon_scores
        )

    def gradient(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature and label, sum the errors of the words that have that feature."""
        features = np.concatenate([*self._of_bytes, *self._of_words])
        word_ids = np.concatenate(
            [self._owners] * len(self._of_bytes)
            + [np.arange(len(errors))] * len(self._of_words)
        )
        active = self.hashed
        gradient = np.zeros((n_features, errors.shape[1]), np.float32)
        gradient[active] = np.stack(
            [np.bincount(features, column[word_ids])[active] for column in errors.T],
            axis=1,
        )
        gradient[0], gradient[2**_FEATURE_BITS :] = 0, self._listed @ errors
        return gradient


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: a frequent-word lexicon and a column of feature weights per language, plus transition scores."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, vocabulary: pa.Array, word_ids: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return each word's language probabilities given its full text. `is_start` marks each text's first word."""
        emissions = _compute_potentials(
            WordFeatures(vocabulary, self.lexicons).scores(self.weights)
        ).take(word_ids, axis=0)
        forward, backward = forward_backward(
            emissions, is_start, np.exp(self.transitions)
        )
        return _normalize_rows(forward * emissions * backward)


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each word and label, excluding the word's own emission.

    Both are rescaled per word. `emissions` and `transitions` are potentials, not log-potentials.
    """
    is_end = np.append(is_start[1:], True)
    return (
        _pass_messages(emissions, is_start, transitions.T),
        _pass_messages(emissions[::-1], is_end[::-1], transitions)[::-1],
    )


def _pass_messages(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run message passing in one direction, vectorised so that long texts take no more steps than short ones.

    Words are split into chunks that are processed in parallel. Each chunk is then rerun from the previous
    chunk's final message until the initial messages converge, which matches the sequential recursion.
    The influence of the initial message decays quickly, so two passes are usually enough.
    """
    n_words, n_labels = emissions.shape
    padding = -n_words % _CHUNK_WORDS
    chunks = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _CHUNK_WORDS, n_labels
    )
    chunks = np.ascontiguousarray(chunks.transpose(1, 2, 0))
    reset_indices = [
        np.flatnonzero(mask)
        for mask in np.pad(is_start, (0, padding)).reshape(-1, _CHUNK_WORDS).T
    ]
    messages = np.empty_like(chunks)
    initial_messages = np.ones_like(chunks[0])
    for _ in range(chunks.shape[2]):
        message = initial_messages.copy()
        for step in range(min(n_words, _CHUNK_WORDS)):
            message[:, reset_indices[step]] = 1
            messages[step] = message
            message = transitions @ (message * chunks[step])
            message /= message.sum(axis=0)
        if np.allclose(message[:, :-1], initial_messages[:, 1:], rtol=1e-5, atol=0):
            break
        initial_messages[:, 1:] = message[:, :-1]
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]


def train(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray, languages: list[str]
) -> LanguageModel:
    """Train the CRF by maximising the conditional likelihood of labelled words with AdaGrad.

    The training texts are monolingual, so they are split into short segments and concatenated in
    random order. This lets the model see language switches and learn their transition costs.
    """
    lexicons = [
        _build_lexicon(vocabulary, word_ids[labels == label])
        for label in range(len(languages))
    ]
    weights = np.zeros((2**_FEATURE_BITS + len(languages), len(languages)), np.float32)
    model = LanguageModel(
        languages, lexicons, weights, np.zeros((len(languages),) * 2, np.float32)
    )
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(0)
    offsets = np.flatnonzero(
        np.concatenate(
            [[True], rng.random(len(word_ids) - 1) < 1 / _SEGMENT_WORDS, [True]]
        )
    )
    n_segments = len(offsets) - 1
    batch_size = min(len(offsets) - 1, _SEGMENTS_PER_STEP)
    n_steps = max(n_segments // batch_size, _MIN_STEPS)
    order = np.concatenate(
        [
            rng.permutation(n_segments)
            for _ in range(-(-n_steps * batch_size // n_segments))
        ]
    )
    # Skip features that never occur: their weights stay 0, and with many labels they would dominate the update cost.
    active_features = np.append(
        WordFeatures(vocabulary, []).hashed, np.arange(2**_FEATURE_BITS, len(weights))
    )
    param_groups = [
        (model.weights, active_features, _LEARNING_RATE),
        (model.transitions, slice(None), _TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.ones_like(params[rows]) for params, rows, _ in param_groups]
    for batch in order[: n_steps * batch_size].reshape(n_steps, -1):
        positions = ranges(offsets[batch], np.diff(offsets)[batch])
        gradients = compute_gradients(
            model, vocabulary, word_ids[positions], labels[positions]
        )
        for (params, rows, learning_rate), gradient, accumulator in zip(
            param_groups, gradients, accumulators
        ):
            gradient = gradient[rows] - _DECAY * params[rows]
            accumulator += gradient**2
            params[rows] += learning_rate * gradient / np.sqrt(accumulator)
    return model


def compute_gradients(
    model: LanguageModel, vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients (observed minus expected counts) for one labelled sequence."""
    unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
    features = WordFeatures(vocabulary.take(unique_ids), model.lexicons)
    transitions = np.exp(model.transitions)
    emissions = _compute_potentials(features.scores(model.weights))[word_ids]
    forward, backward = forward_backward(
        emissions, np.arange(len(word_ids)) == 0, transitions
    )
    observed = np.eye(len(model.languages), dtype=np.float32)[labels]
    errors = np.zeros((len(unique_ids), len(model.languages)), np.float32)
    np.add.at(
        errors, word_ids, observed - _normalize_rows(forward * emissions * backward)
    )
    left = (forward * emissions)[:-1]
    right = (emissions * backward)[1:]
    left /= ((left @ transitions) * right).sum(axis=1, keepdims=True)
    transition_gradient = observed[:-1].T @ observed[1:] - transitions * (
        left.T @ right
    )
    return features.gradient(errors, len(model.weights)), transition_gradient


def _build_lexicon(vocabulary: pa.Array, word_ids: np.ndarray) -> pa.Array:
    """Return the most frequent words, excluding any seen only once or twice so training can't assume full coverage."""
    counts = np.bincount(word_ids)
    top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return vocabulary.take(top_ids[counts[top_ids] > 2])


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Convert scores to potentials with a row maximum of 1, clipped from below so their products don't underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))
