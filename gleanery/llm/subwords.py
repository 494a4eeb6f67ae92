"""A fastText-style binary text classifier: mean-pooled subword embeddings followed by a linear layer and softmax.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). A text is represented as a bag of
the character n-grams of its words, including word boundaries. N-grams are hashed into a fixed-size embedding table,
so an out-of-vocabulary spelling still shares most of its vectors with the standard spelling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.ragged import (
    HASH_MULTIPLIER,
    flatten_to_bytes,
    lengths_to_offsets,
    normalize_words,
    segment_sums,
    chunk_texts,
)

_NGRAM_LENGTHS = range(4, 7)
_TABLE_BITS = 21
_CHUNK_BYTES = 2 << 20
# ASCII punctuation separates words, except for symbols commonly substituted for letters.
_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() or byte in b"@$*" else ord(" ")
    for byte in range(256)
)
# One word contributes little to the pooled mean, so the initial output weights must be large for it to affect the score.
_OUTPUT_SCALE = 60.0
_INITIAL_BIAS = (2.0, -2.0)
_LEARNING_RATES = (0.3, 1.0, 0.03)
_MOMENTUM, _STEP_DAMPING = 0.9, 1e-4


@dataclass(frozen=True)
class PoolingConfig:
    """Smoothing and term-frequency capping for mean pooling. `PLAIN_MEAN` disables both.

    ``padding`` zero vectors are added to every bag so that a spurious n-gram cannot dominate the mean of a short text.
    Each word's count is capped at 1 plus ``max_word_share`` times the text's word count, so that repeating a benign
    word cannot determine the prediction.
    """

    padding: float = 200
    max_word_share: float = 0.02


PLAIN_MEAN = PoolingConfig(padding=0, max_word_share=1)


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. ``embeddings[:, i]`` is the vector for table row ``rows[i]``; all other rows are zero."""

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    averaging: PoolingConfig = PoolingConfig()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text, or 0 for a text with no words."""
        # Mean pooling commutes with the output layer, so each embedding can be projected to a scalar up front.
        margins = np.zeros(1 << _TABLE_BITS)
        margins[self.rows] = (self.output[1] - self.output[0]) @ self.embeddings
        scores = []
        for bags in (
            NgramBags(chunk, self.averaging)
            for chunk in chunk_texts(texts, _CHUNK_BYTES)
        ):
            scores.append(_softmax(bags.average(margins), self.bias) * (bags.sizes > 0))
        return np.concatenate(scores)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int = 8,
    epochs: int = 100,
    l1_penalty: float = 0.002,
    averaging: PoolingConfig = PoolingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and output layer with Adam, using class-balanced cross-entropy loss.

    ``l1_penalty`` regularises the embeddings and is scaled down as the number of texts grows. It keeps uninformative
    n-grams at zero, so that a text's topic or language does not affect its score.
    """
    bags = NgramBags(texts, averaging)
    rows = bags.drop_unused_rows()
    sample_weights = 0.5 / np.bincount(labels)[labels]
    embeddings = np.zeros((embedding_dim, len(rows)), np.float32)
    output = (
        np.random.default_rng(0)
        .normal(0, _OUTPUT_SCALE / np.sqrt(embedding_dim), (2, embedding_dim))
        .astype(np.float32)
    )
    bias = np.array(_INITIAL_BIAS, np.float32)
    penalties = (l1_penalty / len(labels) ** 0.5, 0.0, 0.0)
    optimisers = list(
        map(_Adam, (embeddings, output, bias), _LEARNING_RATES, penalties)
    )
    signs = np.array([-1, 1], np.float32)
    for epoch in range(epochs):
        margin_weights = output[1] - output[0]
        errors = sample_weights * (
            _softmax(bags.average(margin_weights @ embeddings), bias) - labels
        )
        row_grads = bags.spread(errors).astype(np.float32)
        gradients = (
            np.outer(margin_weights, row_grads),
            np.outer(signs, embeddings @ row_grads),
            signs * errors.sum(),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient, pace=min(1.0, 2 - 2 * epoch / epochs))
    is_nonzero = embeddings.any(axis=0)
    return SubwordModel(
        rows[is_nonzero], embeddings[:, is_nonzero], output, bias, averaging
    )


class NgramBags:
    """A sparse linear map from embedding table rows to texts. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array, averaging: PoolingConfig = PoolingConfig()):
        normalized, space_positions, word_offsets = normalize_words(
            pc.utf8_lower(texts), _BYTE_TRANSLATION_TABLE
        )
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(space_positions) - 1,
            [None, *map(pa.py_buffer, (space_positions, normalized))],
        )
        encoded = words.dictionary_encode()
        text_keys = np.arange(len(texts) + 1) << 32
        text_word_keys = (
            np.repeat(text_keys[:-1], np.diff(word_offsets))
            | encoded.indices.to_numpy()
        )
        text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
        self._words = text_word_keys & 0xFFFFFFFF
        self._text_offsets = np.searchsorted(text_word_keys, text_keys)
        self._weights = np.minimum(
            counts,
            1 + averaging.max_word_share * np.diff(word_offsets)[text_word_keys >> 32],
        )
        self._rows, self._word_offsets = _hash_ngrams(
            flatten_to_bytes(encoded.dictionary)[0].tobytes().decode() + " "
        )
        self.sizes = segment_sums(
            np.diff(self._word_offsets)[self._words] * self._weights, self._text_offsets
        )
        self._divisors = np.maximum(self.sizes + averaging.padding, 1)

    def drop_unused_rows(self) -> np.ndarray:
        """Reindex the used table rows consecutively from 0 and return their original indices."""
        is_used = np.zeros(1 << _TABLE_BITS, bool)
        is_used[self._rows] = True
        self._rows = (np.cumsum(is_used) - 1)[self._rows]
        return np.flatnonzero(is_used)

    def average(self, row_values: np.ndarray) -> np.ndarray:
        """Return the mean over each bag, given one scalar per table row. Empty bags return 0."""
        word_sums = segment_sums(row_values[self._rows], self._word_offsets)
        return (
            segment_sums(word_sums[self._words] * self._weights, self._text_offsets)
            / self._divisors
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the table rows by applying the transpose of `average`."""
        text_word_grads = (
            np.repeat(text_grads / self._divisors, np.diff(self._text_offsets))
            * self._weights
        )
        word_grads = np.bincount(self._words, text_word_grads)
        return np.bincount(
            self._rows, np.repeat(word_grads, np.diff(self._word_offsets))
        )


class _Adam:
    """Adam optimiser that updates ``values`` in place, then applies ``l1_penalty`` by soft thresholding."""

    def __init__(self, values: np.ndarray, learning_rate: float, l1_penalty: float):
        self.values = values
        self.rate = learning_rate
        self.penalty = l1_penalty
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.weight = 0.0

    def step(self, gradient: np.ndarray, pace: float) -> None:
        self.weight = _MOMENTUM * self.weight + 1
        self.mean += (gradient - self.mean) / self.weight
        self.square += (gradient * gradient - self.square) / self.weight
        step_sizes = pace * self.rate / (np.sqrt(self.square) + _STEP_DAMPING)
        self.values -= step_sizes * self.mean
        self.values -= np.clip(
            self.values, -step_sizes * self.penalty, step_sizes * self.penalty
        )


def _softmax(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the class 1 probability of a two-class softmax, which depends only on the difference of the logits."""
    return 0.5 + 0.5 * np.tanh((margins + (bias[1] - bias[0])) / 2)


def _hash_ngrams(normalized_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of words delimited by single spaces, returning their table rows and the per-word offsets."""
    code_points = np.frombuffer(normalized_text.encode("utf-32-le"), "<u4")
    space_positions = np.flatnonzero(code_points == ord(" "))
    max_lengths = np.repeat(
        space_positions[1:] + 1, np.diff(space_positions)
    ) - np.arange(len(code_points) - 1)
    padded = np.append(code_points, np.zeros(max(_NGRAM_LENGTHS), code_points.dtype))
    hashes = np.zeros(len(max_lengths), np.uint64)
    rows = []
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes = (hashes + padded[length - 1 :][: len(max_lengths)]) * HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            rows.append((hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int32))
    is_within_word = max_lengths[:, None] >= np.array(_NGRAM_LENGTHS)
    return (
        np.column_stack(rows)[is_within_word],
        lengths_to_offsets(is_within_word.sum(axis=1))[space_positions],
    )
