"""Ragged arrays for text processing in tasks: variable-length sequences stored as a flat NumPy array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (the odd number nearest to 2**64 / golden ratio); mixes all input bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` to limit task memory. Individual texts are never split."""
    _, offsets = flatten_to_bytes(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def normalize_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the words of all texts, with a single space before, between and after them.

    ``translation_table`` is applied to each byte and must map word separators to a space. Returns the bytes, the
    positions of the spaces (word ``i`` follows space ``i``), and the offsets of the texts, measured in words.
    """
    data, offsets = flatten_to_bytes(texts)
    space = ord(" ")
    data = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        offsets,
        space,
    )
    keep_mask = data != space
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    keep_mask[word_ends] = keep_mask[0] = True
    normalized = data[keep_mask]
    word_offsets = np.searchsorted(
        word_ends, offsets + np.arange(len(offsets)), side="right"
    )
    return normalized, np.flatnonzero(normalized == space), word_offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    result = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return result
