"""Multi-pattern search based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).

A window the length of the shortest pattern slides over the text. Its last block of bytes indexes a shift table that
gives how far it can advance without missing a match. When the shift is zero, the hashes of the window's first and
last blocks select a bucket of patterns to compare with the text. The search is vectorized with NumPy by advancing
many windows at once, each over its own segment of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gleanery.llm.ragged import HASH_MULTIPLIER, flatten_to_bytes

_SEGMENT_LENGTH = 512
_MAX_WINDOW = 64
# Group patterns by similar length so that one short pattern does not limit every shift.
_LENGTH_CLASSES = (8, 16, 32)


class PatternSet:
    """Non-empty byte patterns, indexed for searching."""

    def __init__(self, patterns: pa.Array):
        data, self._offsets = flatten_to_bytes(patterns)
        self._data = data.tobytes()
        length_classes = np.digitize(np.diff(self._offsets), _LENGTH_CLASSES)
        blocks = _sliding_blocks(self._data)
        self._tables = [
            _SearchTables(
                blocks, self._offsets, np.flatnonzero(length_classes == class_id)
            )
            for class_id in np.unique(length_classes)
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, pattern index) for every match, including overlapping ones, in no particular order."""
        blocks = _sliding_blocks(text)
        for tables in self._tables:
            bucket_cache = {}
            for start, bucket_start, bucket_end in tables.candidates(blocks):
                if bucket_start not in bucket_cache:
                    bucket_cache[bucket_start] = self._by_length(
                        tables.members[bucket_start:bucket_end]
                    )
                for length, patterns in bucket_cache[bucket_start].items():
                    for pattern_id in patterns.get(text[start : start + length], ()):
                        yield start, start + length, pattern_id

    def _by_length(self, bucket: np.ndarray) -> dict[int, dict[bytes, list[int]]]:
        """Index a bucket for one lookup per pattern length, since patterns from the same template share a bucket."""
        patterns_by_length = {}
        for pattern_id in bucket.tolist():
            pattern = self._data[
                self._offsets[pattern_id] : self._offsets[pattern_id + 1]
            ]
            patterns_by_length.setdefault(len(pattern), {}).setdefault(
                pattern, []
            ).append(pattern_id)
        return patterns_by_length


class _SearchTables:
    """The shift table and hash buckets for the patterns in ``pattern_ids``."""

    def __init__(
        self, blocks: np.ndarray, offsets: np.ndarray, pattern_ids: np.ndarray
    ):
        starts = offsets[pattern_ids]
        self.window = min(int(np.diff(offsets)[pattern_ids].min()), _MAX_WINDOW)
        block_length = min(8, self.window, self.window // 2 + 2)
        self.last_block = self.window - block_length
        self.block_mask = np.uint64((1 << 8 * block_length) - 1)
        self.table_bits = min(
            max((8 * len(pattern_ids) * (self.last_block + 1)).bit_length(), 16), 25
        )
        self.shifts = np.full(1 << self.table_bits, self.last_block + 1, np.uint8)
        for position in range(self.last_block + 1):
            self.shifts[self._hash(blocks[starts + position])] = (
                self.last_block - position
            )
        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = pattern_ids[order]

    def candidates(self, blocks: np.ndarray) -> Iterator[list[int]]:
        """Yield each candidate match position with the bounds of its bucket in ``members``."""
        n_positions = len(blocks) - self.window + 1
        cursors = np.arange(0, n_positions, _SEGMENT_LENGTH)
        ends = np.minimum(cursors + _SEGMENT_LENGTH, n_positions)
        while len(cursors):
            shifts = self.shifts[self._hash(blocks[cursors + self.last_block])]
            candidates = cursors[shifts == 0]
            keys = self._bucket_keys(blocks, candidates)
            bucket_starts = np.searchsorted(self.keys, keys)
            bucket_ends = np.searchsorted(self.keys, keys, side="right")
            yield from np.column_stack([candidates, bucket_starts, bucket_ends])[
                bucket_ends > bucket_starts
            ].tolist()
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            (blocks & self.block_mask) * HASH_MULTIPLIER
            >> np.uint64(64 - self.table_bits)
        ).view(np.int64)

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(
            blocks[starts + self.last_block]
        ) << self.table_bits | self._hash(blocks[starts])


def _sliding_blocks(text: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
