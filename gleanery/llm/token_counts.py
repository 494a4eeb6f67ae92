"""Count byte-level BPE tokens using vectorized, rank-ordered merging.

Each task splits a batch of texts into pre-tokens and stores the distinct ones in a ragged array of symbols. Each
iteration merges the lowest-ranked pair of every sequence at once. A sequence is finished when it has no mergeable
pair, and its remaining symbols are its tokens. Token lists are never materialized, and no shuffle is needed.

A long run without spaces can contain thousands of distinct ranks. To avoid one iteration per rank, long sequences
also merge pairs that rank lowest within the window an earlier merge could affect, which yields the same tokens.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import pre_tokenizers

from gleanery.llm.ragged import (
    flatten_to_bytes,
    lengths_to_offsets,
    segment_sums,
    chunk_texts,
)
from gleanery.llm.text import null_to_empty

_CHUNK_BYTES = 2 << 20
_LONG_SEQUENCE_THRESHOLD = 64
_NO_RANK = np.iinfo(np.int32).max
_UNKNOWN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
# Suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, using a byte-level BPE ``tokenizers`` file.

    No special tokens, padding or truncation are applied. A special token in the text counts as one token. The file is
    read on the driver and shipped with the tasks. Any other tokenizer type raises `ValueError`.

    Null and empty texts have zero tokens. Duplicate rows are counted independently. Empty input gives empty output.
    """
    merge_table = MergeTable(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    @arrow_udf("bigint")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer = PreTokenizer()
        for texts in batches:
            counts = [
                _count_chunk_tokens(chunk, pre_tokenizer, merge_table)
                for chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn(
        "n_tokens", token_counts(make_valid_utf8(null_to_empty(text)))
    )


class MergeTable:
    """BPE merge rules stored as sorted arrays for vectorized merging of many sequences."""

    def __init__(self, tokenizer: dict):
        _require_byte_level(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self.special_strings = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._byte_symbols = np.array(
            [vocab[char] for char in _byte_characters()], np.int32
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        self._reaches = np.fromiter(_reaches(pairs), np.int32)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def surviving_symbols(self, sequences: pa.Array) -> np.ndarray:
        """Return the number of symbols left in each non-empty byte string after applying all merges."""
        data, offsets = flatten_to_bytes(sequences)
        symbols = self._byte_symbols[data]
        lengths = np.diff(offsets)
        sequence_ids = np.arange(len(sequences))
        counts = lengths.copy()
        # Each symbol stores the rank of the pair it starts. Only pairs adjacent to a merge are looked up again.
        ranks = np.empty(len(symbols), np.int32)
        stale_positions = np.arange(len(symbols) - 1)
        while len(sequence_ids):
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != _NO_RANK
            keep_mask = np.repeat(is_active, lengths)
            merge_mask = keep_mask & (ranks == np.repeat(min_ranks, lengths))
            if (is_long := lengths > _LONG_SEQUENCE_THRESHOLD).any():
                candidates = np.flatnonzero(
                    np.repeat(is_long, lengths) & (ranks != _NO_RANK) & ~merge_mask
                )
                merge_mask[self._unrivalled(ranks, candidates)] = True
            merge_positions = _drop_overlapping_pairs(np.flatnonzero(merge_mask))
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
            counts[sequence_ids] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.flatnonzero(is_stale[keep_mask][:-1])
            sequence_ids = sequence_ids[is_active]
            lengths = lengths[is_active]
            offsets = lengths_to_offsets(lengths)
        return counts

    def _unrivalled(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the positions of pairs that rank lowest within their conflict radius. Ties go to the leftmost."""
        local_minima, distance = [positions[:0]], 0
        while len(positions):
            distance += 1
            rank, left_rank, right_rank = (
                ranks.take(positions + shift, mode="clip")
                for shift in (0, -distance, distance)
            )
            is_minimum = (rank < left_rank) & (rank <= right_rank)
            is_fully_checked = self._reaches[rank] <= distance
            local_minima.append(positions[is_minimum & is_fully_checked])
            positions = positions[is_minimum & ~is_fully_checked]
        return np.concatenate(local_minima)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


class PreTokenizer:
    """Byte-level pre-tokenizer that emits contractions and runs of one character class, with any leading space."""

    def __init__(self):
        self._kinds = np.zeros(0x110000, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the offset of each text into that array."""
        data, offsets = flatten_to_bytes(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        starts = char_offsets[self._starts(code_points, is_text_boundary)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts) - 1,
            [None, *map(pa.py_buffer, (starts, data))],
        )
        return pre_tokens, np.searchsorted(starts, offsets)

    def _starts(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_start = is_text_boundary.copy()
        is_class_change = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[
            1:-1
        ]
        is_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        is_start[:-2] |= is_class_change & (char_classes[:-1] == _WHITE)
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with cached ``tokenizers`` lookups, as its Unicode version may differ from Python's."""
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
        for code in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _WHITE)
        return self._kinds[code_points]


def _count_chunk_tokens(
    texts: pa.Array, pre_tokenizer: PreTokenizer, merge_table: MergeTable
) -> np.ndarray:
    segments = texts
    segment_offsets = np.arange(len(texts) + 1)
    if merge_table.special_strings:
        parts = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, merge_table.special_strings))
        )
        segments = parts.flatten()
        segment_offsets = parts.offsets.to_numpy()
    pre_tokens, pre_token_offsets = pre_tokenizer.split(segments)
    encoded = pre_tokens.dictionary_encode()
    counts = merge_table.surviving_symbols(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    return (
        segment_sums(counts, pre_token_offsets[segment_offsets])
        + np.diff(segment_offsets)
        - 1
    )


def _reaches(pairs: list[list[str]]) -> Iterator[int]:
    """Yield each merge's conflict radius: the longest neighbour, in bytes, that could consume either symbol first."""
    max_left_length = defaultdict(int)
    max_right_length = defaultdict(int)
    for left, right in pairs:
        max_left_length[right] = max(max_left_length[right], len(left))
        max_right_length[left] = max(max_right_length[left], len(right))
        yield max(max_left_length[left], max_right_length[right])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs such as ``aaaa``, starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    return positions[
        (positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))) % 2
        == 0
    ]


def _byte_characters() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest sequentially from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _require_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in tokenizer["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "expected a plain byte-level BPE tokenizer, without normaliser, prefixes or suffixes"
        )
