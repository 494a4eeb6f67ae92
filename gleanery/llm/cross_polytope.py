"""Cross-polytope LSH, based on Andoni et al., "Practical and optimal LSH for angular distance" (2015).

A vector is randomly rotated and hashed to the nearest vertex of the cross-polytope: the index and sign of its
largest-magnitude component. The rotation is approximated by three rounds of sign flips and fast Hadamard transforms.
Each table concatenates several hashes into a bucket ID, and the second and third nearest vertices provide additional
buckets for multi-probe lookups.
"""

from dataclasses import dataclass, replace
from math import acos, ceil, log, pi, sqrt

import numpy as np

SKETCH_WORDS = 2
_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_VERTICES_PER_HASH = 3
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH tables with ``2 ** bucket_bits`` buckets each, for vectors zero-padded to ``width`` components."""

    width: int
    bucket_bits: int
    n_probes: int
    n_tables: int
    seed: int

    @classmethod
    def reaching(
        cls,
        recall: float,
        cosine: float,
        width: int,
        bucket_bits: int,
        n_probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Create an instance with enough tables that pairs at exactly this cosine collide with probability ``recall``.

        The collision probability depends only on the angle, so it is estimated for one table from random pairs
        rather than from real data.
        """
        single_table = cls(width, bucket_bits, n_probes, 1, seed)
        left, right = (
            single_table.buckets(vectors)[0]
            for vectors in sample_pairs_at_cosine(
                cosine, _CALIBRATION_PAIRS, width, seed
            )
        )
        collision_rate = ((left == right[0]) | (right == left[0])).any(axis=0).mean()
        collision_rate -= (
            2 * sqrt(collision_rate * (1 - collision_rate) / _CALIBRATION_PAIRS)
            + 1 / _CALIBRATION_PAIRS
        )
        if collision_rate <= 0:
            raise ValueError(
                f"buckets of {bucket_bits} bits are too fine for pairs at cosine {cosine}"
            )
        return replace(
            single_table, n_tables=ceil(log(1 - recall) / log(1 - collision_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs indexed by [table, probe, vector].

        The vector's primary bucket comes first, followed by those most likely to contain its neighbours. A pair only
        needs to collide in one of its two buckets, so probes with an ID below the primary bucket are masked with -1.
        """
        columns = self._columns(vectors)
        probes = np.stack(
            [self._probes(columns, table_id) for table_id in range(self.n_tables)]
        )
        return np.where(probes >= probes[:, :1], probes, -1)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the packed sign bits of rotated components, indexed by [word, vector].

        The fraction of bits that differ between two vectors is approximately their angle divided by pi.
        """
        columns = self._columns(vectors)
        signs = (
            self._rotated(columns, 0, word)[:64].T > 0 for word in range(SKETCH_WORDS)
        )
        return np.stack([np.packbits(bits.ravel()).view(np.int64) for bits in signs])

    def _probes(self, columns: np.ndarray, table_id: int) -> np.ndarray:
        """Return the buckets to probe in one table, ranked by the sum of squared gaps to the nearest vertices."""
        n_vectors = columns.shape[1]
        buckets = np.full((n_vectors, 1), table_id)
        losses = np.zeros((n_vectors, 1), np.float32)
        bits_per_hash = self.width.bit_length()
        for bit_offset in range(0, self.bucket_bits, bits_per_hash):
            # The last hash may use fewer components, and therefore have fewer vertices.
            n_bits = min(bits_per_hash, self.bucket_bits - bit_offset)
            vertices, gaps = _find_nearest_vertices(
                self._rotated(columns, table_id + 1, bit_offset)[: 1 << n_bits - 1].T
            )
            buckets = (buckets[:, :, None] << n_bits | vertices[:, None]).reshape(
                n_vectors, -1
            )
            losses = (losses[:, :, None] + gaps[:, None] ** 2).reshape(n_vectors, -1)
            top_indices = np.argsort(losses, axis=1, kind="stable")[:, : self.n_probes]
            buckets = np.take_along_axis(buckets, top_indices, 1)
            losses = np.take_along_axis(losses, top_indices, 1)
        return buckets.T

    def _columns(self, vectors: np.ndarray) -> np.ndarray:
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        return columns

    def _rotated(self, columns: np.ndarray, *seed_parts: int) -> np.ndarray:
        for signs in np.random.default_rng([self.seed, *seed_parts]).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns


def padded_width(dimension: int) -> int:
    """Return the power-of-two width that vectors of this dimension are padded to."""
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def max_sketch_distance(cosine: float) -> int:
    """Return the sketch Hamming distance that about 1 in 100,000 pairs at this cosine exceed."""
    n_bits = 64 * SKETCH_WORDS
    flip_prob = acos(cosine) / pi
    return ceil(n_bits * flip_prob + 4 * sqrt(n_bits * flip_prob * (1 - flip_prob))) + 2


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the orthonormal Walsh-Hadamard transform of each column, in log2(length) steps. Overwrites the input."""
    length = len(columns)
    buffer = np.empty_like(columns)
    for step in range(length.bit_length() - 1):
        halves = columns.reshape(1 << step, 2, -1)
        results = buffer.reshape(1 << step, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        columns, buffer = buffer, columns
    return np.multiply(columns, length**-0.5, out=columns)


def sample_pairs_at_cosine(
    cosine: float, n_pairs: int, dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices of random unit vectors whose corresponding rows have exactly this cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, n_pairs, dimension)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (orthogonal * base).sum(axis=1, keepdims=True)
    return base, cosine * base + sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def _find_nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest vertices and the gaps between their component magnitudes and the largest one."""
    magnitudes = np.abs(rotated, order="C")
    rows = np.arange(len(rotated))
    vertices, top_magnitudes = [], []
    for _ in range(min(_VERTICES_PER_HASH, rotated.shape[1])):
        max_indices = magnitudes.argmax(axis=1)
        vertices.append(2 * max_indices + (rotated[rows, max_indices] < 0))
        top_magnitudes.append(magnitudes[rows, max_indices])
        magnitudes[rows, max_indices] = -1
    return np.column_stack(vertices), top_magnitudes[0][:, None] - np.column_stack(
        top_magnitudes
    )
