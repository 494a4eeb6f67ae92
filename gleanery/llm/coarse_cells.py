"""Partition a vector space into k-means cells, and lay the cells out in tiles that each fit in one task."""

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, floor, from_json, lit, pmod, xxhash64

_N_STEPS = 6
_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Cells:
    """A coarse quantizer that assigns each vector to its nearest centroid. Centroids are relative to ``origin``."""

    origin: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, origin: np.ndarray, n_cells: int, seed: int
    ) -> "Cells":
        """Fit between one and ``n_cells`` cells with k-means, even if the sample is empty.

        The sample is deduplicated first, so duplicate vectors do not waste centroids.
        """
        points = np.unique(np.vstack([origin, sample]), axis=0)
        cells = cls(
            origin, np.random.default_rng(seed).permutation(points)[:n_cells] - origin
        )
        for _ in range(_N_STEPS):
            _, assignments, sizes = np.unique(
                cells.nearest(points), return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(sizes), len(origin)))
            np.add.at(sums, assignments, points - origin)
            cells = cls(origin, sums / sizes[:, None])
        return cells

    def __len__(self) -> int:
        return len(self.centroids)

    def distances(
        self, vectors: np.ndarray, cell_ids: list[int] | slice = slice(None)
    ) -> np.ndarray:
        """Return squared distances to the centroids, minus a per-vector constant, indexed by [vector, cell]."""
        centroids = self.centroids[cell_ids]
        return (centroids**2).sum(axis=1) - 2 * (vectors - self.origin) @ centroids.T

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            vectors, ceil(len(vectors) * len(self) / _DISTANCES_PER_BATCH)
        )
        return np.concatenate(
            [self.distances(batch).argmin(axis=1) for batch in batches]
        ).astype(np.int32)

    def probes(
        self, vectors: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a [vector, cell] mask of the ``n_probes`` nearest cells, and each vector's `distances` threshold.

        The threshold is halfway between the last included and first excluded cell, so rounding errors elsewhere
        cannot drop a probe.
        """
        distances = self.distances(vectors)
        sorted_distances = np.pad(
            np.sort(distances, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        thresholds = sorted_distances[:, n_probes - 1 : n_probes + 1].mean(axis=1)
        return ~(distances > thresholds[:, None]), thresholds


@dataclass(frozen=True)
class TileLayout:
    """Cells of the given ``sizes``, concatenated and split into tiles of ``n_rows``. Large cells span many tiles."""

    sizes: np.ndarray
    n_rows: int

    def of_row(self) -> Column:
        """Return the tile ID for a row, hashing its ``row_id`` to get an offset within its ``cell``."""
        start, size = (
            from_json(lit(str(values.tolist())), "array<bigint>")[col("cell")]
            for values in (self.sizes.cumsum() - self.sizes, self.sizes)
        )
        return floor((start + pmod(xxhash64("row_id"), size)) / self.n_rows)

    def visits(self, is_probed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, tile) pairs where the tile overlaps a cell that the query probes."""
        ends = self.sizes.cumsum()
        first_tiles = (ends - self.sizes) // self.n_rows
        last_tiles = (ends - 1) // self.n_rows
        query_ids, cell_ids = np.nonzero(is_probed & (self.sizes > 0))
        starts = first_tiles[cell_ids]
        starts[1:] += (query_ids[1:] == query_ids[:-1]) & (
            starts[1:] == last_tiles[cell_ids[:-1]]
        )
        counts = last_tiles[cell_ids] - starts + 1
        return query_ids.repeat(counts), np.arange(counts.sum()) + (
            starts + counts - counts.cumsum()
        ).repeat(counts)
