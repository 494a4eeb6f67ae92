"""Find 64-bit fingerprints within a given Hamming distance using the generalised pigeonhole principle.

Based on Qin et al., "GPH: similarity search in Hamming space" (2018). Split the bits into ``m`` parts and give each
a threshold of at least -1, so that the thresholds sum to ``distance - m + 1``. Any fingerprint within the distance is
then within the threshold in at least one part. Thresholds are allocated per fingerprint to minimise cost, which
avoids probing parts where its value falls in a hot bucket. The allocation affects performance only, not the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gleanery.llm.components import EDGE_SCHEMA, build_edge_batch, contract_to_stars
from gleanery.operators.keyed import skew_join
from gleanery.sources.folders import scratch_table

# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 300
_HISTOGRAM_BITS = 13
_ROWS_AT_ONCE, _PROBES_AT_ONCE = 2048, 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges (high, low) that form the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must be a materialised table with distinct values in the ``fingerprint`` column. ``n_parts``
    defaults to the value with the lowest expected cost for the row count. A bucket with more than ``tile_size``
    entries or probes is split into a grid of tiles to distribute it across tasks, and each tile returns a spanning
    forest instead of all matching pairs.
    """
    if not 0 <= distance < 64 or not 2 <= (n_parts or 2) <= 64:
        raise ValueError("expected a distance of 0 to 63 bits, and 2 to 64 parts")
    fingerprints = fingerprints.select("fingerprint")
    layout = fit_layout(fingerprints, distance, n_parts)
    bucket_keys = ["part", "value"]
    bucketed_df = fingerprints.mapInArrow(
        layout.visits, "part int, value bigint, is_probe boolean, fingerprint bigint"
    )
    grid_sizes_df = bucketed_df.groupBy(*bucket_keys).agg(
        expr(f"ceil(count_if(is_probe) / {tile_size}) AS n_rows"),
        expr(f"ceil(count_if(NOT is_probe) / {tile_size}) AS n_columns"),
    )
    hot_buckets_df = scratch_table(
        grid_sizes_df.filter("greatest(n_rows, n_columns) > 1")
    )
    with_grid_df = (
        skew_join(bucketed_df, hot_buckets_df, bucket_keys)
        .fillna(1, ["n_rows", "n_columns"])
        .filter("least(n_rows, n_columns) > 0")
    )
    row_expr, column_expr = (
        f"pmod(xxhash64(fingerprint), {count_col})"
        for count_col in ("n_rows", "n_columns")
    )
    tile_ids_expr = f"""IF(is_probe, transform(sequence(0, n_columns - 1), c -> {row_expr} * n_columns + c),
                             transform(sequence(0, n_rows - 1), r -> r * n_columns + {column_expr}))"""
    candidates_df = (
        with_grid_df.selectExpr(
            *bucket_keys, "is_probe", "fingerprint", f"explode({tile_ids_expr}) AS tile"
        )
        .groupBy(*bucket_keys, "tile")
        .agg(
            expr("collect_list(fingerprint) FILTER (WHERE is_probe) AS probes"),
            expr("collect_list(fingerprint) FILTER (WHERE NOT is_probe) AS entries"),
        )
        .filter("array_max(probes) > array_min(entries)")
    )
    return candidates_df.select("probes", "entries").mapInArrow(
        lambda batches: _verify_candidates(batches, distance), EDGE_SCHEMA
    )


@dataclass(frozen=True)
class Layout:
    """The assignment of bits to parts, and the statistics used to estimate candidate counts.

    Each part is split into pieces narrow enough for a histogram. For each piece, ``shares[value, d]`` is the
    fraction of fingerprints whose piece is at Hamming distance ``d`` from that value.
    """

    distance: int
    n_fingerprints: int
    pieces: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost of probing and candidate verification, indexed by [part, fingerprint, threshold + 1]."""
        costs = np.zeros((len(self.pieces), len(fingerprints), self.distance + 2))
        for part, (pieces, tables) in enumerate(zip(self.pieces, self.shares)):
            part_pmf, *remaining_pmfs = (
                table[_extract_bits(fingerprints, piece)]
                for piece, table in zip(pieces, tables)
            )
            # Assume the pieces of a part are independent, so their distance distributions can be convolved.
            for piece_pmf in remaining_pmfs:
                convolved = [
                    (part_pmf[:, : d + 1] * piece_pmf[:, d::-1]).sum(axis=1)
                    for d in range(self.distance + 1)
                ]
                part_pmf = np.column_stack(convolved)
            probe_counts = _hamming_ball_sizes(sum(map(len, pieces)), self.distance)
            costs[part, :, 1:] = (
                self.n_fingerprints * part_pmf.cumsum(axis=1)
                + _PROBE_COST * probe_counts
            )
        return costs

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint and part, yield an index entry and a probe for every bucket within the threshold."""
        for fingerprints in _iter_fingerprint_chunks(batches):
            thresholds = allocate_thresholds(self.costs(fingerprints))
            for part, pieces in enumerate(self.pieces):
                bit_masks = np.int64(1) << np.concatenate(pieces)
                part_mask = np.bitwise_or.reduce(bit_masks)
                yield _build_bucket_batch(
                    part, fingerprints & part_mask, False, fingerprints
                )
                for radius in range(thresholds[part].max() + 1):
                    flip_masks = np.array(
                        [
                            sum(subset)
                            for subset in combinations(bit_masks.tolist(), radius)
                        ],
                        np.int64,
                    )
                    queries = fingerprints[thresholds[part] >= radius]
                    chunk_size = ceil(_PROBES_AT_ONCE / max(len(flip_masks), 1))
                    for chunk in np.split(
                        queries, range(chunk_size, len(queries), chunk_size)
                    ):
                        yield _build_bucket_batch(
                            part,
                            (chunk[:, None] & part_mask ^ flip_masks).ravel(),
                            True,
                            chunk.repeat(len(flip_masks)),
                        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimise `Layout.costs`, indexed by [part, fingerprint].

    Uses dynamic programming over the parts. A part with threshold ``t`` consumes ``t + 1`` units of a budget of
    ``distance + 1``, which must be fully allocated.
    """
    n_parts, n_rows, n_choices = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        candidate_costs = [
            min_costs[:, budget::-1] + part_costs[:, : budget + 1]
            for budget in range(n_choices)
        ]
        backpointers.append(
            np.column_stack([cost.argmin(axis=1) for cost in candidate_costs])
        )
        min_costs = np.column_stack([cost.min(axis=1) for cost in candidate_costs])
    allocation = np.full((n_parts, n_rows), n_choices - 1)
    for part in range(n_parts - 1, 0, -1):
        allocation[part] = backpointers[part - 1][np.arange(n_rows), allocation[0]]
        allocation[0] -= allocation[part]
    return allocation - 1


def fit_layout(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> Layout:
    """Group bits by correlation and compute a value histogram for each piece, using all fingerprints for both."""
    n_fingerprints = max(fingerprints.count(), 1)
    cooccurrence = (
        _aggregate_counts(fingerprints, _count_bit_pairs, 64 * 64).reshape(64, 64)
        / n_fingerprints
    )
    parts = group_bits(
        cooccurrence, n_parts or _choose_part_count(n_fingerprints, distance)
    )
    pieces = [np.array_split(part, ceil(len(part) / _HISTOGRAM_BITS)) for part in parts]
    all_pieces = [piece for part in pieces for piece in part]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                np.bincount(
                    _extract_bits(values, piece), minlength=1 << _HISTOGRAM_BITS
                )
                for piece in all_pieces
            ]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints, compute_histograms, len(all_pieces) << _HISTOGRAM_BITS
        ).reshape(len(all_pieces), -1)
    )
    distance_pmfs = [
        [_count_by_distance(next(histograms) / n_fingerprints, distance) for _ in part]
        for part in pieces
    ]
    return Layout(distance, n_fingerprints, pieces, distance_pmfs)


def group_bits(cooccurrence: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Split the bits into parts of near-equal width, greedily grouping the most correlated unassigned bits.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated bits confines
    skew to a few parts, which fingerprints in hot buckets can then skip.
    """
    means = cooccurrence.diagonal()
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = (
        np.abs(cooccurrence - np.outer(means, means))
        / np.outer(std_devs, std_devs)
        * (1 - np.eye(64))
    )
    unassigned, parts = list(range(64)), []
    for width in _part_widths(n_parts):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def _choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Wider parts need more probes but produce fewer false-positive candidates, which pays off in a larger corpus.
    """

    def estimate_cost(n_parts: int) -> float:
        costs = np.zeros((n_parts, 1, distance + 2))
        for part, width in enumerate(_part_widths(n_parts)):
            costs[part, 0, 1:] = _hamming_ball_sizes(width, distance) * (
                _PROBE_COST + n_fingerprints / 2**width
            )
        return (
            costs[np.arange(n_parts), 0, allocate_thresholds(costs)[:, 0] + 1].sum()
            + _PROBE_COST * n_parts
        )

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def _part_widths(n_parts: int) -> list[int]:
    return [len(range(part, 64, n_parts)) for part in range(n_parts)]


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(comb(width, radius)) for radius in range(distance + 1)])


def _count_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    table = np.zeros((len(histogram), distance + 1), np.float32)
    table[:, 0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(table)) ^ 1 << bit, :-1]
    return table


def _extract_bits(fingerprints: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> bit_positions & 1) @ (
        1 << np.arange(len(bit_positions))
    )


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(64) & 1).astype(np.float32)
    return (bits.T @ bits).astype(np.int64).ravel()


def _aggregate_counts(fingerprints: DataFrame, count_fn, n_cells: int) -> np.ndarray:
    """Apply ``count_fn`` to each chunk of fingerprints and sum the resulting arrays of ``n_cells`` counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(count_fn, _iter_fingerprint_chunks(batches)),
            np.zeros(n_cells, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cell_totals = (
        fingerprints.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), n_cells)


def _iter_fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch["fingerprint"].slice(start, _ROWS_AT_ONCE).to_numpy()


def _build_bucket_batch(
    part: int, values: np.ndarray, is_probe: bool, fingerprints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(values), part, np.int32),
        values,
        np.full(len(values), is_probe),
        fingerprints,
    ]
    return pa.record_batch(columns, ["part", "value", "is_probe", "fingerprint"])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for probes, entries in zip(
            _iter_list_values(batch["probes"]), _iter_list_values(batch["entries"])
        ):
            hamming_distances = np.bitwise_count(
                (probes[:, None] ^ entries).view(np.uint64)
            )
            # Each matching pair is found in both directions, so keep only the one where the probe is larger.
            probe_indices, entry_indices = np.nonzero(
                (hamming_distances <= distance) & (probes[:, None] > entries)
            )
            if len(probe_indices):
                forests.append(
                    contract_to_stars(
                        np.stack([probes[probe_indices], entries[entry_indices]])
                    )
                )
        yield build_edge_batch(forests)


def _iter_list_values(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    return (values[start:end] for start, end in pairwise(column.offsets.to_pylist()))
