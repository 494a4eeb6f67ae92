"""Approximate nearest neighbour search using randomly rotated one-bit codes.

Based on Gao and Long, "RaBitQ" (2024). Each vector is centred, normalised and randomly rotated, and the sign bits
form its code. Together with two correction factors (the distance from the centre and the cosine between the vector
and its code), the code gives an unbiased inner product estimate and an error bound. Exact distances are computed
only for candidates that the bound cannot prune.

Codes stay bit-packed: queries are quantised to four bits per component and compared using XOR and popcount. Each
query probes only its nearest `Cells`, and the number of probes is calibrated against a brute-force search.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from gleanery.llm.coarse_cells import Cells, TileLayout
from gleanery.llm.frames import materialize_with_row_ids
from gleanery.operators.keyed import top_n_per_key
from gleanery.operators.tables import get_shuffle_partitions
from gleanery.sources.folders import Folder, generate_temp_path

_VECTOR_SCHEMA = "vec_id bigint, dimension int, vector array<double>"
_PROBE_SCHEMA = "row_id bigint, own_row bigint, vec_id bigint, vector array<double>, reach double, tile bigint"
_CALIBRATION_SCHEMA = "trial bigint, cell int, distance double"
_CANDIDATE_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score double"
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PAIRS_PER_BATCH = 1 << 20
_INITIAL_CANDIDATES = 4
_BYTES_PER_ROW = 512
_MIN_CELL_ROWS = 256
_SAMPLES_PER_CELL = 32
_QUERY_BITS = 4
_MAX_QUERY_LEVEL = (1 << _QUERY_BITS) - 1
# Cosines are estimated in single precision.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantiser:
    """Centre and rotation matrix for vectors of a given dimension. Rotating into more dimensions gives longer codes."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantiser":
        n_bits = 64 * ceil(max(min_bits, len(centre)) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, basis.T.astype(np.float32))

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, normalised and rotated vectors, and their original distances from the centre."""
        centred = vectors - self.centre
        radii = np.linalg.norm(centred, axis=1)
        return (centred / np.where(radii > 0, radii, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, radii

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits and both correction factors."""
        directions, radii = self.rotate(vectors)
        alignments = np.abs(directions).sum(axis=1) / sqrt(directions.shape[1])
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(radii > 0, alignments, 1).astype(np.float32),
        )


def encode_bit_planes(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise rotated queries, returning packed bit planes [query, bit, word] and each query's step size."""
    step_sizes = 2 * np.abs(directions).max(axis=1, keepdims=True) / _MAX_QUERY_LEVEL
    levels = np.rint(
        directions / np.where(step_sizes > 0, step_sizes, 1) + _MAX_QUERY_LEVEL / 2
    ).astype(np.uint8)
    bits = levels[:, None] >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
    return np.packbits(bits, axis=2).view(np.uint64), step_sizes


def packed_inner_products(
    planes: np.ndarray, step_sizes: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return inner products [query, row] of `encode_bit_planes` output and codes [word, row] scaled to unit length."""
    weighted_hamming = np.zeros((len(planes), codes.shape[1]), np.int32)
    for bit in reversed(range(_QUERY_BITS)):
        weighted_hamming *= 2
        for word_idx, code_words in enumerate(codes):
            weighted_hamming += np.bitwise_count(
                planes[:, bit, word_idx, None] ^ code_words
            )
    n_bits = 64 * len(codes)
    return (_MAX_QUERY_LEVEL * n_bits / 2 - weighted_hamming.astype(np.float32)) * (
        step_sizes / sqrt(n_bits)
    )


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table of all valid vectors with their cell assignments and codes; see `build_index`.

    A search shuffles the rows once, into tiles of up to roughly ``block_bytes``, and routes each query to the tiles
    of the cells it probes. Each task keeps one tile in memory at a time and streams its queries.

    All queries probe the same number of cells: the minimum that achieves the target ``recall`` on ``n_trials``
    hash-sampled queries, measured against a brute-force search. Clustered vectors need few cells, while unstructured
    vectors need most of them. A ``recall`` of 1 scans all codes. ``confidence`` is the width of the error bound in
    standard deviations; a wider bound reranks more vectors and misses fewer.

    Results are (query_id, rank, vec_id, score), where the score is the exact Euclidean distance in double precision
    and ties are broken by the smaller ``vec_id``. A query is compared only with vectors of the same dimension, and
    returns all of them if there are fewer than ``k``. Duplicate rows count separately, as queries and as neighbours.
    """

    table: DataFrame
    quantisers: Mapping[int, Quantiser]
    cells: Mapping[int, Cells]
    block_bytes: int
    confidence: float
    recall: float
    n_trials: int

    def neighbours(self, query_filter: Column, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbours, excluding itself, of each indexed row matching a ``vec_id`` filter."""
        return self._search(
            self.table.filter(query_filter).withColumn("own_row", col("row_id")), k
        )

    def search(
        self, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return the ``k`` nearest indexed rows for each valid row of ``queries``."""
        return self._search(
            materialize_with_row_ids(
                _filter_valid_vectors(queries, key, vector)
            ).withColumn("own_row", expr("-1L")),
            k,
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        path = generate_temp_path(spark, "neighbours")
        Folder(spark, path).make(".")
        for (dimension,) in queries.select("dimension").distinct().collect():
            if dimension in self.quantisers:
                candidates = self._probe(
                    queries.filter(col("dimension") == dimension), dimension, k
                )
                nearest = top_n_per_key(
                    candidates, ["query_row"], ["score", "vec_id"], k, "rank"
                )
                nearest.drop("query_row").write.parquet(path, mode="append")
        return spark.read.schema(_NEIGHBOUR_SCHEMA).parquet(path)

    def _probe(self, queries: DataFrame, dimension: int, k: int) -> DataFrame:
        """Return each query's ``k`` nearest rows from every tile it probes."""
        rows = self.table.filter(col("dimension") == dimension)
        cells = self.cells[dimension]
        counts = dict(rows.groupBy("cell").count().collect())
        sizes = np.array([counts.get(cell, 0) for cell in range(len(cells))])
        n_tasks = get_shuffle_partitions(rows)
        tiles = TileLayout(
            sizes,
            ceil(
                min(
                    self.block_bytes / (8 * dimension + _BYTES_PER_ROW),
                    sizes.sum() / n_tasks,
                )
            ),
        )
        # Probe enough cells that even the smallest ones together contain k rows besides the query itself.
        min_probes = min(
            int(np.searchsorted(np.sort(sizes).cumsum(), k + 1)) + 1, len(cells)
        )
        route = partial(
            _route_queries,
            cells,
            tiles,
            max(min_probes, self.probes_needed(queries, dimension, k)),
        )
        routed_queries = queries.select(
            "row_id", "own_row", "vec_id", "vector"
        ).mapInArrow(route, _PROBE_SCHEMA)
        combined = rows.withColumn("tile", tiles.of_row()).unionByName(
            routed_queries, allowMissingColumns=True
        )
        # Sort each tile's indexed rows (even part number) directly before its queries (the next odd number).
        sort_key = expr("2 * tile + int(isnull(cell)) AS part")
        partitioned = combined.repartitionById(n_tasks, expr("int(tile)")).select(
            "*", sort_key
        )
        scan = partial(
            _scan_tiles, self.quantisers[dimension], cells, k, self.confidence
        )
        return partitioned.sortWithinPartitions("part").mapInArrow(
            scan, _CANDIDATE_SCHEMA
        )

    def probes_needed(self, queries: DataFrame, dimension: int, k: int) -> int:
        """Estimate how many cells queries (vec_id, vector, own_row) of a dimension must probe for the target recall."""
        cells = self.cells[dimension]
        if self.recall >= 1 or len(cells) == 1:
            return len(cells)
        sampled_queries = queries.orderBy(xxhash64("vec_id", "vector")).limit(
            self.n_trials
        )
        trials = sampled_queries.select("own_row", "vector").toArrow()
        rows = self.table.filter(col("dimension") == dimension).select(
            "row_id", "cell", "vector"
        )
        candidates = rows.mapInArrow(
            partial(_brute_force_search, trials, cells.origin, k), _CALIBRATION_SCHEMA
        )
        nearest = top_n_per_key(
            candidates, ["trial"], ["distance", "cell"], k, "rank"
        ).toArrow()
        cell_ranks = cells.distances(_to_matrix(trials)).argsort(axis=1).argsort(axis=1)
        neighbour_cell_ranks = cell_ranks[
            nearest["trial"].to_numpy(), nearest["cell"].to_numpy()
        ]
        return 1 + int(np.quantile(neighbour_cell_ranks, self.recall, method="higher"))


def build_index(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    confidence: float = 2.5,
    recall: float = 0.99,
    n_trials: int = 256,
    sample_bytes: int = 64 << 20,
    block_bytes: int = 16 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Encode valid vectors, centred on the mean vector of their dimension, and write them to the shared folder.

    The number of cells is the square root of the row count. Cells are fitted on the driver using a sample of 32
    rows per cell; if the sample would exceed ``sample_bytes``, fewer and larger cells are used.

    Codes have one bit per dimension, but at least ``min_bits``. A row is skipped if its integer key is null, or
    if its vector is null, empty, all zero, or contains a null or non-finite component. Other columns are ignored,
    and an index built from an empty table returns no results.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    components = valid_df.select("dimension", posexplode("vector")).groupBy(
        "dimension", "pos"
    )
    means = components.agg(avg("col"), count("*").alias("n")).collect()
    n_rows = {row.dimension: row.n for row in means}
    centres = {dimension: np.zeros(dimension) for dimension in n_rows}
    for dimension, pos, mean, _ in means:
        centres[dimension][pos] = mean
    cells = {
        dim: _fit_cells(valid_df, centre, n_rows[dim], sample_bytes, seed)
        for dim, centre in centres.items()
    }
    quantisers = {
        dimension: Quantiser.around(centre, min_bits, seed)
        for dimension, centre in centres.items()
    }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["dimension"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                codes, radii, alignments = quantisers[dimension].encode(
                    _to_matrix(rows)
                )
                new_columns = [
                    pa.array(map(bytes, codes), pa.binary()),
                    pa.array(radii),
                    pa.array(alignments),
                ]
                new_columns.append(pa.array(cells[dimension].nearest(_to_matrix(rows))))
                yield pa.record_batch(
                    rows.columns + new_columns,
                    [*rows.column_names, "code", "radius", "alignment", "cell"],
                )

    table = materialize_with_row_ids(
        valid_df.mapInArrow(
            encode_batches,
            f"{_VECTOR_SCHEMA}, code binary, radius double, alignment float, cell int",
        )
    )
    return VectorIndex(
        table, quantisers, cells, block_bytes, confidence, recall, n_trials
    )


def _fit_cells(
    valid_df: DataFrame, centre: np.ndarray, n_rows: int, sample_bytes: int, seed: int
) -> Cells:
    n_cells = min(
        isqrt(n_rows),
        n_rows // _MIN_CELL_ROWS,
        sample_bytes // (centre.nbytes * _SAMPLES_PER_CELL),
    )
    if n_cells < 2:
        return Cells(centre, np.zeros((1, len(centre))))
    n_samples = n_cells * _SAMPLES_PER_CELL
    row_hash = xxhash64("vec_id", "vector", lit(seed))
    sampled_df = valid_df.filter(
        (col("dimension") == len(centre)) & (pmod(row_hash, lit(n_rows)) < n_samples)
    )
    sample = sampled_df.orderBy(row_hash).limit(n_samples).toArrow()["vector"]
    return Cells.fit(
        np.asarray(pc.list_flatten(sample)).reshape(-1, len(centre)),
        centre,
        n_cells,
        seed,
    )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(key).cast("long").alias("vec_id"),
        size(vector).alias("dimension"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _brute_force_search(
    trials: pa.Table, origin: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cell IDs and `Cells.distances` of each trial query's exact ``k`` nearest rows in one partition."""
    queries = _to_matrix(trials)
    self_row_ids = trials["own_row"].to_numpy()[:, None]
    top_distances = np.empty((len(trials), 0))
    cells = np.empty((len(trials), 0), np.int32)
    for rows in _slice_batches(batches, ceil(_PAIRS_PER_BATCH / len(trials))):
        distances = Cells(origin, _to_matrix(rows) - origin).distances(queries)
        distances[self_row_ids == rows["row_id"].to_numpy()] = np.inf
        top_distances = np.hstack([top_distances, distances])
        cells = np.hstack(
            [cells, np.broadcast_to(rows["cell"].to_numpy(), distances.shape)]
        )
        top_idx = top_distances.argpartition(
            min(k, top_distances.shape[1]) - 1, axis=1
        )[:, :k]
        top_distances = np.take_along_axis(top_distances, top_idx, 1)
        cells = np.take_along_axis(cells, top_idx, 1)
    trial_ids = np.arange(len(trials)).repeat(top_distances.shape[1])
    yield pa.record_batch(
        {"trial": trial_ids, "cell": cells.ravel(), "distance": top_distances.ravel()}
    )


def _route_queries(
    cells: Cells, tiles: TileLayout, n_probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed tile, with the distance cutoff (``reach``) that selects the probed cells."""
    for queries in _slice_batches(
        batches,
        ceil(_PAIRS_PER_BATCH / (len(cells) + tiles.sizes.sum() / tiles.n_rows)),
    ):
        is_probed, cutoffs = cells.probes(_to_matrix(queries), n_probes)
        query_idx, tile_ids = tiles.visits(is_probed)
        for start in range(
            0, len(query_idx), chunk_size := ceil(_PAIRS_PER_BATCH / len(cells.origin))
        ):
            chunk = slice(start, start + chunk_size)
            routed_queries = queries.take(query_idx[chunk]).append_column(
                "reach", pa.array(cutoffs[query_idx[chunk]])
            )
            yield routed_queries.append_column("tile", pa.array(tile_ids[chunk]))


def _scan_tiles(
    quantiser: Quantiser,
    cells: Cells,
    k: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each tile in a partition, yield the ``k`` nearest rows in the probed cells for each query routed to it."""
    loaded_part, codes_by_cell = None, {}
    for part, part_batches in groupby(
        _split_batches_by_key(batches), lambda batch: batch["part"][0].as_py()
    ):
        if part % 2 == 0:
            rows = _limit_duplicate_vectors(
                pa.concat_batches(list(part_batches)), k + 1
            ).sort_by("cell")
            loaded_part = part
            codes_by_cell = {
                batch["cell"][0].as_py(): _EncodedRows(batch, confidence)
                for batch in _split_batches_by_key([rows], "cell")
            }
        elif loaded_part == part - 1:
            for query_batch in part_batches:
                top_k = _TopKCandidates(query_batch, quantiser, k)
                exceeds_cutoff = (
                    cells.distances(top_k.queries, list(codes_by_cell)).T
                    > query_batch["reach"].to_numpy()
                )
                for cell_codes, skip_mask in zip(
                    codes_by_cell.values(), exceeds_cutoff
                ):
                    top_k.offer(cell_codes, np.flatnonzero(~skip_mask))
                yield from top_k.rows().to_batches()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str = "part"
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the key changes."""
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _limit_duplicate_vectors(rows: pa.RecordBatch, max_copies: int) -> pa.RecordBatch:
    """Keep the ``max_copies`` rows with the smallest IDs per distinct vector; the rest always lose the tie-break."""
    rows = rows.sort_by("vec_id")
    group_ids = (
        pa.array(map(bytes, _to_matrix(rows)), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    return rows.take(order[_positions_within_groups(group_ids[order]) < max_copies])


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


class _EncodedRows:
    """A batch of indexed rows, with their codes in [word, row] layout."""

    def __init__(self, rows: pa.RecordBatch, confidence: float):
        self.vectors = _to_matrix(rows)
        self.ids, self.row_ids, self.radii = (
            rows[name].to_numpy() for name in ("vec_id", "row_id", "radius")
        )
        self.alignments = rows["alignment"].to_numpy()
        self.confidence = confidence
        self.words = (
            np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        self.variances = np.maximum(1 - self.alignments**2, 0) / (
            64 * len(self.words) - 1
        )

    def lower_bounds(
        self, planes: np.ndarray, step_sizes: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return estimated squared distances [query, row] minus the error bound, including query quantisation error."""
        errors = self.confidence * np.sqrt(self.variances + step_sizes**2 / 12)
        cosines = (
            packed_inner_products(planes, step_sizes, self.words) + errors
        ) / self.alignments + _ROUNDING_TOLERANCE
        return (
            radii[:, None] ** 2
            + self.radii**2
            - 2 * radii[:, None] * self.radii * cosines
        )


class _TopKCandidates:
    """The running ``k`` nearest rows for each query. As their distances shrink, fewer later rows need reranking."""

    def __init__(self, query_batch: pa.RecordBatch, quantiser: Quantiser, k: int):
        self.asked, self.k = query_batch, k
        self.queries = _to_matrix(query_batch)
        self.own_rows = query_batch["own_row"].to_numpy()
        directions, self.radii = quantiser.rotate(self.queries)
        self.planes, self.steps = encode_bit_planes(directions)
        # Empty slots have a NaN score, so they sort last.
        self.ids = np.zeros((len(query_batch), k), np.int64)
        self.scores = np.full((len(query_batch), k), np.nan)

    def offer(self, codes: _EncodedRows, query_idx: np.ndarray) -> None:
        """For each query in ``query_idx``, rerank the rows whose lower bound is within its current k-th distance."""
        chunk_size = ceil(_PAIRS_PER_BATCH / len(codes.ids))
        for chunk in (
            query_idx[start : start + chunk_size]
            for start in range(0, len(query_idx), chunk_size)
        ):
            bounds = codes.lower_bounds(
                self.planes[chunk], self.steps[chunk], self.radii[chunk]
            )
            is_eligible = self.own_rows[chunk, None] != codes.row_ids
            # Nothing can be pruned while a query has empty slots, so fill them from the lowest bounds first.
            if (n_initial := _INITIAL_CANDIDATES * self.k) < len(
                codes.ids
            ) and np.isnan(self.scores[chunk, -1]).any():
                is_initial = np.zeros_like(is_eligible)
                np.put_along_axis(
                    is_initial,
                    np.argpartition(bounds, n_initial, axis=1)[:, :n_initial],
                    True,
                    axis=1,
                )
                self._rerank(chunk, codes, is_eligible & is_initial)
                is_eligible &= ~is_initial
            self._rerank(
                chunk,
                codes,
                is_eligible & ~(bounds > self.scores[chunk, -1:] ** 2 * (1 + 1e-9)),
            )

    def rows(self) -> pa.Table:
        query_idx, slot_idx = np.nonzero(~np.isnan(self.scores))
        query_columns = [
            self.asked[name].take(query_idx) for name in ("row_id", "vec_id")
        ]
        neighbour_columns = [
            self.ids[query_idx, slot_idx],
            self.scores[query_idx, slot_idx],
        ]
        return pa.table(
            query_columns + neighbour_columns,
            ["query_row", "query_id", "vec_id", "score"],
        )

    def _rerank(
        self, query_idx: np.ndarray, codes: _EncodedRows, is_candidate: np.ndarray
    ) -> None:
        query_pos, row_idx = np.nonzero(is_candidate)
        pair_query_idx = query_idx[query_pos]
        scores = np.empty(len(row_idx))
        chunk_size = ceil(_PAIRS_PER_BATCH / self.queries.shape[1])
        for start in range(0, len(row_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = np.linalg.norm(
                self.queries[pair_query_idx[chunk]] - codes.vectors[row_idx[chunk]],
                axis=1,
            )
        pair_query_idx = np.append(pair_query_idx, query_idx.repeat(self.k))
        ids = np.append(codes.ids[row_idx], self.ids[query_idx])
        scores = np.append(scores, self.scores[query_idx])
        order = np.lexsort((ids, scores, pair_query_idx))
        top_idx = order[
            _positions_within_groups(pair_query_idx[order]) < self.k
        ].reshape(-1, self.k)
        self.ids[query_idx], self.scores[query_idx] = ids[top_idx], scores[top_idx]
