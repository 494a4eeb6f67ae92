"""Compute exact integer inner products between anchors and candidates, using score bounds to prune candidates.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. Anchors are therefore visited along a minimum spanning tree. Each inherits its
parent's score intervals, widened by that amount, and rescores only the candidates whose interval overlaps one of
its score ranges. Rescoring resets a candidate's interval to its exact score.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

# Bounds are doubles, so widen each by this fraction of the maximum possible score to absorb rounding error.
_TOLERANCE = 1e-12


def build_spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices in tree traversal order, and the position of each one's parent in that order (-1 for the root).

    The traversal is depth-first and visits the largest subtree last, so only a logarithmic number of anchors have
    unvisited children at any time.
    """
    squared_norms = np.vecdot(anchors, anchors)
    parents = np.full(len(anchors), -1)
    min_distances = np.full(len(anchors), np.inf)
    is_unvisited = np.ones(len(anchors), bool)
    visited = []
    for _ in anchors:
        visited.append(nearest := int(min_distances.argmin()))
        is_unvisited[nearest], min_distances[nearest] = False, np.inf
        distances = (
            squared_norms + squared_norms[nearest] - 2 * (anchors @ anchors[nearest])
        )
        is_nearer = is_unvisited & (distances < min_distances)
        parents[is_nearer], min_distances[is_nearer] = nearest, distances[is_nearer]

    subtree_sizes = np.ones(len(anchors), int)
    children = [[] for _ in anchors]
    for row in reversed(visited[1:]):
        subtree_sizes[parents[row]] += subtree_sizes[row]
        children[parents[row]].append(row)
    order, stack = [], visited[:1]
    while stack:
        order.append(row := stack.pop())
        stack += sorted(children[row], key=lambda child: -subtree_sizes[child])
    return np.array(order), np.append(np.argsort(order), -1)[parents[order]]


class TreeSearch:
    """Single-pass search over anchors in `build_spanning_tree` order. Both matrices hold integers stored as doubles."""

    def __init__(
        self, anchors: np.ndarray, parents: Sequence[int], candidates: np.ndarray
    ):
        self.n_rescored = 0
        self._parents = parents
        self._n_waiting = Counter(parents)
        self._intervals = {}
        self._norms = np.linalg.norm(candidates, axis=1)
        max_anchor_norm = np.linalg.norm(anchors, axis=1).max()
        self._edges = (
            np.linalg.norm(anchors - anchors[parents], axis=1)
            + _TOLERANCE * max_anchor_norm
        )
        max_score = (max_anchor_norm + 1) * (self._norms.max() + 1)
        self._anchors = _cast_to_exact_dtype(anchors, max_score)
        self._candidates = _cast_to_exact_dtype(candidates, max_score)

    def visit(
        self,
        position: int,
        is_eligible: np.ndarray,
        score_ranges: Sequence[Sequence[int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the rows and scores of the next anchor's top ``k`` eligible candidates in each (low, high) score range.

        Results are sorted by descending score, with ties broken by lowest row index.
        """
        lower, upper = self._inherit(position)
        needs_rescore = np.zeros_like(is_eligible)
        for low, high in score_ranges:
            # If k candidates are guaranteed to be in range, prune any candidate that must score below them.
            in_range = lower[is_eligible & (lower >= low) & (upper <= high)]
            needs_rescore |= (
                upper >= (low if len(in_range) < k else np.partition(in_range, -k)[-k])
            ) & (lower <= high)
        # The root has no bounds to inherit, so it scores every candidate to initialize the bounds for its children.
        rows = np.flatnonzero(needs_rescore & is_eligible | (position == 0))
        scores = self._candidates.take(rows, axis=0) @ self._anchors[position]
        lower[rows] = upper[rows] = scores
        self.n_rescored += len(rows)
        if self._n_waiting[position]:
            self._intervals[position] = lower, upper
        rows, scores = rows[is_eligible[rows]], scores[is_eligible[rows]]
        scores = scores if scores.dtype == object else scores.astype(np.int64)
        return [
            _select_top_k(rows, scores, (scores >= low) & (scores <= high), k)
            for low, high in score_ranges
        ]

    def _inherit(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        if position == 0:
            return np.full_like(self._norms, -np.inf), np.full_like(self._norms, np.inf)
        parent = self._parents[position]
        margin = self._edges[position] * self._norms
        self._n_waiting[parent] -= 1
        lower, upper = (
            self._intervals[parent]
            if self._n_waiting[parent]
            else self._intervals.pop(parent)
        )
        return lower - margin, upper + margin


def _cast_to_exact_dtype(values: np.ndarray, max_score: float) -> np.ndarray:
    """Cast integer values to the fastest dtype that represents sums up to ``max_score`` exactly."""
    if max_score < 2**52:
        return values.astype(np.float32 if max_score < 2**23 else np.float64)
    return np.frompyfunc(int, 1, 1)(values)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, is_in_range: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows[is_in_range]
    scores = scores[is_in_range].astype(np.int64)
    candidate_indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(rows) > k
        else np.arange(len(rows))
    )
    top_indices = candidate_indices[
        np.argsort(~scores[candidate_indices], kind="stable")[:k]
    ]
    return rows[top_indices], scores[top_indices]
