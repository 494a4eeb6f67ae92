"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Features are binned, and rows with identical bins are aggregated. For each tree level, Spark builds histograms of the
logistic loss gradients by node, feature and bin. Only the histograms are collected to the driver for split selection.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile

from gleanery.sources.folders import scratch_table

_N_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


@dataclass
class Tree:
    """A binary decision tree. Node ``n`` routes a row to ``2n`` if its bin is <= the split bin, else to ``2n + 1``."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(
        self,
        predicate_sql: Callable[[int, int], str],
        leaf_sql: Callable[[int], str] | None = None,
        node: int = 1,
    ) -> str:
        if node not in self.splits:
            return leaf_sql(node) if leaf_sql else f"{self.values.get(node, 0.0)!r}D"
        branches = ", ".join(
            self.sql(predicate_sql, leaf_sql, child)
            for child in (2 * node, 2 * node + 1)
        )
        return f"IF({predicate_sql(*self.splits[node])}, {branches})"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble. ``limits[f][b]`` is the inclusive upper bound of bin ``b`` for feature ``f``."""

    features: Sequence[str]
    limits: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability from the feature columns, or 0.5 if there are no trees."""
        margin = _margin_sql(
            self.trees,
            lambda feature, top: f"{self.features[feature]} <= {self.limits[feature][top]!r}D",
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_trees(
    sample_df: DataFrame,
    features: Sequence[str],
    n_trees: int = 12,
    max_depth: int = 3,
    learning_rate: float = 0.6,
    class_weights: tuple[float, float] = (1.0, 1.0),
) -> BoostedTrees:
    """Fit an ensemble to a bounded sample with a boolean ``label`` and numeric ``features``, all non-null.

    ``class_weights`` holds the (negative, positive) weights. Boosting stops early once a tree finds no split that
    exceeds the minimum gain.
    """
    sample_df = scratch_table(
        sample_df.select("label", *(col(name).cast("double") for name in features))
    )
    probabilities = [i / _N_BINS for i in range(_N_BINS + 1)]
    quantiles = sample_df.agg(
        *(percentile(name, probabilities) for name in features)
    ).first()
    bin_edges = [
        [(low + high) / 2 for low, high in pairwise(sorted(set(values or ())))] or [0.0]
        for values in quantiles
    ]
    bin_exprs = [
        f"size(filter(array({_format_double_literals(edges)}), top -> top < {name}))"
        for name, edges in zip(features, bin_edges)
    ]
    label = col("label").cast("int")
    weight = lit(list(class_weights))[label]
    binned_df = sample_df.groupBy(expr(f"array({', '.join(bin_exprs)}) AS bins")).agg(
        F.sum(weight).alias("n"), F.sum(weight * label).alias("n_true")
    )
    # The sample is bounded, so coalesce to one partition to avoid a shuffle on every training pass.
    binned_df = scratch_table(binned_df).coalesce(1)
    trees = []
    while len(trees) < n_trees and (not trees or trees[-1].splits):
        predictions_df = binned_df.selectExpr(
            "*", f"1 / (1 + exp(-({_margin_sql(trees, _bin_predicate_sql)}))) AS p"
        )
        gradients_df = predictions_df.selectExpr(
            "bins", "n_true - n * p AS pull", "n * p * (1 - p) AS stiffness"
        )
        trees.append(_grow_tree(gradients_df, max_depth, learning_rate))
    return BoostedTrees(features, bin_edges, trees)


def _grow_tree(gradients_df: DataFrame, max_depth: int, learning_rate: float) -> Tree:
    tree = Tree()
    for level in range(max_depth):
        level_df = gradients_df.selectExpr(
            f"{tree.sql(_bin_predicate_sql, str)} AS node", "*"
        ).filter(f"node >= {1 << level}")
        histograms_df = (
            level_df.selectExpr("*", "posexplode(bins)")
            .groupBy("node", "pos", "col")
            .sum("pull", "stiffness")
        )
        histograms = defaultdict(list)
        for node, feature, *bin_stats in sorted(histograms_df.collect()):
            histograms[node, feature].append(bin_stats)
        best_gains = {}
        for (node, feature), histogram in histograms.items():
            neg_gradient = sum(stats[1] for stats in histogram)
            hessian = sum(stats[2] for stats in histogram)
            tree.values[node] = learning_rate * _leaf_weight(neg_gradient, hessian)
            left = (0.0, 0.0)
            for split_bin, bin_neg_gradient, bin_hessian in histogram[:-1]:
                left = (left[0] + bin_neg_gradient, left[1] + bin_hessian)
                right = (neg_gradient - left[0], hessian - left[1])
                # Round so that ties go to the first split, regardless of floating-point summation order.
                gain = round(
                    _leaf_gain(*left)
                    + _leaf_gain(*right)
                    - _leaf_gain(neg_gradient, hessian),
                    5,
                )
                if gain > best_gains.get(node, _MIN_GAIN):
                    best_gains[node], tree.splits[node] = gain, (feature, split_bin)
                    tree.values[2 * node] = learning_rate * _leaf_weight(*left)
                    tree.values[2 * node + 1] = learning_rate * _leaf_weight(*right)
        if not best_gains:
            break
    return tree


def _leaf_weight(neg_gradient: float, hessian: float) -> float:
    return neg_gradient / (hessian + _L2_REGULARIZATION)


def _leaf_gain(neg_gradient: float, hessian: float) -> float:
    return neg_gradient * _leaf_weight(neg_gradient, hessian)


def _bin_predicate_sql(feature: int, top: int) -> str:
    return f"bins[{feature}] <= {top}"


def _margin_sql(trees: Sequence[Tree], predicate_sql: Callable[[int, int], str]) -> str:
    return " + ".join(tree.sql(predicate_sql) for tree in trees) or "0D"


def _format_double_literals(values: Sequence[float]) -> str:
    return ", ".join(f"{value!r}D" for value in values)
