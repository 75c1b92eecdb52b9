"""Train multiple boosted models with shared passes over one dataset.

Spark ML caches a copy of the data for every model, at four bytes per feature, and scans it once for
every level of every tree. Here the models share both the data and the scans. Training follows the
same rules as ``BoostedTrees.fit`` and produces the same type of Spark ML model.
"""

import logging
import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from pricewright.operators.learning.binned_rows import (
    RESIDUAL,
    ROWS,
    WEIGHT,
    BinnedRows,
    NodeSplit,
    HistogramRequest,
    Tree,
)
from pricewright.operators.learning.boosting import (
    BoostedTrees,
    find_early_stopping_rounds,
)
from pricewright.settings import LearnerSettings

log = logging.getLogger(__name__)

# Limits the histograms that a task holds in memory and returns, regardless of tree depth.
_NODES_PER_PASS = 128
# Sequentially trained trees are validated in batches of at most this many per pass.
_MAX_UNVALIDATED_TREES = 20

# A training coroutine that yields a request for the next pass and is sent the result.
type _Passes[T] = Generator[HistogramRequest, np.ndarray, T]


class FitSpec(NamedTuple):
    """The training spec for one model: part weights, validation part and feature columns."""

    name: str
    learner: LearnerSettings
    weights: Mapping[int, float]
    validation: int | None
    columns: Sequence[int]


def _find_best_split(
    histogram: np.ndarray, columns: np.ndarray, min_leaf_rows: int, left_child: int
) -> NodeSplit | None:
    """Return the split on ``columns`` that most reduces squared error, or None if none does."""
    cumulative = histogram[:, columns].cumsum(axis=2)
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    is_valid = np.minimum(left[ROWS], right[ROWS]) >= max(min_leaf_rows, 1)
    if not is_valid.any():
        return None
    left = left[:, is_valid]
    right = right[:, is_valid]
    mean_diff = left[RESIDUAL] / left[WEIGHT] - right[RESIDUAL] / right[WEIGHT]
    gains = (
        mean_diff**2
        * left[WEIGHT]
        * right[WEIGHT]
        / (left[WEIGHT] + right[WEIGHT]) ** 2
    )
    best = gains.argmax()
    column_idx, last_bin = np.argwhere(is_valid)[best].tolist()
    return (
        NodeSplit(int(columns[column_idx]), last_bin, left_child, float(gains[best]))
        if gains[best] > 0
        else None
    )


def _grow_trees(
    spec: FitSpec, base_request: HistogramRequest, batch: Sequence[Tree], max_nodes: int
) -> _Passes[None]:
    """Grow empty trees in place on the current residuals, up to ``max_nodes`` nodes per pass.

    Only the smaller sibling's histogram is computed; the other is subtracted from the parent's.
    """
    learner = spec.learner
    n_sampled = math.ceil(spec.learner.feature_share * len(spec.columns))
    pending: list[tuple] = [(tree, 0, 0, None, None) for tree in batch]

    def split_node(tree: Tree, node: int, depth: int, histogram: np.ndarray) -> None:
        rng = np.random.default_rng(np.random.SeedSequence(tree.seed, spawn_key=[node]))
        columns = np.sort(rng.permutation(np.array(spec.columns, int))[:n_sampled])
        if split := _find_best_split(
            histogram, columns, learner.min_leaf_rows, len(tree.sums)
        ):
            children = np.split(
                histogram[:, split.feature], [split.last_bin + 1], axis=1
            )
            tree.sums.extend(child.sum(axis=1).tolist() for child in children)
            tree.cuts[node] = split
            if depth + 1 < learner.max_depth:
                smaller, larger = sorted(
                    [split.left, split.left + 1], key=lambda i: tree.sums[i][ROWS]
                )
                pending.append((tree, smaller, depth + 1, larger, histogram.copy()))

    while pending:
        node_batch = [pending.pop() for _ in range(min(max_nodes, len(pending)))]
        # Always request feature 0, since the root's totals are read from its histogram.
        histograms = yield base_request._replace(
            nodes=[entry[:2] for entry in node_batch], columns=[0, *spec.columns]
        )
        for (tree, node, depth, sibling, parent_histogram), histogram in zip(
            node_batch, histograms
        ):
            if parent_histogram is None:
                tree.sums.append(histogram[:, 0].sum(axis=1).tolist())
            else:
                split_node(tree, sibling, depth, parent_histogram - histogram)
            if depth < learner.max_depth:
                split_node(tree, node, depth, histogram)


def _boost(
    spec: FitSpec, n_val_rows: int, seed: int, max_nodes: int
) -> _Passes[tuple[list[Tree], int, list]]:
    """Train a model and return its trees up to the best round, that round and validation errors."""
    learner = spec.learner
    rate = spec.learner.learning_rate
    base_trees, trees, errors = [], [], []

    def create_tree(offset: int, weight: float) -> Tree:
        return Tree(
            (seed % 2**32, len(trees) + offset), learner.row_share, weight, [], {}
        )

    def build_request(weights: Mapping[int, float]) -> HistogramRequest:
        n_validated = len(errors) if n_val_rows else len(trees)
        return HistogramRequest(
            weights, base_trees + trees[:n_validated], trees[n_validated:]
        )

    if not learner.full_first_step:
        base_trees = [create_tree(0, 1.0)._replace(row_share=1.0)]
        mean_only = spec._replace(learner=replace(learner, max_depth=0))
        yield from _grow_trees(
            mean_only, HistogramRequest(spec.weights, [], []), base_trees, max_nodes
        )
    stop_round = (
        min(learner.max_rounds, 1 + learner.patience)
        if n_val_rows
        else learner.max_rounds
    )
    n_sequential = stop_round if learner.full_first_step else 0
    while remaining := stop_round - len(trees):
        if len(trees) < n_sequential:
            batch = [create_tree(0, rate if trees else 1.0)]
        else:
            offsets = range(min(remaining, learner.trees_per_batch))
            batch = [create_tree(i, rate * (1 - rate) ** i) for i in offsets]
        yield from _grow_trees(spec, build_request(spec.weights), batch, max_nodes)
        trees += batch
        if n_val_rows and (
            len(trees) >= n_sequential
            or len(trees) - len(errors) >= _MAX_UNVALIDATED_TREES
        ):
            for total_error in (yield build_request({spec.validation: 1.0})):
                errors.append(float(total_error / n_val_rows))
                if len(errors) % learner.log_every == 0:
                    log.info(
                        "%s, round %d: validation MAE %.6f",
                        spec.name,
                        len(errors),
                        errors[-1],
                    )
            best_round, _ = find_early_stopping_rounds(errors, learner.patience)
            stop_round = min(learner.max_rounds, best_round + learner.patience)
    best_round = (
        find_early_stopping_rounds(errors, learner.patience)[0]
        if n_val_rows
        else len(trees)
    )
    return base_trees + trees[:best_round], best_round, errors


def _to_spark_ml_trees(
    spark: SparkSession,
    trees: Sequence[Tree],
    columns: Sequence[int],
    edges: Sequence[np.ndarray],
) -> Iterator[tuple[Any, float]]:
    """Yield (Spark ML tree, weight) pairs over ``columns``. Impurity is unknown and set to NaN."""
    spark_pkg = spark._jvm.org.apache.spark
    gateway = spark.sparkContext._gateway
    tree_pkg = spark_pkg.ml.tree
    new_tree = spark_pkg.ml.regression.DecisionTreeRegressionModel
    new_leaf = tree_pkg.LeafNode
    new_internal_node = tree_pkg.InternalNode
    new_split = tree_pkg.ContinuousSplit
    new_calculator = spark_pkg.mllib.tree.impurity.VarianceCalculator
    double = gateway.jvm.double
    column_index = {column: i for i, column in enumerate(columns)}

    def convert_node(tree: Tree, values: Sequence[float], node: int) -> Any:
        stats = tree.sums[node]
        moments = gateway.new_array(double, 3)
        moments[0], moments[1], moments[2] = stats[WEIGHT], stats[RESIDUAL], math.nan
        calculator = new_calculator(moments, int(stats[ROWS]))
        if not (split := tree.cuts.get(node)):
            return new_leaf(values[node], math.nan, calculator)
        left, right = (
            convert_node(tree, values, child) for child in (split.left, split.left + 1)
        )
        java_split = new_split(
            column_index[split.feature], float(edges[split.feature][split.last_bin])
        )
        return new_internal_node(
            values[node], math.nan, split.gain, left, right, java_split, calculator
        )

    for tree in trees:
        root = convert_node(tree, tree.values(), 0)
        yield new_tree("tree", root, max(len(columns), 1)), float(tree.weight)


def train_boosted_models(
    spark: SparkSession, rows: BinnedRows, fits: Sequence[FitSpec], seed: int
) -> Iterator[tuple[int, BoostedTrees]]:
    """Train all models jointly, yielding each with its index in ``fits`` as soon as it finishes."""
    max_nodes = max(_NODES_PER_PASS // len(fits), 1)
    trainers = [
        _boost(spec, rows.sizes.get(spec.validation, 0), seed, max_nodes)
        for spec in fits
    ]
    responses = dict.fromkeys(range(len(fits)))
    while responses:
        requests = {}
        for model_idx, response in responses.items():
            try:
                requests[model_idx] = trainers[model_idx].send(response)
            except StopIteration as stop:
                (trees, best_round, errors), spec = stop.value, fits[model_idx]
                weighted_trees = _to_spark_ml_trees(
                    spark, trees, spec.columns, rows.edges
                )
                yield model_idx, BoostedTrees.of(
                    spark, weighted_trees, best_round, errors, spec.name
                )
        responses = requests and rows.answer(requests)
