"""Gradient boosting on Spark ML trees, with patience-based early stopping."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.ml.util import JavaMLWritable
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.settings import LearnerSettings
from pricewright.sources import storage
from pricewright.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_ROUNDS_PER_CHECKPOINT = 100


class _WeightedTree(NamedTuple):
    """A fitted JVM tree and its weight in the ensemble."""

    tree: Any
    weight: float


class TreeEnsemble(JavaModel, JavaMLWritable):
    """A fitted ensemble that skips PySpark's per-tree wrappers, which are slow to create."""

    @property
    def numFeatures(self) -> int:
        """The number of features the model was trained on, named to match Spark ML."""
        return self._java_obj.numFeatures()

    def steps(self) -> list[_WeightedTree]:
        """Return the weighted trees in the order they were added."""
        return list(
            map(_WeightedTree, self._java_obj.trees(), self._java_obj.treeWeights())
        )

    def errors(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error on ``df`` after each tree."""
        return list(self._call_java("evaluateEachIteration", df, "absolute"))


class _Booster(GBTRegressor):
    def _create_model(self, java_model: Any) -> TreeEnsemble:
        return TreeEnsemble(java_model)


class _Forest(RandomForestRegressor):
    def _create_model(self, java_model: Any) -> TreeEnsemble:
        return TreeEnsemble(java_model)


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round and the stopping round, both 1-based. Ties go to the earliest round."""
    best_round = 1
    for round_num, error in enumerate(errors, 1):
        if error < errors[best_round - 1]:
            best_round = round_num
        if round_num == best_round + patience:
            return best_round, round_num
    return best_round, len(errors)


def _build_tree_params(learner: LearnerSettings, seed: int) -> dict[str, Any]:
    return {
        "weightCol": "weight",
        "maxDepth": learner.max_depth,
        "minInstancesPerNode": learner.min_leaf_rows,
        "subsamplingRate": learner.row_share,
        "featureSubsetStrategy": str(float(learner.feature_share)),
        "maxBins": learner.bins,
        "seed": seed,
    }


def _fit_sequential_trees(
    df: DataFrame, learner: LearnerSettings, n_trees: int, seed: int
) -> list[_WeightedTree]:
    """Fit with Spark's GBT: no shrinkage on the first tree, and later ones fit 2x the residual."""
    step_size = learner.learning_rate / 2
    booster = _Booster(
        maxIter=n_trees, stepSize=step_size, **_build_tree_params(learner, seed)
    )
    return booster.fit(df).steps()


def _fit_parallel_trees(
    df: DataFrame, learner: LearnerSettings, n_trees: int, seed: int
) -> list[_WeightedTree]:
    """Fit trees on the same residuals, decaying the weights to approximate sequential shrinkage."""
    forest = _Forest(
        numTrees=n_trees, bootstrap=False, **_build_tree_params(learner, seed)
    ).fit(df)
    rate = learner.learning_rate
    return [
        _WeightedTree(step.tree, rate * (1 - rate) ** i)
        for i, step in enumerate(forest.steps())
    ]


def _build_ensemble(
    spark: SparkSession, trees: Sequence[_WeightedTree]
) -> TreeEnsemble:
    """Build a GBT model from weighted trees. PySpark does not expose this constructor."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, weighted_tree in enumerate(trees):
        java_trees[i], java_weights[i] = weighted_tree
    n_features = trees[0].tree.numFeatures()
    return TreeEnsemble(
        regression.GBTRegressionModel(
            "boosted_trees", java_trees, java_weights, n_features
        )
    )


def _compute_residuals(
    df: DataFrame | None, trees: Sequence[_WeightedTree]
) -> DataFrame | None:
    """Replace the label with the residual after applying the given trees."""
    if df is None or not trees:
        return df
    scored_df = _build_ensemble(df.sparkSession, trees).transform(df)
    return scored_df.withColumn("label", F.col("label") - F.col("prediction")).drop(
        "prediction"
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A model truncated to its best round, with the validation error of every trained round."""

    model: TreeEnsemble | GBTRegressionModel
    best_round: int
    errors: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        val_df: DataFrame | None,
        learner: LearnerSettings,
        seed: int,
        name: str = "model",
    ) -> Self:
        """Fit on features, label and weight with squared error loss, logging under ``name``.

        With ``val_df``, training stops once the validation MAE has not improved for ``patience``
        rounds; Spark's built-in early stopping would stop at the first such round. Trees are
        trained in batches that never extend past the earliest possible stopping round.
        """
        spark, base_trees = train_df.sparkSession, []
        if not learner.full_first_step:
            mean_only = replace(learner, max_depth=0, row_share=1.0, learning_rate=1.0)
            base_trees = _fit_parallel_trees(train_df, mean_only, 1, seed)
        trees = []
        pending_trees = list(base_trees)
        errors = []
        stop_round = (
            min(learner.max_rounds, 1 + learner.patience)
            if val_df
            else learner.max_rounds
        )
        while remaining := stop_round - len(trees):
            if len(pending_trees) >= _ROUNDS_PER_CHECKPOINT:
                train_df = checkpoint(_compute_residuals(train_df, pending_trees))
                val_df = val_df and checkpoint(
                    _compute_residuals(val_df, pending_trees)
                )
                pending_trees = []
            if base_trees or trees:
                n_trees = min(remaining, learner.trees_per_batch)
                batch_seed = seed + len(trees) + 1
                batch = _fit_parallel_trees(
                    _compute_residuals(train_df, pending_trees),
                    learner,
                    n_trees,
                    batch_seed,
                )
            else:
                batch = _fit_sequential_trees(train_df, learner, remaining, seed)
            if val_df:
                for error in _build_ensemble(spark, batch).errors(
                    _compute_residuals(val_df, pending_trees)
                ):
                    errors.append(error)
                    if len(errors) % learner.log_every == 0:
                        log.info(
                            "%s, round %d: validation MAE %.6f",
                            name,
                            len(errors),
                            error,
                        )
                best_round, _ = find_early_stopping_rounds(errors, learner.patience)
                stop_round = min(learner.max_rounds, best_round + learner.patience)
            trees += batch
            pending_trees += batch

        best_round = (
            find_early_stopping_rounds(errors, learner.patience)[0]
            if val_df
            else len(trees)
        )
        return cls.of(
            spark, [*base_trees, *trees[:best_round]], best_round, errors, name
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        weighted_trees: Iterable[tuple[Any, float]],
        best_round: int,
        errors: Sequence[float],
        name: str,
    ) -> Self:
        """Build the final model from (Spark ML tree, weight) pairs and log it under ``name``."""
        result = cls(
            _build_ensemble(spark, [_WeightedTree(*pair) for pair in weighted_trees]),
            best_round,
            errors,
        )
        log.info(
            "%s: best round %d, validation MAE %s", name, best_round, result.best_error
        )
        return result

    @property
    def best_error(self) -> float | None:
        """The validation error at the best round, or None if trained without validation."""
        return self.errors[self.best_round - 1] if self.errors else None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees in Spark ML's format and the learning curve as JSON."""
        self.model.save(f"{path}/trees")
        summary = {"best_round": self.best_round, "best_error": self.best_error}
        storage.write_json(
            spark, f"{path}/curve.json", summary | {"errors": self.errors}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        curve = storage.read_json(spark, f"{path}/curve.json")
        return cls(
            GBTRegressionModel.load(f"{path}/trees"),
            curve["best_round"],
            curve["errors"],
        )
