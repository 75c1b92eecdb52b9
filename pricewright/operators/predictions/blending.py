"""Evaluate, blend and stack two learners using their out-of-fold predictions.

The input contains the actual price and each learner's predicted label, as pred_a and pred_b.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricewright.functions.prices import blend, smape, to_price
from pricewright.settings import DIAGNOSTIC_BLEND_WEIGHT

MODELS = ("a", "b", "blend")
WEIGHT_STEPS = 20
# Scores equal to this many decimals are tied, so floating-point noise never decides the result.
TIE_DECIMALS = 9

_STACKING_COLUMNS = ("pred_a", "pred_b", "label")


class WeightTrial(NamedTuple):
    """The result for one candidate in the blend weight grid search."""

    step: int
    weight_a: float
    smape: float | None
    is_best: bool


class StackingModel(NamedTuple):
    """A linear meta-model that predicts the label from both learners' predictions."""

    intercept: float
    coef_a: float
    coef_b: float


def unpivot_predictions(predictions_df: DataFrame, weight_a: float) -> DataFrame:
    """Unpivot to one row per product and ``model`` (a, b or blend) with its ``predicted`` price."""
    predicted_labels: Sequence[Column] = (
        F.col("pred_a"),
        F.col("pred_b"),
        blend(weight_a),
    )
    model_structs = (
        F.struct(F.lit(name).alias("model"), to_price(label).alias("predicted"))
        for name, label in zip(MODELS, predicted_labels)
    )
    return predictions_df.select("*", F.inline(F.array(*model_structs)))


def compute_fold_smapes(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count and SMAPE, grouped by ``group_cols``, fold and model."""
    return (
        unpivot_predictions(predictions_df, DIAGNOSTIC_BLEND_WEIGHT)
        .groupBy(*group_cols, "fold", "model")
        .agg(
            F.count("*").alias("n_rows"),
            smape(F.col("predicted"), F.col("price")).alias("smape"),
        )
    )


def search_weights(predictions_df: DataFrame) -> list[WeightTrial]:
    """Grid search the blend weight in one pass.

    Ties go to the smallest weight. Empty input defaults to equal weighting.
    """
    step_col = F.explode(F.sequence(F.lit(0), F.lit(WEIGHT_STEPS))).alias("step")
    scores = dict(
        predictions_df.select("price", "pred_a", "pred_b", step_col)
        .groupBy("step")
        .agg(smape(to_price(blend(F.col("step") / WEIGHT_STEPS)), F.col("price")))
        .collect()
    )
    best_step = min(
        sorted(scores),
        key=lambda i: round(scores[i], TIE_DECIMALS),
        default=WEIGHT_STEPS // 2,
    )
    steps = range(WEIGHT_STEPS + 1)
    return [
        WeightTrial(i, i / WEIGHT_STEPS, scores.get(i), i == best_step) for i in steps
    ]


def find_best_weight(predictions_df: DataFrame) -> WeightTrial:
    """Return the best trial from ``search_weights``."""
    return next(trial for trial in search_weights(predictions_df) if trial.is_best)


def _solve_stacking_model(fold_stats: Sequence[Row]) -> StackingModel | None:
    """Solve least squares from the folds' pooled means and covariances.

    Return None if there is no unique solution.
    """
    if not fold_stats:
        return None
    row_counts = [fold.n_rows for fold in fold_stats]
    means = np.array([fold.means for fold in fold_stats])
    pooled_mean = np.average(means, axis=0, weights=row_counts)
    within_cov = np.reshape([fold.covariances for fold in fold_stats], (-1, 3, 3))
    between_cov = np.einsum("fi,fj->fij", means - pooled_mean, means - pooled_mean)
    pooled_cov = np.average(within_cov + between_cov, axis=0, weights=row_counts)

    scale = np.trace(pooled_cov[:2, :2]) + pooled_mean[:2] @ pooled_mean[:2]
    if np.linalg.eigvalsh(pooled_cov[:2, :2])[0] <= 1e-15 * scale:
        return None
    coefs = np.linalg.solve(pooled_cov[:2, :2], pooled_cov[:2, 2])
    return StackingModel(
        float(pooled_mean[2] - coefs @ pooled_mean[:2]), *coefs.tolist()
    )


def fit_stacking_models_by_fold(
    predictions_df: DataFrame,
) -> dict[int, StackingModel | None]:
    """Fit a stacking model for each fold on all other folds, in one pass over the predictions."""
    fold_stats = (
        predictions_df.groupBy("fold")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.avg, _STACKING_COLUMNS)).alias("means"),
            F.array(
                *(
                    F.covar_pop(x, y)
                    for x in _STACKING_COLUMNS
                    for y in _STACKING_COLUMNS
                )
            ).alias("covariances"),
        )
        .collect()
    )
    return {
        held_out.fold: _solve_stacking_model(
            [fold for fold in fold_stats if fold is not held_out]
        )
        for held_out in fold_stats
    }
