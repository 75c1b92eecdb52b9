"""Conditional label quantiles from a location-scale model: centre + spread * offset.

One linear model predicts the centre and a second predicts its absolute error, the spread. The
offsets are quantiles of the out-of-fold residuals divided by the spread, so the predicted quantiles
stay calibrated even when the linear models fit poorly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import vectors
from pricewright.operators.common.ordering import exact_quantiles
from pricewright.operators.common.sampling import shuffled_fold_column
from pricewright.operators.learning.linear import (
    Ridge,
    predict_linear,
    compute_moments_by_part,
)
from pricewright.settings import Settings
from pricewright.sources.scratch import materialize

# Features are much less predictive of the absolute error than of the label.
_SPREAD_REGULARIZATION = 20.0
_MIN_SPREAD_FRACTION = 0.25


def _cross_fit_estimate(
    df: DataFrame, n_features: int, n_folds: int, regularization: float
) -> tuple[Column, float]:
    """Return an out-of-fold ridge prediction column and the mean label."""
    fold_moments = compute_moments_by_part(df, n_folds, n_features)
    totals = fold_moments.sum(axis=0)
    if totals[0, 0] < 2:
        raise ValueError("There are too few labelled products to train on")
    fold_preds = predict_linear(
        [
            Ridge.solve(totals - held_out, caution=regularization)
            for held_out in fold_moments
        ]
    )
    prediction = F.coalesce(fold_preds[F.col("part")], vectors.mean(fold_preds))
    return prediction, float(totals[0, -1] / totals[0, 0])


def predict_quantiles(
    df: DataFrame, n_features: int, levels: Mapping[str, float], settings: Settings
) -> DataFrame:
    """Fit on the labelled rows of a materialized table and predict label quantiles for all rows."""
    has_label = F.col("label").isNotNull()
    fold = shuffled_fold_column(df.filter(has_label), settings.folds, settings.seed)
    df = df.withColumn("part", F.when(has_label, fold))

    centre, _ = _cross_fit_estimate(df, n_features, settings.folds, 1.0)
    abs_errors_df = df.withColumn("label", F.abs(F.col("label") - centre))
    spread, mae = _cross_fit_estimate(
        abs_errors_df, n_features, settings.folds, _SPREAD_REGULARIZATION
    )
    spread = F.greatest(spread, F.lit(_MIN_SPREAD_FRACTION * mae or 1.0))
    scored_df = materialize(
        df.withColumns({"centre": centre, "spread": spread}).drop("features")
    )

    scaled_residuals_df = scored_df.select(
        "dataset",
        ((F.col("label") - F.col("centre")) / F.col("spread")).alias("offset"),
    )
    offsets = exact_quantiles(
        scaled_residuals_df, ["dataset"], "offset", levels
    ).first()
    quantiles = {
        name: F.col("centre") + F.col("spread") * offsets[name] for name in levels
    }
    return scored_df.withColumns(quantiles).drop("part", "centre", "spread")
