"""Ridge regression from moment matrices (sufficient statistics).

The moments of a set of rows are the Gram matrix of [1, features, label]. They are additive across
partitions and row sets, so a single pass over the data is enough to fit a model for any fold,
feature subset or category.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import (
    Batches,
    sum_over_partitions,
    to_matrix,
    to_vectors,
)

# L2 penalty on standardized features, suited to a model that explains about 2/3 of the variance.
_PENALTY_PER_FEATURE = 0.5
# Features are stored in single precision, where extreme values overflow to infinity.
_MAX_FEATURE_VALUE = 1e30


def log_compress(features: np.ndarray) -> np.ndarray:
    """Log-scale values outside [-1, 1] so that outliers do not dominate a linear fit."""
    result = features.astype(np.float64)
    is_large = np.abs(result) > 1
    large = result[is_large]
    result[is_large] = np.copysign(
        1 + np.log(np.abs(large).clip(max=_MAX_FEATURE_VALUE)), large
    )
    return result


def compute_moments(batch: pa.RecordBatch | pa.Table, n_features: int) -> np.ndarray:
    """Compute the moment matrix of a batch with features and label columns."""
    features = log_compress(to_matrix(batch["features"], n_features))
    augmented = np.column_stack(
        [np.ones(len(batch)), features, batch["label"].to_numpy()]
    )
    return augmented.T @ augmented


def compute_moments_by_part(df: DataFrame, n_parts: int, n_features: int) -> np.ndarray:
    """Compute the moment matrix of each 0-based ``part``, skipping rows whose part is null."""
    shape = (n_parts, n_features + 2, n_features + 2)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            part_ids = batch["part"].to_numpy()
            for part in np.unique(part_ids):
                sums[part] += compute_moments(
                    batch.filter(part_ids == part), n_features
                )
        return sums

    assigned_df = df.filter(F.col("part").isNotNull()).select(
        "part", "features", "label"
    )
    return sum_over_partitions(assigned_df, aggregate_partition, shape)


class StandardizedMoments(NamedTuple):
    """Moments of features standardized to mean 0 and variance 1. Constant features become 0."""

    means: np.ndarray
    scales: np.ndarray
    gram: np.ndarray
    with_label: np.ndarray
    label_mean: float
    label_scale: float

    @classmethod
    def of(cls, moments: np.ndarray, columns: Sequence[int]) -> Self:
        """Standardize the features at the given indices. The label is centred but not scaled."""
        indices = np.append(np.asarray(columns, int) + 1, -1)
        n_rows = moments[0, 0]
        means = moments[0, indices] / n_rows
        centred = moments[np.ix_(indices, indices)] - n_rows * np.outer(means, means)
        has_variance = centred.diagonal() > 1e-10 * moments.diagonal()[indices]
        all_scales = np.zeros(len(indices))
        all_scales[has_variance] = np.sqrt(n_rows / centred.diagonal()[has_variance])
        scales = all_scales[:-1]
        gram = centred[:-1, :-1] * np.outer(scales, scales)
        xty = centred[-1, :-1] * scales
        return cls(
            means[:-1], scales, gram, xty, float(means[-1]), float(all_scales[-1])
        )


class Ridge(NamedTuple):
    """A ridge regression model on log-compressed features."""

    intercept: float
    coefficients: Sequence[float]

    @classmethod
    def solve(
        cls,
        moments: np.ndarray,
        columns: Sequence[int] | None = None,
        caution: float = 1.0,
    ) -> Self:
        """Fit on the feature indices in ``columns`` (default: all); other coefficients are 0.

        ``caution`` is a multiplier on the L2 penalty.
        """
        coefficients = np.zeros(len(moments) - 2)
        columns = list(range(len(coefficients)) if columns is None else columns)
        stats = StandardizedMoments.of(moments, columns)
        penalty = caution * _PENALTY_PER_FEATURE * len(columns) * np.eye(len(columns))
        slopes = np.linalg.solve(stats.gram + penalty, stats.with_label) * stats.scales
        coefficients[columns] = slopes
        return cls(
            float(stats.label_mean - slopes @ stats.means), coefficients.tolist()
        )

    def of(self, features: np.ndarray) -> np.ndarray:
        """Predict from a batch of log-compressed features, computing each row independently."""
        return np.vecdot(features, np.array(self.coefficients)) + self.intercept


def predict_linear(models: Sequence[Ridge]) -> Column:
    """Return an array column with each model's prediction from the ``features`` column."""
    n_features = len(models[0].coefficients)

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        features = log_compress(to_matrix(vectors, n_features))
        return to_vectors(np.column_stack([model.of(features) for model in models]))

    return predict("features")
