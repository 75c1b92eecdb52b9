"""Ridge regression on sparse vectors of bounded dimension, by preconditioned conjugate gradients.

The normal equations would have a row and a column for each of tens of thousands of terms, so they
are never materialized. Each iteration computes a matrix-vector product in one pass over the data.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import Batches, SparseRows, sum_over_partitions
from pricewright.sources.tables import compute_num_partitions

# Stop iterating once the loss is provably within either tolerance of its minimum.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 1e-10
_ROWS_PER_TASK = (20_000, 2_000_000)


class SparseRidge(NamedTuple):
    """A fitted linear model and the number of training rows containing each feature."""

    intercept: float
    effects: np.ndarray
    row_counts: np.ndarray


def _sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[SparseRows, np.ndarray], list],
    shape: tuple[int, int],
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                SparseRows.of(batch["term_vector"]), batch["label"].to_numpy()
            )
        return total

    return sum_over_partitions(df, aggregate_partition, shape)


def fit_sparse_ridge(df: DataFrame, n_features: int) -> SparseRidge | None:
    """Regress label on term_vector with a unit L2 penalty. Return None if the input is empty."""
    stats_df = df.agg(F.count("*"), F.avg("label"), F.var_pop("label"))
    n_rows, mean_label, variance = stats_df.first()
    if not n_rows:
        return None
    df = df.coalesce(compute_num_partitions(df.sparkSession, n_rows, *_ROWS_PER_TASK))

    def compute_moments(batch: SparseRows, labels: np.ndarray) -> list:
        cross_products = batch.weights * (labels - mean_label)[batch.row_numbers()]
        moment_weights = (None, batch.weights, batch.weights**2, cross_products)
        return [
            np.bincount(batch.indices, weights, n_features)
            for weights in moment_weights
        ]

    counts, sums, sum_squares, rhs = _sum_over_batches(
        df, compute_moments, (4, n_features)
    )

    def apply_regularized_gram(direction: np.ndarray) -> np.ndarray:
        """Compute (G + I) @ direction, where G is the centred Gram matrix."""
        mean = sums @ direction / n_rows

        def multiply_batch(batch: SparseRows, _: np.ndarray) -> list:
            row_indices = batch.row_numbers()
            projected = (
                np.bincount(row_indices, batch.weights * direction[batch.indices])
                - mean
            )
            return [
                np.bincount(
                    batch.indices, batch.weights * projected[row_indices], n_features
                )
            ]

        return _sum_over_batches(df, multiply_batch, (1, n_features))[0] + direction

    diagonal = sum_squares - sums**2 / n_rows + 1
    coefs, residual, direction = np.zeros(n_features), rhs, rhs / diagonal
    while True:
        # All eigenvalues are at least 1, so the squared residual norm bounds the optimality gap.
        gap_bound = residual @ residual
        loss_lower_bound = n_rows * variance - (rhs + residual) @ coefs - gap_bound
        if gap_bound <= max(
            _RELATIVE_TOLERANCE * loss_lower_bound, _ABSOLUTE_TOLERANCE
        ):
            return SparseRidge(float(mean_label - sums @ coefs / n_rows), coefs, counts)
        rho = residual @ (residual / diagonal)
        gram_product = apply_regularized_gram(direction)
        step_size = rho / (direction @ gram_product)
        coefs = coefs + step_size * direction
        residual = residual - step_size * gram_product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
