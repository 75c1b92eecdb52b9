"""Truncated singular value decomposition (SVD) of a tall, sparse matrix of bounded width.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011), which scans the data about three times,
whereas Spark's built-in solver would scan it once for each of hundreds of iterations. Broadcast and
collected arrays have one row per matrix column, regardless of the number of input rows.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import (
    Batches,
    SparseRows,
    sum_over_partitions,
    to_vectors,
    normalise_rows,
)
from pricewright.sources.tables import compute_num_partitions

log = logging.getLogger(__name__)

# Oversample the subspace so that the requested components converge in a few passes.
_OVERSAMPLING_RATIO = 0.4
_MIN_OVERSAMPLES = 10
# Convergence tolerance: stop once no requested singular value grows by this fraction in a pass.
_SETTLED_GAIN = 0.09
_MOST_PASSES = 8
# Each task returns a full columns-by-directions matrix, so it needs enough rows to amortize that.
_ROWS_PER_TASK = (8_000, 2_000_000)

type _Reader = Callable[[pa.Array], SparseRows]


class Decomposition(NamedTuple):
    """Right singular vectors (as columns), singular values and explained variance ratios.

    Components are ordered by descending singular value.
    """

    directions: np.ndarray
    singular_values: list[float]
    variance_ratios: list[float]


def _init_directions(
    column_weights: np.ndarray, n_directions: int, seed: int
) -> np.ndarray:
    """Assign columns to the initial directions round-robin, with random signs.

    Columns are taken in descending weight order, so each direction gets a high-weight column.
    """
    order = np.argsort(-column_weights, kind="stable")
    magnitudes = np.minimum(
        column_weights[order] / column_weights[order[n_directions - 1]], 1
    )
    signs = np.random.default_rng(seed).choice([-1, 1], len(order))
    directions = np.zeros((len(order), n_directions), np.float32)
    directions[order, np.arange(len(order)) % n_directions] = magnitudes * signs
    return directions


def _orthonormalize(directions: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the directions, dropping numerically dependent ones."""
    basis = directions.astype(np.float64)
    for _ in range(2):
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ basis)
        is_significant = eigenvalues > eigenvalues[-1] * 1e-12
        basis = basis @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        if np.all(eigenvalues[is_significant] > eigenvalues[-1] * 1e-6):
            break
    return basis.astype(np.float32)


def _power_iteration_step(
    df: DataFrame, decode: _Reader, directions: np.ndarray
) -> np.ndarray:
    """Compute X'X @ directions, where X is the matrix of term vectors."""
    directions_bc = df.sparkSession.sparkContext.broadcast(directions)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        total = np.zeros_like(directions_bc.value)
        for batch in batches:
            rows = decode(batch["term_vector"])
            projected = rows.times(directions_bc.value, np.float32)
            total += rows.transposed(len(total)).times(projected, np.float32)
        return total

    try:
        return sum_over_partitions(
            df, aggregate_partition, directions.shape, np.float32
        )
    finally:
        directions_bc.destroy()


def _compute_gram_stats(
    df: DataFrame, decode: _Reader, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the Gram matrix of X @ basis, and the column sums and total sum of squares of X."""
    n_columns, rank = basis.shape
    basis_bc = df.sparkSession.sparkContext.broadcast(basis)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        gram = np.zeros((rank, rank))
        column_sums = np.zeros(n_columns)
        sum_squares = 0.0
        for batch in batches:
            rows = decode(batch["term_vector"])
            projected = rows.times(basis_bc.value, np.float64)
            gram += projected.T @ projected
            column_sums += np.bincount(rows.indices, rows.weights, n_columns)
            sum_squares += rows.weights @ rows.weights
        return np.concatenate([gram.ravel(), column_sums, [sum_squares]])

    try:
        sums = sum_over_partitions(df, aggregate_partition, (rank**2 + n_columns + 1,))
    finally:
        basis_bc.destroy()
    return sums[: rank**2].reshape(rank, rank), sums[rank**2 : -1], sums[-1]


def _has_converged(prev_gram: np.ndarray, gram: np.ndarray, n_components: int) -> bool:
    """Check convergence per singular value, since many duplicate rows would dominate a sum."""
    n_values = min(n_components, len(gram))
    before, after = (
        np.linalg.eigvalsh(matrix)[::-1][:n_values] for matrix in (prev_gram, gram)
    )
    rounding_tolerance = after[0] * np.finfo(np.float32).resolution
    return bool(np.all(after <= before * (1 + _SETTLED_GAIN) ** 2 + rounding_tolerance))


def decompose(
    df: DataFrame,
    n_rows: int,
    column_weights: np.ndarray,
    max_components: int,
    seed: int,
    decode: _Reader = SparseRows.of,
) -> Decomposition:
    """Compute the truncated SVD of the uncentred matrix in a materialized term_vector column.

    ``column_weights`` are approximate, positive sums of squares per column, used to initialize the
    iteration. The component count is capped at the row and column counts, and components beyond the
    rank are zero. ``decode`` unpacks a batch of vectors stored in a more compact format.
    """
    n_columns = len(column_weights)
    n_components = min(max_components, n_rows, n_columns)
    zeros = [0.0] * n_components
    zero_result = Decomposition(
        np.zeros((n_columns, n_components), np.float32), zeros, zeros
    )
    if n_components == 0:
        return zero_result

    coalesced_df = df.coalesce(
        compute_num_partitions(df.sparkSession, n_rows, *_ROWS_PER_TASK)
    )
    n_directions = min(
        n_components + max(round(n_components * _OVERSAMPLING_RATIO), _MIN_OVERSAMPLES),
        n_columns,
    )
    basis = _orthonormalize(
        _power_iteration_step(
            coalesced_df, decode, _init_directions(column_weights, n_directions, seed)
        )
    )
    if basis.size == 0:
        return zero_result
    for _ in range(_MOST_PASSES):
        gram_product = _power_iteration_step(coalesced_df, decode, basis)
        prev_gram = basis.T @ gram_product
        basis = _orthonormalize(gram_product)
        gram, column_sums, sum_squares = _compute_gram_stats(df, decode, basis)
        if _has_converged(prev_gram, gram, n_components):
            break
    else:
        log.warning(
            "The singular values were still growing after %d passes", _MOST_PASSES
        )

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    n_missing = max(n_components - len(eigenvalues), 0)
    eigenvalues = np.pad(
        np.maximum(eigenvalues[::-1][:n_components], 0), (0, n_missing)
    )
    directions = basis @ np.pad(
        eigenvectors[:, ::-1][:, :n_components], ((0, 0), (0, n_missing))
    )

    explained_var = np.maximum(
        eigenvalues - (column_sums @ directions) ** 2 / n_rows, 0
    )
    total_var = sum_squares - column_sums @ column_sums / n_rows
    has_variance = total_var > sum_squares * 1e-12
    ratios = (
        explained_var / max(total_var, explained_var.sum())
        if has_variance
        else np.zeros(n_components)
    )
    return Decomposition(
        directions.astype(np.float32), np.sqrt(eigenvalues).tolist(), ratios.tolist()
    )


def project_sparse_vector(
    term_vector: Column,
    directions: np.ndarray,
    to_unit_length: bool = False,
    kind: str = "double",
) -> Column:
    """Multiply a sparse vector by a projection matrix with one row per vector index.

    The product is computed in double precision and returned as an array of element type ``kind``.
    """
    directions_bc = SparkSession.active().sparkContext.broadcast(directions)

    @F.arrow_udf(f"array<{kind}>")
    def project(term_vectors: pa.Array) -> pa.Array:
        projected = SparseRows.of(term_vectors).times(directions_bc.value, np.float64)
        vectors = to_vectors(normalise_rows(projected) if to_unit_length else projected)
        return vectors.cast(pa.list_(pa.type_for_alias(kind)))

    return project(term_vector)
