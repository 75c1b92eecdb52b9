"""A binned training dataset shared by many models, and the histograms used to find tree splits.

A split only compares a value with a bin edge, so each feature is stored as its bin index, usually
one byte. Every pass scans all rows and collects a fixed-size result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import (
    ArrowColumn,
    Batches,
    sum_over_partitions,
    to_matrix,
)
from pricewright.sources.scratch import checkpoint
from pricewright.sources.tables import (
    compute_num_partitions,
    compute_num_partitions_in_waves,
)

# Indices of the statistics for a set of rows: row count, total weight and weighted residual sum.
ROWS, WEIGHT, RESIDUAL = _SUMS = range(3)

_BLOCK_SCHEMA = "parts binary, bins binary, residuals binary"
_ROWS_PER_BLOCK = 30_000
_ROWS_PER_TASK = (10_000, 500_000)
# Matches the sample size that Spark ML uses to compute bin edges.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_MAX_PAIRED_BINS = 64
_TREES_PER_CHECKPOINT = 100


class NodeSplit(NamedTuple):
    """A split sending rows with bin <= ``last_bin`` to node ``left``, the rest to ``left + 1``."""

    feature: int
    last_bin: int
    left: int
    gain: float


class Tree(NamedTuple):
    """A regression tree: row sampling parameters, ensemble weight, node statistics and splits."""

    seed: tuple[int, ...]
    row_share: float
    weight: float
    sums: list[list[float]]
    cuts: dict[int, NodeSplit]

    def values(self) -> list[float]:
        """Return the weighted mean residual of each node."""
        return [
            stats[RESIDUAL] / stats[WEIGHT] if stats[WEIGHT] else 0.0
            for stats in self.sums
        ]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(self.sums)))
        for node, split in self.cuts.items():
            goes_right = bins[split.feature] > split.last_bin
            node_ids += (node_ids == node) * (
                node_ids.dtype.type(split.left - node) + goes_right
            )
        return node_ids

    def step(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's weighted contribution to each row's prediction."""
        return (self.weight * np.array(self.values())).take(self.leaves(bins))


class HistogramRequest(NamedTuple):
    """A request for statistics on weighted parts, after applying ``trees`` and then ``recent``.

    With ``nodes``, the result is a histogram by feature and bin for each node, covering at least
    ``columns``. Without nodes, it is the sum of absolute errors after each of the recent trees.
    """

    weights: Mapping[int, float]
    trees: Sequence[Tree]
    recent: Sequence[Tree]
    nodes: Sequence[tuple[Tree, int]] = ()
    columns: Sequence[int] = ()


class _Block(NamedTuple):
    """A columnar block of rows, with a bin array per feature and a residual array per model."""

    number: int
    parts: np.ndarray
    bins: np.ndarray
    residuals: np.ndarray

    def left_by(self, model: int, trees: Sequence[Tree]) -> np.ndarray:
        # Until the first checkpoint, all models share a single residual array: the labels.
        residuals = self.residuals[model % len(self.residuals)].copy()
        for tree in trees:
            residuals -= tree.step(self.bins)
        return residuals


class _FeatureBundles(NamedTuple):
    """Packs low-cardinality features, such as indicators, into shared mixed-radix codes.

    For each feature, ``lines`` holds its bundle index, ``places`` its place value within the code
    and ``sizes`` its number of bins.
    """

    lines: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, edges: Sequence[np.ndarray], n_bins: int) -> Self:
        layout, bundle, stride = [], 0, 1
        for size in (len(feature_edges) + 1 for feature_edges in edges):
            if stride * size > n_bins:
                bundle, stride = bundle + 1, 1
            layout.append((bundle, stride, size))
            stride *= size
        return cls(*np.array(layout).T)

    @property
    def n_lines(self) -> int:
        return int(self.lines[-1]) + 1

    def codes(self, bins: np.ndarray) -> np.ndarray:
        codes = np.zeros((self.n_lines, bins.shape[1]), bins.dtype)
        for feature_bins, bundle, stride, size in zip(bins, *self):
            if size > 1:
                codes[bundle] += (
                    feature_bins * int(stride) if stride > 1 else feature_bins
                )
        return codes

    def by_feature(self, bundle_sums: np.ndarray) -> np.ndarray:
        sums = bundle_sums[..., self.lines, :]
        codes = np.arange(bundle_sums.shape[-1])
        for feature in np.flatnonzero(np.bincount(self.lines)[self.lines] > 1):
            feature_bins = codes // self.places[feature] % self.sizes[feature]
            sums[..., feature, :] = sums[..., feature, :] @ (
                feature_bins[:, None] == codes
            )
        return sums


def _serialize_block(
    parts: np.ndarray, bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    arrays = {"parts": parts, "bins": bins, "residuals": residuals}
    return pa.record_batch({name: [array.tobytes()] for name, array in arrays.items()})


def _blocks(batches: Batches, n_bins: int) -> Iterator[_Block]:
    dtypes = {
        "parts": np.int32,
        "bins": np.min_scalar_type(n_bins - 1),
        "residuals": np.float64,
    }
    for batch in batches:
        for i, block_id in enumerate(batch["number"].to_pylist()):
            parts, *rest = (
                np.frombuffer(batch[col][i].as_buffer(), dtypes[col]) for col in dtypes
            )
            yield _Block(
                block_id, parts, *(array.reshape(-1, len(parts)) for array in rest)
            )


def _to_feature_major(features: ArrowColumn, width: int) -> np.ndarray:
    """Return a matrix with one row per feature.

    Infinities are clipped to the finite range. NaN becomes the largest value, since it sorts last.
    """
    matrix = to_matrix(features, width)
    if not np.isfinite(matrix).all():
        matrix = np.nan_to_num(matrix, nan=np.finfo(matrix.dtype).max)
    return matrix.T


def _compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the midpoints between distinct values, or those nearest the quantiles if too many."""
    values, counts = np.unique(sample.astype(np.float64), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    target_ranks = np.arange(1, n_bins) * len(sample) / n_bins
    positions = np.interp(
        target_ranks, np.cumsum(counts)[:-1], np.arange(len(midpoints))
    )
    return midpoints[np.unique(positions.round().astype(int))]


def _bin_rows(rows: DataFrame, edges: Sequence[np.ndarray], n_bins: int) -> DataFrame:
    bin_dtype = np.min_scalar_type(n_bins - 1)

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        columns = _to_feature_major(batch["features"], len(edges))
        above = (
            col.astype(np.float64) > bounds[:, None]
            for col, bounds in zip(columns, edges)
        )
        bins = np.stack(
            [mask.view(np.uint8).sum(axis=0, dtype=bin_dtype) for mask in above]
        )
        return batch["part"].to_numpy().copy(), bins, batch["label"].to_numpy().copy()

    def build_blocks(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            buffered.append(bin_batch(batch))
            if sum(len(parts) for parts, *_ in buffered) >= _ROWS_PER_BLOCK:
                yield _serialize_block(*map(np.hstack, zip(*buffered)))
                buffered = []
        if buffered:
            yield _serialize_block(*map(np.hstack, zip(*buffered)))

    typed_df = rows.select(
        F.col("part").cast("int"), "features", F.col("label").cast("double")
    )
    return typed_df.mapInArrow(build_blocks, _BLOCK_SCHEMA)


def _encode_bin_pairs(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Encode each pair of bundles as one code. An unpaired last bundle is padded with bin 0."""
    codes = bins[::2] * np.uint16(n_bins)
    codes[: len(bins) // 2] += bins[1::2]
    return codes


def _sums_by_code(
    codes: np.ndarray,
    lines: np.ndarray,
    n_codes: int,
    rows: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Sum weighted residuals and weights by code in one pass, as real and imaginary components.

    Unless all weights are 1, a second histogram holds the row counts in its imaginary component.
    """
    values = weights * (residuals + 1j)
    is_unweighted = np.all(weights == 1)
    sums = np.zeros((1 if is_unweighted else 2, len(codes), n_codes), complex)
    for i in np.unique(lines).tolist():
        row_codes = codes[i].take(rows).astype(np.intp)
        np.add.at(sums[0, i], row_codes, values)
        if not is_unweighted:
            sums[1, i].imag = np.bincount(row_codes, None, n_codes)
    return sums


def _unpair_histograms(sums: np.ndarray, n_bins: int) -> np.ndarray:
    joint = sums.reshape(len(sums), -1, n_bins, n_bins)
    ones = np.ones(n_bins)
    return np.stack([joint @ ones, ones @ joint], axis=2).reshape(len(sums), -1, n_bins)


def _compute_block_histograms(
    block: _Block,
    requests: Mapping[int, HistogramRequest],
    bundles: _FeatureBundles,
    n_bins: int,
) -> Iterator[np.ndarray]:
    """Yield the block's partial sums for every request. Pairing bundles halves the work."""
    codes = bundles.codes(block.bins)
    pair_codes = (
        _encode_bin_pairs(codes, n_bins) if n_bins <= _MAX_PAIRED_BINS else None
    )
    for model, request in requests.items():
        residuals = block.left_by(model, request.trees)
        weights = sum(
            (block.parts == part) * float(w) for part, w in request.weights.items()
        )
        for tree in request.recent:
            residuals -= tree.step(block.bins)
            if not request.nodes:
                yield np.sum(weights * np.abs(residuals), keepdims=True)
        bundle_ids = bundles.lines[list(request.columns)]
        for tree, node in request.nodes:
            draws = np.random.default_rng([*tree.seed, block.number]).random(
                len(weights)
            )
            is_sampled = (weights > 0) & (draws < tree.row_share)
            rows = np.flatnonzero(is_sampled & (tree.leaves(block.bins) == node))
            node_data = (rows, weights[rows], residuals[rows])
            if pair_codes is None:
                sums = _sums_by_code(codes, bundle_ids, n_bins, *node_data)
            else:
                pair_sums = _sums_by_code(
                    pair_codes, bundle_ids // 2, n_bins**2, *node_data
                )
                sums = _unpair_histograms(pair_sums, n_bins)[:, : len(codes)]
            yield np.stack([sums[-1].imag, sums[0].imag, sums[0].real])


class BinnedRows:
    """Checkpointed rows of binned features, label and part, with each feature's bin ``edges``."""

    def __init__(
        self,
        rows: DataFrame,
        part_sizes: Mapping[int, int],
        train_parts: Sequence[int],
        n_bins: int,
    ) -> None:
        """Bin the parts in ``part_sizes``. Edges use only the features of ``train_parts``."""
        fraction = max(n_bins**2, _BIN_EDGE_SAMPLE_ROWS) / sum(
            part_sizes[part] for part in train_parts
        )
        features_df = rows.filter(F.col("part").isin(list(train_parts))).select(
            "features"
        )
        sample = features_df.sample(min(fraction, 1.0), seed=0).toArrow()["features"]
        self.edges = [
            _compute_bin_edges(column, n_bins)
            for column in _to_feature_major(sample, len(sample[0]))
        ]
        self.sizes, self.n_bins, self._bundles = (
            part_sizes,
            n_bins,
            _FeatureBundles.of(self.edges, n_bins),
        )
        spark, n_rows, (min_rows, max_rows) = (
            rows.sparkSession,
            sum(part_sizes.values()),
            _ROWS_PER_TASK,
        )
        self._tasks = compute_num_partitions(spark, n_rows, min_rows, max_rows)
        if self._tasks > spark.sparkContext.defaultParallelism:
            self._tasks = compute_num_partitions_in_waves(spark, n_rows, max_rows)
        self._settled: dict[int, int] = {}
        blocks_df = _bin_rows(
            rows.filter(F.col("part").isin(list(part_sizes))), self.edges, n_bins
        )
        self._blocks = checkpoint(
            blocks_df.withColumn("number", F.monotonically_increasing_id())
        )

    def _unsettled(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, HistogramRequest]:
        return {
            model: request._replace(trees=request.trees[self._settled.get(model, 0) :])
            for model, request in requests.items()
        }

    def _settle(self, requests: Mapping[int, HistogramRequest]) -> None:
        """Checkpoint the current residuals to limit the number of trees each pass must apply."""
        trees = {
            model: request.trees for model, request in self._unsettled(requests).items()
        }
        n_bins = self.n_bins
        models = range(max(trees) + 1)

        def update_residuals(batches: Batches) -> Batches:
            for block in _blocks(batches, n_bins):
                residuals = np.stack(
                    [block.left_by(model, trees.get(model, ())) for model in models]
                )
                yield _serialize_block(
                    block.parts, block.bins, residuals
                ).append_column("number", [block.number])

        self._blocks = checkpoint(
            self._blocks.mapInArrow(update_residuals, f"{_BLOCK_SCHEMA}, number bigint")
        )
        self._settled = {
            model: len(request.trees) for model, request in requests.items()
        }

    def answer(self, requests: Mapping[int, HistogramRequest]) -> dict[int, np.ndarray]:
        """Compute the requested sums for all active models in one pass, keyed by model index."""
        max_pending_trees = max(
            len(request.trees) for request in self._unsettled(requests).values()
        )
        if max_pending_trees >= _TREES_PER_CHECKPOINT:
            self._settle(requests)
        pending = self._unsettled(requests)
        bundles = self._bundles
        n_bins = self.n_bins
        node_shape = (len(_SUMS), bundles.n_lines, n_bins)
        shapes = [
            (
                (len(request.nodes), *node_shape)
                if request.nodes
                else (len(request.recent),)
            )
            for request in pending.values()
        ]
        *offsets, length = np.cumsum([math.prod(shape) for shape in shapes]).tolist()

        def aggregate_partition(batches: Batches) -> np.ndarray:
            total = np.zeros(length)
            for block in _blocks(batches, n_bins):
                total += np.concatenate(
                    list(_compute_block_histograms(block, pending, bundles, n_bins)),
                    axis=None,
                )
            return total

        sums = sum_over_partitions(
            self._blocks.coalesce(self._tasks), aggregate_partition, (length,)
        )
        results = zip(pending, map(np.reshape, np.split(sums, offsets), shapes))
        return {
            i: bundles.by_feature(stats) if pending[i].nodes else stats
            for i, stats in results
        }
