"""Matrix helpers: NumPy views of Arrow columns, and sums of fixed-size arrays across partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
ArrowColumn = pa.Array | pa.ChunkedArray

_SLICE_SCHEMA = "start bigint, values binary"
_SLICE_LENGTH = 2**16
_SLICES_PER_SUM = 64
_ROWS_IN_CPU_CACHE = 512


def _to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of non-null, equal-length arrays to a matrix with one row per array."""
    return _to_contiguous(vectors).flatten().to_numpy().reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack numeric segments into a binary column, which Spark transfers much faster than arrays."""
    offsets = (starts * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)


def unpack(
    packed: ArrowColumn, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the row lengths of a column created by ``pack``."""
    packed = _to_contiguous(packed).cast(pa.binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(packed) + 1, 4 * packed.offset
    )
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. All-zero rows are left unchanged."""
    rows = matrix.astype(np.float64)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=rows, where=norms > 0)


class SparseRows(NamedTuple):
    """A batch of sparse vectors in CSR format: row i spans ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: ArrowColumn) -> Self:
        """Create a view of a column of (indices, weights) structs."""
        indices, weights = _to_contiguous(vectors).flatten()
        starts = np.concatenate([[0], np.cumsum(indices.value_lengths().to_numpy())])
        return cls(starts, indices.flatten().to_numpy(), weights.flatten().to_numpy())

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.starts) - 1

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each stored weight."""
        return np.repeat(np.arange(self.size), np.diff(self.starts))

    def transposed(self, width: int) -> Self:
        """Return the transpose, given that this matrix has ``width`` columns."""
        order = np.argsort(self.indices, kind="stable")
        starts = np.searchsorted(self.indices[order], np.arange(width + 1))
        return type(self)(starts, self.row_numbers()[order], self.weights[order])

    def times(self, dense: np.ndarray, dtype: type) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of stored weights."""
        result = np.zeros((self.size, dense.shape[1]), dtype)
        lengths = np.diff(self.starts)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            positions = self.starts[rows, None] + np.arange(length)
            weights = self.weights[positions].astype(dtype)[:, None]
            indices = self.indices[positions]
            chunk_size = max(1, _ROWS_IN_CPU_CACHE // length)
            for chunk_start in range(0, len(rows), chunk_size):
                chunk = slice(chunk_start, chunk_start + chunk_size)
                result[rows[chunk]] = (weights[chunk] @ dense[indices[chunk]])[:, 0]
        return result


def _make_slice_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "values": [values.tobytes()]})


def _split_into_slices(array: np.ndarray) -> Batches:
    flat = np.ravel(array)
    for start in range(0, max(len(flat), 1), _SLICE_LENGTH):
        yield _make_slice_batch(start, flat[start : start + _SLICE_LENGTH])


def _read_slices(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, values in zip(batch["start"], batch["values"]):
            yield start.as_py(), np.frombuffer(values.as_buffer(), dtype)


def _assemble_slices(
    slices_df: DataFrame, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    result = np.zeros(int(np.prod(shape)), dtype)
    for start, values in _read_slices(slices_df.toArrow().to_batches(), dtype):
        result[start : start + len(values)] = values
    return result.reshape(shape)


def sum_over_partitions(
    rows: DataFrame,
    summarize: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``summarize`` computes for each partition.

    The arrays are shuffled in slices and tree-aggregated with a fan-in of about 64. The driver
    therefore collects exactly one array, and task input stays bounded as the partition count grows.
    """

    def summarize_in_slices(batches: Batches) -> Batches:
        yield from _split_into_slices(summarize(batches).astype(dtype, copy=False))

    def sum_slices(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for start, values in _read_slices(batches, dtype):
            sums[start] = sums[start] + values if start in sums else values
        for start, values in sums.items():
            yield _make_slice_batch(start, values)

    partial_sums_df = rows.mapInArrow(summarize_in_slices, _SLICE_SCHEMA)
    n_arrays = rows.rdd.getNumPartitions()
    n_slices = math.ceil(math.prod(shape) / _SLICE_LENGTH) or 1
    while n_arrays > _SLICES_PER_SUM:
        n_arrays = math.ceil(n_arrays / _SLICES_PER_SUM)
        grouped_df = partial_sums_df.withColumn(
            "group", F.spark_partition_id() % n_arrays
        )
        repartitioned_df = grouped_df.repartition(n_arrays * n_slices, "start", "group")
        partial_sums_df = repartitioned_df.mapInArrow(sum_slices, _SLICE_SCHEMA)
    sums_df = partial_sums_df.repartition("start").mapInArrow(sum_slices, _SLICE_SCHEMA)
    return _assemble_slices(sums_df, shape, dtype)


def save_array(spark: SparkSession, array: np.ndarray, path: str) -> None:
    """Write an array as a Parquet table of slices."""
    slices_df = spark.createDataFrame(
        pa.Table.from_batches(_split_into_slices(array)), _SLICE_SCHEMA
    )
    slices_df.write.parquet(path, compression="none")


def load_array(
    spark: SparkSession, path: str, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Read an array written by ``save_array``."""
    return _assemble_slices(
        spark.read.schema(_SLICE_SCHEMA).parquet(path), shape, dtype
    )
