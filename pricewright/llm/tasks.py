"""Helpers for executor-side code and for materialising intermediate tables between jobs."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.common.arrays import Batches
from pricewright.sources.scratch import ScratchTable, working_tables

_MATERIALISE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written, so delete them then.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: an executor holds several off-heap copies of each batch sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "10m",
}


class WorkerCachedValue[T]:
    """A bounded-size broadcast value, deserialised once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._cell = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> T:
        """Return this worker's cached copy, deserialising it on first access."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def split_text_batches(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Batches:
    """Split batches on row boundaries into chunks of at most ``chunk_bytes`` of ``text``, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        )
        if len(end_offsets):
            n_chunks = -(-end_offsets[-1] // chunk_bytes)
            boundaries = np.searchsorted(
                end_offsets,
                np.arange(n_chunks + 1) * end_offsets[-1] // n_chunks,
                side="right",
            )
            for start, end in pairwise(np.unique(boundaries)):
                yield batch.slice(start, end - start)


@contextmanager
def sparing_writes(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce disk and memory use during writes, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in _MATERIALISE_CONF}
    try:
        for key, value in _MATERIALISE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialise(df: DataFrame) -> ScratchTable:
    """Write a DataFrame to a scratch table, using settings that reduce disk and memory use."""
    with sparing_writes(df.sparkSession):
        return ScratchTable(df)


def materialise_result(step: Callable[[], DataFrame]) -> ScratchTable:
    """Materialise the DataFrame returned by ``step`` and delete its intermediate tables."""
    with working_tables() as intermediate_tables:
        intermediate_tables.remove(result := materialise(step()))
    return result
