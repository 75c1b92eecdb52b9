"""Intermediate tables stored in the cluster's shared checkpoint directory.

These tables survive executor loss, so a lost executor never triggers upstream recomputation.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import storage

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


class _TableTracker(threading.local):
    """Thread-local stack of scopes that track new scratch tables, with the innermost scope last."""

    def __init__(self) -> None:
        self._open: list[set[ScratchTable]] = []

    def __reduce__(self) -> tuple[type, tuple]:
        # Task closures may reference this module, so pickle the tracker without its tables.
        return type(self), ()

    def note(self, table: "ScratchTable") -> None:
        """Register a table with the innermost scope, if one is open."""
        if self._open:
            self._open[-1].add(table)

    @contextmanager
    def recording(self) -> Iterator[set["ScratchTable"]]:
        """Open a tracking scope for the duration of the block and yield its set of tables."""
        self._open.append(set())
        try:
            yield self._open[-1]
        finally:
            self._open.pop()


_table_tracker = _TableTracker()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/pricewright-{uuid.uuid4().hex}"
        storage.make_session_folder(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized to a new directory, kept until ``discard`` or application exit."""

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "scratch")
        storage.make_session_folder(self._spark, self._folder)
        _table_tracker.note(self)
        rows.write.mode("append").parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's files. No query that reads ``rows`` may run afterwards."""
        storage.remove_session_folder(self._spark, self._folder)


@contextmanager
def working_tables() -> Iterator[set[ScratchTable]]:
    """Discard the scratch tables this thread creates in the block on exit, even after an error.

    Remove a table from the yielded set to keep it.
    """
    with _table_tracker.recording() as created_tables:
        try:
            yield created_tables
        finally:
            for table in created_tables:
                table.discard()


def lasting_property[T](compute: Callable[[Any], T]) -> cached_property[T]:
    """Create a cached property whose tables survive any enclosing ``working_tables`` block."""

    @wraps(compute)
    def compute_in_new_scope(self: Any) -> T:
        with _table_tracker.recording():
            return compute(self)

    return cached_property(compute_in_new_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return a scan of it, valid until application exit."""
    return ScratchTable(rows).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is always read in full.

    This is much cheaper than ``materialize`` for long array columns.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
