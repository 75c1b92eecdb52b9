"""Versioned job outputs with atomic commits.

Each output is a folder of numbered versions. A writer creates a new version and commits it with a
completion marker; readers use the latest complete version. No renames or deletes are needed, so
this is safe on object stores, and an interrupted job leaves the previous version current.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import storage
from pricewright.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v([0-9]{10})-[0-9a-f]+")


class Version(NamedTuple):
    """The number and path of an output version."""

    number: int
    path: str


def _list_all_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    for name in reversed(storage.list_child_names(spark, folder)):
        if match := _VERSION_PATTERN.fullmatch(name):
            yield Version(int(match[1]), f"{folder}/{name}")


def list_complete_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the complete versions in a folder, newest first."""
    for version in _list_all_versions(spark, folder):
        if storage.exists(spark, f"{version.path}/{COMPLETE_MARKER}"):
            yield version


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest complete version, or None if there is none."""
    return next(list_complete_versions(spark, folder), None)


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, or raise FileNotFoundError if none exists."""
    version = get_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return version.path


def publish_version(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], Any],
    version_number: int | None = None,
) -> str:
    """Write a version (the next by default) with ``write_fn``, commit it and return its path."""
    if version_number is None:
        last_version = next(_list_all_versions(spark, folder), None)
        version_number = 0 if last_version is None else last_version.number + 1
    path = f"{folder}/v{version_number:010d}-{uuid.uuid4().hex[:8]}"
    write_fn(path)
    storage.write_json(spark, f"{path}/{COMPLETE_MARKER}", version_number)
    return path


@dataclass(frozen=True)
class Output:
    """A job's output folder, which stores its tables, models and reports by name."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Self:
        """Create a Output at ``folder``, or at a new path under the shared checkpoint folder."""
        return cls(
            spark, folder.rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the folder of a named output."""
        return f"{self.folder}/{name}"

    def save(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Publish a new version of a named output by calling ``write_fn`` with the version path."""
        path = publish_version(self.spark, self.path(name), write_fn)
        log.info("Saved %s to %s", name, path)
        return path

    def save_table(
        self, name: str, df: DataFrame, by_dataset: bool = False
    ) -> DataFrame:
        """Publish a Parquet table version, optionally partitioned by dataset, and read it back."""
        writer = df.write.partitionBy("dataset") if by_dataset else df.write
        path = self.save(name, writer.parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def load_table(self, name: str) -> DataFrame:
        """Read the latest complete version of a named table."""
        return self.spark.read.parquet(get_current_path(self.spark, self.path(name)))

    def report(self, name: str, **metrics: Any) -> None:
        """Log the metrics and save them as a JSON report."""
        log.info("%s: %s", name, json.dumps(metrics))
        publish_version(
            self.spark,
            self.path(f"reports/{name}"),
            lambda path: storage.write_json(self.spark, f"{path}/report.json", metrics),
        )

    def load_report(self, name: str) -> dict[str, Any]:
        """Load the metrics from the latest complete version of a named report."""
        path = get_current_path(self.spark, self.path(f"reports/{name}"))
        return storage.read_json(self.spark, f"{path}/report.json")
