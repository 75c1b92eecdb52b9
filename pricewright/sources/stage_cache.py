"""Cache for the completed stages of a long job, so that a restart does not recompute them."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.sources import storage
from pricewright.sources.outputs import get_latest_version, publish_version

log = logging.getLogger(__name__)


def listing_digest(files_df: DataFrame) -> str:
    """Return an order-independent digest of a file listing."""
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at a path without reading them."""
    if not storage.exists(spark, path):
        return "missing"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing_digest(files_df.select("path", "length", "modificationTime"))


def cache_key(dependencies: Mapping[str, Any] | Sequence) -> str:
    """Hash a stage's dependencies into a cache key, ignoring the order of mapping keys."""
    return hashlib.sha256(
        json.dumps(dependencies, sort_keys=True).encode()
    ).hexdigest()[:20]


@dataclass(frozen=True)
class CacheEntry:
    """A complete cache entry. Downstream stages include its ``key`` in their dependencies."""

    stage: str
    key: str
    path: str
    outcome: str


class StageCache:
    """Directory-backed cache keyed by stage, inputs and settings. Entries are never evicted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def has(self, stage: str, dependencies: Mapping[str, Any]) -> bool:
        """Return whether a complete entry exists for the stage and its dependencies."""
        return (
            get_latest_version(
                self.spark, f"{self.folder}/{stage}-{cache_key(dependencies)}"
            )
            is not None
        )

    def fetch(
        self,
        stage: str,
        dependencies: Mapping[str, Any],
        write_fn: Callable[[str], None],
    ) -> CacheEntry:
        """Return the stage's entry, calling ``write_fn`` only if no complete entry exists."""
        key = cache_key(dependencies)
        entry_dir = f"{self.folder}/{stage}-{key}"
        if latest_version := get_latest_version(self.spark, entry_dir):
            entry = CacheEntry(stage, key, latest_version.path, "loaded")
        else:
            entry = CacheEntry(
                stage, key, publish_version(self.spark, entry_dir, write_fn), "computed"
            )
        log.info("Stage %s %s at %s", stage, entry.outcome, entry.path)
        return entry
