"""Run independent Spark jobs concurrently, so that short stages do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENCY_SETTING = "spark.pricewright.concurrentJobs"
_DEFAULT_CONCURRENCY = 10


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run jobs in the caller's job group and scheduler pool, returning results in input order."""
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(_DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
