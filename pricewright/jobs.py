"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright.plans import (
    catalog,
    categories,
    deliveries,
    distributions,
    downloads,
    evaluation,
    experiments,
    images,
    photo_experiments,
    pricing,
    pseudo_labels,
    restart_drill,
    scoring,
    similarity,
    submissions,
    text,
    training,
    vectors,
)
from pricewright.streaming import monitors, prices, products

_JOB_MODULES = (
    pricing,
    restart_drill,
    scoring,
    submissions,
    catalog,
    deliveries,
    downloads,
    images,
    vectors,
    text,
    categories,
    distributions,
    similarity,
    training,
    experiments,
    photo_experiments,
    evaluation,
    pseudo_labels,
    products,
    prices,
    monitors,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...)`` functions, keyed by name, in module order."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
