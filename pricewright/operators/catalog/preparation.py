"""The first stage of training: select the eligible products and a photo for each."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.prices import is_valid_price, to_label
from pricewright.operators.images.photos import select_photo_per_product
from pricewright.sources.tables import DATASETS, TRAIN

log = logging.getLogger(__name__)

PREPARED_SCHEMA = (
    "dataset string, sample_id bigint, catalog_content string, image_link string, "
    "local_path string, has_image int, price double, label double"
)


def with_image_path(products_df: DataFrame, images_df: DataFrame) -> DataFrame:
    """Left-join an image listing to add local_path (null if there is no image) and has_image."""
    paths_df = images_df.select(
        "dataset", "sample_id", F.col("file_path").alias("local_path")
    )
    joined_df = products_df.join(paths_df, ["dataset", "sample_id"], "left")
    return joined_df.withColumn(
        "has_image", F.col("local_path").isNotNull().cast("int")
    )


def is_eligible(needs_image: bool = True) -> Column:
    """Match all test products, and train products with a valid price and, if required, an image."""
    is_trainable = is_valid_price(F.col("price"))
    if needs_image:
        is_trainable &= F.col("has_image") == 1
    return (F.col("dataset") != TRAIN) | is_trainable


def _dataset_counts(dataset: str, needs_image: bool) -> Column:
    in_dataset = F.col("dataset") == dataset
    conditions = (
        in_dataset,
        in_dataset & (F.col("has_image") == 1),
        in_dataset & is_eligible(needs_image),
    )
    return F.array(*map(F.count_if, conditions)).alias(dataset)


def prepare[Saved](
    catalogs_df: DataFrame,
    files_df: DataFrame,
    save: Callable[[DataFrame], Saved],
    needs_image: bool = True,
) -> tuple[Saved, dict[str, Any]]:
    """Save the eligible products with ``PREPARED_SCHEMA``, collecting row counts in one pass."""
    observation = Observation()
    products_df = with_image_path(
        catalogs_df, select_photo_per_product(files_df)
    ).observe(
        observation, *(_dataset_counts(dataset, needs_image) for dataset in DATASETS)
    )
    eligible_df = products_df.filter(is_eligible(needs_image)).withColumn(
        "label", to_label(F.col("price"))
    )
    saved = save(eligible_df.select(StructType.fromDDL(PREPARED_SCHEMA).names))

    metrics = {}
    for dataset, (n_read, n_with_image, n_kept) in observation.get.items():
        if not n_read:
            continue
        metrics[dataset] = {
            "rows_read": n_read,
            "rows_with_image": n_with_image,
            "image_percent": 100 * n_with_image / n_read,
            "rows_kept": n_kept,
        }
        if needs_image and not n_with_image:
            log.warning(
                "The %s image folder is missing or has no product's photo", dataset
            )
    return saved, metrics
