"""Readers for images stored as individual files in ``train`` and ``test`` folders."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import storage
from pricewright.sources.folders import read_file_content, list_files
from pricewright.sources.stage_cache import fingerprint, listing_digest
from pricewright.sources.tables import DATASETS, SCHEMAS, create_small_dataframe


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_images_at(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``path`` as the image_files table if it ends in ``.parquet``, else as image folders.

    Both have the columns file_path, modified_at and content. A missing path returns no rows.
    """
    schema = SCHEMAS["image_files"]
    if not path or not storage.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    if _is_parquet_path(path):
        return spark.read.schema(schema).parquet(path)
    files_df = list_files(spark, path, DATASETS)
    return files_df.select("file_path", "modified_at", read_file_content(spark, path))


def images_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes whenever the result of ``read_images_at`` may have changed."""
    if _is_parquet_path(path) or not storage.exists(spark, path):
        return fingerprint(spark, path)
    return listing_digest(list_files(spark, path, DATASETS))


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image_files table in ``data_dir``, or return an empty DataFrame if it is missing."""
    return read_images_at(spark, f"{data_dir}/image_files.parquet")
