"""Jobs that parse, prepare, sample and split the train and test catalogs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions import catalog
from pricewright.functions.hashing import id_bucket
from pricewright.operators.catalog.parsing import (
    NUMERIC_FEATURES,
    with_parsed_fields,
    with_numeric_features,
)
from pricewright.operators.catalog.preparation import prepare
from pricewright.operators.common.joins import fill_missing_key_combinations
from pricewright.operators.common.sampling import draw, shuffled_fold_column
from pricewright.settings import DEBUG_SAMPLE_SIZE, NUM_FOLDS, SEED
from pricewright.sources.image_folders import read_images
from pricewright.sources.outputs import Output
from pricewright.sources.tables import DATASETS, TRAIN, read_catalog, read_catalogs


def catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's item name, bullet points, full text, unit and quantity."""
    return with_parsed_fields(read_catalogs(spark, data_dir)).select(
        "dataset",
        "sample_id",
        "item_name",
        "bullet_points",
        "num_bullets",
        "full_text",
        "unit",
        "value",
    )


def brand_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand (the item name's first word), with and without a leading article."""
    return with_parsed_fields(read_catalogs(spark, data_dir)).select(
        "dataset",
        "sample_id",
        "brand",
        catalog.brand(F.col("item_name"), skip_article=True).alias("brand_no_article"),
    )


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's text statistics, flags and interactions, filling nulls with zero."""
    parsed_df = with_parsed_fields(read_catalogs(spark, data_dir))
    return with_numeric_features(parsed_df).select(
        "dataset", "sample_id", *NUMERIC_FEATURES
    )


def catalog_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products missing each field per catalog, to detect format changes early."""
    has_content = F.col("catalog_content").isNotNull()
    missing_checks = {
        "n_null_content": ~has_content,
        "n_no_name": F.col("item_name") == "",
        "n_no_bullets": F.col("num_bullets") == 0,
        "n_no_value": has_content & F.col("value").isNull(),
        "n_no_unit": F.col("unit").isin(catalog.UNKNOWN, ""),
        "n_no_link": F.coalesce("image_link", F.lit("")) == "",
    }
    report = (
        with_parsed_fields(read_catalogs(spark, data_dir))
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_products"),
            *(
                F.count_if(is_missing).alias(name)
                for name, is_missing in missing_checks.items()
            ),
        )
    )
    return fill_missing_key_combinations(report, {"dataset": DATASETS})


def catalog_prepare(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add each product's image path and label, and drop training products missing either.

    Saves the ``prepared`` table and reports how many rows were read, had an image and were kept.
    """
    output = Output.at(spark, output_dir)
    catalogs = read_catalogs(spark, data_dir)
    image_files = read_images(spark, data_dir)
    prepared_df, metrics = prepare(
        catalogs, image_files, lambda df: output.save_table("prepared", df)
    )
    output.report("prepared", **metrics)
    return prepared_df


def debug_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = DEBUG_SAMPLE_SIZE,
    seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of ``size`` products per catalog for quick test runs."""
    samples = (
        draw(read_catalog(spark, data_dir, dataset), size, seed) for dataset in DATASETS
    )
    sample_rank = F.row_number().over(Window.partitionBy("dataset").orderBy("draw_key"))
    return reduce(DataFrame.union, samples).select(
        "dataset",
        sample_rank.alias("draw_no"),
        "sample_id",
        "catalog_content",
        "image_link",
        "price",
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, *, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each training product to an equal-sized shuffled fold and a stable hash-based fold."""
    train_df = read_catalog(spark, data_dir, TRAIN)
    return train_df.select(
        "sample_id",
        shuffled_fold_column(train_df, folds, seed).alias("fold"),
        id_bucket(F.col("sample_id"), folds).alias("hash_fold"),
    )
