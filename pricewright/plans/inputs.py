"""Input loaders and fitting helpers shared by several job modules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.hashing import id_bucket
from pricewright.operators.catalog.parsing import with_parsed_fields
from pricewright.operators.features.matrix import FeatureModel, prepare_training_rows
from pricewright.operators.images.networks import ImageNetwork, convolution_network
from pricewright.operators.images.photos import filter_product_photos
from pricewright.operators.learning.price_model import PriceModel
from pricewright.operators.predictions.scores import (
    compute_blended_scores,
    get_out_of_fold_scores,
)
from pricewright.operators.text.terms import TermRules
from pricewright.operators.text.tfidf import Vocabulary
from pricewright.settings import NUM_FOLDS, DEFAULT_BLEND_WEIGHT, Settings, TextSettings
from pricewright.sources.image_folders import read_images
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    TEST,
    TRAIN,
    repartition_small_scan,
    read_catalog,
    read_catalogs,
    read_parameter_rows,
    read_stop_words,
    read_table,
)


def read_parsed_for_text(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    """Read and parse the given catalogs, repartitioning small scans to parallelize tokenization."""
    return with_parsed_fields(
        repartition_small_scan(read_catalogs(spark, data_dir, *datasets), "sample_id")
    )


def summarize_per_dataset(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to each parsed catalog and union the results with a dataset column."""
    train_df, test_df = (
        summarize(read_parsed_for_text(spark, data_dir, dataset)).withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset in (TRAIN, TEST)
    )
    return train_df.union(test_df)


def load_term_rules(
    spark: SparkSession, data_dir: str, text: TextSettings
) -> TermRules:
    """Build the tokenization rules using the stop words in ``data_dir``."""
    return TermRules(read_stop_words(spark, data_dir), text.max_words)


def fit_vocabulary(
    spark: SparkSession, data_dir: str, text: TextSettings
) -> Vocabulary:
    """Fit the TF-IDF vocabulary on the full train catalog."""
    train_df = read_parsed_for_text(spark, data_dir, TRAIN)
    return Vocabulary.fit(train_df, read_stop_words(spark, data_dir), text)


def read_photos(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read image files named after a product, repartitioning small scans to parallelize decoding."""
    return repartition_small_scan(
        filter_product_photos(read_images(spark, data_dir), *datasets), "file_path"
    )


def read_network(spark: SparkSession, data_dir: str) -> ImageNetwork:
    """Load the convolutional image network from the encoder_weights table."""
    return convolution_network(read_parameter_rows(spark, data_dir, "encoder_weights"))


def read_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, labelled train products with both learners' latest out-of-fold predictions."""
    train_df = with_parsed_fields(read_catalog(spark, data_dir, TRAIN))
    return get_out_of_fold_scores(train_df, read_table(spark, data_dir, "model_scores"))


def read_blended_test_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize the blended prediction, ``pred``, for test products scored by both learners."""
    test_df = with_parsed_fields(read_catalog(spark, data_dir, TEST))
    blended_df = compute_blended_scores(
        test_df, read_table(spark, data_dir, "model_scores"), DEFAULT_BLEND_WEIGHT
    )
    return materialize(
        blended_df.select("dataset", "sample_id", "pred", *extra_columns)
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the 20% of train products used for evaluation."""
    return (F.col("dataset") == TRAIN) & (id_bucket(F.col("sample_id"), NUM_FOLDS) == 0)


def fit_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *datasets: str,
    hold_out: bool = False
) -> tuple[DataFrame, FeatureModel]:
    """Fit features on the given catalogs and return the materialized, encoded rows and the model.

    ``hold_out`` sets the holdout labels to null so that they do not leak into the target encodings.
    """
    catalogs_df = repartition_small_scan(
        read_catalogs(spark, data_dir, *datasets), "sample_id"
    )
    products_df = prepare_training_rows(
        catalogs_df, read_table(spark, data_dir, "image_vectors"), settings
    )
    if hold_out:
        products_df = products_df.withColumn(
            "label", F.when(~is_held_out(), F.col("label"))
        )
    stop_words = read_stop_words(spark, data_dir)
    feature_model, encoded_df = FeatureModel.fit_and_encode(
        products_df, stop_words, settings
    )
    return encoded_df, feature_model


def fit_without_held_out(
    spark: SparkSession, data_dir: str, settings: Settings
) -> PriceModel:
    """Fit a price model on the train catalog, excluding the holdout set."""
    train_df = read_catalog(spark, data_dir, TRAIN).filter(~is_held_out())
    return PriceModel.fit(
        repartition_small_scan(train_df, "sample_id"),
        read_table(spark, data_dir, "image_vectors"),
        read_stop_words(spark, data_dir),
        settings,
    )


def unseen(catalogs_df: DataFrame) -> DataFrame:
    """Return the test and holdout products, unseen by ``fit_without_held_out``, without prices."""
    return catalogs_df.filter((F.col("dataset") == TEST) | is_held_out()).drop("price")
