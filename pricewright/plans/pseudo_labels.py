"""Jobs that select test products from the scoring log for pseudo-labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import vectors
from pricewright.functions.prices import blend
from pricewright.operators.catalog.parsing import get_labelled_products
from pricewright.operators.common.sampling import floor_fraction
from pricewright.operators.learning.pseudo_labels import (
    label_counts,
    steadiest,
    with_band,
    with_selection,
)
from pricewright.operators.predictions.blending import TIE_DECIMALS
from pricewright.operators.predictions.scores import (
    compute_fold_averages,
    has_all_folds,
)
from pricewright.plans.inputs import read_blended_test_scores
from pricewright.settings import (
    PSEUDO_LABEL_FRACTION,
    FULL_SETTINGS,
    DEFAULT_BLEND_WEIGHT,
    Settings,
)
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import TEST, TRAIN, read_catalog, read_table


def pseudo_label_select(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Sample a fraction of the test products from the interquartile range of predicted prices.

    Saves ``training_set``: the labelled train products and, if pseudo-labelling is enabled, the
    selected test products, labelled with their predictions and flagged with is_pseudo.
    """
    output = Output.at(spark, output_dir)
    banded_df = with_selection(read_blended_test_scores(spark, data_dir), settings)
    training_df = get_labelled_products(read_catalog(spark, data_dir, TRAIN))
    if settings.use_pseudo_labels:
        pseudo_labels_df = banded_df.filter("selected").select(
            "sample_id", F.col("pred").alias("label")
        )
        training_df = training_df.unionByName(
            read_catalog(spark, data_dir, TEST).join(pseudo_labels_df, "sample_id")
        )
    flagged_df = training_df.withColumn("is_pseudo", F.col("dataset") == TEST)
    output.report(
        "training_set", **label_counts(output.save_table("training_set", flagged_df))
    )
    return banded_df.drop("dataset")


def confidence_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag test products whose predicted price is within the approximate interquartile range."""
    banded_df = with_band(read_blended_test_scores(spark, data_dir), approximate=True)
    return banded_df.drop("dataset", "pred")


def pseudo_select_by_spread(
    spark: SparkSession, data_dir: str, *, share: float = PSEUDO_LABEL_FRACTION
) -> DataFrame:
    """Return the mean label for the ``share`` of test products with the lowest cross-fold stddev."""
    test_df = read_catalog(spark, data_dir, TEST)
    fold_blends = F.zip_with(
        "by_fold_a", "by_fold_b", lambda a, b: blend(DEFAULT_BLEND_WEIGHT, a, b)
    )
    candidates_df = materialize(
        compute_fold_averages(test_df, read_table(spark, data_dir, "model_scores"))
        .filter(has_all_folds())
        .withColumn("blends", fold_blends)
        .withColumn("label", vectors.mean(F.col("blends")))
        .withColumn("spread", vectors.vector_stddev(F.col("blends"), F.col("label")))
        .select("dataset", "sample_id", "label", "spread")
    )
    return steadiest(
        candidates_df, floor_fraction(test_df.count(), share), TIE_DECIMALS
    ).drop("dataset")
