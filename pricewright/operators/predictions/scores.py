"""Extract the latest predictions from a scoring log with rescored products and duplicate rows.

Deduplication uses a max aggregate instead of a window function, so each task shuffles one row per
product and a heavily repeated product causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import vectors
from pricewright.functions.numbers import is_finite
from pricewright.functions.prices import blend
from pricewright.operators.catalog.parsing import get_labelled_products
from pricewright.settings import NUM_FOLDS, LEARNERS


def is_usable_score() -> Column:
    """Check that a log row has a known learner, a valid fold and a finite prediction."""
    is_known_model = F.col("learner").isin(*LEARNERS) & F.col("fold").between(
        0, NUM_FOLDS - 1
    )
    return is_known_model & is_finite(F.col("pred"))


def _latest_score(condition: Column, *tie_break_cols: str) -> Column:
    score = F.struct(
        "scored_at", F.col("pred").cast("double").alias("pred"), *tie_break_cols
    )
    return F.max(F.when(condition, score))


def get_out_of_fold_scores(train_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return labelled products scored by both learners.

    Each row includes the label, the latest pred_a and pred_b, and learner a's fold.
    """
    latest_df = (
        log_df.filter(is_usable_score())
        .groupBy("sample_id")
        .agg(
            *(
                _latest_score(F.col("learner") == name, "fold").alias(name)
                for name in LEARNERS
            )
        )
        .dropna()
    )
    prediction_cols = (F.col(f"{name}.pred").alias(f"pred_{name}") for name in LEARNERS)
    return get_labelled_products(train_df).join(
        latest_df.select("sample_id", "a.fold", *prediction_cols), "sample_id"
    )


def pivot_scores_by_fold(log_df: DataFrame) -> DataFrame:
    """Pivot each product's latest score per fold into the by_fold_a and by_fold_b arrays.

    Folds without a score are null. The log may be a streaming DataFrame.
    """
    model_filters = {
        f"{name}{fold}": (F.col("learner") == name) & (F.col("fold") == fold)
        for name in LEARNERS
        for fold in range(NUM_FOLDS)
    }
    latest_df = (
        log_df.filter(is_usable_score())
        .groupBy("sample_id")
        .agg(
            *(
                _latest_score(condition).alias(model)
                for model, condition in model_filters.items()
            )
        )
    )
    prediction_cols = (
        F.array(*(f"{name}{fold}.pred" for fold in range(NUM_FOLDS))).alias(
            f"by_fold_{name}"
        )
        for name in LEARNERS
    )
    return latest_df.select("sample_id", *prediction_cols)


def with_fold_means(fold_scores_df: DataFrame) -> DataFrame:
    """Add the mean (pred_a, pred_b) and count (folds_a, folds_b) of the non-null fold scores."""
    columns = {}
    for name in LEARNERS:
        non_null_scores = F.array_compact(f"by_fold_{name}")
        columns[f"pred_{name}"] = vectors.mean(non_null_scores)
        columns[f"folds_{name}"] = F.coalesce(F.array_size(non_null_scores), F.lit(0))
    return fold_scores_df.withColumns(columns)


def has_all_folds() -> Column:
    """Check that a row from ``with_fold_means`` has a score for every fold of both learners."""
    return (F.col("folds_a") == NUM_FOLDS) & (F.col("folds_b") == NUM_FOLDS)


def compute_fold_averages(products_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add per-fold scores and their means to every product, with nulls for unscored products."""
    # Use a sort-merge join: the scores are already sorted by the join key, and Spark underestimates
    # their size from the log files.
    return with_fold_means(
        products_df.join(
            pivot_scores_by_fold(log_df).hint("merge"), "sample_id", "left"
        )
    )


def compute_blended_scores(
    products_df: DataFrame, log_df: DataFrame, weight_a: float
) -> DataFrame:
    """Return products scored by both learners, with the blend of their fold means as pred."""
    blended_df = compute_fold_averages(products_df, log_df).withColumn(
        "pred", blend(weight_a)
    )
    return blended_df.filter((F.col("folds_a") > 0) & (F.col("folds_b") > 0))
