"""Jobs that validate the scoring log and evaluate both logged learners against actual prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.prices import (
    blend,
    percentage_error,
    smape,
    to_clipped_price,
    to_price,
)
from pricewright.operators.common.joins import (
    LookupTable,
    fill_missing_key_combinations,
)
from pricewright.operators.common.ordering import exact_quantiles
from pricewright.operators.features.scaling import compute_quartiles
from pricewright.operators.predictions.blending import (
    MODELS,
    StackingModel,
    unpivot_predictions,
    compute_fold_smapes,
    search_weights,
    fit_stacking_models_by_fold,
)
from pricewright.operators.predictions.scores import (
    compute_fold_averages,
    is_usable_score,
)
from pricewright.plans.inputs import read_out_of_fold_scores, read_blended_test_scores
from pricewright.settings import NUM_FOLDS, LEARNERS, SMOOTHING, DEFAULT_BLEND_WEIGHT
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    DATASETS,
    TEST,
    TRAIN,
    read_catalog,
    read_catalogs,
    read_table,
    create_small_dataframe,
)

# Buckets of the actual price used for error reporting, mapped to their lower bounds.
PRICE_RANGES = {"0-10": 0, "10-20": 10, "20-50": 20, "50-100": 50, "100+": 100}
# Units with fewer out-of-fold residuals than this fall back to the global prediction interval.
MIN_RESIDUALS = 30


def _blend_error() -> Column:
    return percentage_error(to_price(blend(DEFAULT_BLEND_WEIGHT)), F.col("price"))


def oof_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced train product with both learners' latest out-of-fold predictions."""
    oof_scores = read_out_of_fold_scores(spark, data_dir)
    return oof_scores.select("sample_id", "fold", "price", "label", "pred_a", "pred_b")


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test product's mean prediction and number of contributing folds per learner."""
    test_df = read_catalog(spark, data_dir, TEST)
    score_log = read_table(spark, data_dir, "model_scores")
    return compute_fold_averages(test_df, score_log).select(
        "sample_id", "pred_a", "pred_b", "folds_a", "folds_b"
    )


def score_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products scored by too few or too many fold models, per catalog and learner.

    A train product should be scored only by the model that held it out, and a test product by
    every fold model.
    """

    def count_scores(learner: str) -> Column:
        matches_learner = F.col("learner") == learner
        fold_bit = F.when(
            matches_learner & is_usable_score(), F.expr("shiftleft(1, fold)")
        )
        return F.struct(
            F.count_if(matches_learner).alias("n_scores"),
            F.count_if(matches_learner & ~is_usable_score()).alias("n_unusable"),
            F.bit_count(F.bit_or(fold_bit)).alias("n_folds"),
        ).alias(learner)

    score_log = read_table(spark, data_dir, "model_scores")
    score_counts = score_log.groupBy("sample_id").agg(*map(count_scores, LEARNERS))
    learner_structs = (
        F.struct(F.lit(name).alias("learner"), F.col(name).alias("tally"))
        for name in LEARNERS
    )
    actual_folds = F.coalesce("tally.n_folds", F.lit(0))
    expected_folds = F.when(F.col("dataset") == TRAIN, 1).otherwise(NUM_FOLDS)
    report = (
        read_catalogs(spark, data_dir)
        .join(score_counts, "sample_id", "left")
        .select("dataset", F.inline(F.array(*learner_structs)))
        .groupBy("dataset", "learner")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("tally.n_scores").alias("n_scores"),
            F.sum("tally.n_unusable").alias("n_unusable"),
            F.count_if(actual_folds == 0).alias("n_unscored"),
            F.count_if((actual_folds > 0) & (actual_folds < expected_folds)).alias(
                "n_short"
            ),
            F.count_if(actual_folds == expected_folds).alias("n_complete"),
            F.count_if(actual_folds > expected_folds).alias("n_excess"),
        )
    )
    return fill_missing_key_combinations(
        report, {"dataset": DATASETS, "learner": LEARNERS}
    )


def smape_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold SMAPE for both learners and their fixed 0.7/0.3 blend."""
    return compute_fold_smapes(oof_align(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean, standard deviation, min and max of each model's fold SMAPEs."""
    return (
        smape_by_fold(spark, data_dir)
        .groupBy("model")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("smape").alias("mean_smape"),
            F.stddev_pop("smape").alias("std_smape"),
            F.min("smape").alias("min_smape"),
            F.max("smape").alias("max_smape"),
        )
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMAPE, MAE, RMSE and R-squared on the price scale, pooled across all folds."""
    price = F.col("price")
    error = F.col("predicted") - F.col("price")
    mse = F.avg(error * error)
    r_squared = 1 - F.try_divide(mse, F.var_pop(price))
    report = (
        unpivot_predictions(oof_align(spark, data_dir), DEFAULT_BLEND_WEIGHT)
        .groupBy("model")
        .agg(
            F.count("*").alias("n_rows"),
            smape(F.col("predicted"), price).alias("smape"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(F.min(price) < F.max(price), r_squared).alias("r2"),
        )
    )
    return fill_missing_key_combinations(report, {"model": MODELS})


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 21 blend weights for the two learners by out-of-fold SMAPE and flag the best."""
    trials = search_weights(oof_align(spark, data_dir))
    return create_small_dataframe(
        spark, trials, "step int, weight_a double, smape double, is_best boolean"
    )


def stacked_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's SMAPE for a linear stack of both learners fitted on the other folds."""
    oof_scores = materialize(oof_align(spark, data_dir))
    coefficients = create_small_dataframe(
        spark,
        (
            (fold, *(model or (None, None, None)))
            for fold, model in fit_stacking_models_by_fold(oof_scores).items()
        ),
        "fold int, intercept double, coef_a double, coef_b double",
    )
    stacked_pred = F.expr("intercept + coef_a * pred_a + coef_b * pred_b")
    return (
        oof_scores.join(F.broadcast(coefficients), "fold")
        .groupBy("fold", *StackingModel._fields)
        .agg(
            F.count("*").alias("n_rows"),
            smape(to_price(stacked_pred), F.col("price")).alias("smape"),
        )
        .select("fold", "n_rows", *StackingModel._fields, "smape")
    )


def price_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blend's out-of-fold SMAPE by actual price range."""
    price_range = F.coalesce(
        *(
            F.when(F.col("price") >= lower_bound, name)
            for name, lower_bound in reversed(PRICE_RANGES.items())
        )
    )
    report = (
        oof_align(spark, data_dir)
        .groupBy(price_range.alias("price_range"))
        .agg(F.count("*").alias("n_rows"), F.avg(_blend_error()).alias("smape"))
    )
    return fill_missing_key_combinations(report, {"price_range": list(PRICE_RANGES)})


def top_brand_report(
    spark: SparkSession, data_dir: str, *, brands: int = 10
) -> DataFrame:
    """Report the product count, mean price and out-of-fold SMAPE of the most frequent brands."""
    sort_order = (F.desc("n_rows"), F.col("brand"))
    return (
        read_out_of_fold_scores(spark, data_dir)
        .groupBy("brand")
        .agg(
            F.count("brand").alias("n_rows"),
            F.avg("price").alias("mean_price"),
            F.avg(_blend_error()).alias("smape"),
        )
        .filter(F.col("n_rows") > 0)
        .orderBy(*sort_order)
        .limit(brands)
        .withColumn("brand_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select("brand", "brand_rank", "n_rows", "mean_price", "smape")
    )


def rare_brand_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blend's SMAPE by the frequency of each product's brand in its training folds."""
    brand_fold_stats = (
        read_out_of_fold_scores(spark, data_dir)
        .groupBy("brand", "fold")
        .agg(F.count("*").alias("n_rows"), F.sum(_blend_error()).alias("error_sum"))
    )
    support = F.sum("n_rows").over(Window.partitionBy("brand")) - F.col("n_rows")
    brand_group = (
        F.when(F.col("brand").isNull() | (support == 0), "new")
        .when(support < SMOOTHING, "rare")
        .otherwise("known")
    )
    return (
        brand_fold_stats.withColumn("brand_group", brand_group)
        .groupBy("brand_group")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("brand").alias("n_brands"),
            (F.sum("error_sum") / F.sum("n_rows")).alias("smape"),
        )
    )


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval for each test price from its unit's train residuals."""
    residual = F.col("label") - blend(DEFAULT_BLEND_WEIGHT)
    group_keys = F.array(
        F.struct(F.lit("global").alias("source"), F.lit("").alias("unit")),
        F.struct(F.lit("unit").alias("source"), "unit"),
    )
    residuals = (
        read_out_of_fold_scores(spark, data_dir)
        .select(residual.alias("residual"), F.inline(group_keys))
        .filter(F.col("unit").isNotNull())
    )
    probabilities = {"low": 0.1, "high": 0.9}
    bounds = materialize(
        exact_quantiles(
            residuals, ["source", "unit"], "residual", probabilities, fixed_keys=False
        )
    )
    global_bounds = bounds.filter(F.col("source") == "global").first()
    unit_bounds = bounds.filter(
        (F.col("source") == "unit") & (F.col("n_values") >= MIN_RESIDUALS)
    )

    def price_bound(side: str) -> Column:
        offset = F.coalesce(side, F.lit(global_bounds and global_bounds[side]))
        return to_clipped_price(F.col("pred") + offset).alias(f"price_{side}")

    return (
        LookupTable(unit_bounds, "unit")
        .attach(read_blended_test_scores(spark, data_dir, "unit"))
        .select(
            "sample_id",
            to_clipped_price(F.col("pred")).alias("price"),
            price_bound("low"),
            price_bound("high"),
            F.coalesce("source", F.lit("global")).alias("source"),
        )
    )


def suspect_price_report(
    spark: SparkSession, data_dir: str, *, reach: float = 3.0
) -> DataFrame:
    """Report train products whose out-of-fold residual is an outlier.

    These are likely data entry errors, such as cents entered as dollars, to fix before training. A
    residual is an outlier if it lies more than ``reach`` interquartile ranges beyond the quartiles.
    """
    prediction = blend(DEFAULT_BLEND_WEIGHT)
    residual = F.col("residual")
    products = materialize(
        oof_align(spark, data_dir).select(
            "sample_id",
            "price",
            to_clipped_price(prediction).alias("expected_price"),
            (F.col("label") - prediction).alias("residual"),
        )
    )
    q1, _, q3 = compute_quartiles(products, ["residual"]).get(
        "residual", (0.0, 0.0, 0.0)
    )
    is_inlier = residual.between(q1 - reach * (q3 - q1), q3 + reach * (q3 - q1))
    finding = F.when(residual > q3, "too_high").otherwise("too_low")
    return products.filter(~is_inlier).withColumn("finding", finding)
