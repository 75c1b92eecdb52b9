"""Jobs that analyze and scale the distributions of prices and numeric features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.prices import is_valid_price, to_label
from pricewright.operators.catalog.parsing import (
    NUMERIC_FEATURES,
    with_parsed_fields,
    with_numeric_features,
)
from pricewright.operators.common.joins import fill_missing_key_combinations
from pricewright.operators.common.ordering import exact_quantiles, with_running_totals
from pricewright.operators.features.scaling import (
    RobustScaler,
    by_feature,
    compute_quartiles,
)
from pricewright.plans.catalog import numeric_features
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    DATASETS,
    TEST,
    TRAIN,
    read_catalog,
    create_small_dataframe,
)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for valid train prices and labels, and count invalid prices."""
    price = F.col("price")
    measures = read_catalog(spark, data_dir, TRAIN).select(
        F.when(is_valid_price(price), price).alias("price"),
        to_label(price).alias("label"),
    )
    unpivoted = by_feature(measures, measures.columns).withColumnRenamed(
        "feature", "measure"
    )
    stats = unpivoted.groupBy("measure").agg(
        F.count("amount").alias("n_rows"),
        F.count_if(F.col("amount").isNull()).alias("n_unusable"),
        F.min("amount").alias("min_value"),
        F.max("amount").alias("max_value"),
        F.avg("amount").alias("mean_value"),
        F.stddev_pop("amount").alias("std_dev"),
        F.when(F.min("amount") < F.max("amount"), F.skewness("amount")).alias(
            "skewness"
        ),
    )
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quantiles = exact_quantiles(unpivoted, ["measure"], "amount", probabilities)
    report = stats.join(quantiles, "measure", "left")
    return fill_missing_key_combinations(report, {"measure": measures.columns}).select(
        "measure",
        "n_rows",
        "n_unusable",
        "min_value",
        *probabilities,
        "max_value",
        "mean_value",
        "std_dev",
        "skewness",
    )


def robust_scale(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scale both catalogs' numeric features using exact train quartiles. Saves ``scaler``."""
    features = materialize(numeric_features(spark, data_dir))
    scaler = RobustScaler.fit(
        features.filter(F.col("dataset") == TRAIN), NUMERIC_FEATURES
    )
    Output.at(spark, output_dir).save("scaler", lambda path: scaler.save(spark, path))
    return features.select("dataset", "sample_id", *scaler.scaled())


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scaler's train quartiles and divisors with single-pass sketches (no sort)."""
    features = with_numeric_features(
        with_parsed_fields(read_catalog(spark, data_dir, TRAIN))
    )
    n_rows = features.count()
    quartiles = compute_quartiles(features, NUMERIC_FEATURES, approximate=True)
    stats = {name: (*values, values.divisor) for name, values in quartiles.items()}
    return create_small_dataframe(
        spark,
        ((name, n_rows, *stats.get(name, [None] * 4)) for name in NUMERIC_FEATURES),
        "feature string, n_rows bigint, q25 double, q50 double, q75 double, divisor double",
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test means and the exact Kolmogorov-Smirnov statistic per numeric feature.

    Pseudo-labelling assumes similar train and test distributions; a large max_gap indicates drift.
    """
    counts = (
        by_feature(numeric_features(spark, data_dir), NUMERIC_FEATURES, "dataset")
        .groupBy("feature", "amount")
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset).alias(dataset)
                for dataset in DATASETS
            )
        )
    )

    def weighted_mean(dataset: str) -> Column:
        total = F.sum(F.col("amount") * F.col(dataset))
        return F.try_divide(total, F.sum(dataset)).alias(f"{dataset}_mean")

    def empirical_cdf(dataset: str) -> Column:
        return F.try_divide(f"{dataset}_through", f"{dataset}_total")

    ks_statistic = F.max(F.abs(empirical_cdf(TRAIN) - empirical_cdf(TEST)))
    report = (
        with_running_totals(counts, ["feature"], ["amount"], DATASETS)
        .groupBy("feature")
        .agg(weighted_mean(TRAIN), weighted_mean(TEST), ks_statistic.alias("max_gap"))
    )
    return fill_missing_key_combinations(report, {"feature": NUMERIC_FEATURES})
