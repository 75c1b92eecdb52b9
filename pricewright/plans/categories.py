"""Jobs that profile and encode the categorical features, brand and unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.hashing import id_bucket
from pricewright.functions.prices import (
    blend,
    smape,
    to_clipped_price,
    to_label,
    to_price,
)
from pricewright.functions.vectors import constant_vector
from pricewright.operators.catalog.parsing import (
    get_labelled_products,
    with_parsed_fields,
)
from pricewright.operators.common.joins import fill_missing_key_combinations
from pricewright.operators.features.one_hot import MAX_CATEGORIES, CappedOneHotEncoder
from pricewright.operators.features.target_encoding import (
    CATEGORICAL_FEATURES,
    OutOfFoldEncodings,
    TargetEncoding,
    unpivot_categories,
)
from pricewright.operators.predictions.blending import TIE_DECIMALS, find_best_weight
from pricewright.operators.predictions.submissions import deliver
from pricewright.plans.inputs import summarize_per_dataset, load_term_rules
from pricewright.settings import NUM_FOLDS, DEFAULT_TEXT_SETTINGS, TextSettings
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    DATASETS,
    TEST,
    TRAIN,
    read_catalog,
    read_catalogs,
    create_small_dataframe,
)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_BASELINE_RESULT_SCHEMA = (
    "sample_id bigint, price double, weight_a double, cv_smape double"
)


def _materialize_categories(products: DataFrame) -> DataFrame:
    """Materialize brand, unit and price to avoid reparsing, then add the label and hash fold."""
    parsed_df = materialize(
        with_parsed_fields(products).select(
            "dataset", "sample_id", "price", *CATEGORICAL_FEATURES
        )
    )
    fold = F.when(F.col("dataset") == TRAIN, id_bucket(F.col("sample_id"), NUM_FOLDS))
    return parsed_df.withColumns({"label": to_label(F.col("price")), "fold": fold})


def _read_labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_products(read_catalog(spark, data_dir, TRAIN))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct brands and units per catalog, and the test categories unseen in training."""
    train_count = F.col(TRAIN)
    test_count = F.col(TEST)
    report = (
        unpivot_categories(
            with_parsed_fields(read_catalogs(spark, data_dir)), "dataset"
        )
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset).alias(dataset)
                for dataset in DATASETS
            )
        )
        .groupBy("feature")
        .agg(
            F.count_if(train_count > 0).alias("n_train"),
            F.count_if(test_count > 0).alias("n_test"),
            F.count_if(train_count == 1).alias("n_single"),
            F.count_if(train_count == 0).alias("n_unseen"),
            F.sum(F.when(train_count == 0, test_count)).alias("n_unseen_rows"),
        )
    )
    return fill_missing_key_combinations(report, {"feature": CATEGORICAL_FEATURES})


def category_cardinality_approx(
    spark: SparkSession, data_dir: str, *, text: TextSettings = DEFAULT_TEXT_SETTINGS
) -> DataFrame:
    """Estimate distinct counts of brands, units, image links and terms, per catalog and overall.

    Only fixed-size sketches are shuffled, which makes this a cheap way to size later stages.
    """
    rules = load_term_rules(spark, data_dir, text)
    fields = [*CATEGORICAL_FEATURES, "image_link"]

    def extract_feature_values(parsed_df: DataFrame) -> DataFrame:
        terms = rules.batch_frequencies(parsed_df).select(F.lit("term"), "term")
        return parsed_df.unpivot([], fields, "feature", "value").union(terms)

    # Values are hashed first because the sketches would skip the empty string.
    sketches = (
        summarize_per_dataset(spark, data_dir, extract_feature_values)
        .filter(F.col("value").isNotNull())
        .groupBy("dataset", "feature")
        .agg(F.hll_sketch_agg(F.xxhash64("value"), _SKETCH_BITS).alias("sketch"))
    )
    report = (
        sketches.withColumn("dataset", F.explode(F.array("dataset", F.lit("all"))))
        .groupBy("dataset", "feature")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))
    )
    return fill_missing_key_combinations(
        report, {"dataset": (*DATASETS, "all"), "feature": [*fields, "term"]}
    )


def target_encoding_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the smoothed mean label of each brand and unit, and save it as ``encoding``."""
    encoding = TargetEncoding.fit(
        with_parsed_fields(_read_labelled_train(spark, data_dir))
    )
    Output.at(spark, output_dir).save(
        "encoding", lambda path: encoding.save(spark, path)
    )
    return encoding.table()


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each product's brand and unit, using the global mean for unseen categories."""
    products = _materialize_categories(read_catalogs(spark, data_dir))
    encoded_df = TargetEncoding.fit(products).transform(products)
    return encoded_df.select("dataset", "sample_id", "brand_enc", "unit_enc")


def target_encoding_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold encodings for labelled training products to avoid target leakage."""
    train_df = _materialize_categories(_read_labelled_train(spark, data_dir))
    encoded_df = OutOfFoldEncodings.fit(train_df, NUM_FOLDS).transform(train_df)
    return encoded_df.select("sample_id", "fold", "brand_enc", "unit_enc")


def target_encoding_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test products by brand, falling back to unit and then the global mean if unseen."""
    encoding = TargetEncoding.fit(
        with_parsed_fields(_read_labelled_train(spark, data_dir))
    )
    test_df = with_parsed_fields(read_catalog(spark, data_dir, TEST))
    return encoding.most_specific(test_df).select("sample_id", "source", "encoding")


def encoding_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing each encoding's in-sample and out-of-fold SMAPE."""
    train_df = _materialize_categories(_read_labelled_train(spark, data_dir))
    oof_encodings = OutOfFoldEncodings.fit(train_df, NUM_FOLDS)
    oof_df = oof_encodings.transform(train_df).withColumnsRenamed(
        {f"{name}_enc": f"{name}_oof" for name in CATEGORICAL_FEATURES}
    )

    def score_feature(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            smape(to_price(F.col(f"{name}_enc")), F.col("price")).alias(
                "smape_in_sample"
            ),
            smape(to_price(F.col(f"{name}_oof")), F.col("price")).alias(
                "smape_out_of_fold"
            ),
        )

    return (
        oof_encodings.in_sample()
        .transform(oof_df)
        .agg(F.array(*map(score_feature, CATEGORICAL_FEATURES)).alias("scores"))
        .select(F.inline_outer("scores"))
        .withColumn("optimism", F.col("smape_out_of_fold") - F.col("smape_in_sample"))
    )


def encoding_smoothing_search(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothings: Sequence[float] = (0.0, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0),
) -> DataFrame:
    """Compute out-of-fold SMAPE of brand and unit encodings per smoothing value, from one fit.

    Too little smoothing overfits rare brands; too much shrinks every brand to the global mean.
    """
    train_df = _materialize_categories(_read_labelled_train(spark, data_dir))
    oof_encodings = OutOfFoldEncodings.fit(train_df, NUM_FOLDS)
    predicted_price = to_price(oof_encodings.without(F.col("fold"), F.col("smoothing")))
    rank_window = Window.partitionBy("feature").orderBy(
        F.round("smape", TIE_DECIMALS), "smoothing"
    )
    return (
        oof_encodings.lookup.attach(
            unpivot_categories(train_df, "sample_id", "fold", "price")
        )
        .withColumn("smoothing", F.explode(constant_vector(smoothings)))
        .groupBy("feature", "smoothing")
        .agg(smape(predicted_price, F.col("price")).alias("smape"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def onehot_capped(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each product's one-hot unit and brand indices, and save the encoder as ``slots``."""
    products = _materialize_categories(read_catalogs(spark, data_dir))
    encoder = CappedOneHotEncoder.fit(products.filter(F.col("dataset") == TRAIN))
    Output.at(spark, output_dir).save("slots", lambda path: encoder.save(spark, path))
    return encoder.transform(products).select(
        "dataset",
        "sample_id",
        *(f"{name}_slot" for name in MAX_CATEGORIES),
        *(
            F.lit(encoder.widths[name]).alias(f"{name}_width")
            for name in MAX_CATEGORIES
        ),
    )


def encoding_baseline_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build a baseline submission from a tuned blend of the brand and unit target encodings.

    Saves ``submission``. Returns an empty DataFrame if fewer than two folds have labelled products.
    """
    products = _materialize_categories(read_catalogs(spark, data_dir))
    train_df = products.filter(F.col("label").isNotNull())
    test_df = products.filter(F.col("dataset") == TEST)
    oof_encodings = OutOfFoldEncodings.fit(train_df, NUM_FOLDS)
    if None in oof_encodings.global_means:
        return create_small_dataframe(spark, [], _BASELINE_RESULT_SCHEMA)

    column_mapping = {"brand_enc": "pred_a", "unit_enc": "pred_b"}
    best = find_best_weight(
        oof_encodings.transform(train_df).withColumnsRenamed(column_mapping)
    )
    prices = materialize(
        oof_encodings.transform(test_df)
        .withColumnsRenamed(column_mapping)
        .select("sample_id", to_clipped_price(blend(best.weight_a)).alias("price"))
    )
    submission = deliver(prices, test_df, Output.at(spark, output_dir), single_file)
    return submission.withColumns(
        {"weight_a": F.lit(best.weight_a), "cv_smape": F.lit(best.smape)}
    )
