"""Tests that the feature table is built with bounded partition sizes and no recomputation."""

import pytest
from pyspark.sql import functions as F

from pricewright.operators.features.matrix import FeatureModel, repartition_for_features
from pricewright.plans import experiments
from pricewright.plans.inputs import (
    fit_features,
    fit_without_held_out,
    is_held_out,
    read_parsed_for_text,
)
from pricewright.settings import QUICK_SETTINGS
from pricewright.sources.tables import PRODUCT_KEY


@pytest.fixture(scope="module")
def fitted(spark, odd_dir):
    return fit_features(spark, odd_dir, QUICK_SETTINGS)


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "pricewright.operators.features.matrix._PRODUCTS_PER_TASK", 1_000
    )
    for n_rows in (1_000, 40_000):
        products_df = spark.range(0, n_rows, 1, 1).selectExpr(
            "'train' AS dataset", "id AS sample_id"
        )
        counts_df = (
            repartition_for_features(products_df, n_rows)
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [count for _, count in counts_df.collect()]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 1_200


def test_fitted_products_are_not_retokenized(spark, odd_dir, fitted, capsys):
    products_df, feature_model = fitted
    actual_df = feature_model.transform(products_df).select(*PRODUCT_KEY, "components")
    actual_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    text_df = read_parsed_for_text(spark, odd_dir).join(
        products_df, PRODUCT_KEY, "left_semi"
    )
    expected_df = feature_model.text.transform(text_df).select(actual_df.columns)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_float_features_match_downcast_double_features(fitted):
    products_df, feature_model = fitted
    actual_df = feature_model.transform(products_df, "float").select(
        *PRODUCT_KEY, "features"
    )
    downcast_col = F.col("features").cast("array<float>")
    expected_df = feature_model.transform(products_df).select(
        *PRODUCT_KEY, downcast_col
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_price_model_training_reuses_stored_term_bags(spark, odd_dir, monkeypatch):
    def check_columns_and_abort(_, df):
        assert "term_bag" in df.columns and "full_text" not in df.columns
        raise InterruptedError

    monkeypatch.setattr(FeatureModel, "table", check_columns_and_abort)
    with pytest.raises(InterruptedError):
        fit_without_held_out(spark, odd_dir, QUICK_SETTINGS)


def test_sweep_initially_scores_only_test_and_holdout_rows(
    spark, odd_dir, fitted, monkeypatch
):
    def check_keys_and_abort(scored_df):
        unseen_df = fitted[0].filter((F.col("dataset") == "test") | is_held_out())
        actual, expected = (
            sorted(df.select(PRODUCT_KEY).collect()) for df in (scored_df, unseen_df)
        )
        assert actual == expected
        raise InterruptedError

    monkeypatch.setattr(experiments, "materialize", check_keys_and_abort)
    with pytest.raises(InterruptedError):
        experiments.pseudo_share_sweep(spark, odd_dir, settings=QUICK_SETTINGS)


def test_svd_scans_only_term_bags(spark, odd_dir, monkeypatch, capsys):
    def explain_and_abort(vectors_df, *_):
        vectors_df.explain()
        raise InterruptedError

    monkeypatch.setattr(
        "pricewright.operators.text.components.decompose", explain_and_abort
    )
    with pytest.raises(InterruptedError):
        fit_features(spark, odd_dir, QUICK_SETTINGS)
    plan = capsys.readouterr().out
    assert "term_bag" in plan and "embedding" not in plan and "dataset" not in plan
