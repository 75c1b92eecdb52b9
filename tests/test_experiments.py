"""Tests that experiments report correct metrics and beat the median baseline on holdout data."""

from dataclasses import replace

import numpy as np
import pytest

from pricewright.plans import experiments
from pricewright.plans.images import image_embed
from pricewright.settings import TextSettings
from pricewright.sources.outputs import Output
from tests.support.comparing import smape
from tests.support.profiles import LINEAR_SUMMARY_PROFILE
from tests.support.tables import smape_relative_to_median, hash_fold, read_train_prices

# Fewer text components and trees speed up these jobs at the cost of model accuracy.
LIGHTWEIGHT_PROFILE = replace(
    LINEAR_SUMMARY_PROFILE,
    text=TextSettings(components=100),
    learner_a=replace(LINEAR_SUMMARY_PROFILE.learner_a, max_rounds=2),
)


def assert_valid_variants(results, variant_col, data_dir):
    """Assert each variant covers the same products, reports correct SMAPE and beats the median."""
    true_prices = read_train_prices(data_dir)
    for _, variant in results.groupby(variant_col):
        assert sorted(variant.sample_id) == sorted(results.sample_id.unique())
        assert variant.smape.unique() == pytest.approx(
            [smape(variant.price, variant.sample_id.map(true_prices))]
        )
        assert (
            smape_relative_to_median(data_dir, variant.sample_id, variant.price) < 0.85
        )


def test_early_stopping_flags_round_with_lowest_validation_mae(
    spark, small_dir, tmp_path
):
    curves_df = experiments.boosted_early_stopping(
        spark, small_dir, output_dir=str(tmp_path), settings=LINEAR_SUMMARY_PROFILE
    )
    labels = np.log1p(list(read_train_prices(small_dir).values()))
    for name, curve in curves_df.toPandas().sort_values("round_no").groupby("learner"):
        assert curve.round_no.tolist() == list(
            range(1, LINEAR_SUMMARY_PROFILE.learners[name].max_rounds + 1)
        )
        assert curve.index[curve.is_best].tolist() == [curve.validation_mae.idxmin()]
        assert (
            curve.validation_mae.min() < 0.7 * np.abs(labels - np.median(labels)).mean()
        )
    assert len(list(tmp_path.glob("stopped_models/*/learner=*"))) == 2


def test_all_features_outperform_text_only(spark, small_dir):
    results = experiments.ablation_report(
        spark, small_dir, settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    assert_valid_variants(results, "step", small_dir)
    steps = results.groupby("step").first()
    assert steps.feature_group.tolist() == [
        "text",
        "image",
        "brand",
        "encoding",
        "interactions",
    ]
    assert steps.smape[5] < steps.smape[1]


def test_hyperparameter_search_saves_best_trial(spark, small_dir, tmp_path):
    results = experiments.hyperparameter_search(
        spark, small_dir, output_dir=str(tmp_path), settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    assert_valid_variants(results, "trial", small_dir)
    assert set(map(hash_fold, results.sample_id)) == {0}
    trials = results.groupby("trial").first()
    assert len(set(zip(trials.max_depth, trials.learning_rate))) == 6
    best_trial = Output.at(spark, str(tmp_path)).load_report("best_model")["trial"]
    assert (
        trials.index[trials.is_best].tolist() == [trials.smape.idxmin()] == [best_trial]
    )
    (model_path,) = tmp_path.glob("best_model/*/learner=*")
    assert model_path.name == f"learner=trial{best_trial}"


def test_sample_weights_reduce_training_error_on_expensive_products(spark, small_dir):
    results = experiments.weighted_expensive_model(
        spark, small_dir, settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    results["truth"] = results.sample_id.map(read_train_prices(small_dir))
    assert (results.weight == np.where(results.truth > 100, 5, 1)).all()
    holdout = results[results.held_out]
    upweighted = results[~results.held_out & (results.weight > 1)]
    mse = {}
    for column in ("price_plain", "price_weighted"):
        assert (
            smape_relative_to_median(small_dir, holdout.sample_id, holdout[column])
            < 0.85
        )
        mse[column] = (
            (np.log1p(upweighted[column]) - np.log1p(upweighted.truth)) ** 2
        ).mean()
    assert mse["price_weighted"] < mse["price_plain"]


def test_pseudo_label_sweep_adds_expected_row_counts(spark, small_dir):
    results = experiments.pseudo_share_sweep(
        spark, small_dir, settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    assert_valid_variants(results, "share_percent", small_dir)
    pseudo_counts = results.groupby("share_percent").n_pseudo.first().to_dict()
    assert pseudo_counts == {percent: 14 * percent for percent in (0, 10, 20, 30, 50)}


def test_frequent_units_get_dedicated_models(spark, small_dir):
    results = experiments.per_category_models(
        spark, small_dir, settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    holdout = results[results.dataset == "train"]
    assert smape_relative_to_median(small_dir, holdout.sample_id, holdout.price) < 0.75
    assert (
        200
        <= results[results.own_model].n_fit.min()
        < results[~results.own_model].n_fit.min()
    )


def test_quantile_model_leaves_ten_percent_of_prices_in_each_tail(spark, small_dir):
    results = experiments.quantile_price_model(
        spark, small_dir, settings=LIGHTWEIGHT_PROFILE
    ).toPandas()
    assert results.eval("0 <= price_low <= price_mid <= price_high").all()
    holdout = results[results.dataset == "train"]
    true_prices = holdout.sample_id.map(read_train_prices(small_dir))
    tail_fractions = [
        (true_prices < holdout.price_low).mean(),
        (true_prices > holdout.price_high).mean(),
    ]
    assert tail_fractions == pytest.approx([0.1, 0.1], abs=0.05)
    assert (
        smape_relative_to_median(small_dir, holdout.sample_id, holdout.price_mid) < 0.75
    )
