"""Tests for price submissions and pseudo-label selection from the scoring log."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pricewright.plans.evaluation import stacked_blend
from pricewright.plans.evaluation_sql import FOLD_AVERAGE
from pricewright.plans.pseudo_labels import confidence_band_approx, pseudo_label_select
from pricewright.plans.submissions import baseline_price_run
from pricewright.settings import QUICK_SETTINGS
from pricewright.sources.outputs import Output
from tests.support.comparing import assert_same_rows, run_sql
from tests.support.odd_tables import at
from tests.support.tables import read_train_prices, write_tables


def test_baseline_prices_are_uniform_deterministic_and_rounded_to_cents(
    spark, small_dir
):
    prices_df = baseline_price_run(spark, small_dir)
    prices = prices_df.toPandas().price
    bin_fractions = np.histogram(prices, bins=5, range=(5, 500))[0] / len(prices)
    assert bin_fractions.sum() == pytest.approx(1) and np.all(
        np.abs(bin_fractions - 0.2) < 0.04
    )
    assert (prices == prices.round(2)).all()
    assert_same_rows(baseline_price_run(spark, small_dir), prices_df)
    assert baseline_price_run(spark, small_dir, seed=1).intersect(prices_df).count() < 5


def test_stacked_blend_returns_nulls_for_collinear_predictions(spark, tmp_path):
    scores = [
        (n, name, n % 5, n / 8 + (name == "b"), at(0))
        for n in range(30)
        for name in "ab"
    ]
    products = [(n, None, None, n + 1.0) for n in range(30)]
    data_dir = write_tables(tmp_path, train_products=products, model_scores=scores)
    result_df = stacked_blend(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == [
        (n, 6, None, None, None, None) for n in range(5)
    ]


def test_pseudo_labels_are_sampled_uniformly_from_interquartile_range(
    spark, small_dir, tmp_path
):
    result = pseudo_label_select(spark, small_dir, output_dir=str(tmp_path)).toPandas()
    result = result.set_index("sample_id").sort_index()
    fold_means = (
        run_sql(FOLD_AVERAGE, small_dir).to_pandas().set_index("sample_id").sort_index()
    )
    np.testing.assert_allclose(
        result.pred, (0.05 * fold_means.pred_a + 0.95 * fold_means.pred_b).dropna()
    )
    np.testing.assert_allclose(
        result[["p25", "p75"]].iloc[0], np.percentile(result.price, [25, 75])
    )
    assert (result.in_band == result.price.between(result.p25, result.p75)).all()

    in_band = result[result.in_band]
    selected = result[result.selected]
    assert len(selected) == len(result) // 5 and selected.in_band.all()
    assert 0.4 < (selected.price < in_band.price.median()).mean() < 0.6
    assert 0.4 < (selected.index < np.median(in_band.index)).mean() < 0.6

    training_set = Output.at(spark, str(tmp_path)).load_table("training_set").toPandas()
    labels = training_set.set_index("sample_id").groupby("is_pseudo").label
    assert labels.get_group(True).to_dict() == selected.pred.to_dict()
    assert np.expm1(labels.get_group(False)).to_dict() == pytest.approx(
        read_train_prices(small_dir)
    )


def test_disabled_pseudo_labels_add_no_training_rows(spark, odd_dir, tmp_path):
    settings = replace(QUICK_SETTINGS, use_pseudo_labels=False)
    pseudo_label_select(spark, odd_dir, output_dir=str(tmp_path), settings=settings)
    n_labelled = len(read_train_prices(odd_dir))
    report = Output.at(spark, str(tmp_path)).load_report("training_set")
    assert report == {
        "true_rows": n_labelled,
        "pseudo_rows": 0,
        "combined_rows": n_labelled,
    }


def test_approx_confidence_band_matches_interquartile_range(spark, small_dir):
    result = confidence_band_approx(spark, small_dir).toPandas()
    assert (result.price <= result.p25).mean() == pytest.approx(0.25, abs=0.002)
    assert (result.price <= result.p75).mean() == pytest.approx(0.75, abs=0.002)
    assert (result.in_band == result.price.between(result.p25, result.p75)).all()


@pytest.mark.parametrize(
    "job", [pseudo_label_select, confidence_band_approx, baseline_price_run]
)
def test_empty_input_returns_no_prices(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
