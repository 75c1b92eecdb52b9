"""Experiments on boosting rounds, features, hyperparameters, sample weights and pseudo-labels.

Unless a job cross-validates, it is evaluated on a 20% holdout of the train products. Holdout prices
are not used to fit any model or encoding.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.hashing import id_bucket
from pricewright.functions.prices import smape, to_clipped_price
from pricewright.operators.features.matrix import FeatureModel
from pricewright.operators.learning.category_models import CategoryModels
from pricewright.operators.learning.cross_validation import leave_one_out
from pricewright.operators.learning.model_sets import ModelSet, Split
from pricewright.operators.learning.pseudo_labels import (
    drawn_from_band,
    with_band,
    with_pseudo_labels,
)
from pricewright.operators.learning.quantile_model import predict_quantiles
from pricewright.plans.inputs import fit_features, is_held_out
from pricewright.settings import NUM_FOLDS, FULL_SETTINGS, Settings
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import TEST, TRAIN, create_small_dataframe

# Maps each ablation step to the feature group it adds. Steps are cumulative.
ABLATION_STEPS = {
    "text": "text",
    "image": "image",
    "brand": "indicators",
    "encoding": "encodings",
    "interactions": "numbers",
}

_HELD_OUT, _FITTED, _EXTRA = range(3)
_UNWEIGHTED_SPLIT = Split({_FITTED: 1.0})


def _build_holdout_features(
    spark: SparkSession, data_dir: str, settings: Settings, *datasets: str
) -> tuple[DataFrame, FeatureModel]:
    """Return the feature table and its model; ``part`` marks train rows as holdout or training."""
    products, feature_model = fit_features(
        spark, data_dir, settings, *datasets, hold_out=True
    )
    part = F.when(is_held_out(), _HELD_OUT).when(F.col("dataset") == TRAIN, _FITTED)
    return (
        feature_model.table(products.withColumn("part", part), "part", "unit"),
        feature_model,
    )


def _predict_by_split(
    rows: DataFrame,
    feature_model: FeatureModel,
    splits: Sequence[Split],
    settings: Settings,
) -> DataFrame:
    """Fit learner ``a`` on each split and add its predicted labels as the ``by_split`` array."""
    learners = {"a": settings.learner_a}
    _, scored = ModelSet.fit_and_predict(
        rows, feature_model.width, splits, learners, settings
    )
    return scored.withColumnRenamed("by_split_a", "by_split")


def _variant_lookup(values: Iterable) -> Column:
    return F.lit(list(values))[F.col("variant")]


def _compare_variants(
    scored: DataFrame, pred_cols: Sequence[Column]
) -> tuple[DataFrame, list[float | None]]:
    """Unpivot the variants' predictions and compute the SMAPE of each.

    Returns a DataFrame of variant (zero-based), sample_id, price and smape, and the list of SMAPEs.
    """
    prices = F.array(*map(to_clipped_price, pred_cols)).alias("prices")
    wide_df = materialize(scored.select("sample_id", "price", prices))
    variants = range(len(pred_cols))
    smapes = list(
        wide_df.agg(
            *(smape(wide_df.prices[i], wide_df.price) for i in variants)
        ).first()
    )
    long_df = wide_df.select(
        "sample_id", F.posexplode("prices").alias("variant", "price")
    )
    return long_df.withColumn("smape", _variant_lookup(smapes).cast("double")), smapes


def boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Report both learners' holdout MAE after each boosting round.

    Saves each model at its best round as ``stopped_models``.
    """
    features, feature_model = _build_holdout_features(spark, data_dir, settings, TRAIN)
    split = _UNWEIGHTED_SPLIT._replace(validation=_HELD_OUT)
    models, _ = ModelSet.fit_and_predict(
        features, feature_model.width, [split], settings.learners, settings
    )
    Output.at(spark, output_dir).save(
        "stopped_models", lambda path: models.save(spark, path)
    )
    learning_curves = (
        (
            name,
            round_no,
            mae,
            round_no == booster.best_round,
            settings.learners[name].max_rounds,
        )
        for name, (booster,) in models.trees.items()
        for round_no, mae in enumerate(booster.errors, 1)
    )
    return create_small_dataframe(
        spark,
        learning_curves,
        "learner string, round_no int, validation_mae double, is_best boolean, max_rounds int",
    )


def ablation_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Cross-validate one learner on cumulative feature groups to measure each group's impact."""
    products, feature_model = fit_features(spark, data_dir, settings, TRAIN)
    features = feature_model.table(
        products.withColumn("part", id_bucket(F.col("sample_id"), NUM_FOLDS)), "part"
    )
    splits, columns = [], []
    for group in ABLATION_STEPS.values():
        columns = sorted([*columns, *feature_model.layout[group]])
        splits += [
            split._replace(columns=columns) for split in leave_one_out(NUM_FOLDS)
        ]
    scored = _predict_by_split(features, feature_model, splits, settings)
    oof_preds = [
        scored.by_split[scored.part + offset]
        for offset in range(0, len(splits), NUM_FOLDS)
    ]
    comparison, _ = _compare_variants(scored, oof_preds)
    return comparison.select(
        (F.col("variant") + 1).alias("step"),
        _variant_lookup(ABLATION_STEPS).alias("feature_group"),
        "sample_id",
        "price",
        "smape",
    )


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Grid search learner ``a`` over max depth (-1, +0, +1) and learning rate (0.5x, 1x).

    Returns every trial's holdout predictions. Saves ``best_model`` and reports its hyperparameters.
    """
    output = Output.at(spark, output_dir)
    base = settings.learner_a
    features, feature_model = _build_holdout_features(spark, data_dir, settings, TRAIN)
    trials = [
        replace(
            base,
            max_depth=base.max_depth + depth_delta,
            learning_rate=lr_factor * base.learning_rate,
        )
        for depth_delta in (-1, 0, 1)
        for lr_factor in (0.5, 1.0)
    ]
    learners = {
        f"trial{trial_no}": learner for trial_no, learner in enumerate(trials, 1)
    }
    models, scored = ModelSet.fit_and_predict(
        features, feature_model.width, [_UNWEIGHTED_SPLIT], learners, settings
    )
    holdout = scored.filter(F.col("part") == _HELD_OUT)
    comparison, smapes = _compare_variants(
        holdout, [F.col(f"by_split_{name}")[0] for name in learners]
    )

    best_idx = min(range(len(trials)), key=lambda i: smapes[i] or 0.0)
    output.save(
        "best_model",
        lambda path: models.only(list(learners)[best_idx]).save(spark, path),
    )
    output.report(
        "best_model",
        trial=best_idx + 1,
        smape=smapes[best_idx],
        **asdict(trials[best_idx]),
    )
    return comparison.select(
        (F.col("variant") + 1).alias("trial"),
        "sample_id",
        _variant_lookup(trial.max_depth for trial in trials).alias("max_depth"),
        _variant_lookup(trial.learning_rate for trial in trials).alias("learning_rate"),
        "price",
        "smape",
        (F.col("variant") == best_idx).alias("is_best"),
    )


def weighted_expensive_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = FULL_SETTINGS,
    expensive_above: float = 100.0,
    weight: float = 5.0,
) -> DataFrame:
    """Predict train prices with and without upweighting the rare expensive products."""
    features, feature_model = _build_holdout_features(spark, data_dir, settings, TRAIN)
    is_expensive = F.col("price") > expensive_above
    part = F.when((F.col("part") == _FITTED) & is_expensive, _EXTRA).otherwise(
        F.col("part")
    )
    splits = [
        Split({_FITTED: 1.0, _EXTRA: sample_weight}) for sample_weight in (1.0, weight)
    ]
    scored = _predict_by_split(
        features.withColumn("part", part), feature_model, splits, settings
    )
    return scored.select(
        "sample_id",
        (F.col("part") == _HELD_OUT).alias("held_out"),
        F.when(is_expensive, weight).otherwise(1.0).alias("weight"),
        to_clipped_price(scored.by_split[0]).alias("price_plain"),
        to_clipped_price(scored.by_split[1]).alias("price_weighted"),
    )


def pseudo_share_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = FULL_SETTINGS,
    percents: Sequence[int] = (10, 20, 30, 50),
) -> DataFrame:
    """Compare holdout predictions and SMAPE at increasing pseudo-label fractions, starting at 0."""
    features, feature_model = _build_holdout_features(spark, data_dir, settings)
    join_keys, percents = ["dataset", "sample_id", "part"], sorted(percents)
    baseline = _predict_by_split(features, feature_model, [_UNWEIGHTED_SPLIT], settings)
    unseen = baseline.filter(~F.col("part").eqNullSafe(_FITTED))
    baseline = materialize(unseen.select(*join_keys, unseen.by_split[0].alias("pred")))

    # The samples are nested, so assign each product to the smallest sample that includes it.
    banded = with_band(
        baseline.filter(F.col("dataset") == TEST), settings.approximate_quantiles
    )
    sample_masks = drawn_from_band(
        banded, [percent / 100 for percent in percents], settings.seed
    )
    part_ids = range(_EXTRA, _EXTRA + len(sample_masks))
    sampled = banded.withColumn(
        "drawn", F.coalesce(*map(F.when, sample_masks, part_ids))
    ).filter(sample_masks[-1])
    augmented = with_pseudo_labels(features, sampled, "drawn")
    augmented = augmented.withColumn("part", F.coalesce("part", "drawn")).dropna(
        subset="part"
    )

    splits = [
        Split(dict.fromkeys(range(_FITTED, last_part + 1), 1.0))
        for last_part in part_ids
    ]
    rescored = _predict_by_split(augmented, feature_model, splits, settings)
    holdout = rescored.join(baseline, join_keys).filter(F.col("part") == _HELD_OUT)
    comparison, _ = _compare_variants(
        holdout, [holdout.pred, *(holdout.by_split[i] for i in range(len(splits)))]
    )
    n_pseudo = banded.agg(*map(F.count_if, sample_masks)).first()
    return comparison.select(
        _variant_lookup([0, *percents]).alias("share_percent"),
        "sample_id",
        _variant_lookup([0, *n_pseudo]).cast("bigint").alias("n_pseudo"),
        "price",
        "smape",
    )


def per_category_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Predict holdout and test prices with a separate model for each high-frequency unit.

    All other products fall back to a global model. Saves ``category_models``.
    """
    features, feature_model = _build_holdout_features(spark, data_dir, settings)
    features = features.withColumn("category", F.col("unit"))
    is_training = F.col("part").eqNullSafe(_FITTED)
    models = CategoryModels.fit(features.filter(is_training), feature_model.width)
    Output.at(spark, output_dir).save(
        "category_models", lambda path: models.save(spark, path)
    )
    price = to_clipped_price(F.col("pred")).alias("price")
    scored = models.transform(features.filter(~is_training))
    return scored.select("dataset", "sample_id", "unit", "own_model", "n_fit", price)


def quantile_price_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Predict the 0.1, 0.5 and 0.9 price quantiles for holdout and test products."""
    # Use out-of-fold encodings to avoid target leakage. Otherwise, the training residuals used to
    # estimate the quantiles would understate the error on unseen products.
    features, feature_model = _build_holdout_features(
        spark, data_dir, replace(settings, out_of_fold_encodings=True)
    )
    n_features = feature_model.width
    masked = features.withColumn(
        "label", F.when(F.col("part") == _FITTED, F.col("label"))
    )
    probabilities = {"price_low": 0.1, "price_mid": 0.5, "price_high": 0.9}
    unseen = predict_quantiles(masked, n_features, probabilities, settings).filter(
        F.col("label").isNull()
    )
    prices = (to_clipped_price(F.col(name)).alias(name) for name in probabilities)
    return unseen.select("dataset", "sample_id", *prices)
