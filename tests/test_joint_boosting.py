"""Tests for joint (shared-pass) boosting on synthetic features, including parity with Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators.learning import binned_rows, joint_boosting
from pricewright.operators.learning.binned_rows import BinnedRows
from pricewright.operators.learning.model_sets import ModelSet, Split
from pricewright.settings import QUICK_SETTINGS, LearnerSettings
from pricewright.sources.tables import create_small_dataframe

WIDTH, SIZE = 5, 600
NO_SUBSAMPLING_LEARNER = LearnerSettings(
    3, 0.5, min_leaf_rows=20, max_depth=2, row_share=1.0, feature_share=1.0
)


@pytest.fixture(scope="module")
def rows(spark):
    """Create three parts with fewer distinct values than bins, so every threshold is considered."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, 12, (SIZE, WIDTH)) / 4
    parts = np.arange(SIZE) % 3
    labels = features[:, 0] * features[:, 4] + features[:, 1] + rng.normal(size=SIZE)
    return create_small_dataframe(
        spark,
        zip(range(SIZE), parts.tolist(), features.tolist(), labels.tolist()),
        "sample_id bigint, part int, features array<double>, label double",
    ).checkpoint()


def collect_predictions(scored_df, learner):
    return np.stack(
        scored_df.toPandas().sort_values("sample_id")[f"by_split_{learner}"]
    )


def test_joint_boosting_matches_spark_ml(spark, rows, request, monkeypatch, tmp_path):
    monkeypatch.setattr(binned_rows, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(joint_boosting, "_NODES_PER_PASS", 12)
    splits = [
        Split({0: 1.0, 1: 5.0}, validation=2),
        Split({1: 1.0, 2: 1.0}, columns=[1, 2, 4]),
    ]
    learners = {
        "in_sequence": replace(
            NO_SUBSAMPLING_LEARNER, max_depth=3, full_first_step=True
        ),
        "in_batches": replace(NO_SUBSAMPLING_LEARNER, max_rounds=5, learning_rate=0.05),
        "overshooting": replace(
            NO_SUBSAMPLING_LEARNER, max_rounds=9, learning_rate=2.5, patience=2
        ),
    }
    spark_models, expected_df = ModelSet.fit_and_predict(
        rows, WIDTH, splits, learners, QUICK_SETTINGS
    )
    request.getfixturevalue("as_a_large_catalog")
    joint_models, actual_df = ModelSet.fit_and_predict(
        rows, WIDTH, splits, learners, QUICK_SETTINGS
    )
    for name in learners:
        np.testing.assert_allclose(
            collect_predictions(actual_df, name), collect_predictions(expected_df, name)
        )
        assert joint_models.trees[name][0].errors == pytest.approx(
            spark_models.trees[name][0].errors
        )
        assert (
            joint_models.trees[name][0].best_round
            == spark_models.trees[name][0].best_round
        )
    assert len(joint_models.trees["overshooting"][0].errors) < 9

    joint_models.only("in_sequence").save(spark, str(tmp_path))
    rescored_df = ModelSet.load(spark, str(tmp_path)).transform(rows)
    assert (
        collect_predictions(rescored_df, "in_sequence")
        == collect_predictions(actual_df, "in_sequence")
    ).all()


def test_large_split_uses_only_its_own_features_and_linear_summary(
    rows, as_a_large_catalog
):
    rows = rows.withColumn("label", rows.features[0] + rows.features[2])
    splits = [Split({0: 1.0}, columns=columns) for columns in ([0, 2], [1, 3])]
    learners = {
        "a": replace(
            NO_SUBSAMPLING_LEARNER, max_rounds=1, full_first_step=True, bins=300
        )
    }
    settings = replace(QUICK_SETTINGS, linear_summary=True)
    _, scored_df = ModelSet.fit_and_predict(rows, WIDTH, splits, learners, settings)
    mae_df = scored_df.selectExpr(
        *(f"avg(abs(label - by_split_a[{i}]))" for i in (0, 1))
    )
    signal_mae, noise_mae = mae_df.first()
    assert signal_mae < 0.35 and noise_mae > 0.9


@pytest.mark.parametrize("n_bins", [32, 256])
def test_indicator_features_are_bundled_without_changing_histograms(
    spark, monkeypatch, n_bins
):
    rng = np.random.default_rng(1)
    cardinalities = [2] * 8 + [1, 30, 3, 5, 1] + [2] * 40
    bins = rng.integers(0, cardinalities, (SIZE, len(cardinalities)))
    labels = rng.normal(size=SIZE)
    parts = np.arange(SIZE) % 2
    lengths = []
    original_sum = binned_rows.sum_over_partitions
    records = zip(parts.tolist(), bins.astype(float).tolist(), labels.tolist())
    df = create_small_dataframe(
        spark, records, "part int, features array<float>, label double"
    )

    def sum_spy(blocks, summarize, shape):
        lengths.extend(shape)
        return original_sum(blocks, summarize, shape)

    monkeypatch.setattr(binned_rows, "sum_over_partitions", sum_spy)
    root = (binned_rows.Tree((0,), 1.0, 1.0, [], {}), 0)
    request = binned_rows.HistogramRequest(
        {0: 1.0, 1: 5.0}, [], [], [root], range(len(cardinalities))
    )
    (histograms,) = BinnedRows(df, {0: 300, 1: 300}, [0, 1], n_bins).answer(
        {0: request}
    )[0]
    for sums, weights in zip(
        histograms, (None, 1 + 4 * parts, (1 + 4 * parts) * labels), strict=True
    ):
        np.testing.assert_allclose(
            sums, [np.bincount(column, weights, n_bins) for column in bins.T]
        )
    assert sum(lengths) < histograms.size / 4


def test_scoring_handles_extreme_values_without_overflow_check(
    spark, rows, as_a_large_catalog, capsys
):
    models, _ = ModelSet.fit_and_predict(
        rows, WIDTH, [Split({0: 1.0})], {"a": NO_SUBSAMPLING_LEARNER}, QUICK_SETTINGS
    )
    values = [3e38, 1e300, np.inf, np.nan, -3e38, -1e300, -np.inf]
    records = [(i, [value] * WIDTH) for i, value in enumerate(values)]
    extreme_df = create_small_dataframe(
        spark, records, "sample_id bigint, features array<double>"
    ).checkpoint()
    scored_df = models.transform(extreme_df)
    scored_df.explain()
    assert "array_max" not in capsys.readouterr().out
    actual = collect_predictions(scored_df, "a").ravel().tolist()
    assert actual == [actual[0]] * 4 + [actual[4]] * 3 and actual[0] > actual[4]


def test_binning_clamps_non_finite_values_to_float32_range(spark):
    def compute_histogram(values):
        records = [
            (0, [value], float(i)) for i, value in enumerate([1.0, 2.0, *values])
        ]
        df = create_small_dataframe(
            spark, records, "part int, features array<float>, label double"
        )
        binned = BinnedRows(df, {0: 5}, [0], 32)
        root = binned_rows.Tree((0,), 1.0, 1.0, [], {})
        sums = binned.answer(
            {0: binned_rows.HistogramRequest({0: 1.0}, [], [], [(root, 0)], [0])}
        )
        return binned.edges[0].tolist(), sums[0].tolist()

    float_max = float(np.finfo(np.float32).max)
    assert compute_histogram([np.inf, np.nan, -np.inf]) == compute_histogram(
        [float_max, float_max, -float_max]
    )


def test_part_counts_do_not_read_features_unless_models_are_stored(rows):
    unreadable_df = rows.withColumn(
        "features", F.array(F.raise_error("read").cast("double"))
    )
    with pytest.raises(ValueError, match="too few labelled products"):
        ModelSet.fit_and_predict(
            unreadable_df,
            1,
            [Split({7: 1.0})],
            {"a": NO_SUBSAMPLING_LEARNER},
            QUICK_SETTINGS,
        )


def test_large_fit_scores_input_rows_without_overflow_check(
    rows, as_a_large_catalog, capsys
):
    splits = [Split({0: 1.0})]
    models, scored_df = ModelSet.fit_and_predict(
        rows, WIDTH, splits, {"a": NO_SUBSAMPLING_LEARNER}, QUICK_SETTINGS
    )
    scored_df.explain()
    assert "array_max" not in capsys.readouterr().out
    assert (
        collect_predictions(scored_df, "a").tolist()
        == collect_predictions(models.transform(rows), "a").tolist()
    )


def test_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_sum = binned_rows.sum_over_partitions
    n_rows = 10 * n_cores + 1

    def sum_spy(blocks, summarize, shape):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_sum(blocks, summarize, shape)

    monkeypatch.setattr(binned_rows, "sum_over_partitions", sum_spy)
    monkeypatch.setattr(binned_rows, "_ROWS_PER_TASK", (1, 10))
    ids_df = spark.range(n_rows, numPartitions=4 * n_cores)
    df = ids_df.selectExpr("0 AS part", "array(float(id)) AS features", "1d AS label")
    root = (binned_rows.Tree((0,), 1.0, 1.0, [], {}), 0)
    request = binned_rows.HistogramRequest({0: 1.0}, [], [], [root], [0])
    (sums,) = BinnedRows(df, {0: n_rows}, [0], 32).answer({0: request})[0]
    assert partition_counts == [2 * n_cores] and sums[binned_rows.ROWS].sum() == n_rows
