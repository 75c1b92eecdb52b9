"""Tests for quantiles, running totals, sampling, folds and lookup joins across many partitions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators.common.joins import LookupTable
from pricewright.operators.common.ordering import (
    exact_quantiles,
    top_n_per_key,
    with_running_totals,
)
from pricewright.operators.common.sampling import ShuffledOrder, floor_fraction
from pricewright.plans.catalog import debug_sample, kfold_assign, numeric_features
from pricewright.plans.distributions import robust_scale_approx
from pricewright.sources.tables import create_small_dataframe
from tests.support.comparing import assert_same_rows, index_by_key, to_dicts
from tests.support.tables import hash_fold, load_table, write_tables


@pytest.fixture
def skewed(spark):
    """Return rows with one hot key and many tied values, as both a list and a DataFrame."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 3000 + ["pair"] * 2 + ["lone"] + ["warm"] * 500
    values = np.round(rng.normal(size=len(keys)), 2).tolist()
    rows = list(zip(range(len(keys)), keys, values))
    return rows, create_small_dataframe(
        spark, rows, "sample_id bigint, key string, value double"
    )


def test_exact_quantiles_match_numpy(as_on_a_cluster, skewed):
    rows, df = skewed
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1.0}
    for key, actual in index_by_key(
        exact_quantiles(df, ["key"], "value", probabilities), "key"
    ).items():
        values = [value for _, row_key, value in rows if row_key == key]
        assert actual["n_values"] == len(values)
        expected = np.quantile(values, list(probabilities.values()))
        assert [actual[name] for name in probabilities] == pytest.approx(expected)


def test_running_totals_accumulate_across_partitions(as_on_a_cluster, skewed):
    rows, df = skewed
    totals_df = with_running_totals(df, ["key"], ["value", "sample_id"], ["sample_id"])
    actual = index_by_key(totals_df, "sample_id")
    running_totals = Counter()
    for sample_id, key, _ in sorted(rows, key=lambda row: (row[2], row[0])):
        running_totals[key] += sample_id
        assert actual[sample_id]["sample_id_through"] == running_totals[key]
    assert all(
        row["sample_id_total"] == running_totals[row["key"]] for row in actual.values()
    )


def test_top_n_per_key_breaks_ties_by_secondary_sort_columns(as_on_a_cluster, skewed):
    rows, df = skewed
    top_df = top_n_per_key(
        df.where("key = 'hot'"), ["key"], ["value", "sample_id"], 1234
    )
    expected = sorted(
        (value, sample_id) for sample_id, key, value in rows if key == "hot"
    )[:1234]
    assert sorted((row.value, row.sample_id) for row in top_df.collect()) == expected


@pytest.mark.parametrize("count", [0, 1, 7_777, 19_999, 20_000, 50_000])
def test_sample_size_is_exact_with_clustered_keys(spark, count):
    df = spark.range(-10_000, 10_000)
    sample_df = df.where(ShuffledOrder(df, F.col("id")).among_first(count))
    assert (
        sorted(sample_df.toArrow()["id"].to_pylist())
        == list(range(-10_000, 10_000))[:count]
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(0, {}), (2, {0: 1, 1: 1}), (7, {0: 3, 1: 2, 2: 2})]
)
def test_fold_assignment_handles_tiny_inputs(spark, size, expected):
    df = spark.range(size)
    fold = ShuffledOrder(df, F.xxhash64("id")).fold(3)
    assert Counter(row[0] for row in df.select(fold).collect()) == expected


def test_floor_fraction_avoids_floating_point_error():
    assert (
        floor_fraction(100, 0.29),
        floor_fraction(15, 0.2),
        floor_fraction(4, 0.2),
    ) == (29, 3, 0)


@pytest.fixture(scope="module")
def reordered_dir(spark, small_dir, tmp_path_factory):
    """Copy the small catalogs, splitting each into several files with reversed row order."""
    data_dir = tmp_path_factory.mktemp("reordered")
    for name in ("train_products", "test_products"):
        table = load_table(small_dir, name)
        for start in range(3):
            write_tables(data_dir, **{name: table[start::3][::-1]})
    return str(data_dir)


def test_folds_are_balanced_shuffled_and_deterministic(spark, small_dir, reordered_dir):
    folds = kfold_assign(spark, small_dir).toPandas()
    assert folds.fold.value_counts().to_dict() == dict.fromkeys(
        range(5), len(folds) // 5
    )
    assert folds.hash_fold.tolist() == list(map(hash_fold, folds.sample_id))
    is_below_median = folds.sample_id < folds.sample_id.median()
    assert is_below_median.groupby(folds.fold).mean().between(0.4, 0.6).all()
    assert_same_rows(kfold_assign(spark, reordered_dir), kfold_assign(spark, small_dir))


def test_debug_sample_is_deterministic_and_preserves_row_content(
    spark, small_dir, reordered_dir
):
    sample_df = debug_sample(spark, small_dir)
    assert_same_rows(debug_sample(spark, reordered_dir), sample_df)
    for dataset in ("train", "test"):
        source = index_by_key(load_table(small_dir, f"{dataset}_products"), "sample_id")
        rows = index_by_key(sample_df.where(F.col("dataset") == dataset), "sample_id")
        assert sorted(row["draw_no"] for row in rows.values()) == list(range(1, 1001))
        assert all(
            rows[id_]["catalog_content"] == source[id_]["catalog_content"]
            for id_ in rows
        )
        assert 450 < sum(id_ < np.median(list(source)) for id_ in rows) < 550


def test_debug_sample_keeps_all_rows_of_small_catalog(spark, odd_dir):
    assert (
        debug_sample(spark, odd_dir).count() == numeric_features(spark, odd_dir).count()
    )


def test_approximate_quartiles_are_within_rank_error(spark, small_dir):
    features = numeric_features(spark, small_dir).where("dataset = 'train'").toPandas()
    for row in to_dicts(robust_scale_approx(spark, small_dir)):
        values = features[row["feature"]]
        assert row["n_rows"] == len(values)
        assert row["divisor"] == (row["q75"] - row["q25"] or 1)
        for name, probability in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    spark, as_on_a_cluster, skewed
):
    rows, df = skewed
    lookup = LookupTable(
        create_small_dataframe(
            spark, [("hot", 1), ("lone", 2)], "key string, found int"
        ),
        "key",
    )
    joined = lookup.attach(df).withColumn("task", F.spark_partition_id()).toPandas()
    assert not lookup.is_small
    assert len(joined) == len(rows)
    assert joined.dropna().groupby("key").found.sum().to_dict() == {
        "hot": 3000,
        "lone": 2,
    }
    assert joined.task.value_counts().max() < len(rows) / 4


def test_dropped_sort_columns_are_not_materialized(spark, as_on_a_cluster):
    df = spark.range(50).selectExpr("id", "0 AS kind", "-id AS place", "1 AS n")
    totals_df = with_running_totals(df, ["kind"], ["place"], ["n"], drop=["place"])
    assert dict(totals_df.select("id", "n_through").collect()) == {
        n: 50 - n for n in range(50)
    }
    assert "place" not in spark.read.parquet(*totals_df.inputFiles()).columns
