"""Tests that physical query plans scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import DataFrame

from pricewright.jobs import all_jobs
from pricewright.operators.common import arrays
from pricewright.operators.common.joins import BROADCAST_SETTING, LookupTable
from pricewright.operators.features.matrix import TabularModel
from pricewright.operators.features.one_hot import CappedOneHotEncoder
from pricewright.operators.features.target_encoding import TargetEncoding
from pricewright.operators.images.photos import embed_photos_no_broadcast
from pricewright.plans.inputs import read_network, read_photos
from pricewright.sources.tables import (
    PRODUCT_KEY,
    repartition_small_scan,
    read_catalogs,
)

JOBS = all_jobs()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name", ["catalog_parse", "brand_extract", "numeric_features", "kfold_assign"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    plan = get_query_plan(JOBS[name](spark, tiny_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["image_coverage", "oof_align", "submission_check"])
def test_unused_text_and_image_columns_are_pruned(spark, tiny_dir, name):
    assert "content" not in get_query_plan(JOBS[name](spark, tiny_dir))


def test_fold_average_uses_predicate_pushdown_and_partial_aggregation(spark, tiny_dir):
    plan = get_query_plan(JOBS["fold_average"](spark, tiny_dir))
    assert "In(learner, [a,b])" in plan
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["leaderboard_score", "price_intervals"])
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, tiny_dir, name):
    plan = get_query_plan(JOBS[name](spark, tiny_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_large_lookup_shuffles_only_on_salted_key(spark, as_on_a_cluster):
    df = spark.range(500).selectExpr("id AS sample_id", "id % 2 AS key")
    plan = get_query_plan(LookupTable(spark.range(9).toDF("key"), "key").attach(df))
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert len(shuffles) == 2 and all("_salt" in shuffle for shuffle in shuffles)


def test_only_high_cardinality_brand_lookup_uses_shuffle_join(spark, as_on_a_cluster):
    columns = [
        "id AS sample_id",
        "string(id) AS brand",
        "string(id % 3) AS unit",
        "1D AS label",
    ]
    df = spark.range(500).selectExpr(*columns)
    model = TabularModel(
        CappedOneHotEncoder.fit(df), TargetEncoding.fit(df), scaler=None
    )
    spark.conf.set(BROADCAST_SETTING, "1000")
    assert (
        len(re.findall(r"hashpartitioning\(.*", get_query_plan(model.transform(df))))
        == 2
    )


def test_array_sum_fan_in_stays_bounded_with_many_partitions(spark, monkeypatch):
    original_read_slices = arrays._read_slices

    def read_slices_with_limit(batches, dtype):
        for i, array_slice in enumerate(original_read_slices(batches, dtype)):
            if i == 70:
                raise OverflowError("one task was given too many arrays")
            yield array_slice

    monkeypatch.setattr(arrays, "_SLICES_PER_SUM", 10)
    monkeypatch.setattr(arrays, "_read_slices", read_slices_with_limit)
    df = spark.range(0, 200, 1, 200)
    total = arrays.sum_over_partitions(
        df, lambda batches: np.full(3, sum(map(len, batches))), (3,)
    )
    assert total.tolist() == [200] * 3


def test_embeddings_are_not_broadcast_even_when_image_input_is_small(spark, tiny_dir):
    embeddings_df = embed_photos_no_broadcast(
        read_photos(spark, tiny_dir), read_network(spark, tiny_dir)
    )
    joined_df = read_catalogs(spark, tiny_dir).join(embeddings_df, PRODUCT_KEY, "left")
    assert "Broadcast" not in get_query_plan(joined_df)


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 1_000, 1, spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df, "id") is df
