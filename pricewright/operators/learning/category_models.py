"""Linear price models for any number of large categories, with a global fallback model."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_vector
from pricewright.operators.common.arrays import Batches, to_matrix
from pricewright.operators.common.joins import LookupTable
from pricewright.operators.learning.linear import (
    Ridge,
    compute_moments_by_part,
    compute_moments,
    log_compress,
)
from pricewright.sources import storage
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import compute_num_partitions

MIN_CATEGORY_ROWS = 200

_MIN_ROWS_PER_SHARD = 10_000
_MAX_ROWS_PER_SHARD = 500_000
_SHARDS_PER_PARTIAL_SUM = 64
_MOMENTS_SCHEMA = "category string, share bigint, moments binary"


def _compute_category_moments(
    df: DataFrame, n_features: int, n_shards: int
) -> DataFrame:
    """Return one row of moments per category. ``df`` must hold the category size in n_fit.

    Large categories are salted into up to ``n_shards`` shards. Each shard is aggregated batch by
    batch, and the partial sums are then merged by tree aggregation.
    """

    def to_record_batch(
        key: tuple[pa.Scalar, ...], moments: np.ndarray
    ) -> pa.RecordBatch:
        values = (
            [key[0].as_py()],
            [key[1].as_py() // _SHARDS_PER_PARTIAL_SUM],
            [moments.tobytes()],
        )
        return pa.record_batch(list(values), ["category", "share", "moments"])

    def aggregate_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield to_record_batch(
            key, sum(compute_moments(batch, n_features) for batch in batches)
        )

    def merge_moments(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        blobs = (blob for batch in batches for blob in batch["moments"])
        yield to_record_batch(
            key, sum(np.frombuffer(blob.as_buffer()) for blob in blobs)
        )

    shards_per_category = F.least(
        F.ceil(F.col("n_fit") / _MIN_ROWS_PER_SHARD), F.lit(n_shards)
    )
    shard_id = F.pmod(F.xxhash64("sample_id"), shards_per_category).alias("share")
    salted_df = df.select("category", shard_id, "features", "label")
    moments_df = salted_df.groupBy("category", "share").applyInArrow(
        aggregate_shard, _MOMENTS_SCHEMA
    )
    while n_shards > 1:
        moments_df = moments_df.groupBy("category", "share").applyInArrow(
            merge_moments, _MOMENTS_SCHEMA
        )
        n_shards = math.ceil(n_shards / _SHARDS_PER_PARTIAL_SUM)
    return moments_df


@dataclass(frozen=True)
class CategoryModels:
    """Per-category models (category, n_fit, intercept, coefficients) and a global fallback."""

    own: DataFrame
    general: Ridge
    n_general: int

    @classmethod
    def fit(
        cls, df: DataFrame, n_features: int, min_rows: int = MIN_CATEGORY_ROWS
    ) -> Self:
        """Fit on a materialized DataFrame of sample_id, category, features and label."""
        (global_moments,) = compute_moments_by_part(
            df.withColumn("part", F.lit(0)), 1, n_features
        )
        n_rows = int(global_moments[0, 0])
        if n_rows == 0:
            raise ValueError("There are too few labelled products to train on")

        counts_df = df.groupBy("category").agg(F.count("category").alias("n_fit"))
        large_categories = LookupTable(
            materialize(counts_df.filter(F.col("n_fit") >= min_rows)), "category"
        )
        eligible_df = large_categories.attach(df).filter(F.col("n_fit").isNotNull())

        @F.arrow_udf("n_fit bigint, intercept double, coefficients array<double>")
        def solve(blobs: pa.Array) -> pa.Array:
            moments = (
                np.frombuffer(blob.as_buffer()).reshape(n_features + 2, -1)
                for blob in blobs
            )
            return pa.array(
                {"n_fit": int(m[0, 0]), **Ridge.solve(m)._asdict()} for m in moments
            )

        n_shards = compute_num_partitions(
            df.sparkSession, n_rows, _MIN_ROWS_PER_SHARD, _MAX_ROWS_PER_SHARD
        )
        fitted_df = _compute_category_moments(
            eligible_df, n_features, n_shards
        ).withColumn("model", solve("moments"))
        models_df = materialize(fitted_df.select("category", "model.*"))
        return cls(models_df, Ridge.solve(global_moments), n_rows)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the columns pred, own_model and n_fit (the training row count of the model used)."""
        n_features = len(self.general.coefficients)

        @F.arrow_udf("double")
        def weighted_sum(features: pa.Array, coefficients: pa.Array) -> pa.Array:
            terms = log_compress(to_matrix(features, n_features)) * to_matrix(
                coefficients, n_features
            )
            return pa.array(terms.sum(axis=1))

        coefficients = F.coalesce(
            "coefficients", constant_vector(self.general.coefficients)
        )
        intercept = F.coalesce("intercept", F.lit(self.general.intercept))
        columns = {
            "pred": intercept + weighted_sum("features", coefficients),
            "own_model": F.col("n_fit").isNotNull(),
            "n_fit": F.coalesce("n_fit", F.lit(self.n_general)),
        }
        joined_df = LookupTable(self.own, "category").attach(df)
        return joined_df.withColumns(columns).drop("intercept", "coefficients")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the per-category models as Parquet and the global model as JSON."""
        self.own.write.parquet(f"{path}/categories")
        global_model = {"n_fit": self.n_general, **self.general._asdict()}
        storage.write_json(spark, f"{path}/general.json", global_model)
