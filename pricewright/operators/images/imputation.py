"""Join image embeddings to products and impute those that are missing or invalid."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.vectors import constant_vector, is_valid_vector
from pricewright.sources.tables import DATASETS

# Dimension of the precomputed image embeddings.
EMBEDDING_DIM = 64


class MeanVector(NamedTuple):
    """An element-wise mean and the number of vectors averaged."""

    values: tuple[float, ...]
    n_vectors: int


def join_image_vectors(
    products: DataFrame, vectors: DataFrame, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Add the embedding (null if invalid) and has_image (1 if ``vectors`` has a matching row)."""
    valid_embedding = F.when(
        is_valid_vector(F.col("embedding"), dim), F.col("embedding")
    )
    embeddings_df = vectors.select(
        "sample_id", valid_embedding.alias("embedding"), F.lit(1).alias("has_image")
    )
    return products.join(embeddings_df, "sample_id", "left").withColumns(
        {
            "embedding": F.col("embedding").cast("array<double>"),
            "has_image": F.coalesce("has_image", F.lit(0)),
        }
    )


def compute_mean_vectors(products: DataFrame, dim: int) -> dict[str, MeanVector]:
    """Compute the mean of each dataset's non-null embeddings, or a zero vector if it has none."""
    mean_rows = (
        products.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0))
        .groupBy("dataset")
        .agg(Summarizer.mean(array_to_vector(F.col("embedding"))), F.count("*"))
        .collect()
    )
    defaults = {dataset: MeanVector((0.0,) * dim, 0) for dataset in DATASETS}
    return defaults | {
        dataset: MeanVector(tuple(mean.toArray().tolist()), count)
        for dataset, mean, count in mean_rows
    }


def compute_mean_values(products: DataFrame, dim: int) -> dict[str, tuple[float, ...]]:
    """Return the means from ``compute_mean_vectors`` without their counts."""
    return {
        dataset: mean.values
        for dataset, mean in compute_mean_vectors(products, dim).items()
    }


def fallback_vector_column(fallback_vectors: Mapping[str, Sequence[float]]) -> Column:
    """Return the fallback vector for the row's dataset."""
    cases = (
        F.when(F.col("dataset") == dataset, constant_vector(values))
        for dataset, values in fallback_vectors.items()
    )
    return F.coalesce(*cases)


def shrink_to_mean(weight: Column, means: Mapping[str, Sequence[float]]) -> Column:
    """Return weight * embedding + (1 - weight) * dataset mean, or the mean for a null embedding."""
    dataset_mean = fallback_vector_column(means)
    blended = F.zip_with(
        "embedding",
        dataset_mean,
        lambda value, mean: weight * value + (1 - weight) * mean,
    )
    return F.coalesce(blended, dataset_mean)


def impute_vectors(
    products: DataFrame, fallback_vectors: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace null embeddings with their dataset's fallback vector and add the ``imputed`` flag."""
    filled_embedding = F.coalesce("embedding", fallback_vector_column(fallback_vectors))
    return products.withColumns(
        {"imputed": F.col("embedding").isNull(), "embedding": filled_embedding}
    )


def impute_with_means(products: DataFrame, dim: int) -> DataFrame:
    """Replace null embeddings with their dataset's mean. Scans the products twice."""
    return impute_vectors(products, compute_mean_values(products, dim))
