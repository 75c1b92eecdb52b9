"""Jobs that compute fallback image vectors and impute missing or invalid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.concurrency import run_concurrently
from pricewright.operators.images.imputation import (
    EMBEDDING_DIM,
    impute_with_means,
    compute_mean_vectors,
    join_image_vectors,
)
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import (
    DATASETS,
    read_catalogs,
    read_table,
    create_small_dataframe,
)


def _read_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    products_df = read_catalogs(spark, data_dir).select("dataset", "sample_id")
    return materialize(
        join_image_vectors(products_df, read_table(spark, data_dir, "image_vectors"))
    )


def fallback_vector(
    spark: SparkSession, data_dir: str, *, sample_size: int = 100, drawn_from: int = 500
) -> DataFrame:
    """Estimate each catalog's fallback vector from a sample and return it alongside the full mean.

    The sample is the first ``sample_size`` valid vectors among the ``drawn_from`` lowest ids. The
    two means show the error from estimating the fallback before the whole catalog is embedded.
    """
    products_df = _read_product_vectors(spark, data_dir)

    def sample_vectors(dataset: str) -> DataFrame:
        dataset_df = products_df.filter(F.col("dataset") == dataset)
        lowest_ids_df = (
            dataset_df.select("sample_id").orderBy("sample_id").limit(drawn_from)
        )
        valid_df = dataset_df.filter(F.col("embedding").isNotNull())
        candidates_df = valid_df.join(
            F.broadcast(lowest_ids_df), "sample_id", "left_semi"
        )
        return candidates_df.orderBy("sample_id").limit(sample_size)

    samples_df = reduce(DataFrame.union, map(sample_vectors, DATASETS))
    sample_stats, full_stats = run_concurrently(
        spark,
        [
            lambda: compute_mean_vectors(samples_df, EMBEDDING_DIM),
            lambda: compute_mean_vectors(products_df, EMBEDDING_DIM),
        ],
    )
    rows = []
    for dataset in DATASETS:
        (sample_mean, n_sample), (full_mean, n_usable) = (
            sample_stats[dataset],
            full_stats[dataset],
        )
        rows += [
            (dataset, dim, sample_mean[dim], n_sample, full_mean[dim], n_usable)
            for dim in range(EMBEDDING_DIM)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "dataset string, dim int, sample_mean double, n_sample bigint, "
        "full_mean double, n_usable bigint",
    )


def vector_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an image vector per product, imputing missing or invalid ones with the catalog mean."""
    imputed_df = impute_with_means(
        _read_product_vectors(spark, data_dir), EMBEDDING_DIM
    )
    return imputed_df.select(
        "dataset", "sample_id", "embedding", "imputed", "has_image"
    )
