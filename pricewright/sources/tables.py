"""Readers for the input tables: ``<name>.parquet`` files or directories with fixed schemas."""

import logging
import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources import storage

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
DATASETS = (TRAIN, TEST)
# sample_id is unique only within its catalog.
PRODUCT_KEY = ["dataset", "sample_id"]

SCHEMAS = {
    "train_products": "sample_id bigint, catalog_content string, image_link string, price double",
    "test_products": "sample_id bigint, catalog_content string, image_link string",
    "catalog_files": "file_id bigint, dataset string, exported_at timestamp_ntz, csv_text string",
    "image_files": "file_path string, modified_at timestamp_ntz, content binary",
    "host_replies": (
        "image_link string, attempt int, replied_at timestamp_ntz, status int, body binary"
    ),
    "image_vectors": "sample_id bigint, embedding array<float>",
    "model_scores": (
        "sample_id bigint, learner string, fold int, pred float, scored_at timestamp_ntz"
    ),
    "submissions": "submission_id bigint, team string, dataset string, sent_at timestamp_ntz",
    "submission_lines": "submission_id bigint, sample_id bigint, price double",
    "stop_words": "word string",
    "encoder_weights": "filter_id bigint, bias double, weights array<double>",
}

MAX_PARAMETER_ROWS_CONF_KEY = "spark.pricewright.mostParameterRows"
_DEFAULT_MAX_PARAMETER_ROWS = 20_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def to_catalog_schema(products_df: DataFrame, dataset: str) -> DataFrame:
    """Project products onto the shared catalog schema; test products get a null price."""
    price = F.col("price") if dataset == TRAIN else F.lit(None).cast("double")
    return products_df.select(
        F.lit(dataset).alias("dataset"),
        "sample_id",
        "catalog_content",
        "image_link",
        price.alias("price"),
    )


def read_catalog(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """The train or the test catalog: dataset, sample_id, catalog_content, image_link, price."""
    return to_catalog_schema(
        read_table(spark, data_dir, f"{dataset}_products"), dataset
    )


def read_catalogs(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read and union the given catalogs, defaulting to both train and test."""
    catalogs = (
        read_catalog(spark, data_dir, dataset) for dataset in datasets or DATASETS
    )
    return reduce(DataFrame.union, catalogs)


def read_parameter_rows(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[Row]:
    """Collect a small job parameter table to the driver, raising if it exceeds the row limit."""
    max_rows = int(
        spark.conf.get(MAX_PARAMETER_ROWS_CONF_KEY, str(_DEFAULT_MAX_PARAMETER_ROWS))
    )
    rows = read_table(spark, data_dir, table_name).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{table_name} has over {max_rows} rows; see {MAX_PARAMETER_ROWS_CONF_KEY}"
        )
    return rows


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words, using Spark's English list if the table is missing."""
    if not storage.exists(spark, f"{data_dir}/stop_words.parquet"):
        log.warning("%s has no stop_words table; using Spark's English list", data_dir)
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    return tuple(
        sorted(row.word for row in read_parameter_rows(spark, data_dir, "stop_words"))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that scanning it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def compute_num_partitions(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the core count, adjusted to target ``min_rows`` to ``max_rows`` rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, math.ceil(n_rows / min_rows)), math.ceil(n_rows / max_rows), 1
    )


def compute_num_partitions_in_waves(
    spark: SparkSession, n_rows: int, max_rows: int
) -> int:
    """Return a partition count that fills whole task waves, with at most ``max_rows`` rows each.

    Return 0 if all rows fit in a single partition.
    """
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(n_rows / (max_rows * cores)) * cores if n_rows > max_rows else 0


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits before expensive work; never shuffle a large scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df
