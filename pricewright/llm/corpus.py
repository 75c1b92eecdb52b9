"""Corpus table readers and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.sources.tables import repartition_small_scan


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, conversations or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_key() -> Column:
    """Return the SHA-256 digest of the text, used as the join key for per-text results."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("text_key")


def wrap_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append extra columns, replacing fields of the same name."""
    remaining = dict(extra_columns)
    columns = [
        remaining.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in remaining.items())
    )


def is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, as a string, maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
