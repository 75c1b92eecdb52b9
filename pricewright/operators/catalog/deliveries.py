"""Parse delivered CSV files into typed records and validate them, recording rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import csv_records
from pricewright.functions.numbers import finite_or_null, parse_decimal, parse_integer
from pricewright.operators.common.ordering import max_row_per_key
from pricewright.sources.tables import PRODUCT_KEY, TRAIN

REJECTION_REASONS = ("field_count", "bad_id", "bad_price")
PRODUCT_VALUE_COLUMNS = ("catalog_content", "image_link", "price")

# The latest export takes precedence. The other columns only break ties deterministically.
_PRECEDENCE_COLUMNS = (
    "exported_at",
    "file_id",
    "price",
    "catalog_content",
    "image_link",
)


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode csv_text into one row per record, keeping the file's other columns.

    Adds the typed fields and ``reason``, which is null for an accepted record. A rejected record
    keeps its raw text in ``record``.
    """
    is_train = F.col("dataset") == TRAIN
    records_df = (
        files_df.select(
            "*", F.explode(csv_records.records(F.col("csv_text"))).alias("record")
        )
        .drop("csv_text")
        .withColumn("_fields", csv_records.split_raw_fields(F.col("record")))
    )
    unquoted_df = records_df.withColumns(
        {
            name: csv_records.unquote(F.get("_fields", index))
            for index, name in enumerate(
                ("_id", "catalog_content", "image_link", "_price")
            )
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            "sample_id": parse_integer(F.col("_id")),
            "price": finite_or_null(parse_decimal(F.col("_price"))),
        }
    )
    reason = (
        F.when(F.size("_fields") != F.when(is_train, 4).otherwise(3), "field_count")
        .when(F.col("sample_id").isNull(), "bad_id")
        .when(F.col("_price").isNotNull() & F.col("price").isNull(), "bad_price")
    )
    return (
        typed_df.withColumn("reason", reason)
        .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
        .drop("_fields", "_id", "_price")
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter(F.col("reason").isNull()).drop("reason", "record")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return file_id, dataset, reason and record for the records that failed validation."""
    rejected_df = records_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("file_id", "dataset", "reason", "record")


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate accepted records, keeping the latest one for each product."""
    return max_row_per_key(records_df, PRODUCT_KEY, _PRECEDENCE_COLUMNS)


def upsert_catalog(catalog_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the latest records into the catalog, adding the outcome and file_id columns."""
    values = F.struct(*PRODUCT_VALUE_COLUMNS)
    stored = F.col("_stored")
    delivered = F.col("_delivered")
    existing_df = catalog_df.select(*PRODUCT_KEY, values.alias("_stored"))
    incoming_df = latest_df.select(*PRODUCT_KEY, values.alias("_delivered"), "file_id")
    joined_df = existing_df.join(incoming_df, PRODUCT_KEY, "full")
    outcome = (
        F.when(stored.isNull(), "inserted")
        .when(delivered.isNull() | delivered.eqNullSafe(stored), "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumns(
        {"_merged": F.coalesce(delivered, stored), "outcome": outcome}
    )
    return merged_df.select(*PRODUCT_KEY, "_merged.*", "outcome", "file_id")
