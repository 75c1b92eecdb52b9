"""Jobs that ingest, audit and upsert supplier CSV deliveries of new and corrected products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.catalog.deliveries import (
    REJECTION_REASONS,
    accepted,
    get_latest_records,
    upsert_catalog,
    get_rejected_records,
    split_records,
)
from pricewright.sources.catalog_csv import read_delivery_folder, write_delivery_folder
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import DATASETS, read_catalogs, read_table


def catalog_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Read a directory of ``<file_id>_<dataset>.csv`` files and return the accepted records.

    If ``csv_dir`` is omitted, the catalog_files table is first exported to such a directory. Saves
    ``accepted``, with a table per dataset, and ``quarantine``, with the rejection reasons.
    """
    output = Output.at(spark, output_dir)
    if csv_dir is None:
        files = read_table(spark, data_dir, "catalog_files")
        csv_dir = output.save(
            "deliveries", lambda path: write_delivery_folder(files, path)
        )
    records = materialize(split_records(read_delivery_folder(spark, csv_dir)))
    output.save_table("quarantine", get_rejected_records(records))
    accepted_df = accepted(records).select(
        "file_id", "dataset", "sample_id", "catalog_content", "image_link", "price"
    )
    output.save_table("accepted", accepted_df, by_dataset=True)
    return accepted_df


def catalog_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records, accepted records and rejections by reason for each delivered file."""
    files = read_table(spark, data_dir, "catalog_files")
    reason = F.col("reason")
    # Rejected records get a null product key, so they aggregate to one row per file and reason.
    product_counts = (
        split_records(files)
        .groupBy(
            "file_id",
            reason,
            F.when(reason.isNull(), F.col("sample_id")).alias("product"),
        )
        .count()
    )
    file_counts = product_counts.groupBy("file_id").agg(
        F.sum("count").alias("n_records"),
        F.sum(F.when(reason.isNull(), F.col("count"))).alias("n_accepted"),
        F.count("product").alias("n_products"),
        *(
            F.sum(F.when(reason == name, F.col("count"))).alias(f"n_{name}")
            for name in REJECTION_REASONS
        ),
    )
    return (
        files.select("file_id", "dataset")
        .join(file_counts, "file_id", "left")
        .fillna(0)
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each product into the catalogs.

    Saves a new version of ``catalog``, which replaces the old one only after the write completes.
    Rejected records are saved as ``quarantine``.
    """
    output = Output.at(spark, output_dir)
    records = materialize(split_records(read_table(spark, data_dir, "catalog_files")))
    output.save_table("quarantine", get_rejected_records(records))
    latest_df = get_latest_records(
        accepted(records).filter(F.col("dataset").isin(*DATASETS))
    )
    return output.save_table(
        "catalog", upsert_catalog(read_catalogs(spark, data_dir), latest_df)
    )
