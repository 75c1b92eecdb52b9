"""Streaming jobs that incrementally update products, target encodings and image embeddings."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.catalog.deliveries import (
    accepted,
    get_latest_records,
    get_rejected_records,
    split_records,
)
from pricewright.operators.catalog.parsing import (
    get_labelled_products,
    with_parsed_fields,
)
from pricewright.operators.common.ordering import max_row_per_key
from pricewright.operators.features.target_encoding import (
    CATEGORICAL_FEATURES,
    LABEL_SUMS_SCHEMA,
    TargetEncoding,
    label_sums,
)
from pricewright.operators.images.embedding_store import open_embedding_store
from pricewright.operators.images.networks import ImageNetwork
from pricewright.operators.images.photos import (
    embed_photos,
    filter_product_photos,
    used_photos,
)
from pricewright.plans.inputs import read_network
from pricewright.sources.merged_table import MergedTable
from pricewright.sources.outputs import Output
from pricewright.sources.tables import PRODUCT_KEY, repartition_small_scan
from pricewright.streaming.runner import (
    CATCH_UP,
    Pace,
    held,
    run,
    stream_table,
    summed_by,
)


def get_product_table(output: Output) -> MergedTable:
    """Return the table that holds the latest parsed record for each product.

    A file never spans batches, so export time and file ID are enough to order records across them.
    """
    return MergedTable(
        output.spark,
        output.path("products"),
        "dataset string, sample_id bigint, exported_at timestamp_ntz, file_id bigint, "
        "item_name string, brand string, unit string, value double, "
        "image_link string, price double",
        lambda df: max_row_per_key(df, PRODUCT_KEY, ["exported_at", "file_id"]),
    )


def get_quarantine_table(output: Output) -> MergedTable:
    """Return the table of rejected records, with their source file and rejection reason."""
    schema = "file_id bigint, dataset string, reason string, record string"
    return MergedTable(output.spark, output.path("rejected_records"), schema)


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Parse and upsert products, keeping the latest version of each regardless of arrival order."""
    output = Output.at(spark, output_dir)
    product_table = get_product_table(output)
    quarantine_table = get_quarantine_table(output)

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        with held(records_df):
            quarantine_table.upsert(get_rejected_records(records_df), batch_id)
            product_table.upsert(
                with_parsed_fields(get_latest_records(accepted(records_df))), batch_id
            )

    files_df = stream_table(spark, data_dir, "catalog_files", pace)
    run(split_records(files_df), process_batch, product_table, pace)
    return product_table.read().drop("exported_at")


def _get_label_sums_table(output: Output) -> MergedTable:
    merge_fn = summed_by("feature", "category")
    return MergedTable(
        output.spark, output.path("label_sums"), LABEL_SUMS_SCHEMA, merge_fn
    )


def read_current_encoding(output: Output) -> TargetEncoding:
    """Read the encodings as of the latest ``stream_target_encoding`` batch, even while it runs."""
    return TargetEncoding.from_sums(_get_label_sums_table(output).read())


def stream_target_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update the brand and unit target encodings as labelled products arrive.

    Only counts and sums are stored. Each new product changes the global mean and therefore every
    encoding, so the encodings are computed on read.
    """
    output = Output.at(spark, output_dir)
    sums_table = _get_label_sums_table(output)

    def process_batch(products_df: DataFrame, batch_id: int) -> None:
        sums_table.upsert(label_sums(products_df), batch_id)

    parsed_df = with_parsed_fields(
        get_labelled_products(stream_table(spark, data_dir, "train_products", pace))
    )
    run(
        parsed_df.select("label", *CATEGORICAL_FEATURES),
        process_batch,
        sums_table,
        pace,
    )
    return (
        read_current_encoding(output)
        .table()
        .select("feature", "category", "n_rows", "encoding")
    )


def stream_image_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    network: ImageNetwork | None = None,
) -> DataFrame:
    """Embed incoming photos, keeping the embedding with the greatest file path for each ID."""
    network = network or read_network(spark, data_dir)
    store = open_embedding_store(
        Output.at(spark, output_dir), "streamed_embeddings", network
    )

    def process_batch(photos_df: DataFrame, batch_id: int) -> None:
        embeddings_df = embed_photos(
            repartition_small_scan(photos_df, "file_path"), network
        )
        store.upsert(used_photos(embeddings_df), batch_id)

    files_df = stream_table(spark, data_dir, "image_files", pace)
    run(filter_product_photos(files_df), process_batch, store, pace)
    return store.read()
