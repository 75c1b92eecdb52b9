"""Incrementally updated store of one embedding per product, so each photo is embedded once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.images.networks import ImageNetwork
from pricewright.operators.images.photos import (
    embed_photos,
    select_photo_per_product,
    filter_by_paths,
    used_photos,
)
from pricewright.sources.merged_table import MergedTable
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import materialize
from pricewright.sources.stage_cache import cache_key
from pricewright.sources.tables import PRODUCT_KEY

_SCHEMA = "dataset string, sample_id bigint, file_path string, embedding array<double>"


def open_embedding_store(
    output: Output, name: str, network: ImageNetwork
) -> MergedTable:
    """Open a network's named store, which keeps each id's max file_path in any arrival order.

    Image folders are assumed to be append-only: a new photo always has a new file name.
    """
    store_path = output.path(f"{name}-{cache_key({'network': network.key})}")
    return MergedTable(output.spark, store_path, _SCHEMA, used_photos)


def refresh_embeddings(
    store: MergedTable, photos: DataFrame, network: ImageNetwork
) -> DataFrame:
    """Embed and upsert photos missing from the store; return each id's file_path and outcome."""
    stored_df = store.read().select(
        *PRODUCT_KEY, F.col("file_path").alias("stored_path")
    )
    outcome = (
        F.when(F.col("stored_path").isNull(), "added")
        .when(F.col("stored_path") == F.col("file_path"), "kept")
        .otherwise("replaced")
    )
    joined_df = select_photo_per_product(photos).join(stored_df, PRODUCT_KEY, "left")
    outcomes_df = materialize(
        joined_df.select(*PRODUCT_KEY, "file_path", outcome.alias("outcome"))
    )
    changed_df = outcomes_df.filter(F.col("outcome") != "kept")
    if not changed_df.isEmpty():
        store.upsert(embed_photos(filter_by_paths(photos, changed_df), network))
    return outcomes_df
