"""Jobs that list, audit, profile, embed and augment the photos in the image folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.catalog.preparation import with_image_path
from pricewright.operators.common.joins import fill_missing_key_combinations
from pricewright.operators.images.embedding_store import (
    open_embedding_store,
    refresh_embeddings,
)
from pricewright.operators.images.imputation import shrink_to_mean, compute_mean_values
from pricewright.operators.images.networks import ImageNetwork
from pricewright.operators.images.photos import (
    DARK_BELOW,
    FLAT_BELOW,
    MOST_CHANGE,
    MOST_DEGREES,
    embed_products,
    embed_photos_no_broadcast,
    filter_dataset_files,
    select_photo_per_product,
    filter_by_paths,
    quality,
    random_augmentation_params,
    quality_weight,
    augment_photo,
)
from pricewright.plans.inputs import read_network, read_photos
from pricewright.settings import SEED
from pricewright.sources.image_folders import read_images
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import checkpoint, materialize
from pricewright.sources.tables import (
    DATASETS,
    PRODUCT_KEY,
    TRAIN,
    repartition_small_scan,
    read_catalog,
    read_catalogs,
)


def image_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected file and the total file count for each ID in the image folders."""
    return select_photo_per_product(read_images(spark, data_dir))


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of products in each catalog that have an image file."""
    report = (
        with_image_path(read_catalogs(spark, data_dir), image_listing(spark, data_dir))
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_products"),
            F.count("local_path").alias("n_with_image"),
        )
        .withColumn(
            "coverage_percent", 100 * F.col("n_with_image") / F.col("n_products")
        )
    )
    return fill_missing_key_combinations(report, {"dataset": DATASETS})


def image_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and total bytes in the train and test folders by status.

    The statuses are skipped (invalid file name), no_product, duplicate, unreadable and used.
    """
    files = repartition_small_scan(
        filter_dataset_files(read_images(spark, data_dir)), "file_path"
    )
    n_bytes = F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
    is_readable = quality(F.col("content")).isNotNull()
    stats_by_id = (
        files.withColumns({"n_bytes": n_bytes, "readable": is_readable})
        .groupBy(PRODUCT_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max(F.struct("file_path", "n_bytes", "readable")).alias("picked"),
        )
    )
    products = read_catalogs(spark, data_dir).select(
        *PRODUCT_KEY, F.lit(True).alias("is_product")
    )

    def status_struct(status: Column, count: Column, size: Column) -> Column:
        return F.struct(
            status.alias("status"), count.alias("n_files"), size.alias("n_bytes")
        )

    total_files = F.col("n_files")
    total_bytes = F.col("n_bytes")
    selected = F.col("picked")
    unmatched_status = F.when(F.col("sample_id").isNull(), "skipped").otherwise(
        "no_product"
    )
    selected_status = F.when(selected.readable, "used").otherwise("unreadable")
    status_counts = F.when(
        F.col("is_product"),
        F.array(
            status_struct(selected_status, F.lit(1), selected.n_bytes),
            status_struct(
                F.lit("duplicate"), total_files - 1, total_bytes - selected.n_bytes
            ),
        ),
    ).otherwise(F.array(status_struct(unmatched_status, total_files, total_bytes)))
    return (
        stats_by_id.join(products, PRODUCT_KEY, "left")
        .select("dataset", F.inline(status_counts))
        .filter(F.col("n_files") > 0)
        .groupBy("dataset", "status")
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )


def image_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution, brightness and contrast per file to find small, dark or corrupt images."""
    files = repartition_small_scan(read_images(spark, data_dir), "file_path")
    metrics = files.withColumn("quality", quality(F.col("content")))
    return metrics.select(
        "file_path", F.col("quality").isNotNull().alias("readable"), "quality.*"
    )


def image_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    network: ImageNetwork | None = None,
) -> DataFrame:
    """Embed each product's photo, imputing the catalog's mean if it is missing or unreadable.

    The default network is read from encoder_weights; ``onnx_network`` loads a pretrained one.
    Saves ``image_embeddings`` per dataset.
    """
    embeddings = embed_products(
        read_catalogs(spark, data_dir),
        read_photos(spark, data_dir),
        network or read_network(spark, data_dir),
    )
    return Output.at(spark, output_dir).save_table(
        "image_embeddings", embeddings, by_dataset=True
    )


def image_embed_quality_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    network: ImageNetwork | None = None,
    dark_below: float = DARK_BELOW,
    flat_below: float = FLAT_BELOW,
) -> DataFrame:
    """Embed photos as in ``image_embed``, shrinking low-quality ones towards the catalog's mean.

    The weight of a product's own embedding decreases from 1 as resolution drops below the network's
    input size, brightness below ``dark_below`` or contrast below ``flat_below``. Products without a
    photo have weight 0.
    """
    network = network or read_network(spark, data_dir)
    weight = quality_weight(F.col("content"), network.side, dark_below, flat_below)
    weighted_photos = read_photos(spark, data_dir).withColumn("weight", weight)
    embeddings = embed_photos_no_broadcast(weighted_photos, network, "weight")
    products = read_catalogs(spark, data_dir).select(PRODUCT_KEY)
    products = checkpoint(products.join(embeddings, PRODUCT_KEY, "left")).fillna(
        {"weight": 0.0}
    )
    shrunk_embedding = shrink_to_mean(
        F.col("weight"), compute_mean_values(products, network.width)
    )
    return products.select(*PRODUCT_KEY, "weight", shrunk_embedding.alias("embedding"))


def image_embed_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    network: ImageNetwork | None = None,
    backfill_until: str = "2025-03-11 00:00",
) -> DataFrame:
    """Incrementally refresh the embedding store, embedding only added and replaced photos.

    A store that does not exist yet is first backfilled from files older than ``backfill_until``.
    Returns the stored embeddings with each ID's outcome: kept, replaced or added.
    """
    network = network or read_network(spark, data_dir)
    store = open_embedding_store(Output.at(spark, output_dir), "embeddings", network)
    photos = read_photos(spark, data_dir)
    if store.next_number() == 0:
        is_before_cutoff = F.col("modified_at") < F.lit(backfill_until).cast(
            "timestamp_ntz"
        )
        refresh_embeddings(store, photos.filter(is_before_cutoff), network)
    outcomes = refresh_embeddings(store, photos, network)
    return outcomes.join(
        store.read().hint("merge"), ["dataset", "sample_id", "file_path"]
    )


def image_augment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    copies: int = 2,
    most_degrees: float = MOST_DEGREES,
    most_change: float = MOST_CHANGE,
    seed: int = SEED,
) -> DataFrame:
    """Create augmented PNG copies of each train product's photo to make models robust to lighting.

    Each copy gets a seeded random rotation angle and brightness and contrast factors around 1.
    Unreadable photos are skipped, counted and saved as ``unreadable_photos``.
    """
    photos = read_photos(spark, data_dir, TRAIN)
    train_df = read_catalog(spark, data_dir, TRAIN)
    selected_photos = select_photo_per_product(photos).join(
        train_df, "sample_id", "left_semi"
    )

    def sample_params(copy_no: Column) -> Column:
        return random_augmentation_params(copy_no, seed, most_degrees, most_change)

    augmented = materialize(
        filter_by_paths(photos, materialize(selected_photos))
        .withColumn("copy_no", F.sequence(F.lit(1), F.lit(copies), F.lit(1)))
        .withColumn("change", F.transform("copy_no", sample_params))
        .withColumn("content", augment_photo(F.col("content"), F.col("change")))
    )
    output = Output.at(spark, output_dir)
    failed = augmented.filter(F.col("content").isNull())
    unreadable = output.save_table(
        "unreadable_photos", failed.select("sample_id", "file_path")
    )
    output.report("augmented", photos=augmented.count(), unreadable=unreadable.count())
    exploded_copies = F.inline(F.arrays_zip("copy_no", "change", "content"))
    return augmented.select("sample_id", "file_path", exploded_copies).select(
        "sample_id", "copy_no", "file_path", "change.*", "content"
    )
