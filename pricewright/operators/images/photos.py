"""Selection, embedding, quality scoring and augmentation of photo files.

Photos are decoded in the task that scans them, so only the derived values are shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.hashing import shuffle_key, uniform
from pricewright.functions.paths import extract_image_id, extract_top_folder
from pricewright.operators.common.arrays import to_vectors
from pricewright.operators.common.joins import broadcast_if_small
from pricewright.operators.common.ordering import max_row_per_key
from pricewright.operators.images.imputation import impute_with_means
from pricewright.operators.images.networks import ImageNetwork
from pricewright.sources.image_codec import decode, encode_png
from pricewright.sources.scratch import checkpoint
from pricewright.sources.tables import DATASETS, PRODUCT_KEY

# Thresholds, in grey levels, below which a photo counts as dark or as low-contrast.
DARK_BELOW, FLAT_BELOW = 64.0, 8.0
# Augmentation limits: rotation in degrees, and relative change in brightness and contrast.
MOST_DEGREES, MOST_CHANGE = 20.0, 0.3

_QUALITY_METRICS_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "height": pa.int32(),
        "brightness": pa.float64(),
        "contrast": pa.float64(),
    }
)


def filter_dataset_files(files: DataFrame, *datasets: str) -> DataFrame:
    """Keep files under the dataset folders; add dataset and a nullable sample_id from the path."""
    path = F.col("file_path")
    in_dataset_folder = F.lit(False)
    for dataset in datasets or DATASETS:
        in_dataset_folder |= path.startswith(f"{dataset}/")
    key_cols = {
        "dataset": extract_top_folder(path),
        "sample_id": extract_image_id(path),
    }
    return files.filter(in_dataset_folder).withColumns(key_cols)


def filter_product_photos(files: DataFrame, *datasets: str) -> DataFrame:
    """Keep files named after a product id, and add dataset and sample_id."""
    return filter_dataset_files(files, *datasets).filter(F.col("sample_id").isNotNull())


def select_photo_per_product(files: DataFrame) -> DataFrame:
    """Select each product's photo by max file_path, and count its files as n_files."""
    return (
        filter_product_photos(files)
        .groupBy("dataset", "sample_id")
        .agg(F.max("file_path").alias("file_path"), F.count("*").alias("n_files"))
    )


def used_photos(photos: DataFrame) -> DataFrame:
    """Deduplicate photos by product, keeping the row that ``select_photo_per_product`` selects."""
    return max_row_per_key(photos, PRODUCT_KEY, ["file_path"])


def filter_by_paths(files: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Semi-join files to a materialized table of paths, broadcast if small to avoid a shuffle."""
    return files.join(
        broadcast_if_small(paths_df.select("file_path")), "file_path", "left_semi"
    )


def _map_distinct_contents(
    contents: pa.Array, func: Callable[[list[bytes]], pa.Array]
) -> pa.Array:
    """Apply ``func`` to a batch's distinct contents, so a repeated placeholder is decoded once."""
    encoded = contents.dictionary_encode()
    return func(encoded.dictionary.to_pylist()).take(encoded.indices)


def _resize_nearest(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize to a square using nearest-neighbour sampling at pixel centres."""
    centres = 2 * np.arange(size) + 1
    rows, columns = (centres * length // (2 * size) for length in pixels.shape[:2])
    return pixels.take(columns, axis=1).take(rows, axis=0)


def embedding(content: Column, network: ImageNetwork) -> Column:
    """Compute a photo's embedding with the network; null if the content is unreadable."""

    @F.arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forward = network.start()

        def compute_embeddings(contents: list[bytes]) -> pa.Array:
            vectors = np.zeros((len(contents), network.width))
            null_mask = np.ones(len(contents), bool)
            decoded_images = (
                (index, _resize_nearest(pixels, network.side))
                for index, pixels in enumerate(map(network.read_pixels, contents))
                if pixels is not None
            )
            for minibatch in batched(decoded_images, network.batch_size):
                indices, images = map(list, zip(*minibatch))
                vectors[indices], null_mask[indices] = forward(np.stack(images)), False
            return to_vectors(vectors).take(
                pa.array(np.arange(len(contents)), mask=null_mask)
            )

        for contents in batches:
            yield _map_distinct_contents(contents, compute_embeddings)

    return embed(content)


def embed_photos(
    photos: DataFrame, network: ImageNetwork, *keep_cols: str
) -> DataFrame:
    """Return dataset, sample_id, file_path and embedding for ``filter_product_photos`` rows."""
    embedding_col = embedding(F.col("content"), network).alias("embedding")
    return photos.select("dataset", "sample_id", "file_path", *keep_cols, embedding_col)


def embed_photos_no_broadcast(
    photos: DataFrame, network: ImageNetwork, *keep_cols: str
) -> DataFrame:
    """Return the embedding of each product's selected photo, with a hint to prevent broadcast.

    Spark would estimate the result's size from the compressed photos, which can be far smaller.
    """
    return (
        used_photos(embed_photos(photos, network, *keep_cols))
        .drop("file_path")
        .hint("merge")
    )


def embed_products(
    products: DataFrame, photos: DataFrame, network: ImageNetwork
) -> DataFrame:
    """Embed every product, filling missing embeddings with the dataset mean (see ``imputed``)."""
    embeddings_df = embed_photos_no_broadcast(photos, network)
    joined_df = checkpoint(
        products.select(PRODUCT_KEY).join(embeddings_df, PRODUCT_KEY, "left")
    )
    return impute_with_means(joined_df, network.width)


def _measure_quality(content: bytes) -> tuple[int, int, float, float] | None:
    pixels = decode(content)
    if pixels is None:
        return None
    grey = pixels.reshape(-1, 3) @ np.ones(3) / 3
    brightness = grey.sum() / len(grey)
    deviations = grey - brightness
    return (
        pixels.shape[1],
        pixels.shape[0],
        brightness,
        (deviations @ deviations / len(grey)) ** 0.5,
    )


def quality(content: Column) -> Column:
    """Measure width, height, and grey-level mean and standard deviation; null if unreadable."""

    @F.arrow_udf(
        "struct<width: int, height: int, brightness: double, contrast: double>"
    )
    def measure(contents: pa.Array) -> pa.Array:
        return _map_distinct_contents(
            contents,
            lambda images: pa.array(
                map(_measure_quality, images), _QUALITY_METRICS_TYPE
            ),
        )

    return measure(content)


def quality_weight(
    content: Column,
    min_size: int,
    min_brightness: float = DARK_BELOW,
    min_contrast: float = FLAT_BELOW,
) -> Column:
    """Score a photo: 1 if it meets every minimum, less as it falls short, 0 if unreadable."""
    metrics = quality(content)
    size_score, brightness_score, contrast_score = (
        F.when(ratio > 1, 1.0).otherwise(ratio)
        for ratio in (
            F.least(metrics.width, metrics.height) / min_size,
            metrics.brightness / min_brightness,
            metrics.contrast / min_contrast,
        )
    )
    return F.coalesce(size_score * brightness_score * contrast_score, F.lit(0.0))


def random_augmentation_params(
    copy_index: Column,
    seed: int,
    max_degrees: float = MOST_DEGREES,
    max_jitter: float = MOST_CHANGE,
) -> Column:
    """Sample a seeded rotation angle and brightness and contrast factors for one photo copy."""

    def sample_uniform(centre: float, max_offset: float, name: str) -> Column:
        random_value = uniform(shuffle_key(name, seed, "sample_id", copy_index))
        return (centre + max_offset * (2 * random_value - 1)).alias(name)

    return F.struct(
        sample_uniform(0.0, max_degrees, "angle"),
        sample_uniform(1.0, max_jitter, "brightness"),
        sample_uniform(1.0, max_jitter, "contrast"),
    )


def _augment_pixels(
    pixels: np.ndarray, angle: float, brightness: float, contrast: float
) -> np.ndarray:
    """Rotate ``angle`` degrees anticlockwise with edge padding; adjust contrast and brightness."""
    height, width, _ = pixels.shape
    cos = np.cos(np.radians(angle))
    sin = np.sin(np.radians(angle))
    dy = np.arange(height)[:, None] - (height - 1) / 2
    dx = np.arange(width) - (width - 1) / 2
    rows = np.rint(cos * dy + sin * dx + (height - 1) / 2).clip(0, height - 1)
    columns = np.rint(cos * dx - sin * dy + (width - 1) / 2).clip(0, width - 1)
    rotated = pixels[rows.astype(int), columns.astype(int)]
    mean_grey = rotated.mean()
    return (
        np.rint(((rotated - mean_grey) * contrast + mean_grey) * brightness)
        .clip(0, 255)
        .astype(np.uint8)
    )


def augment_photo(content: Column, augmentations: Column) -> Column:
    """Return one augmented PNG per (angle, brightness, contrast) struct; null if unreadable."""

    def make_augmented_copies(
        photo: bytes | None, param_sets: list[dict[str, float]]
    ) -> list[bytes] | None:
        pixels = decode(photo)
        return (
            None
            if pixels is None
            else [
                encode_png(_augment_pixels(pixels, **params)) for params in param_sets
            ]
        )

    @F.arrow_udf("array<binary>")
    def augment(contents: pa.Array, param_sets: pa.Array) -> pa.Array:
        augmented = map(
            make_augmented_copies, contents.to_pylist(), param_sets.to_pylist()
        )
        return pa.array(augmented, pa.list_(pa.binary()))

    return augment(content, augmentations)
