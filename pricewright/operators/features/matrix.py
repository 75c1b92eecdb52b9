"""Feature assembly: text components, one-hot categories, image embedding and scaled numerics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.catalog import UNKNOWN
from pricewright.functions.hashing import id_bucket
from pricewright.functions.prices import to_label
from pricewright.operators.catalog.parsing import (
    with_parsed_fields,
    with_numeric_features,
)
from pricewright.operators.catalog.preparation import is_eligible
from pricewright.operators.common.concurrency import run_concurrently
from pricewright.operators.common.joins import LookupTable
from pricewright.operators.features.one_hot import CappedOneHotEncoder
from pricewright.operators.features.scaling import RobustScaler
from pricewright.operators.features.target_encoding import (
    CATEGORICAL_FEATURES,
    OutOfFoldEncodings,
    TargetEncoding,
)
from pricewright.operators.images.imputation import (
    EMBEDDING_DIM,
    impute_vectors,
    compute_mean_values,
    join_image_vectors,
)
from pricewright.operators.text.components import TextModel
from pricewright.settings import NUM_FOLDS, Settings
from pricewright.sources import storage
from pricewright.sources.scratch import checkpoint, lasting_property, materialize
from pricewright.sources.tables import (
    PRODUCT_KEY,
    TRAIN,
    compute_num_partitions_in_waves,
)

# Scaled numeric features, in the order they appear at the end of the feature vector.
SCALED_FEATURES = (
    "value",
    "text_length",
    "word_count",
    "num_bullets",
    "has_value",
    "avg_word_length",
    "has_numbers",
    "has_image",
    "value_x_has_value",
    "text_density",
    "unit_enc",
    "brand_enc",
)
_NUM_TARGET_ENCODINGS = 2
# About 100 MB of features per task.
_PRODUCTS_PER_TASK = 50_000


def extract_product_attributes(products: DataFrame) -> DataFrame:
    """Parse raw products into fields and numeric features, and drop the raw text columns."""
    parsed_df = with_numeric_features(with_parsed_fields(products))
    return parsed_df.drop("catalog_content", "image_link", "item_name", "bullet_points")


def prepare_training_rows(
    catalogs: DataFrame, image_vectors: DataFrame, settings: Settings
) -> DataFrame:
    """Materialize the eligible products with their attributes and embeddings, and add the label."""
    eligible_df = join_image_vectors(
        extract_product_attributes(catalogs), image_vectors
    ).filter(is_eligible(settings.use_images))
    return materialize(eligible_df).withColumn("label", to_label(F.col("price")))


def get_feature_partition_count(spark: SparkSession, num_products: int) -> int:
    """Return the partition count for building features, or 0 if no repartition is needed."""
    return compute_num_partitions_in_waves(spark, num_products, _PRODUCTS_PER_TASK)


def repartition_for_features(products: DataFrame, num_products: int) -> DataFrame:
    """Repartition products for the size of their features, which is many times the input size."""
    num_partitions = get_feature_partition_count(products.sparkSession, num_products)
    return (
        products.repartition(num_partitions, *PRODUCT_KEY)
        if num_partitions
        else products
    )


def build_training_table(assembled_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Checkpoint the features with the product key and price, and add the label."""
    features = F.col("features").cast("array<float>")
    checkpointed_df = checkpoint(
        assembled_df.select("dataset", "sample_id", "price", *keep_cols, features)
    )
    return checkpointed_df.withColumn("label", to_label(F.col("price")))


def _with_hashed_fold(products: DataFrame) -> DataFrame:
    labelled_df = products.filter(F.col("label").isNotNull())
    return labelled_df.withColumn("fold", id_bucket(F.col("sample_id"), NUM_FOLDS))


def _encoded(
    products: DataFrame,
    encoding: TargetEncoding,
    oof_encodings: OutOfFoldEncodings | None,
) -> DataFrame:
    """Add target encodings, using ``oof_encodings`` for labelled products when provided."""
    if oof_encodings is None or "label" not in products.columns:
        return encoding.transform(products)
    labelled_df = oof_encodings.transform(_with_hashed_fold(products)).drop("fold")
    return labelled_df.unionByName(
        encoding.transform(products.filter(F.col("label").isNull()))
    )


@dataclass(frozen=True)
class TabularModel:
    """Fitted categorical encoders and numeric scaler. ``by_fold`` is training-only, not saved."""

    slots: CappedOneHotEncoder
    encoding: TargetEncoding
    scaler: RobustScaler
    by_fold: OutOfFoldEncodings | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, settings: Settings) -> Self:
        """Fit on parsed training products. Target encodings ignore rows with a null label."""
        scaled_cols = [
            name
            for name in SCALED_FEATURES
            if settings.use_images or name != "has_image"
        ]

        def fit_encodings_and_scaler() -> (
            tuple[TargetEncoding, RobustScaler, OutOfFoldEncodings | None]
        ):
            encoding = TargetEncoding.fit(train_df, settings.smoothing)
            oof_encodings = None
            if settings.out_of_fold_encodings:
                oof_encodings = OutOfFoldEncodings.fit(
                    _with_hashed_fold(train_df), NUM_FOLDS, settings.smoothing
                )
            encoded_df = _encoded(train_df, encoding, oof_encodings)
            scaler = RobustScaler.fit(
                encoded_df, scaled_cols, settings.approximate_quantiles
            )
            return encoding, scaler, oof_encodings

        one_hot_encoder, other_stages = run_concurrently(
            train_df.sparkSession,
            [lambda: CappedOneHotEncoder.fit(train_df), fit_encodings_and_scaler],
        )
        return cls(one_hot_encoder, *other_stages)

    @property
    def uses_images(self) -> bool:
        """Whether the features include an image embedding and the has_image flag."""
        return "has_image" in self.scaler.columns

    @lasting_property
    def _lookups(self) -> dict[str, LookupTable]:
        """One slot and encoding lookup table per feature, each sized separately for broadcast."""
        encodings_df = self.encoding.table().select("feature", "category", "encoding")
        joined_df = materialize(
            self.slots.slots.join(encodings_df, ["feature", "category"], "full")
        )
        feature_tables = {
            name: joined_df.filter(F.col("feature") == name).drop("feature")
            for name in CATEGORICAL_FEATURES
        }
        return {
            name: LookupTable(table, "category")
            for name, table in feature_tables.items()
        }

    def transform(self, products: DataFrame) -> DataFrame:
        """Add the slots and encodings that ``assemble`` needs, with one join per feature."""
        if self.by_fold and "label" in products.columns:
            return _encoded(self.slots.transform(products), self.encoding, self.by_fold)
        global_mean = F.lit(self.encoding.global_mean).cast("double")
        for name, lookup in self._lookups.items():
            joined_df = lookup.attach(
                products.withColumn("category", F.coalesce(name, F.lit(UNKNOWN)))
            )
            encoding = F.coalesce(
                F.when(F.col(name).isNotNull(), F.col("encoding")), global_mean
            )
            new_cols = {f"{name}_slot": F.col("slot"), f"{name}_enc": encoding}
            products = joined_df.withColumns(new_cols).drop(
                "category", "slot", "encoding"
            )
        return products

    def assemble(self, products: DataFrame, element_type: str = "double") -> DataFrame:
        """Add ``features`` to transformed products with text components and, if used, embeddings."""
        image_cols = [F.col("embedding")] if self.uses_images else []
        # A target encoding is null only if there were no labels to fit it on.
        numeric_features = F.array(
            *(F.coalesce(scaled_col, F.lit(0.0)) for scaled_col in self.scaler.scaled())
        )
        feature_groups = (
            F.col("components"),
            self.slots.indicators(element_type),
            *image_cols,
            numeric_features,
        )
        features = F.concat(
            *(group.cast(f"array<{element_type}>") for group in feature_groups)
        )
        return products.withColumn("features", features)

    def layout(self, text_width: int, image_width: int) -> dict[str, range]:
        """Return the index range of each feature group in the feature vector."""
        widths = {
            "text": text_width,
            "indicators": sum(self.slots.widths.values()),
            "image": image_width if self.uses_images else 0,
            "numbers": len(self.scaler.columns) - _NUM_TARGET_ENCODINGS,
            "encodings": _NUM_TARGET_ENCODINGS,
        }
        index_ranges, start = {}, 0
        for group, width in widths.items():
            index_ranges[group] = range(start, start + width)
            start += width
        return index_ranges

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each stage to its own subdirectory."""
        self.slots.save(spark, f"{path}/slots")
        self.encoding.save(spark, f"{path}/encoding")
        self.scaler.save(spark, f"{path}/scaler")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            CappedOneHotEncoder.load(spark, f"{path}/slots"),
            TargetEncoding.load(spark, f"{path}/encoding"),
            RobustScaler.load(spark, f"{path}/scaler"),
        )


@dataclass(frozen=True)
class FeatureModel:
    """Fitted pipeline that turns a parsed product and its image embedding into features."""

    text: TextModel
    tabular: TabularModel
    stand_in_vectors: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, products: DataFrame, stop_words: Sequence[str], settings: Settings
    ) -> Self:
        """Fit on the train rows of materialized, parsed products with a label and an embedding.

        Test rows are used only to compute the mean embedding of their own dataset.
        """
        return cls.fit_and_encode(products, stop_words, settings)[0]

    @classmethod
    def fit_and_encode(
        cls, products: DataFrame, stop_words: Sequence[str], settings: Settings
    ) -> tuple[Self, DataFrame]:
        """Fit the model and also return the term-encoded products, so text is tokenized once."""
        train_df = products.filter(F.col("dataset") == TRAIN)
        seed = settings.seed
        (text_model, encoded_df), tabular_model, mean_vectors = run_concurrently(
            products.sparkSession,
            [
                lambda: TextModel.fit_and_encode(
                    products, stop_words, settings.text, seed
                ),
                lambda: TabularModel.fit(train_df, settings),
                lambda: compute_mean_values(products, EMBEDDING_DIM),
            ],
        )
        return cls(text_model, tabular_model, mean_vectors), encoded_df

    @property
    def layout(self) -> dict[str, range]:
        """The index range of each feature group in the feature vector."""
        return self.tabular.layout(self.text.width, len(self.stand_in_vectors[TRAIN]))

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.layout.values()))

    def transform(self, products: DataFrame, element_type: str = "double") -> DataFrame:
        """Add ``features``, an array of ``element_type``. Joins run first, while rows are narrow."""
        products = self.tabular.transform(products)
        if self.tabular.uses_images:
            products = impute_vectors(products, self.stand_in_vectors)
        return self.tabular.assemble(
            self.text.transform(products, element_type), element_type
        )

    def table(self, products: DataFrame, *keep_cols: str) -> DataFrame:
        """Build the checkpointed model input: dataset, sample_id, price, label and features."""
        repartitioned_df = repartition_for_features(products, products.count())
        return build_training_table(
            self.transform(repartitioned_df, "float"), *keep_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the text and tabular models to subdirectories and the fallback vectors as JSON."""
        run_concurrently(
            spark,
            [
                lambda: self.text.save(spark, f"{path}/text"),
                lambda: self.tabular.save(spark, f"{path}/tabular"),
            ],
        )
        storage.write_json(
            spark, f"{path}/stand_in_vectors.json", self.stand_in_vectors
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            TextModel.load(spark, f"{path}/text"),
            TabularModel.load(spark, f"{path}/tabular"),
            storage.read_json(spark, f"{path}/stand_in_vectors.json"),
        )
