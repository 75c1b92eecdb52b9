"""Dense text features from a truncated SVD of TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import load_array, save_array
from pricewright.operators.text.decomposition import decompose, project_sparse_vector
from pricewright.operators.text.tfidf import Vocabulary, weigh
from pricewright.settings import SEED, TextSettings
from pricewright.sources import storage
from pricewright.sources.scratch import checkpoint
from pricewright.sources.tables import PRODUCT_KEY, TRAIN


@dataclass(frozen=True)
class TextModel:
    """A vocabulary and the top singular vectors of the training TF-IDF matrix.

    The vectors are ordered by descending singular value.
    """

    vocabulary: Vocabulary
    directions: np.ndarray
    singular_values: Sequence[float]
    variance_ratios: Sequence[float]

    @property
    def width(self) -> int:
        """The number of components."""
        return self.directions.shape[1]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: TextSettings,
        seed: int = SEED,
    ) -> Self:
        """Fit on the full_text column of the training products."""
        return cls._with_bags(df, stop_words, settings, seed)[0]

    @classmethod
    def fit_and_encode(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: TextSettings,
        seed: int = SEED,
    ) -> tuple[Self, DataFrame]:
        """Fit on the training rows and checkpoint all rows with full_text encoded as term_bag."""
        is_train = F.col("dataset") == TRAIN
        vocabulary = Vocabulary.fit(df.filter(is_train), stop_words, settings)
        encoded_df = checkpoint(
            df.withColumn("term_bag", vocabulary.term_bag).drop("full_text")
        )
        # Checkpoint term_bag separately: checkpoints have no column pruning and SVD tasks run long.
        bags_df = checkpoint(encoded_df.filter(is_train).select("term_bag"))
        return cls._of_bags(bags_df, vocabulary, settings, seed), encoded_df

    @classmethod
    def fit_and_project(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: TextSettings,
        seed: int = SEED,
        kind: str = "double",
        n_partitions: int = 0,
    ) -> tuple[Self, DataFrame]:
        """Fit on the training rows and project all rows to dataset, sample_id and components.

        The projection reads checkpointed term bags, so recomputing it does not repeat tokenization.
        A nonzero ``n_partitions`` repartitions by product key before projection widens the rows.
        """
        is_train = F.col("dataset") == TRAIN
        train_df = df.filter(is_train)
        model, bags_df = cls._with_bags(
            train_df, stop_words, settings, seed, *PRODUCT_KEY
        )
        non_train_df = df.filter(~is_train).select(
            *PRODUCT_KEY, model.vocabulary.term_bag
        )
        bags_df = bags_df.union(checkpoint(non_train_df))
        if n_partitions:
            bags_df = bags_df.repartition(n_partitions, *PRODUCT_KEY)
        return model, model.transform(bags_df, kind).drop("term_bag")

    @classmethod
    def _with_bags(
        cls,
        df: DataFrame,
        stop_words: Sequence[str],
        settings: TextSettings,
        seed: int,
        *passthrough_cols: str,
    ) -> tuple[Self, DataFrame]:
        vocabulary = Vocabulary.fit(df, stop_words, settings)
        bags_df = checkpoint(
            df.select(*passthrough_cols, vocabulary.term_bag.alias("term_bag"))
        )
        return cls._of_bags(bags_df, vocabulary, settings, seed), bags_df

    @classmethod
    def _of_bags(
        cls,
        bags_df: DataFrame,
        vocabulary: Vocabulary,
        settings: TextSettings,
        seed: int,
    ) -> Self:
        svd = decompose(
            bags_df.select(F.col("term_bag").alias("term_vector")),
            vocabulary.n_products,
            vocabulary.term_weights(),
            settings.components,
            seed,
            partial(weigh, idf=vocabulary.idf),
        )
        return cls(vocabulary, *svd)

    @cached_property
    def _projections(self) -> dict[tuple[bool, str], Column]:
        """Projection expressions, cached to avoid rebroadcasting the singular vectors."""
        return {}

    def transform(self, df: DataFrame, kind: str = "double") -> DataFrame:
        """Add ``components``, which is all zeros for products with no vocabulary terms.

        Use full_text if present, otherwise the term_bag column produced during fitting.
        """
        has_text = "full_text" in df.columns
        if (has_text, kind) not in self._projections:
            term_bag = self.vocabulary.term_bag if has_text else F.col("term_bag")
            vector = self.vocabulary.vector_of(term_bag)
            self._projections[has_text, kind] = project_sparse_vector(
                vector, self.directions, kind=kind
            )
        return df.withColumn("components", self._projections[has_text, kind])

    def summary(self) -> dict[str, Any]:
        """Return the training matrix shape, component count and total explained variance ratio."""
        return {
            "products": self.vocabulary.n_products,
            "terms": len(self.vocabulary),
            "components": self.width,
            "explained_variance": sum(self.variance_ratios),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weighted vocabulary, singular vectors, singular values and variance ratios."""
        self.vocabulary.save(spark, f"{path}/vocabulary")
        save_array(spark, self.directions, f"{path}/directions")
        spectrum = {
            "singular_values": self.singular_values,
            "ratios": self.variance_ratios,
        }
        storage.write_json(spark, f"{path}/spectrum.json", spectrum)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        spectrum = storage.read_json(spark, f"{path}/spectrum.json")
        shape = (len(vocabulary), len(spectrum["ratios"]))
        directions = load_array(spark, f"{path}/directions", shape, np.float32)
        return cls(
            vocabulary, directions, spectrum["singular_values"], spectrum["ratios"]
        )
