"""Target encoding: the mean label of a brand or unit, shrunk towards the global mean.

The mean of a category with few products is unreliable, so its labels are blended with
``smoothing`` pseudo-observations at the global mean.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import vectors
from pricewright.operators.common.joins import LookupTable
from pricewright.settings import SMOOTHING
from pricewright.sources import storage
from pricewright.sources.scratch import materialize

CATEGORICAL_FEATURES = ("brand", "unit")
LABEL_SUMS_SCHEMA = "feature string, category string, n_rows bigint, label_sum double"


def unpivot_categories(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot ``brand`` and ``unit`` into two (feature, category) rows per product."""
    return parsed_df.unpivot(
        list(keep_cols), list(CATEGORICAL_FEATURES), "feature", "category"
    )


def join_category_lookup(
    df: DataFrame, lookup: LookupTable, feature: str, category: Column
) -> DataFrame:
    """Join each row to a lookup table keyed by feature and category."""
    keyed_df = df.withColumns({"feature": F.lit(feature), "category": category})
    return lookup.attach(keyed_df).drop("feature", "category")


def label_sums(labelled_df: DataFrame) -> DataFrame:
    """Count and sum the labels per feature and category, including the null category."""
    return (
        unpivot_categories(labelled_df, "label")
        .groupBy("feature", "category")
        .agg(F.count("label").alias("n_rows"), F.sum("label").alias("label_sum"))
    )


def _smoothed_mean(
    label_sum: Column, n_rows: Column, global_mean: Column, smoothing: float | Column
) -> Column:
    """Return the smoothed mean, or the global mean if a category has no labels or is unseen."""
    return F.coalesce(
        F.try_divide(label_sum + smoothing * global_mean, n_rows + smoothing),
        global_mean,
    )


def _filter_first_feature(sums_df: DataFrame) -> DataFrame:
    return sums_df.filter(F.col("feature") == CATEGORICAL_FEATURES[0])


@dataclass(frozen=True)
class TargetEncoding:
    """In-sample target encodings: a training product's encoding includes its own label."""

    sums: DataFrame
    global_mean: float | None
    smoothing: float = SMOOTHING

    @classmethod
    def fit(cls, parsed_df: DataFrame, smoothing: float = SMOOTHING) -> Self:
        """Fit on the products whose label is not null."""
        sums_df = materialize(label_sums(parsed_df.filter(F.col("label").isNotNull())))
        return cls.from_sums(sums_df, smoothing)

    @classmethod
    def from_sums(cls, sums_df: DataFrame, smoothing: float = SMOOTHING) -> Self:
        """Build the encoding from a materialized result of ``label_sums``."""
        (global_mean,) = (
            _filter_first_feature(sums_df)
            .agg(F.sum("label_sum") / F.sum("n_rows"))
            .first()
        )
        return cls(sums_df, global_mean, smoothing)

    @property
    def _overall(self) -> Column:
        return F.lit(self.global_mean).cast("double")

    @property
    def _encoding(self) -> Column:
        return _smoothed_mean(
            F.col("label_sum"), F.col("n_rows"), self._overall, self.smoothing
        )

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.sums, "feature", "category")

    def table(self) -> DataFrame:
        """Return n_rows, mean_label, global_mean and encoding per feature and non-null category."""
        return self.sums.filter(F.col("category").isNotNull()).select(
            "feature",
            "category",
            "n_rows",
            (F.col("label_sum") / F.col("n_rows")).alias("mean_label"),
            self._overall.alias("global_mean"),
            self._encoding.alias("encoding"),
        )

    def _encoded(self, parsed_df: DataFrame, encoding: Column) -> DataFrame:
        for name in CATEGORICAL_FEATURES:
            joined_df = join_category_lookup(parsed_df, self._lookup, name, F.col(name))
            parsed_df = joined_df.withColumn(f"{name}_enc", encoding).drop(
                "n_rows", "label_sum"
            )
        return parsed_df

    def transform(self, parsed_df: DataFrame) -> DataFrame:
        """Add brand_enc and unit_enc; a null or unseen category gets the global mean."""
        return self._encoded(parsed_df, self._encoding)

    def most_specific(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``encoding`` and its ``source``, falling back from brand to unit to global mean."""
        encoded_df = self._encoded(
            parsed_df, F.when(F.col("n_rows") > 0, self._encoding)
        )
        source = (
            F.when(F.col("brand_enc").isNotNull(), "brand")
            .when(F.col("unit_enc").isNotNull(), "unit")
            .otherwise("global")
        )
        new_cols = {
            "source": source,
            "encoding": F.coalesce("brand_enc", "unit_enc", self._overall),
        }
        return encoded_df.withColumns(new_cols).drop("brand_enc", "unit_enc")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encodings and label sums as Parquet and the prior as JSON."""
        non_null_df = self.sums.filter(F.col("category").isNotNull())
        non_null_df.withColumn("encoding", self._encoding).write.parquet(
            f"{path}/encodings"
        )
        prior = {"global_mean": self.global_mean, "smoothing": self.smoothing}
        storage.write_json(spark, f"{path}/prior.json", prior)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoding written by ``save``."""
        sums_df = spark.read.schema(LABEL_SUMS_SCHEMA).parquet(f"{path}/encodings")
        return cls(sums_df, **storage.read_json(spark, f"{path}/prior.json"))


@dataclass(frozen=True)
class OutOfFoldEncodings:
    """Out-of-fold target encodings for every fold, computed in one pass over the products."""

    sums: DataFrame
    global_means: tuple[float | None, ...]
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, num_folds: int, smoothing: float = SMOOTHING
    ) -> Self:
        """Fit on parsed products with a label and a zero-based fold index."""
        oof_labels = [
            F.when(F.col("fold") != fold, F.col("label")) for fold in range(num_folds)
        ]
        sums_df = materialize(
            unpivot_categories(labelled_df, "label", "fold")
            .groupBy("feature", "category")
            .agg(
                F.count("label").alias("n_rows"),
                F.sum("label").alias("label_sum"),
                F.array(*map(F.count, oof_labels)).alias("n_outside"),
                F.array(*map(F.sum, oof_labels)).alias("sum_outside"),
            )
        )
        oof_means = (
            F.try_divide(
                F.sum(F.get("sum_outside", fold)), F.sum(F.get("n_outside", fold))
            )
            for fold in range(num_folds)
        )
        return cls(
            sums_df,
            tuple(_filter_first_feature(sums_df).agg(*oof_means).first()),
            smoothing,
        )

    def in_sample(self) -> TargetEncoding:
        """Return the encodings fitted on all folds."""
        return TargetEncoding.from_sums(
            self.sums.drop("n_outside", "sum_outside"), self.smoothing
        )

    @cached_property
    def lookup(self) -> LookupTable:
        """The out-of-fold counts and sums used by ``without``, keyed by feature and category."""
        return LookupTable(self.sums.drop("n_rows", "label_sum"), "feature", "category")

    def without(self, fold: Column, smoothing: float | Column) -> Column:
        """Return the encoding with ``fold`` held out. Rows must already be joined to ``lookup``."""
        global_mean = F.lit(list(self.global_means)).cast("array<double>")[fold]
        return _smoothed_mean(
            F.col("sum_outside")[fold], F.col("n_outside")[fold], global_mean, smoothing
        )

    def transform(self, parsed_df: DataFrame) -> DataFrame:
        """Add out-of-fold brand_enc and unit_enc; rows with a null fold get the mean over folds."""
        row_fold = F.col("fold")
        all_folds = F.lit(list(range(len(self.global_means))))
        mean_encoding = vectors.mean(
            F.transform(all_folds, lambda fold: self.without(fold, self.smoothing))
        )
        encoding = F.when(row_fold.isNull(), mean_encoding).otherwise(
            self.without(row_fold, self.smoothing)
        )
        for name in CATEGORICAL_FEATURES:
            joined_df = join_category_lookup(parsed_df, self.lookup, name, F.col(name))
            parsed_df = joined_df.withColumn(f"{name}_enc", encoding).drop(
                "n_outside", "sum_outside"
            )
        return parsed_df
