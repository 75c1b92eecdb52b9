"""One-hot encoding of brands and units, with one shared slot for infrequent categories."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.catalog import UNKNOWN
from pricewright.operators.common.joins import LookupTable
from pricewright.operators.features.target_encoding import (
    unpivot_categories,
    join_category_lookup,
)
from pricewright.sources import storage
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import create_small_dataframe

# Maximum number of slots per feature, in the order the features appear in the one-hot vector.
MAX_CATEGORIES = {"unit": 50, "brand": 100}

_CATEGORY_INDEX_SCHEMA = "feature string, category string, slot int"


@dataclass(frozen=True)
class CappedOneHotEncoder:
    """One-hot encoder holding each training category's slot index and each feature's width."""

    slots: DataFrame
    widths: Mapping[str, int]

    @classmethod
    def fit(
        cls, parsed_df: DataFrame, max_categories: Mapping[str, int] = MAX_CATEGORIES
    ) -> Self:
        """Assign a dedicated slot to each of the most frequent categories, in code-point order.

        Frequency ties go to the category that sorts last. A null category counts as ``unknown``.
        """
        counts_df = materialize(
            unpivot_categories(parsed_df)
            .fillna(UNKNOWN)
            .groupBy("feature", "category")
            .count()
        )
        top_categories = reduce(
            DataFrame.union,
            (
                counts_df.filter(F.col("feature") == name)
                .orderBy(F.desc("count"), F.desc("category"))
                .limit(max_slots)
                for name, max_slots in max_categories.items()
            ),
        ).collect()

        frequent_slots = []
        widths = {}
        infrequent_slot = F.lit(None)
        for name, max_slots in max_categories.items():
            ranked = sorted(
                (row["count"], row.category)
                for row in top_categories
                if row.feature == name
            )
            frequent = sorted(category for _, category in ranked[::-1][: max_slots - 1])
            frequent_slots += [
                (name, category, slot) for slot, category in enumerate(frequent)
            ]
            widths[name] = len(ranked)
            infrequent_slot = F.when(F.col("feature") == name, max_slots - 1).otherwise(
                infrequent_slot
            )

        frequent_df = F.broadcast(
            create_small_dataframe(
                parsed_df.sparkSession, frequent_slots, _CATEGORY_INDEX_SCHEMA
            )
        )
        slots_df = counts_df.join(frequent_df, ["feature", "category"], "left").select(
            "feature", "category", F.coalesce("slot", infrequent_slot).alias("slot")
        )
        return cls(slots_df, widths)

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.slots, "feature", "category")

    def transform(self, parsed_df: DataFrame) -> DataFrame:
        """Add unit_slot and brand_slot, which are null for a category not seen in training."""
        for name in MAX_CATEGORIES:
            joined_df = join_category_lookup(
                parsed_df, self._lookup, name, F.coalesce(name, F.lit(UNKNOWN))
            )
            parsed_df = joined_df.withColumnRenamed("slot", f"{name}_slot")
        return parsed_df

    def indicators(self, element_type: str = "double") -> Column:
        """Expand the slots added by ``transform`` into concatenated one-hot arrays, units first."""

        def to_one_hot(name: str) -> Column:
            slot = F.col(f"{name}_slot")
            width = self.widths[name]
            zero = F.lit(0).cast(element_type)
            one_hot = F.concat(
                F.array_repeat(zero, slot),
                F.array(F.lit(1).cast(element_type)),
                F.array_repeat(zero, width - slot - 1),
            )
            return F.coalesce(one_hot, F.array_repeat(zero, width))

        return F.concat(*map(to_one_hot, MAX_CATEGORIES))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the slots as Parquet and the widths as JSON."""
        self.slots.write.parquet(f"{path}/slots")
        storage.write_json(spark, f"{path}/widths.json", self.widths)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        slots_df = spark.read.schema(_CATEGORY_INDEX_SCHEMA).parquet(f"{path}/slots")
        return cls(slots_df, storage.read_json(spark, f"{path}/widths.json"))
