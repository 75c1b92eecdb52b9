"""Feature scaling by median and interquartile range, which is robust to outliers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.ordering import exact_quantiles
from pricewright.sources import storage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Maximum rank error of an approximate quartile, as a fraction of the row count.
QUANTILE_RELATIVE_ERROR = 0.0002


class Quartiles(NamedTuple):
    """The three quartiles of a column."""

    q25: float
    q50: float
    q75: float

    @property
    def divisor(self) -> float:
        """The interquartile range, or 1 if it is zero, so that rare binary flags are preserved."""
        return (self.q75 - self.q25) or 1.0


def by_feature(df: DataFrame, features: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot numeric columns into (feature, amount) rows."""
    return df.unpivot(list(keep_cols), list(features), "feature", "amount")


def compute_quartiles(
    df: DataFrame, features: Sequence[str], approximate: bool = False
) -> dict[str, Quartiles]:
    """Compute the quartiles of each non-empty column, exactly or with single-pass sketches."""
    if approximate:
        quantiles = df.approxQuantile(
            list(features), list(QUARTILES.values()), QUANTILE_RELATIVE_ERROR
        )
        return {
            name: Quartiles(*values)
            for name, values in zip(features, quantiles)
            if values
        }
    quantiles_df = exact_quantiles(
        by_feature(df, features), ["feature"], "amount", QUARTILES
    )
    return {
        row.feature: Quartiles(row.q25, row.q50, row.q75)
        for row in quantiles_df.collect()
    }


@dataclass(frozen=True)
class RobustScaler:
    """Scaler holding the training quartiles of each numeric column, in column order."""

    columns: Mapping[str, Quartiles]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], approximate: bool = False
    ) -> Self:
        """Fit the scaler. If the input is empty, the scaler leaves values unchanged."""
        quartiles_by_feature = compute_quartiles(df, features, approximate)
        return cls(
            {
                name: quartiles_by_feature.get(name, Quartiles(0.0, 0.0, 0.0))
                for name in features
            }
        )

    def scaled(self) -> list[Column]:
        """Return each column as (x - median) / divisor, aliased to its original name."""
        return [
            ((F.col(name) - quartiles.q50) / quartiles.divisor).alias(name)
            for name, quartiles in self.columns.items()
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the quartiles and divisors as JSON."""
        entries = [
            {"feature": name, **quartiles._asdict(), "divisor": quartiles.divisor}
            for name, quartiles in self.columns.items()
        ]
        storage.write_json(spark, f"{path}/quartiles.json", entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by ``save``."""
        entries = storage.read_json(spark, f"{path}/quartiles.json")
        return cls(
            {
                entry["feature"]: Quartiles(*map(entry.get, QUARTILES))
                for entry in entries
            }
        )
