"""Joins that tolerate heavily skewed join keys."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from pricewright.sources.scratch import materialize
from pricewright.sources.tables import create_small_dataframe

BROADCAST_SETTING = "spark.pricewright.broadcastBytes"
ROWS_PER_GROUP_SETTING = "spark.pricewright.rowsPerGroup"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_GROUP = 1_000_000
_FIELD_BYTES = 16
# Caps the number of salted keys. Any other key has under 0.001% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 100_000


def _estimate_variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            _FIELD_BYTES * (len(element_type) + 1)
            if isinstance(element_type, StructType)
            else 8
        )
        return element_bytes * F.array_size(field.name).cast("bigint")
    if isinstance(field.dataType, StructType):
        return F.lit(_FIELD_BYTES * len(field.dataType))
    return None


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table of scalars, small structs and arrays of either can be broadcast."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_aggs = [
        F.sum(size)
        for size in map(_estimate_variable_bytes, df.schema)
        if size is not None
    ]
    byte_counts = df.agg(
        F.count("*") * _FIELD_BYTES * len(df.columns), *size_aggs
    ).first()
    return sum(size or 0 for size in byte_counts) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the table's measured size is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _get_rows_per_group(df: DataFrame) -> int:
    """Return the target number of rows of one key for a single task to process."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_GROUP_SETTING, str(_DEFAULT_ROWS_PER_GROUP))
    )


class LookupTable:
    """A materialized table with few rows per key, for joining to DataFrames with skewed keys."""

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = table
        self.keys = list(keys)
        self.is_small = fits_broadcast(table)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows with a broadcast semi-join, or keep all if the table is too large."""
        if not self.is_small:
            return df
        return df.join(
            F.broadcast(self.table.select(self.keys)), self.keys, "left_semi"
        )

    def attach(
        self, df: DataFrame, id_cols: Sequence[str] = ("sample_id",)
    ) -> DataFrame:
        """Left-join the lookup table to ``df``.

        A small table is broadcast. Otherwise each hot key is salted by a hash of ``id_cols``, with
        a bucket count proportional to its row count, and only the lookup rows of hot keys are
        replicated across their salt buckets.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, "left")

        key_hash = F.xxhash64(*self.keys).alias("_key")
        n_buckets = F.ceil(F.count("*") / _get_rows_per_group(df)).alias("_parts")
        skewed_keys_df = df.groupBy(key_hash).agg(n_buckets).filter("_parts > 1")
        hot_keys_df = F.broadcast(
            materialize(
                skewed_keys_df.orderBy(F.desc("_parts")).limit(_MAX_SALTED_KEYS)
            )
        )

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = (
                side_df.select("*", key_hash)
                .join(hot_keys_df, "_key", "left")
                .fillna({"_parts": 1})
            )
            return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

        salted_df = add_salt(df, F.pmod(F.xxhash64(*id_cols), "_parts"))
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], "left").drop(
            "_salt"
        )


def fill_missing_key_combinations(
    report_df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one report row per combination of key values, filling missing counts with zero."""
    schema = ", ".join(f"{name} string" for name in keys)
    expected_df = create_small_dataframe(
        report_df.sparkSession, product(*keys.values()), schema
    )
    count_cols = [name for name, dtype in report_df.dtypes if dtype == "bigint"]
    return expected_df.join(report_df, list(keys), "left").fillna(0, count_cols)
