"""Order statistics over groups of any size, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricewright.operators.common.arrays import Batches
from pricewright.sources.scratch import materialize


def _with_partition_running_sums(df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Add ``<name>_through``, the running sum within the partition, for each of ``sum_cols``."""

    def accumulate(batches: Batches) -> Batches:
        totals = dict.fromkeys(sum_cols, 0)
        for batch in batches:
            for name in sum_cols:
                values = batch[name].to_numpy().astype(np.int64)
                batch = batch.append_column(
                    f"{name}_through", totals[name] + values.cumsum()
                )
                totals[name] += values.sum()
            yield batch

    sum_fields = (StructField(f"{name}_through", LongType()) for name in sum_cols)
    return df.mapInArrow(accumulate, StructType([*df.schema, *sum_fields]))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    fixed_keys: bool = True,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_through`` (inclusive running sum) and ``<name>_total`` per key for ``sum_cols``.

    One range shuffle splits the rows into sorted partitions of similar size, so a large group spans
    many tasks. Each partition is summed independently, then offset by the preceding ones. Keys must
    not be null, ``sum_cols`` must hold counts, and ``order_by`` must be unique within each key.

    There is one offset per key and partition. The offsets are broadcast for ``fixed_keys``, such as
    feature names, and use a regular join if key cardinality depends on the data. Columns in
    ``drop`` are only used for sorting, and are neither materialized nor returned.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned_df = sorted_df.withColumn("_range", F.spark_partition_id()).drop(*drop)
    local_sums_df = materialize(_with_partition_running_sums(partitioned_df, sum_cols))

    join_keys = [*keys, "_range"]
    key_window = Window.partitionBy(*keys)
    aggs, offset_exprs, global_sums = [], [], {}
    for name in sum_cols:
        local_sum = F.col(f"{name}_through")
        offset_col = f"_{name}_shift"
        aggs += [F.sum(name).alias(name), F.max(local_sum).alias(f"{name}_through")]
        offset_exprs += [
            (F.sum(name).over(key_window.orderBy("_range")) - local_sum).alias(
                offset_col
            ),
            F.sum(name).over(key_window).alias(f"{name}_total"),
        ]
        global_sums[f"{name}_through"] = local_sum + F.col(offset_col)
    offsets_df = (
        local_sums_df.groupBy(join_keys).agg(*aggs).select(*join_keys, *offset_exprs)
    )
    if fixed_keys:
        offsets_df = F.broadcast(offsets_df)
    temp_cols = ["_range", *(f"_{name}_shift" for name in sum_cols)]
    return (
        local_sums_df.join(offsets_df, join_keys)
        .withColumns(global_sums)
        .drop(*temp_cols)
    )


def _interpolated_quantile(probability: float) -> Column:
    """Aggregate a group's distinct values into the quantile at position probability * (n - 1)."""
    position = probability * (F.col("n_total") - 1)
    lower = F.min(F.when(F.col("n_through") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("n_through") > F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    fixed_keys: bool = True,
) -> DataFrame:
    """Return one row per key with n_values and a linearly interpolated quantile per probability.

    Duplicate values are pre-aggregated before the shuffle, so only distinct values are sorted.
    """
    counts_df = (
        df.groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count(value_col).alias("n"))
        .filter(F.col("n") > 0)
    )
    return (
        with_running_totals(counts_df, keys, ["_value"], ["n"], fixed_keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            *(
                _interpolated_quantile(p).alias(name)
                for name, p in probabilities.items()
            ),
        )
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``. Scales to any ``n``."""
    ranked_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return ranked_df.filter(F.col("_row_through") <= n).select(df.columns)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's max row by ``order_by``, nulls lowest. Tasks shuffle one row per key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows_df.select(*keys, "_winner.*").select(df.columns)
