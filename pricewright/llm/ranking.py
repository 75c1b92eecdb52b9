"""Skew-tolerant contiguous row numbering per key, for a bounded number of distinct keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.sources.tables import create_small_dataframe

_NUM_BUCKETS = 2**16
_MIN_ROWS_PER_BUCKET = 128


def with_rank(
    df: DataFrame, key: str, key_counts: Mapping[int, int], row_id: Column
) -> DataFrame:
    """Add ``rank``, a 0-based row number within each key, in an order determined by ``row_id``.

    ``key_counts`` gives the approximate row count per key. Each key is salted into a proportional
    number of buckets; each bucket is numbered independently and offset by the row count of the
    preceding buckets. The broadcast offsets table has at most 65,536 rows plus one per key. The
    input is read twice, so it must be deterministic.
    """
    rows_per_bucket = max(
        _MIN_ROWS_PER_BUCKET, sum(key_counts.values()) // _NUM_BUCKETS + 1
    )
    bucket_counts = [
        (value, count // rows_per_bucket + 1) for value, count in key_counts.items()
    ]
    bucket_counts_df = create_small_dataframe(
        df.sparkSession, bucket_counts, f"{key} bigint, buckets bigint"
    )
    salted = df.join(F.broadcast(bucket_counts_df), key).withColumn(
        "bucket", F.pmod(F.xxhash64(row_id), "buckets")
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(key).orderBy("bucket")
    ) - F.col("count")
    offsets = (
        salted.groupBy(key, "bucket")
        .count()
        .select(key, "bucket", preceding_rows.alias("shift"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "bucket").orderBy(row_id)) - 1
    )
    with_offsets = salted.join(F.broadcast(offsets), [key, "bucket"])
    return with_offsets.select(
        *df.columns, (F.col("shift") + rank_in_bucket).alias("rank")
    )
