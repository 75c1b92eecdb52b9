"""Deterministic pseudo-random values hashed from row keys, stable across retries and shuffles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def id_bucket(sample_id: Column, num_buckets: int) -> Column:
    """Assign a portable hash bucket: the id's first eight MD5 hex digits modulo ``num_buckets``."""
    hex_prefix = F.substring(F.md5(sample_id.cast("string")), 1, 8)
    return (F.conv(hex_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")


def shuffle_key(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a pseudo-random bigint sort key. Different salts give independent orderings."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(key: Column) -> Column:
    """Map a shuffle key to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(key, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
