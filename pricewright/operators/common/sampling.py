"""Exact-size random samples and folds, expressed as plain row filters.

Every row has a hashed shuffle key. Taking the first k rows in key order only requires the k-th
smallest key, which radix selection finds in a few counting passes without sorting or moving rows.
"""

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.hashing import shuffle_key

_BITS_PER_PASS = 10
_MAX_COLLECTED_KEYS = 4096


class ShuffledOrder:
    """An ordering of a DataFrame's rows by a unique bigint key."""

    def __init__(self, rows: DataFrame, key: Column) -> None:
        self.key = key
        self._keys = rows.select(key.alias("key"))
        self._top_counts = self._count(self._keys, 64 - _BITS_PER_PASS)
        self.size = sum(self._top_counts.values())

    @staticmethod
    def _count(keys_df: DataFrame, shift: int) -> dict[int, int]:
        """Count the keys in each bucket of leading bits, in ascending bucket order."""
        return dict(
            sorted(keys_df.groupBy(F.shiftright("key", shift)).count().collect())
        )

    def _keys_at(self, ranks: Sequence[int]) -> list[int]:
        """Find the keys at 1-based ranks. Each pass refines only the buckets that contain one."""
        counts, shift = self._top_counts, 64 - _BITS_PER_PASS
        while True:
            buckets, cum_counts = list(counts), list(accumulate(counts.values()))
            indices = [bisect_left(cum_counts, rank) for rank in ranks]
            if shift == 0:
                return [buckets[i] for i in indices]
            selected = sorted(set(indices))
            sizes = [counts[buckets[i]] for i in selected]
            selected_cum_counts = dict(zip(selected, accumulate(sizes)))
            ranks = [
                rank - cum_counts[i] + selected_cum_counts[i]
                for rank, i in zip(ranks, indices)
            ]
            is_selected = F.shiftright("key", shift).isin(
                [buckets[i] for i in selected]
            )
            shift = (
                0
                if max(sizes) <= _MAX_COLLECTED_KEYS
                else max(shift - _BITS_PER_PASS, 0)
            )
            counts = self._count(self._keys.filter(is_selected), shift)

    def among_first(self, n: int) -> Column:
        """Return a predicate matching exactly the first ``n`` rows, or all if there are fewer."""
        if n <= 0 or n >= self.size:
            return F.lit(n > 0)
        return self.key <= self._keys_at([n])[0]

    def fold(self, n_folds: int) -> Column:
        """Assign each row a 0-based fold. Sizes differ by at most one, with larger folds first."""
        fold_size, remainder = divmod(self.size, n_folds)
        end_ranks = accumulate(
            fold_size + (fold < remainder) for fold in range(n_folds - 1)
        )
        boundaries = self._keys_at(list(end_ranks)) if self.size and n_folds > 1 else []
        return sum(
            ((self.key > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )


def floor_fraction(count: int, fraction: float) -> int:
    """Return floor(fraction * count) without floating-point error, e.g. 0.29 of 100 is 29."""
    return int(Fraction(str(fraction)) * count)


def draw(products_df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` products from one catalog (all if fewer), adding sort key draw_key."""
    order = ShuffledOrder(products_df, shuffle_key("draw", seed, "sample_id"))
    return products_df.filter(order.among_first(n)).withColumn("draw_key", order.key)


def shuffled_fold_column(products_df: DataFrame, n_folds: int, seed: int) -> Column:
    """Return a column that assigns these products to equal-sized folds after a seeded shuffle."""
    return ShuffledOrder(
        products_df, shuffle_key("fold", seed, "dataset", "sample_id")
    ).fold(n_folds)
