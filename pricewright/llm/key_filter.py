"""A fixed-size Bloom filter that lets a scan skip most non-matching keys before a join."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 23

_SHIFTS = (0, 18, 36)


class KeyFilter(NamedTuple):
    """A Bloom filter whose slots hold a level from 1 to 127, or 0 if empty.

    Lookups never underestimate a key's level.
    """

    slots: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, level: Column, slot_bits: int = SLOT_BITS
    ) -> Self:
        """Build a filter from uniform 64-bit hashes. More keys add false positives, not size."""
        mask = 2**slot_bits - 1
        probes = F.array(
            [F.shiftrightunsigned(key_col, shift).bitwiseAND(mask) for shift in _SHIFTS]
        )
        slot_levels = (
            df.select(
                F.explode(probes.cast("array<int>")).alias("slot"), level.alias("level")
            )
            .groupBy("slot")
            .agg(F.max("level").cast("tinyint").alias("level"))
            .toArrow()
        )
        slots = np.zeros(mask + 1, np.int8)
        slots[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        return cls(slots)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and levels of the unsigned keys that may be in the filter."""
        candidates = np.flatnonzero(self._probe(keys, _SHIFTS[0]) > 0)
        levels = np.min(
            [self._probe(keys[candidates], shift) for shift in _SHIFTS], axis=0
        )
        return candidates[levels > 0], levels[levels > 0].astype(np.int64)

    def _probe(self, keys: np.ndarray, shift: int) -> np.ndarray:
        slots = keys >> np.uint64(shift) & np.uint64(len(self.slots) - 1)
        return self.slots.take(slots.view(np.int64))
