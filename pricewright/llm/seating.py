"""Gibbs sampling of Chinese restaurant process seating arrangements for a Pitman-Yor process.

Predictions depend on a seating arrangement only through each dish's table count t, given its
customer count c. With discount d, strength s and parent probability p, the posterior weight is

    (s)(s + d)...(s + d (T - 1))  times, for each dish,  S(c, t) p^t,

where T is the restaurant's total table count and S is the generalised Stirling number (Teh, 2006).
The first factor is the expectation of g^T for g ~ d Gamma(s / d). Dishes are conditionally
independent given this auxiliary variable, so each sweep samples g for every restaurant and then
resamples all dishes in parallel, regardless of how they are partitioned.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_TABULATED_COUNT = 512
_SMALL_DISH_THRESHOLD = 16
# The posterior of t is narrower than a Poisson, so this many standard deviations cover its mass.
_NUM_STDDEVS = 6
_WEIGHT_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class PitmanYorParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of each dish for the next customer."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        existing_table_weight = customers - self.discount * tables
        return (existing_table_weight + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable g for restaurants with the given table counts."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)


class TableSampler:
    """Samples table counts from P(t) proportional to S(c, t) x^t."""

    def __init__(self, discount: float) -> None:
        self._discount = discount

    @cached_property
    def _exact_ratios(self) -> np.ndarray:
        """Tabulate log S(c, t + 1) / S(c, t) using S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
        ratios = np.full((_MAX_TABULATED_COUNT + 1, _MAX_TABULATED_COUNT + 1), -np.inf)
        log_stirling = np.zeros(1)
        for customers in range(1, _MAX_TABULATED_COUNT):
            log_existing_table = log_stirling + np.log(
                customers - self._discount * np.arange(1, customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            ratios[customers + 1, 1 : customers + 1] = np.diff(log_stirling)
        return ratios

    @cached_property
    def _saddle_curve(self) -> tuple[np.ndarray, np.ndarray]:
        """Approximate t S(c, t + 1) / S(c, t) against t / c for large c, by the saddle-point method."""
        d = self._discount
        odds = np.exp(np.linspace(200, -16, 20_000))
        z = odds / (1 + odds)
        log_one_minus_z = -np.log1p(odds)
        series = -np.expm1(d * log_one_minus_z) / d
        table_fraction = series / (z * np.exp((d - 1) * log_one_minus_z))
        return np.concatenate([[0], table_fraction, [1]]), np.concatenate(
            [[1 / d], series, [0]]
        )

    def _log_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return log S(c, t + 1) / S(c, t), with one c per column of t."""
        ratios = self._exact_ratios[
            customers.clip(max=_MAX_TABULATED_COUNT),
            tables.clip(max=_MAX_TABULATED_COUNT),
        ]
        if (is_large := customers > _MAX_TABULATED_COUNT).any():
            c, t = customers[is_large], tables[..., is_large]
            with np.errstate(divide="ignore"):
                ratios[..., is_large] = np.log(
                    np.interp(t / c, *self._saddle_curve) / t
                )
        return ratios

    def _likeliest(
        self, customers: np.ndarray, log_table_weight: np.ndarray
    ) -> np.ndarray:
        low = np.ones_like(customers)
        high = customers.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_increasing = (
                self._log_ratio(customers[active], mid) + log_table_weight[active] > 0
            )
            low[active[is_increasing]], high[active[~is_increasing]] = (
                mid[is_increasing] + 1,
                mid[~is_increasing],
            )
        return low

    def draw(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count for each dish with at least one customer. ``table_weight`` is g * p."""
        log_table_weight = np.log(table_weight)
        tables = np.ones_like(customers)
        max_tables = customers.copy()
        large_dishes = np.flatnonzero(customers > _SMALL_DISH_THRESHOLD)
        mode = self._likeliest(customers[large_dishes], log_table_weight[large_dishes])
        half_width = (_NUM_STDDEVS * (np.sqrt(mode) + 1)).astype(np.int64)
        tables[large_dishes] = np.maximum(1, mode - half_width)
        max_tables[large_dishes] = np.minimum(
            customers[large_dishes], mode + half_width
        )

        # Bucket dishes by support size and draw each bucket together by inverse transform sampling.
        size_class = np.frexp(max_tables - tables)[1]
        for exponent in np.unique(size_class[size_class > 0]).tolist():
            bucket = np.flatnonzero(size_class == exponent)
            offsets = np.arange(2**exponent - 1)
            for dishes in np.array_split(
                bucket, len(bucket) * len(offsets) // _WEIGHT_BATCH_SIZE + 1
            ):
                log_ratios = self._log_ratio(
                    customers[dishes], tables[dishes] + offsets[:, None]
                )
                log_probs = np.cumulative_sum(
                    log_ratios + log_table_weight[dishes], axis=0, include_initial=True
                )
                cdf = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
                tables[dishes] += (cdf < rng.random(len(dishes)) * cdf[-1]).sum(axis=0)
        return tables
