"""Skew-tolerant joins, order statistics, sampling, nearest-neighbour search and array helpers."""
