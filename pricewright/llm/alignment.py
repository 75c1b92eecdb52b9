"""Smith-Waterman local alignment of two sequences of terms, in linear memory."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best local alignment score and its span [start, end) in the passage."""

    score: int
    start: int
    end: int


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the query and passage end offsets where it first occurs."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row, term in enumerate(query, 1):
        diagonal = scores[:-1] + np.where(passage == term, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] + GAP), 0)
        # A cumulative maximum applies all horizontal gap moves in one vectorised step.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        if scores[column := scores.argmax()] > best[0]:
            best = int(scores[column]), row, int(column)
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, finding its start by aligning backwards from its end."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)
