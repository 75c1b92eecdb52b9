"""Tokenize texts into hashed terms with character offsets, ignoring case and punctuation."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pricewright.llm.tasks import WorkerCachedValue

RUN_BYTES = 2**18

_HASH_BASE = 0x9E3779B97F4A7C15
_LAST_PLANE_END = 0x20000
# Kana and Han characters are written without spaces, so each character counts as one term.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 keys, so that every bit depends on all the others."""
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(29)


class Terms(NamedTuple):
    """Flattened terms of a batch of texts. Text i spans ``firsts[i]`` to ``firsts[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within the text that contains the term.
    """

    keys: np.ndarray
    stems: np.ndarray | None
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray


class TermSplitter:
    """Splits on anything but letters, digits and marks, and hashes terms using prefix sums."""

    def __init__(self) -> None:
        self._folded = np.zeros(_LAST_PLANE_END + 1, np.uint32)
        for code_point in range(_LAST_PLANE_END + 1):
            if unicodedata.category(chr(code_point))[0] in "LNM":
                self._folded[code_point] = ord(chr(code_point).casefold()[0])
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def split(self, texts: pa.Array, stem_length: int | None = None) -> Terms:
        """Split non-null texts into terms. With ``stem_length``, also hash each term's prefix."""
        strings = texts.to_pylist()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in strings)])
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        casefolded = self._folded.take(code_points, mode="clip")
        in_term = casefolded > 0
        continues_term = in_term[1:] & in_term[:-1]
        if code_points.max() >= _FIRST_UNSPACED:
            is_rare_han = code_points >= _LAST_PLANE_END
            casefolded[is_rare_han] = code_points[is_rare_han]
            is_cjk = (code_points >= _FIRST_UNSPACED) & (
                code_points <= _LAST_UNSPACED
            ) | is_rare_han
            continues_term &= ~is_cjk[1:] & ~is_cjk[:-1]
        starts = np.flatnonzero(in_term[1:] & ~continues_term) + 1
        ends = np.flatnonzero(in_term[:-1] & ~continues_term) + 1

        sums = self._running_sums(casefolded)
        start_sums = sums[starts - 1]
        scale = self._inverse_powers[starts]
        keys = mix_hash((sums[ends - 1] - start_sums) * scale)
        stems = None
        if stem_length:
            stems = mix_hash(
                (sums[np.minimum(ends, starts + stem_length) - 1] - start_sums) * scale
            )
        term_offsets = np.searchsorted(starts, text_starts)
        rows = np.repeat(np.arange(len(strings)), np.diff(term_offsets))
        row_starts = text_starts[rows]
        return Terms(
            keys, stems, starts - row_starts, ends - row_starts, rows, term_offsets
        )

    def _running_sums(self, code_points: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(code_points):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(code_points), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        sums = self._powers[: len(code_points)] * code_points
        return np.cumsum(sums, out=sums)


def broadcast_splitter(spark: SparkSession) -> WorkerCachedValue[TermSplitter]:
    """Broadcast a ``TermSplitter`` to the executors."""
    return WorkerCachedValue(spark, TermSplitter())
