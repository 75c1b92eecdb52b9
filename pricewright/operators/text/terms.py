"""Extract and count the terms (word n-grams) used to build text features.

Spark tokenizes the text. N-grams are then built from token IDs per Arrow batch, and each distinct
one is converted to a string once. Spark's array functions would build a string per occurrence, at
several times the cost. A product's terms are counted within its task, before any shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import catalog
from pricewright.operators.common.arrays import Batches

# Building n-grams uses a few hundred bytes of memory per token.
_TOKENS_PER_SLICE = 150_000


class TermOccurrences(NamedTuple):
    """A batch's distinct terms, with the row index and term ID of each occurrence."""

    terms: pa.Array
    rows: np.ndarray
    numbers: np.ndarray


def tally(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term ID) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def slice_by_token_count(token_lists: pa.Array) -> Iterator[pa.Array]:
    """Slice a batch by token count rather than row count, without splitting any product."""
    slice_ids = np.cumsum(token_lists.value_lengths().to_numpy()) // _TOKENS_PER_SLICE
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return (
        token_lists[start:end]
        for start, end in pairwise([0, *boundaries, len(token_lists)])
    )


def full_text_tokens() -> Column:
    """Tokenize the full_text column."""
    return catalog.tokens(F.col("full_text")).alias("tokens")


def n_words(term: Column) -> Column:
    """Return the number of tokens in a term."""
    return F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1


@dataclass(frozen=True)
class TermRules:
    """Term extraction rules: remove stop words, then build n-grams of 1 to ``max_words`` tokens."""

    stop_words: tuple[str, ...]
    max_words: int

    def find(self, token_lists: pa.Array) -> TermOccurrences:
        """Return all term occurrences in a batch of products."""
        encoded = token_lists.flatten().dictionary_encode()
        words = encoded.dictionary.cast(pa.string())
        token_ids = encoded.indices.to_numpy()
        rows = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        is_stop_word = pc.is_in(words, pa.array(self.stop_words, pa.string()))
        keep_mask = ~is_stop_word.to_numpy(zero_copy_only=False)[token_ids]
        token_ids = token_ids[keep_mask]
        rows = rows[keep_mask]

        # Extend each (n-1)-gram, tracked by its ID and end position, with the next token.
        has_next = np.append(rows[1:] == rows[:-1], False)
        end_pos = np.arange(len(token_ids))
        by_length = [TermOccurrences(words, rows, token_ids)]
        for _ in range(1, self.max_words):
            prefixes = by_length[-1]
            can_extend = has_next[end_pos]
            end_pos = end_pos[can_extend] + 1
            pairs = (
                prefixes.numbers[can_extend].astype(np.int64) << 32 | token_ids[end_pos]
            )
            encoded = pa.array(pairs).dictionary_encode()
            heads, tails = np.divmod(encoded.dictionary.to_numpy(), 2**32)
            ngrams = pc.binary_join_element_wise(
                prefixes.terms.take(heads), words.take(tails), " "
            )
            by_length.append(
                TermOccurrences(ngrams, rows[end_pos], encoded.indices.to_numpy())
            )

        offsets = np.cumsum([0, *(len(group.terms) for group in by_length)])
        return TermOccurrences(
            pa.concat_arrays([group.terms for group in by_length]),
            np.concatenate([group.rows for group in by_length]),
            np.concatenate(
                [group.numbers + offset for group, offset in zip(by_length, offsets)]
            ),
        )

    def counts(self, parsed_df: DataFrame) -> DataFrame:
        """Return sample_id, term and tf for each product and distinct term, without a shuffle."""

        def count_terms(batches: Batches) -> Batches:
            for batch in batches:
                occurrences = self.find(batch["tokens"])
                rows, term_ids, counts = tally(occurrences.rows, occurrences.numbers)
                columns = [
                    batch["sample_id"].take(rows),
                    occurrences.terms.take(term_ids),
                    counts,
                ]
                yield pa.record_batch(columns, ["sample_id", "term", "tf"])

        tokenized_df = parsed_df.select("sample_id", full_text_tokens())
        return tokenized_df.mapInArrow(
            count_terms, "sample_id bigint, term string, tf bigint"
        )

    def batch_frequencies(self, parsed_df: DataFrame) -> DataFrame:
        """Return partially aggregated ``frequencies``, with one row per term per batch slice."""

        def count_terms(batches: Batches) -> Batches:
            for token_lists in (
                chunk
                for batch in batches
                for chunk in slice_by_token_count(batch["tokens"])
            ):
                terms, rows, term_ids = self.find(token_lists)
                doc_counts = np.bincount(tally(rows, term_ids)[1], minlength=len(terms))
                columns = [
                    terms,
                    doc_counts,
                    np.bincount(term_ids, minlength=len(terms)),
                ]
                counts_batch = pa.record_batch(
                    columns, ["term", "doc_count", "total_count"]
                )
                yield counts_batch.filter(doc_counts > 0)

        tokenized_df = parsed_df.select(full_text_tokens())
        return tokenized_df.mapInArrow(
            count_terms, "term string, doc_count bigint, total_count bigint"
        )

    def frequencies(self, parsed_df: DataFrame) -> DataFrame:
        """Return each term's document frequency (doc_count) and total occurrences (total_count)."""
        sums = (F.sum(name).alias(name) for name in ("doc_count", "total_count"))
        return self.batch_frequencies(parsed_df).groupBy("term").agg(*sums)
