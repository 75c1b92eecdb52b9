"""TF-IDF vectorization of product text over a size-capped vocabulary.

The cap bounds the data that is collected and broadcast. Applying a vocabulary is a row-wise
operation with no shuffle, so it works on both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import ArrowColumn, SparseRows, pack, unpack
from pricewright.operators.text.terms import (
    TermRules,
    full_text_tokens,
    slice_by_token_count,
    tally,
)
from pricewright.settings import TextSettings
from pricewright.sources import storage

VOCABULARY_SCHEMA = (
    "term string, term_index int, doc_count bigint, total_count bigint, idf double"
)


def select_top_terms(frequencies: DataFrame, settings: TextSettings) -> DataFrame:
    """Select the most frequent terms that meet the minimum doc_count, breaking ties by term."""
    return (
        frequencies.filter(F.col("doc_count") >= settings.min_products)
        .orderBy(F.desc("total_count"), "term")
        .limit(settings.max_terms)
    )


def weigh(term_bags: ArrowColumn, idf: np.ndarray) -> SparseRows:
    """Convert term bags to L2-normalised (1 + ln tf) * idf vectors, sorted by term index."""
    term_indices, sizes = unpack(term_bags, np.min_scalar_type(len(idf)))
    rows, indices, counts = tally(np.repeat(np.arange(len(sizes)), sizes), term_indices)
    weights = (1 + np.log(counts)) * idf[indices]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return SparseRows(
        np.searchsorted(rows, np.arange(len(sizes) + 1)), indices, weights
    )


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms in code-point order, and the rules used to extract them."""

    entries: pa.Table
    rules: TermRules
    n_products: int

    def __len__(self) -> int:
        return self.entries.num_rows

    @classmethod
    def fit(
        cls, parsed_df: DataFrame, stop_words: Sequence[str], settings: TextSettings
    ) -> Self:
        """Fit on the training full_text. The document count includes products without text."""
        rules = TermRules(tuple(stop_words), settings.max_words)
        return cls.of(
            select_top_terms(rules.frequencies(parsed_df), settings),
            rules,
            parsed_df.count(),
        )

    @classmethod
    def of(cls, top_terms_df: DataFrame, rules: TermRules, n_products: int) -> Self:
        """Build a vocabulary from the output of ``select_top_terms``."""
        terms = top_terms_df.toArrow().sort_by("term")
        idf = np.log((1 + n_products) / (1 + terms["doc_count"].to_numpy())) + 1
        indexed_terms = terms.add_column(
            1, "term_index", [np.arange(len(terms), dtype=np.int32)]
        )
        return cls(indexed_terms.append_column("idf", [idf]), rules, n_products)

    @property
    def idf(self) -> np.ndarray:
        """The inverse document frequencies, by term index."""
        return self.entries["idf"].to_numpy()

    def term_weights(self) -> np.ndarray:
        """Approximate each term's sum of squared weights over the training catalog."""
        return self.entries["doc_count"].to_numpy() * self.idf**2

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame."""
        return spark.createDataFrame(self.entries, VOCABULARY_SCHEMA)

    @cached_property
    def term_bag(self) -> Column:
        """The sorted term indices of full_text, including duplicates, packed as compact binary."""
        terms_bc = SparkSession.active().sparkContext.broadcast(
            self.entries["term"].combine_chunks()
        )
        rules = self.rules
        index_type = np.min_scalar_type(len(self))

        def encode_slice(token_lists: pa.Array) -> pa.Array:
            terms, rows, term_ids = rules.find(token_lists)
            indices = (
                pc.index_in(terms, terms_bc.value).fill_null(-1).to_numpy()[term_ids]
            )
            pairs = np.sort((rows << 32 | indices)[indices >= 0])
            offsets = np.searchsorted(pairs, np.arange(len(token_lists) + 1) << 32)
            return pack(pairs.astype(index_type), offsets)

        @F.arrow_udf("binary")
        def encode(token_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(encode_slice, slice_by_token_count(token_lists)))
            )

        return encode(full_text_tokens())

    @cached_property
    def term_vector(self) -> Column:
        """The TF-IDF vector of full_text, as a struct of ascending indices and their weights."""
        return self.vector_of(self.term_bag)

    def vector_of(self, term_bag: Column) -> Column:
        """Convert a ``term_bag`` column to its TF-IDF ``term_vector``."""
        idf = self.idf

        @F.arrow_udf("indices array<int>, weights array<double>")
        def vectorize(term_bags: pa.Array) -> pa.Array:
            offsets, indices, weights = weigh(term_bags, idf)
            columns = (indices.astype(np.int32), weights)
            lists = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), col)
                for col in columns
            ]
            return pa.StructArray.from_arrays(lists, ["indices", "weights"])

        return vectorize(term_bag).alias("term_vector")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the entries as Parquet and the rules as JSON."""
        self.table(spark).write.parquet(f"{path}/terms")
        metadata = {**asdict(self.rules), "n_products": self.n_products}
        storage.write_json(spark, f"{path}/rules.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a vocabulary written by ``save``."""
        metadata = storage.read_json(spark, f"{path}/rules.json")
        entries = (
            spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/terms").toArrow()
        )
        rules = TermRules(tuple(metadata["stop_words"]), metadata["max_words"])
        return cls(entries.sort_by("term_index"), rules, metadata["n_products"])
