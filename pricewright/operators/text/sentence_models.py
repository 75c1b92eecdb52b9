"""Sentence embeddings from a pretrained ONNX model or from word vectors trained on a catalog."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, permutations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.common.arrays import to_matrix, to_vectors, normalise_rows
from pricewright.operators.images.networks import start_onnx_session
from pricewright.operators.text.decomposition import decompose, project_sparse_vector
from pricewright.operators.text.terms import TermRules
from pricewright.operators.text.tfidf import Vocabulary, select_top_terms
from pricewright.settings import SEED, TextSettings
from pricewright.sources import storage
from pricewright.sources.scratch import checkpoint, materialize

# max_words sets the size of the co-occurrence window.
WORD_VECTOR_SETTINGS = TextSettings(max_words=3, components=128)

_WINDOW_TOKENS = 256
_WINDOWS_PER_CALL = 32


def with_onnx_embedding(parsed_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``embedding``: the model's token vectors, mean-pooled over full_text and L2-normalised.

    Text that exceeds the token limit is split into windows rather than truncated.
    """
    spark = parsed_df.sparkSession
    paths = (f"{model_dir}/{name}" for name in ("model.onnx", "tokenizer.json"))
    model_bc = spark.sparkContext.broadcast(
        [storage.read_bytes(spark, path) for path in paths]
    )

    @F.arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        session = start_onnx_session(model_bc.value[0])
        tokenizer = Tokenizer.from_buffer(model_bc.value[1])
        tokenizer.no_padding()
        tokenizer.enable_truncation(_WINDOW_TOKENS)

        def embed_and_sum(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
            feed = {
                node.name: inputs.get(node.name, 0 * ids)
                for node in session.get_inputs()
            }
            return (session.run(None, feed)[0] * mask[:, :, None]).sum(
                axis=1, dtype=np.float64
            )

        for texts in batches:
            encoded = tokenizer.encode_batch(texts.fill_null("").to_pylist())
            windows = (
                part.ids for text in encoded for part in (text, *text.overflowing)
            )
            sums = np.vstack(
                [embed_and_sum(chunk) for chunk in batched(windows, _WINDOWS_PER_CALL)]
            )
            offsets = np.cumsum(
                [0, *(1 + len(text.overflowing) for text in encoded[:-1])]
            )
            yield to_vectors(normalise_rows(np.add.reduceat(sums, offsets)))

    return parsed_df.withColumn("embedding", embed("full_text"))


def _count_cooccurrences(frequencies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count symmetric co-occurrences of each n-gram's first and last word, by vocabulary index."""
    vocab_df = vocabulary.table(frequencies.sparkSession).select("term", "term_index")
    ends = {
        "first": F.substring_index("term", " ", 1),
        "last": F.substring_index("term", " ", -1),
    }
    ngrams_df = frequencies.filter(F.col("term").contains(" ")).withColumns(ends)
    for end in ends:
        ngrams_df = ngrams_df.join(F.broadcast(vocab_df.toDF(end, f"{end}_index")), end)
    symmetric_pairs = (
        F.struct(
            F.col(f"{left}_index").alias("word"),
            F.col(f"{right}_index").alias("context"),
        )
        for left, right in permutations(ends)
    )
    return (
        ngrams_df.select("total_count", F.inline(F.array(*symmetric_pairs)))
        .groupBy("word", "context")
        .agg(F.sum("total_count").alias("count"))
    )


def _compute_ppmi_vectors(counts: DataFrame) -> DataFrame:
    """Return each word's positive pointwise mutual information (PPMI) as a sparse term_vector."""
    totals = materialize(counts.groupBy("word").agg(F.sum("count").alias("word_total")))
    grand_total = totals.agg(F.sum("word_total")).first()[0] or 0
    pmi = F.log(
        F.col("count") / F.col("word_total") * grand_total / F.col("context_total")
    )
    entries = F.sort_array(F.collect_list(F.struct("context", pmi.alias("strength"))))
    vector = F.struct(
        entries["context"].alias("indices"), entries["strength"].alias("weights")
    )
    # The vocabulary cap bounds the size of the broadcast totals and of each collected list.
    return (
        counts.join(F.broadcast(totals), "word")
        .join(F.broadcast(totals.toDF("context", "context_total")), "context")
        .filter(pmi > 0)
        .groupBy("word")
        .agg(vector.alias("term_vector"))
    )


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings in which words with similar contexts have similar vectors.

    The vectors are the leading components of the PPMI matrix (Levy and Goldberg, 2014). It needs
    only co-occurrence counts, so it scales where sequential training would not.
    """

    vocabulary: Vocabulary
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        parsed_df: DataFrame,
        stop_words: Sequence[str],
        settings: TextSettings = WORD_VECTOR_SETTINGS,
    ) -> Self:
        """Fit word vectors on the full_text column."""
        rules = TermRules(tuple(stop_words), settings.max_words)
        frequencies = materialize(rules.frequencies(parsed_df))
        unigrams_df = select_top_terms(
            frequencies.filter(~F.col("term").contains(" ")), settings
        )
        vocabulary = Vocabulary.of(
            unigrams_df, replace(rules, max_words=1), parsed_df.count()
        )
        ppmi_df = checkpoint(
            _compute_ppmi_vectors(
                materialize(_count_cooccurrences(frequencies, vocabulary))
            )
        )

        vocab_size = len(vocabulary)
        svd = decompose(
            ppmi_df, vocab_size, vocabulary.term_weights(), settings.components, SEED
        )
        vector = project_sparse_vector(
            ppmi_df.term_vector, svd.directions, to_unit_length=True
        )
        reduced = ppmi_df.select("word", vector.alias("vector")).toArrow()
        n_dims = svd.directions.shape[1]
        vectors = np.zeros((vocab_size, settings.components), np.float32)
        vectors[reduced["word"].to_numpy(), :n_dims] = to_matrix(
            reduced["vector"], n_dims
        )
        return cls(vocabulary, vectors)

    def transform(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``embedding``: the L2-normalised, TF-IDF-weighted sum of the word vectors."""
        embedding = project_sparse_vector(
            self.vocabulary.term_vector, self.vectors, to_unit_length=True
        )
        return parsed_df.withColumn("embedding", embedding)
