"""Two-dimensional partitioning of a corpus's bigrams.

Each word is represented by its 63-bit hash and hash-partitioned into ``num_shards`` shards. Grid
cell (i, j) holds the bigrams whose context is in shard i and whose word is in shard j. This spreads
a frequent word over a whole row and column, and each cell depends on only two shards.

Bigrams are shuffled as compressed blocks rather than individual rows. To keep blocks large at any
grid size, a task splits its bigrams into at most 8 x 8 regions, which later shuffles subdivide.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.integer_codec import decode, encode
from pricewright.llm.tasks import split_text_batches
from pricewright.operators.common.arrays import Batches

# Equal-length arrays: context hashes, word hashes, then any payload columns.
Columns = Sequence[np.ndarray]

_BLOCK_SCHEMA = "cell bigint, data binary"
_RUN_BYTES = 12 * 2**20
_RUN_BIGRAMS = 2**20
_REGIONS_ACROSS = 8
# Hash of the end-of-text token, which is also the context of each text's first word.
_BOUNDARY = bytes(8)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value in that dictionary."""
    indices, dictionary = pd.factorize(values, sort=True)
    return dictionary, indices


def lookup_positions(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or ``len(sorted_keys)`` if not found."""
    positions = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        positions[sorted_keys.take(positions, mode="clip") != values] = len(sorted_keys)
    return positions


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return context hashes, word hashes and the token count of each text.

    Only A-Z is lowercased, and texts are split on ASCII whitespace.
    """
    hashed_texts = [
        b"".join(map(xxhash.xxh3_64_digest, text.as_py().lower().split())) + _BOUNDARY
        for text in texts
    ]
    words = np.frombuffer(b"".join(hashed_texts), "<i8") & 2**63 - 1
    return (
        np.roll(words, 1),
        words,
        [len(hashes) // len(_BOUNDARY) for hashes in hashed_texts],
    )


class Occurrences(NamedTuple):
    """A block of tokens to score, as indices into two sorted dictionaries plus document ids."""

    contexts: np.ndarray
    context_at: np.ndarray
    words: np.ndarray
    word_at: np.ndarray
    doc_ids: np.ndarray
    lacks_id: np.ndarray

    @staticmethod
    def read(docs: pa.RecordBatch) -> Columns:
        """Tokenize a batch of doc_id and UTF-8 text rows into columns."""
        contexts, words, lengths = _tokenize(docs["text"])
        id_columns = docs["doc_id"].fill_null(0), docs["doc_id"].is_null()
        return (
            contexts,
            words,
            *(np.repeat(col.to_numpy(False), lengths) for col in id_columns),
        )

    @classmethod
    def of(
        cls, contexts: np.ndarray, words: np.ndarray, *id_columns: np.ndarray
    ) -> Self:
        """Build a dictionary-encoded block from columns."""
        return cls(
            *_dictionary_encode(contexts), *_dictionary_encode(words), *id_columns
        )

    def columns(self) -> Columns:
        """Decode the block into columns; the inverse of ``of``."""
        return (
            self.contexts[self.context_at],
            self.words[self.word_at],
            self.doc_ids,
            self.lacks_id,
        )


class Bigrams(NamedTuple):
    """A block of distinct, sorted bigrams, each encoded as context index * n_words + word index."""

    contexts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @staticmethod
    def read(docs: pa.RecordBatch) -> Columns:
        """Tokenize a batch of UTF-8 text rows into columns."""
        contexts, words, _ = _tokenize(docs["text"])
        return contexts, words, np.ones(len(words), np.int8)

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Self:
        """Build a block from columns, summing the counts of duplicate bigrams."""
        (contexts, context_idx), (words, word_idx) = _dictionary_encode(
            contexts
        ), _dictionary_encode(words)
        return cls._added_up(
            contexts, words, context_idx * len(words) + word_idx, counts
        )

    @classmethod
    def merged(cls, blocks: Iterable[bytes]) -> Self:
        """Sum encoded blocks, decoding a few at a time so memory scales with the result size."""
        total = cls(*np.zeros((4, 0), np.int64))
        pending = []
        n_pending = 0
        for block in blocks:
            pending.append(cls(*decode(block)))
            n_pending += len(pending[-1].pairs)
            if n_pending > max(len(total.pairs) // 3, _RUN_BIGRAMS // 2):
                total = cls._sum([total, *pending])
                pending = []
                n_pending = 0
        return cls._sum([total, *pending]) if pending else total

    @classmethod
    def _sum(cls, blocks: Sequence[Self]) -> Self:
        contexts = np.sort(
            pd.unique(np.concatenate([block.contexts for block in blocks]))
        )
        words = np.sort(pd.unique(np.concatenate([block.words for block in blocks])))
        return cls._added_up(
            contexts,
            words,
            np.concatenate(
                [block.pairs_within(contexts, words, len(words)) for block in blocks]
            ),
            np.concatenate([block.counts for block in blocks]),
        )

    @classmethod
    def _added_up(
        cls,
        contexts: np.ndarray,
        words: np.ndarray,
        pairs: np.ndarray,
        counts: np.ndarray,
    ) -> Self:
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return cls(
            contexts,
            words,
            pairs[starts],
            np.add.reduceat(counts, starts, dtype=np.int64),
        )

    def columns(self) -> Columns:
        """Decode the block into columns that round-trip through ``of``."""
        context_idx, word_idx = self.positions()
        return self.contexts[context_idx], self.words[word_idx], self.counts

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary indices of each bigram's context and word."""
        return np.divmod(self.pairs, max(len(self.words), 1))

    def pairs_within(
        self, contexts: np.ndarray, words: np.ndarray, stride: int
    ) -> np.ndarray:
        """Re-encode the pairs against larger dictionaries, preserving their sort order."""
        context_idx, word_idx = self.positions()
        context_idx = (np.searchsorted(contexts, self.contexts) * stride)[context_idx]
        return np.add(
            context_idx, np.searchsorted(words, self.words)[word_idx], out=context_idx
        )


BlockType = type[Occurrences] | type[Bigrams]


def _merge_blocks(batches: Batches, form: BlockType) -> Iterator[Columns]:
    """Concatenate sorted blocks into runs of bounded length, each within a single region."""
    blocks = (
        block
        for batch in batches
        for block in zip(batch["cell"].to_pylist(), batch["data"])
    )
    for _, region_blocks in groupby(blocks, lambda block: block[0]):
        decoded = (form(*decode(data.as_py())).columns() for _, data in region_blocks)
        for first in decoded:
            run, length = [first], len(first[0])
            while length < _RUN_BIGRAMS and (next_block := next(decoded, None)):
                run.append(next_block)
                length += len(next_block[0])
            yield list(map(np.concatenate, zip(*run)))


def _make_block_partitioner(
    read_runs: Callable[[Batches], Iterator[Columns]],
    form: BlockType,
    num_shards: int,
    span: int,
) -> Callable[[Batches], Batches]:
    """Build a mapInArrow function that splits each run into one block per region.

    A region covers ``span`` x ``span`` cells.
    """

    def partition_runs(batches: Batches) -> Batches:
        for run in read_runs(batches):
            regions = (
                run[0] % num_shards // span * num_shards + run[1] % num_shards // span
            )
            regions = regions.astype(np.min_scalar_type(num_shards**2))
            order = np.argsort(regions, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(regions[order])) + 1)
            data = [
                encode(*form.of(*(column[idx] for column in run))) for idx in groups
            ]
            yield pa.record_batch(
                {"cell": [int(regions[idx[0]]) for idx in groups], "data": data}
            )

    return partition_runs


def build_cell_blocks(docs: DataFrame, form: BlockType, num_shards: int) -> DataFrame:
    """Partition the documents' bigrams into (cell, encoded block) rows. The text must be binary."""
    span = 1
    while span * _REGIONS_ACROSS < num_shards:
        span *= _REGIONS_ACROSS

    def read_texts(batches: Batches) -> Iterator[Columns]:
        return map(form.read, split_text_batches(batches, _RUN_BYTES))

    read_blocks = partial(_merge_blocks, form=form)
    blocks = docs.mapInArrow(
        _make_block_partitioner(read_texts, form, num_shards, span), _BLOCK_SCHEMA
    )
    while span := span // _REGIONS_ACROSS:
        # Rebalancing splits skewed regions by byte size. Sorting keeps task retries deterministic.
        rebalanced = blocks.hint("rebalance", "cell").sortWithinPartitions(
            "cell", F.xxhash64("data")
        )
        blocks = rebalanced.mapInArrow(
            _make_block_partitioner(read_blocks, form, num_shards, span), _BLOCK_SCHEMA
        )
    return blocks
