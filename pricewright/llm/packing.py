"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from a histogram of chunk lengths, so its cost does not depend on the size
of the corpus (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021).
Each chunk is then assigned to a slot in the plan by its rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import doc_id, unwrap_row, wrap_row, text_or_empty
from pricewright.llm.ranking import with_rank
from pricewright.llm.tasks import materialise, split_text_batches
from pricewright.llm.tokenizing import ID_TYPE, RUN_BYTES, broadcast_encoder
from pricewright.operators.common.arrays import Batches, pack
from pricewright.sources.tables import create_small_dataframe

CAPACITY = 2048

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, copies bigint,"
    " first_sequence bigint, first_offset bigint"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: runs of (length, copies) totalling ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> Self:
        """Return a pattern for ``count`` of these sequences with a chunk of ``length`` appended."""
        *earlier_runs, (last_length, copies) = self.runs
        runs = (
            (*earlier_runs, (last_length, copies + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return type(self)(self.used + length, runs, count)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the least-filled sequences, adding sequences as needed.

    Each length splits at most one pattern and opens at most two, which bounds the pattern count.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_placed = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_placed))
            if n_placed < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_placed)
                )
            remaining -= n_placed
        max_copies = capacity // length
        for copies, count in (
            (max_copies, remaining // max_copies),
            (remaining % max_copies, 1),
        ):
            if copies and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * copies, ((length, copies),), count),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position of each pattern's runs. There are O(capacity^1.5) runs."""
    next_rank, first_sequence = Counter(), 0
    for _, runs, count in patterns:
        offset = 0
        for length, copies in runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * count
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += count


def chunk_documents(
    docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize documents and split each into chunks of ``capacity`` tokens plus a remainder.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned 32-bit integers). A
    null or empty text yields one chunk containing only the end id. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, RUN_BYTES):
            ids, offsets = encoder.get().encode(batch["text"])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = (
                np.arange(len(doc_idx))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
            ) * capacity
            boundaries = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": np.diff(boundaries),
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": pack(ids, boundaries),
                }
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset, both contiguous from 0, to rows with doc_id, start and length.

    Other columns are passed through, unless they have one of these two names. Chunks of equal
    length are ranked by a hash of doc_id and start, and each duplicate row gets its own slot.
    Empty input gives empty output; a length outside 1 to ``capacity`` raises ``ValueError``.
    """
    materialised = materialise(
        chunks.select(wrap_row(), F.col("length").cast("bigint"))
    ).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialised.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    patterns = shortest_pack_first(histogram, capacity)
    slots = create_small_dataframe(
        chunks.sparkSession, _iter_slots(patterns), _SLOT_SCHEMA
    )

    ranked = with_rank(
        materialised, "length", histogram, F.struct("row.doc_id", "row.start")
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (F.col("first_rank") <= F.col("rank")) & (F.col("rank") < F.col("end_rank"))
    )
    return unwrap_row(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, ids and pieces (attention boundaries).

    The ids are padded to ``capacity``, unless the token count is a power of two. Each group has
    at most ``capacity`` tokens.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
