"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), trained on the full corpus.

In Chinese restaurant process terms, every context word has a restaurant whose customers are the
words that followed it. Each of its tables adds a customer to the shared root restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep has two
distributed steps:

1. Each cell of the bigram grid resamples the table counts of its bigrams, given the table totals
   of their restaurants and the root's predictive probabilities from the previous sweep.
2. Each word shard aggregates the new table counts by context and by word, and resamples the root.

The sweeps after burn-in are retained as samples, and a token's probability is the mean of their
predictive probabilities. Nothing is pruned, and only a few totals are collected or broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.bigram_grid import (
    Bigrams,
    Occurrences,
    build_cell_blocks,
    lookup_positions,
)
from pricewright.llm.corpus import doc_id, text_or_empty
from pricewright.llm.integer_codec import decode, encode
from pricewright.llm.seating import PitmanYorParams, TableSampler
from pricewright.llm.tasks import materialise
from pricewright.operators.common.arrays import Batches
from pricewright.operators.common.joins import broadcast_if_small
from pricewright.settings import SEED
from pricewright.sources import storage
from pricewright.sources.outputs import get_current_path, publish_version
from pricewright.sources.scratch import ScratchTable

_SEATING_SCHEMA = "cell bigint, tables binary, by_context binary, by_word binary"
_CELL_COUNTS_SCHEMA = f"{_SEATING_SCHEMA}, tokens bigint, bigrams binary"
_SHARD_SCHEMA = (
    "shard bigint, words bigint, tokens bigint, customers array<bigint>, tables array<bigint>,"
    " as_context binary, as_word binary"
)
_SCORE_SUMS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_SCORE_SUMS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["base_score", "score"], pa.float64())
)
_MODEL_TABLES = ("cells", "shards", "cell_tokens")
_DOCUMENT_BUCKETS_PER_SHARD = 8
_OPENNESS_STREAM, _SEATING_STREAM, _ROOT_OPENNESS_STREAM, _ROOT_SEATING_STREAM = range(
    4
)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampling settings: priors for both levels, chain length and text bytes per cell."""

    context: PitmanYorParams = PitmanYorParams(discount=0.85, strength=30.0)
    root: PitmanYorParams = PitmanYorParams(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = SEED
    cell_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("A chain needs at least one sample, after any burn-in")

    def random(self, stream: int, sweep: int, partition: int) -> np.random.Generator:
        """Return a seeded generator that is deterministic across tasks and task retries."""
        return np.random.default_rng([self.seed, stream, sweep, partition])


DEFAULT_SAMPLING = SamplingConfig()


class ModelTotals(NamedTuple):
    """Vocabulary size, training token count, and root customer and table counts per sample."""

    words: int
    tokens: int
    customers: Sequence[int]
    tables: Sequence[int]


def _blocks(group: pa.Table, role: str) -> Iterator[bytes]:
    return (
        data.as_py()
        for block_role, data in zip(group["role"], group["data"])
        if block_role.as_py() == role
    )


def _decode_role_arrays(group: pa.Table, role: str, n_arrays: int) -> list[np.ndarray]:
    """Decode the group's single block for ``role``, or return ``n_arrays`` empty arrays if absent."""
    data = next(_blocks(group, role), None)
    return decode(data) if data else list(np.zeros((n_arrays, 0), np.int64))


class _WordSums:
    """Per-word accumulator: sorted distinct words and one row of sums per count array in a block."""

    def __init__(self, block: bytes) -> None:
        self.words, *counts = decode(block)
        self.sums = np.array(counts)

    def add(self, block: bytes) -> None:
        """Merge a block into the running sums."""
        words, *counts = decode(block)
        new_words = words[lookup_positions(self.words, words) == len(self.words)]
        insert_idx = np.searchsorted(self.words, new_words)
        self.words = np.insert(self.words, insert_idx, new_words)
        self.sums = np.insert(self.sums, insert_idx, 0, axis=1)
        self.sums[:, np.searchsorted(self.words, words)] += counts


def _aggregate_shard(batches: Batches) -> tuple[int, _WordSums, _WordSums]:
    """Aggregate a shard's blocks incrementally, returning its id and sums by context and by word."""
    by_role: dict[str, _WordSums] = {}
    for batch in batches:
        for shard, role, data in zip(*batch.to_pydict().values()):
            if role in by_role:
                by_role[role].add(data)
            else:
                by_role[role] = _WordSums(data)
    return shard, by_role["by_context"], by_role["by_word"]


def _root_probabilities(
    seatings: Sequence[np.ndarray], totals: ModelTotals, root_prior: PitmanYorParams
) -> list[np.ndarray]:
    """Return each word's root probability per retained sample, with the unknown word last."""
    per_sample = zip(
        seatings, seatings[len(seatings) // 2 :], totals.customers, totals.tables
    )
    uniform_prob = 1 / (totals.words + 1)
    return [
        root_prior.predictive(
            np.append(customers, 0), np.append(tables, 0), *root_totals, uniform_prob
        )
        for customers, tables, *root_totals in per_sample
    ]


def _append_unseen_count(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits and append a zero for unseen keys."""
    return np.pad(counts.astype(np.min_scalar_type(counts.max(initial=0))), (0, 1))


def _build_cell_row(
    cell: int, bigrams: Bigrams, seatings: Sequence[np.ndarray]
) -> dict[str, list]:
    """Build a cell's row: table counts of repeated bigrams and partial sums for the word shards."""
    row = {"cell": [cell], "tables": [encode(*seatings)]}
    is_repeated = bigrams.counts > 1
    for name, keys, key_idx in zip(
        ("by_context", "by_word"), bigrams, bigrams.positions()
    ):
        min_tables, repeated_idx = np.bincount(key_idx), key_idx[is_repeated]
        tables = (
            min_tables + np.bincount(repeated_idx, seating - 1, len(keys))
            for seating in seatings
        )
        row[name] = [encode(keys, np.bincount(key_idx, bigrams.counts), *tables)]
    return row


def _count_cell(blocks: pa.Table) -> pa.Table:
    """Aggregate a cell's bigram counts and initialise each bigram with one table."""
    bigrams = Bigrams.merged(data.as_py() for data in blocks["data"])
    initial_tables = np.ones(np.count_nonzero(bigrams.counts > 1), np.int64)
    row = _build_cell_row(blocks["cell"][0].as_py(), bigrams, [initial_tables])
    return pa.table(
        row | {"tokens": [bigrams.counts.sum()], "bigrams": [encode(*bigrams)]}
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep, conditioned on the totals of the previous sweep."""

    number: int
    side: int
    sampling: SamplingConfig
    before: ModelTotals

    def over_cells(self, blocks: DataFrame) -> ScratchTable:
        """Resample the table counts of the context restaurants."""
        cells = blocks.groupBy("cell")
        return materialise(
            cells.applyInArrow(lambda group: self._reseat_cell(group), _SEATING_SCHEMA)
        )

    def over_shards(self, cell_seatings: DataFrame) -> ScratchTable:
        """Aggregate the cells' counts by context and by word, and resample the root."""

        def resample_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield self._reseat_root(*_aggregate_shard(batches))

        return materialise(
            _route_cell_sums_to_shards(cell_seatings, self.side)
            .groupBy("shard")
            .applyInArrow(resample_shard, _SHARD_SCHEMA)
        )

    def _reseat_cell(self, group: pa.Table) -> pa.Table:
        cell = group["cell"][0].as_py()
        sampling = self.sampling
        bigrams = Bigrams(*_decode_role_arrays(group, "bigrams", 4))
        contexts, *_, restaurant_tables = _decode_role_arrays(group, "as_context", 3)
        words, _, *root_seatings = _decode_role_arrays(group, "as_word", 4)
        shared_row_rng = sampling.random(
            _OPENNESS_STREAM, self.number, cell // self.side
        )
        context_weights = sampling.context.draw_openness(
            restaurant_tables, shared_row_rng
        )
        parent_probs = _root_probabilities(root_seatings, self.before, sampling.root)[
            -1
        ]

        is_repeated = bigrams.counts > 1
        context_idx, word_idx = np.divmod(
            bigrams.pairs[is_repeated], len(bigrams.words)
        )
        new_table_weights = (
            context_weights[lookup_positions(contexts, bigrams.contexts)][context_idx]
            * parent_probs[lookup_positions(words, bigrams.words)][word_idx]
        )
        rng = sampling.random(_SEATING_STREAM, self.number, cell)
        sampler = TableSampler(sampling.context.discount)
        tables = sampler.draw(bigrams.counts[is_repeated], new_table_weights, rng)
        return pa.table(
            _build_cell_row(
                cell, bigrams, [*_decode_role_arrays(group, "tables", 0), tables]
            )
        )

    def _reseat_root(
        self, shard: int, by_context: _WordSums, by_word: _WordSums
    ) -> pa.RecordBatch:
        sampling, words, (counts, *customers) = (
            self.sampling,
            by_word.words,
            by_word.sums,
        )
        shared_rng = sampling.random(_ROOT_OPENNESS_STREAM, self.number, 0)
        rng = sampling.random(_ROOT_SEATING_STREAM, self.number, shard)
        sampler = TableSampler(sampling.root.discount)
        tables = []
        for customer_counts in customers:
            root_weight = sampling.root.draw_openness(
                self.before.tables[-1], shared_rng
            )
            new_table_weights = np.full(
                len(words), root_weight / (self.before.words + 1)
            )
            table_counts = (
                sampler.draw(customer_counts, new_table_weights, rng)
                if self.number
                else np.ones_like(customer_counts)
            )
            tables.append(table_counts)
        return pa.record_batch(
            {
                "shard": [shard],
                "words": [len(words)],
                "tokens": [counts.sum()],
                "customers": [np.sum(customers, axis=1)],
                "tables": [np.sum(tables, axis=1)],
                "as_context": [encode(by_context.words, *by_context.sums)],
                "as_word": [encode(words, counts, *customers, *tables)],
            }
        )


class _CellScorer:
    """Scores the tokens that belong to one cell of the model.

    Every value array ends with an extra fallback entry for an unseen context, word or bigram.
    """

    def __init__(
        self, group: pa.Table, totals: ModelTotals, sampling: SamplingConfig
    ) -> None:
        self._restaurant = sampling.context
        self._kept = len(totals.tables)
        self._read_words(group, totals, sampling.root)
        self._read_contexts(group)
        self._read_bigrams(group)

    def _read_words(
        self, group: pa.Table, totals: ModelTotals, root_prior: PitmanYorParams
    ) -> None:
        self._words, counts, *seatings = _decode_role_arrays(
            group, "as_word", 2 + 2 * self._kept
        )
        self._parents = _root_probabilities(seatings, totals, root_prior)
        self._base = np.log10(
            (np.append(counts, 0) + 1) / (totals.tokens + totals.words + 1)
        )
        self._stride = len(self._words) + 1

    def _read_contexts(self, group: pa.Table) -> None:
        self._contexts, *sums = _decode_role_arrays(group, "as_context", 2 + self._kept)
        self._all_customers, *self._all_tables = map(_append_unseen_count, sums)

    def _read_bigrams(self, group: pa.Table) -> None:
        bigrams = Bigrams(*_decode_role_arrays(group, "bigrams", 4))
        self._pairs = bigrams.pairs_within(self._contexts, self._words, self._stride)
        self._customers, self._tables = _append_unseen_count(bigrams.counts), []
        for repeated_bigram_tables in _decode_role_arrays(group, "tables", self._kept):
            tables = self._customers.copy()
            tables[tables > 1] = repeated_bigram_tables
            self._tables.append(tables)

    def sums(self, tokens: Occurrences) -> pa.Table:
        """Sum this cell's tokens, known tokens, and base and model log10 probabilities per text."""
        contexts = lookup_positions(self._contexts, tokens.contexts)[tokens.context_at]
        words = lookup_positions(self._words, tokens.words)[tokens.word_at]
        pairs, pair_idx = np.unique(
            contexts * self._stride + words, return_inverse=True
        )
        (context_idx, word_idx), bigram_idx = np.divmod(
            pairs, self._stride
        ), lookup_positions(self._pairs, pairs)
        customers = self._customers[bigram_idx]
        total_customers = self._all_customers[context_idx].astype(float)
        predictions = [
            self._restaurant.predictive(
                customers,
                tables[bigram_idx],
                total_customers,
                total_tables[context_idx],
                parent_probs[word_idx],
            )
            for tables, total_tables, parent_probs in zip(
                self._tables, self._all_tables, self._parents
            )
        ]
        per_token = {
            "n_tokens": np.ones_like(words),
            "n_known": (words < len(self._words)).astype(np.int64),
            "base_score": self._base[words],
            "score": np.log10(np.mean(predictions, axis=0))[pair_idx],
        }
        doc_starts = np.flatnonzero(
            np.append(1, np.diff(tokens.doc_ids) | np.diff(tokens.lacks_id))
        )
        sums = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        ids = pa.array(tokens.doc_ids[doc_starts], mask=tokens.lacks_id[doc_starts] > 0)
        return pa.table({"doc_id": ids, **sums})


def _partition_by_document_bucket(sums: pa.Table, n_buckets: int) -> pa.Table:
    """Serialise a cell's sums into one block per doc_id hash bucket, so they are shuffled in bulk."""
    bucket = pd.util.hash_array(sums["doc_id"].fill_null(0).to_numpy()) % n_buckets
    order = np.argsort(bucket, kind="stable")
    partitions = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    (batch,) = sums.combine_chunks().to_batches()
    data = [batch.take(indices).serialize().to_pybytes() for indices in partitions]
    return pa.table(
        {"bucket": [int(bucket[indices[0]]) for indices in partitions], "data": data}
    )


def _aggregate_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum one bucket's blocks by document."""
    totals = _SCORE_SUMS_ARROW_SCHEMA.empty_table()
    aggregations = [(name, "sum") for name in _SCORE_SUMS_ARROW_SCHEMA.names[1:]]
    for batch in batches:
        blocks = (
            pa.ipc.read_record_batch(data.as_py(), _SCORE_SUMS_ARROW_SCHEMA)
            for data in batch["data"]
        )
        combined = pa.concat_tables(
            [totals, pa.Table.from_batches(blocks, _SCORE_SUMS_ARROW_SCHEMA)]
        )
        aggregated = combined.group_by("doc_id", use_threads=False).aggregate(
            aggregations
        )
        totals = aggregated.rename_columns(_SCORE_SUMS_ARROW_SCHEMA.names)
    yield from totals.to_batches()


def _select_role_blocks(df: DataFrame, key: str, role: str) -> DataFrame:
    """Select a binary column as blocks, tagged with their role to distinguish them in a group."""
    return df.select(key, F.lit(role).alias("role"), F.col(role).alias("data"))


def _replicate_shards_to_cells(shards: DataFrame, grid_size: int) -> DataFrame:
    """Replicate each word shard across its grid row as contexts and its grid column as words."""
    replicas = shards.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    )
    row_replicas = replicas.withColumn(
        "cell", F.col("shard") * grid_size + F.col("other")
    )
    column_replicas = replicas.withColumn(
        "cell", F.col("other") * grid_size + F.col("shard")
    )
    return _select_role_blocks(row_replicas, "cell", "as_context").union(
        _select_role_blocks(column_replicas, "cell", "as_word")
    )


def _route_cell_sums_to_shards(cells: DataFrame, grid_size: int) -> DataFrame:
    """Key each cell's partial sums by its context shard and by its word shard."""
    context_sums = cells.withColumn("shard", F.expr(f"cell div {grid_size}"))
    word_sums = cells.withColumn("shard", F.col("cell") % grid_size)
    return _select_role_blocks(context_sums, "shard", "by_context").union(
        _select_role_blocks(word_sums, "shard", "by_word")
    )


def _compute_totals(shards: DataFrame, kept: int) -> ModelTotals:
    """Sum the shards' counts on the driver. There are only about sqrt(cell count) shards."""
    rows = shards.select(*ModelTotals._fields).collect() or [
        (0, 0, [0] * kept, [0] * kept)
    ]
    return ModelTotals(*(np.sum(column, axis=0).tolist() for column in zip(*rows)))


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


@dataclass(frozen=True)
class PitmanYorModel:
    """The retained Gibbs samples, stored as materialised DataFrames of grid cells and word shards."""

    cells: DataFrame
    shards: DataFrame
    cell_tokens: DataFrame
    side: int
    totals: ModelTotals
    sampling: SamplingConfig

    @classmethod
    def fit(cls, docs: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING) -> Self:
        """Train on the full ``text`` of every row; a null text is treated as empty (one end token).

        Rows are not deduplicated. With empty input, every token maps to the unknown word. The
        result depends on the texts and the seed, not on row order or partitioning.
        """
        grid_size = math.isqrt(_total_text_bytes(docs) // sampling.cell_bytes) + 1
        texts = docs.select(text_or_empty().cast("binary").alias("text"))
        blocks = build_cell_blocks(texts, Bigrams, grid_size)
        cell_counts = materialise(
            blocks.groupBy("cell").applyInArrow(_count_cell, _CELL_COUNTS_SCHEMA)
        )
        bigrams = _select_role_blocks(cell_counts.rows, "cell", "bigrams")

        totals = ModelTotals(0, 0, [0], [0])
        cell_seatings = cell_counts.rows
        previous_outputs = []
        for iteration in range(sampling.burn_in + sampling.samples + 1):
            sweep = _GibbsSweep(iteration, grid_size, sampling, totals)
            outputs = []
            if iteration:
                outputs.append(sweep.over_cells(blocks))
                cell_seatings = outputs[0].rows
            outputs.append(shards := sweep.over_shards(cell_seatings))
            totals = _compute_totals(
                shards.rows, kept=max(1, iteration - sampling.burn_in)
            )
            is_past_burn_in = iteration > sampling.burn_in
            cells = (
                bigrams.union(_select_role_blocks(cell_seatings, "cell", "tables"))
                if is_past_burn_in
                else bigrams
            )
            blocks = cells.union(_replicate_shards_to_cells(shards.rows, grid_size))
            for table in previous_outputs:
                table.discard()
            previous_outputs = outputs

        # The cell scratch tables also hold partial sums for the shards, which the model does not need.
        final_cells = materialise(cells)
        cell_tokens = materialise(cell_counts.rows.select("cell", "tokens"))
        for table in (cell_counts, outputs[0]):
            table.discard()
        return cls(
            final_cells.rows, shards.rows, cell_tokens.rows, grid_size, totals, sampling
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a new version, which replaces the previous one only when complete."""
        metadata = {
            "side": self.side,
            "totals": self.totals,
            "sampling": asdict(self.sampling),
        }

        def write(path: str) -> None:
            for name in _MODEL_TABLES:
                getattr(self, name).write.parquet(f"{path}/{name}")
            storage.write_json(spark, f"{path}/contents.json", metadata)

        publish_version(spark, folder, write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest complete version written by ``save``."""
        path = get_current_path(spark, folder)
        metadata = storage.read_json(spark, f"{path}/contents.json")
        priors = {
            level: PitmanYorParams(**metadata["sampling"][level])
            for level in ("context", "root")
        }
        sampling = SamplingConfig(**metadata["sampling"] | priors)
        tables = (spark.read.parquet(f"{path}/{name}") for name in _MODEL_TABLES)
        return cls(
            *tables, metadata["side"], ModelTotals(*metadata["totals"]), sampling
        )

    def _parts_per_cell(self, text_bytes: int) -> DataFrame:
        """Compute how many parts to split each cell into, based on its share of training tokens."""
        cells = self.cells.sparkSession.range(self.side**2).toDF("cell")
        token_share = F.greatest(
            F.col("tokens") / max(self.totals.tokens, 1), F.lit(self.side**-2)
        )
        n_parts = F.floor(token_share * text_bytes / (2 * self.sampling.cell_bytes)) + 1
        part_counts = cells.join(self.cell_tokens, "cell", "left").select(
            "cell", n_parts.alias("parts")
        )
        return broadcast_if_small(materialise(part_counts).rows)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return n_tokens, n_known, base_score, score and perplexity for each doc_id.

        ``score`` is the log10 probability of the text including its end token. ``base_score`` is
        the same under an add-one smoothed unigram model, and n_known counts the tokens seen in
        training. A null text is treated as empty. Rows with a duplicate or null id are scored
        separately and then summed. Other columns are ignored.
        """
        totals, sampling = self.totals, self.sampling
        n_buckets = self.side * _DOCUMENT_BUCKETS_PER_SHARD

        def score_cell(group: pa.Table) -> pa.Table:
            scorer = _CellScorer(group, totals, sampling)
            block_scores = [
                scorer.sums(Occurrences(*decode(block)))
                for block in _blocks(group, "tokens")
            ]
            if not block_scores:
                return pa.table({})
            return _partition_by_document_bucket(
                pa.concat_tables(block_scores), n_buckets
            )

        part_counts = self._parts_per_cell(_total_text_bytes(docs))
        texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        tokens = build_cell_blocks(texts, Occurrences, self.side).withColumn(
            "role", F.lit("tokens")
        )
        salted_tokens = tokens.join(part_counts, "cell").withColumn(
            "part", F.pmod(F.xxhash64("data"), "parts")
        )
        all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        model = self.cells.union(_replicate_shards_to_cells(self.shards, self.side))
        replicated_model = model.join(part_counts, "cell").withColumn("part", all_parts)
        cells = salted_tokens.unionByName(replicated_model).groupBy("cell", "part")
        partial_scores = materialise(
            cells.applyInArrow(score_cell, "bucket bigint, data binary")
        )
        scores = partial_scores.rows.groupBy("bucket").applyInArrow(
            _aggregate_by_document, _SCORE_SUMS_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )
