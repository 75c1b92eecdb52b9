"""Detect exact and edited copies of benchmark items in training documents.

1. Count term frequencies over the whole corpus.
2. At each position of an item, take the shortest n-gram that is rare by these counts as a seed.
3. Extract the passages around candidate seeds from the documents and join them to items on seed.
4. Score each joined pair with Smith-Waterman alignment, and only then discount boilerplate.

Seed rarity is based on term frequencies rather than n-gram frequency, so an item that leaked into
a million documents is found in all of them. Only tables of fixed or measured size are broadcast,
only passages are shuffled, and frequently leaked items are spread across tasks to avoid skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.alignment import MATCH, align
from pricewright.llm.corpus import doc_id, text_key, unwrap_row, wrap_row, text_or_empty
from pricewright.llm.key_filter import SLOT_BITS, KeyFilter
from pricewright.llm.tasks import WorkerCachedValue, materialise, split_text_batches
from pricewright.llm.terms import (
    RUN_BYTES,
    Terms,
    TermSplitter,
    mix_hash,
    broadcast_splitter,
)
from pricewright.operators.common.arrays import Batches, pack, sum_over_partitions
from pricewright.operators.common.joins import LookupTable

_COUNT_SLOTS = 2**17
_SHORTEST_SEED, _LONGEST_SEED = 2, 5
# Items that share a seed are aligned against a passage in buckets of roughly this size.
_ITEMS_PER_PART = 64
# Maximum distance a match may extend from a seed, as a multiple of the item length.
_WINDOW_FACTOR = 1.5
_PASSAGE_SCHEMA = (
    "text_key binary, terms binary, starts binary, ends binary,"
    " seeds array<bigint>, positions array<bigint>"
)
_ALIGNMENT_SCHEMA = "text_key binary, item bigint, n_terms bigint, score bigint, start bigint, end bigint"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    A seed has 2 to 5 terms and is rare if they carry at least ``seed_bits`` of information.

    An alignment is a leak if it reaches ``share`` of the item's maximum score, with that threshold
    clamped between the scores of ``fewest_terms`` and ``sure_terms`` matches. Items shorter than
    ``fewest_terms`` must match in full. Items under five terms are skipped because their matches
    are indistinguishable from chance.

    Text shared by more than ``template_items`` distinct items is boilerplate in an item if it is
    less than ``share`` of the item or shorter than ``template_terms``, and at least
    ``fewest_terms`` other terms remain. An alignment that only matches boilerplate is not a leak.
    Other shared text, such as a reading passage or a problem with many variants, counts in full
    for every item that contains it.
    """

    seed_bits: float = 28.0
    template_items: int = 16
    share: float = 0.4
    fewest_terms: int = 8
    sure_terms: int = 13
    filter_bits: int = SLOT_BITS
    template_terms: int = 26


DEFAULT_RULE = LeakRule()


def _to_count_slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(_COUNT_SLOTS - 1)).view(np.int64)


def _iter_ngram_keys(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each seed length with the hash keys of the n-grams starting at each position."""
    ngrams = keys
    for length in range(_SHORTEST_SEED, _LONGEST_SEED + 1):
        ngrams = mix_hash(ngrams[:-1]) + keys[length - 1 :]
        yield length, ngrams


def _compute_term_information(
    docs: DataFrame, splitter: WorkerCachedValue[TermSplitter]
) -> np.ndarray:
    """Compute each term's information content in bits over the corpus, indexed by hash slot.

    Within a chunk of text, a term is counted once per distinct preceding term. This keeps a
    heavily duplicated passage from making its own terms look common.
    """

    def count_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(_COUNT_SLOTS, np.int64)
        for chunk in split_text_batches(batches, RUN_BYTES):
            keys = splitter.get().split(chunk["text"]).keys
            bigrams = np.sort(np.roll(keys, 1) * _COUNT_SLOTS + keys % _COUNT_SLOTS)
            np.add.at(
                counts, _to_count_slots(bigrams[bigrams != np.roll(bigrams, 1)]), 1
            )
        return counts

    counts = (
        sum_over_partitions(
            docs.select(text_or_empty()), count_terms, (_COUNT_SLOTS,), np.int64
        )
        + 1
    )
    return np.log2(counts.sum() / counts)


def _deduplicate_items(
    benchmark: DataFrame, splitter: WorkerCachedValue[TermSplitter]
) -> DataFrame:
    """Deduplicate items by term sequence, returning item (a hash key), item_id, n_terms, terms."""

    def tokenise(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, RUN_BYTES):
            terms = splitter.get().split(chunk["text"])
            columns = [
                chunk["item_id"],
                np.diff(terms.firsts),
                pack(terms.keys, terms.firsts),
            ]
            yield pa.record_batch(columns, names=["item_id", "n_terms", "terms"])

    return (
        benchmark.select(F.col("item_id").cast("bigint"), text_or_empty())
        .mapInArrow(tokenise, "item_id bigint, n_terms bigint, terms binary")
        .filter(F.col("n_terms") >= _LONGEST_SEED)
        .groupBy(F.xxhash64("terms").alias("item"), "n_terms", "terms")
        .agg(F.min("item_id").alias("item_id"))
    )


def _iter_marked_ngrams(
    keys: np.ndarray, term_bits: np.ndarray, seed_bits: float
) -> Iterator[dict]:
    """Yield an item's seeds, plus all maximum-length n-grams to find the extent of shared text."""
    cumulative_bits = np.cumulative_sum(
        term_bits[_to_count_slots(keys)], include_initial=True
    )
    has_seed = np.zeros(len(keys), bool)
    for length, ngrams in _iter_ngram_keys(keys):
        is_longest = length == _LONGEST_SEED
        is_rare = (
            cumulative_bits[length:] - cumulative_bits[:-length] >= seed_bits
        ) | is_longest
        is_seed = is_rare & ~has_seed[: len(ngrams)]
        has_seed[: len(ngrams)] |= is_rare
        for start in np.flatnonzero(is_seed | is_longest).tolist():
            ngram = int(ngrams[start].view(np.int64))
            yield {
                "gram": ngram,
                "first": start,
                "length": length,
                "is_seed": bool(is_seed[start]),
            }


def _build_item_ngrams(
    items: DataFrame, term_bits: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Build the items' marked n-grams. Template n-grams get ``n_sharing``, their item count."""
    fields = dict.fromkeys(["gram", "first", "length"], pa.int64()) | {
        "is_seed": pa.bool_()
    }

    @F.arrow_udf(
        "array<struct<gram:bigint,first:bigint,length:bigint,is_seed:boolean>>"
    )
    def mark_ngrams(terms: pa.Array) -> pa.Array:
        item_keys = (np.frombuffer(item.as_buffer(), np.uint64) for item in terms)
        ngrams = [
            list(_iter_marked_ngrams(keys, term_bits, rule.seed_bits))
            for keys in item_keys
        ]
        return pa.array(ngrams, pa.list_(pa.struct(fields)))

    ngrams = materialise(
        items.select("item", "n_terms", F.inline(mark_ngrams("terms")))
    ).rows
    item_counts = ngrams.groupBy("gram").agg(
        F.count_distinct("item").alias("n_sharing")
    )
    templates = materialise(
        item_counts.filter(F.col("n_sharing") > rule.template_items)
    )
    return LookupTable(templates.rows, "gram").attach(ngrams, ["item"])


def _with_boilerplate(items: DataFrame, ngrams: DataFrame, rule: LeakRule) -> DataFrame:
    """Add ``boilerplate``: the positions of an item's boilerplate terms, or null if it has none."""
    position = F.explode(
        F.sequence("first", F.col("first") + F.col("length") - 1)
    ).alias("place")
    n_shared = F.size("boilerplate")
    is_below_limit = n_shared < F.greatest(
        F.col("n_terms") * rule.share, F.lit(rule.template_terms)
    )
    boilerplate = (
        ngrams.filter(F.col("n_sharing").isNotNull())
        .select("item", "n_terms", position)
        .groupBy("item", "n_terms")
        .agg(F.collect_set("place").alias("boilerplate"))
        .filter(is_below_limit & (F.col("n_terms") - n_shared >= rule.fewest_terms))
    )
    return items.join(boilerplate.drop("n_terms"), "item", "left")


def _iter_candidate_passages(
    terms: Terms, text_keys: pa.Array, seed_filter: KeyFilter
) -> Iterator[dict]:
    """Yield the text windows around candidate seeds, merging windows that overlap."""
    hits = []
    for length, ngrams in _iter_ngram_keys(terms.keys):
        matches, levels = seed_filter.find(ngrams)
        in_same_text = terms.rows[matches] == terms.rows[matches + length - 1]
        hits.append(
            np.stack([matches, 1 << levels, ngrams[matches].view(np.int64)])[
                :, in_same_text
            ]
        )
    positions, radii, keys = np.hstack(hits)
    rows = terms.rows[positions]
    starts = np.maximum(positions - radii, terms.firsts[rows])
    ends = np.minimum(positions + radii, terms.firsts[rows + 1])
    order = np.argsort(starts, kind="stable")
    is_disjoint = starts[order][1:] >= np.maximum.accumulate(ends[order])[:-1]
    for group in np.split(order, np.flatnonzero(is_disjoint) + 1) if len(order) else ():
        window = slice(starts[group].min(), ends[group].max())
        yield {
            "text_key": text_keys[rows[group[0]]].as_py(),
            "terms": terms.keys[window].tobytes(),
            "starts": terms.starts[window].astype(np.int32).tobytes(),
            "ends": terms.ends[window].astype(np.int32).tobytes(),
            "seeds": keys[group],
            "positions": positions[group] - window.start,
        }


def _find_candidate_passages(
    docs: DataFrame,
    seeds: DataFrame,
    splitter: WorkerCachedValue[TermSplitter],
    rule: LeakRule,
) -> DataFrame:
    log2_radius = F.ceil(F.log2(F.col("n_terms") * _WINDOW_FACTOR))
    seed_filter = KeyFilter.of(seeds, "seed", log2_radius, rule.filter_bits)
    cached_filter = WorkerCachedValue(docs.sparkSession, seed_filter)

    def extract_passages(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, RUN_BYTES):
            terms = splitter.get().split(chunk["text"])
            if records := list(
                _iter_candidate_passages(terms, chunk["text_key"], cached_filter.get())
            ):
                yield pa.RecordBatch.from_pylist(records)

    passages = docs.select(text_key(), text_or_empty()).mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )
    keyed_passages = passages.withColumn(
        "passage", F.concat("text_key", F.substring("starts", 1, 4))
    )
    return keyed_passages.dropDuplicates(["passage"])


def _is_boilerplate(candidate: dict, window: np.ndarray, score: int) -> bool:
    """Check whether an item's non-boilerplate text adds no seed and less than a seed's score."""
    if candidate["has_own_seed"] or not (positions := candidate["boilerplate"]):
        return False
    item = np.frombuffer(candidate["terms"], np.uint64)
    boilerplate_terms = np.zeros_like(item)
    boilerplate_terms[positions] = item[positions]
    boilerplate_alignment = align(
        boilerplate_terms[min(positions) : max(positions) + 1], window
    )
    return score - boilerplate_alignment.score < MATCH * _SHORTEST_SEED


def _align_passage(passage: dict) -> Iterator[dict]:
    terms = np.frombuffer(passage["terms"], np.uint64)
    starts, ends = (
        np.frombuffer(passage[name], np.int32) for name in ("starts", "ends")
    )
    for candidate in passage["candidates"]:
        item = np.frombuffer(candidate["terms"], np.uint64)
        start = max(0, math.floor((candidate["anchor"] - _WINDOW_FACTOR) * len(item)))
        end = math.ceil((candidate["anchor"] + 1 + _WINDOW_FACTOR) * len(item))
        alignment = align(item, terms[start:end])
        if alignment.score and not _is_boilerplate(
            candidate, terms[start:end], alignment.score
        ):
            yield {
                "text_key": passage["text_key"],
                "item": candidate["item"],
                "n_terms": len(item),
                "score": alignment.score,
                "start": int(starts[start + alignment.start]),
                "end": int(ends[start + alignment.end - 1]),
            }


def _align_candidates(batches: Batches) -> Batches:
    for batch in batches:
        if alignments := [
            row for passage in batch.to_pylist() for row in _align_passage(passage)
        ]:
            yield pa.RecordBatch.from_pylist(alignments)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Find the best alignment of each distinct text with each item (item_id, text) that it leaks.

    Returns text_key, item_id, score, similarity (fraction of the maximum score), and start and end
    offsets in code points. Case and punctuation are ignored. Items with identical terms are
    deduplicated to their lowest id. Null or empty texts and empty tables produce no leaks. Other
    columns are ignored.
    """
    splitter = broadcast_splitter(docs.sparkSession)
    items = materialise(_deduplicate_items(benchmark, splitter)).rows
    ngrams = _build_item_ngrams(items, _compute_term_information(docs, splitter), rule)
    seed_ngrams = ngrams.filter("is_seed").withColumnRenamed("gram", "seed")
    seeds = materialise(
        seed_ngrams.select("seed", "item", "n_terms", "n_sharing").distinct()
    ).rows
    passages = materialise(_find_candidate_passages(docs, seeds, splitter, rule)).rows
    item_lookup = LookupTable(
        materialise(_with_boilerplate(items, ngrams, rule)).rows, "item"
    )

    seed_positions = F.inline(F.arrays_zip("seeds", "positions")).alias(
        "seed", "position"
    )
    hits = LookupTable(seeds, "seed").attach(
        passages.select("passage", seed_positions), ["passage"]
    )
    n_buckets = F.ceil(F.coalesce(F.max("n_sharing"), F.lit(1)) / _ITEMS_PER_PART)
    anchors = (
        hits.dropna(subset="item")
        .groupBy("passage", "item", F.expr("position div n_terms").alias("anchor"))
        .agg(
            F.bool_or(F.isnull("n_sharing")).alias("has_own_seed"),
            n_buckets.alias("n_parts"),
        )
    )
    candidate = F.struct("item", "anchor", "terms", "has_own_seed", "boilerplate")
    candidates = (
        item_lookup.attach(anchors, ["passage"])
        .groupBy("passage", F.pmod("item", "n_parts").alias("part"))
        .agg(F.collect_list(candidate).alias("candidates"))
    )
    joined = passages.drop("seeds", "positions").join(candidates, "passage")
    to_align = joined.repartition("passage", "part")

    min_matches = F.greatest(F.col("n_terms") * rule.share, F.lit(rule.fewest_terms))
    min_score = MATCH * F.least(min_matches, F.lit(rule.sure_terms), F.col("n_terms"))
    similarity = F.col("best.score") / (MATCH * F.col("n_terms"))
    leaks = materialise(
        to_align.mapInArrow(_align_candidates, _ALIGNMENT_SCHEMA)
        .filter(F.col("score") >= min_score)
        .groupBy("text_key", "item", "n_terms")
        .agg(F.max(F.struct("score", "start", "end")).alias("best"))
        .select("text_key", "item", similarity.alias("similarity"), "best.*")
    )
    leaks_with_ids = item_lookup.attach(leaks.rows, ["text_key"])
    return leaks_with_ids.select(
        "text_key", "item_id", "similarity", "score", "start", "end"
    )


def _build_closest_leak_lookup(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> LookupTable:
    sort_key = F.struct(-F.col("similarity"), "item_id", "start", "end")
    closest = F.min_by(F.struct("item_id", "similarity", "start", "end"), sort_key)
    per_text = (
        find_leaks(docs, benchmark, rule)
        .groupBy("text_key")
        .agg(F.count("*").alias("n_items"), closest.alias("closest"))
    )
    return LookupTable(
        materialise(per_text.select("text_key", "n_items", "closest.*")).rows,
        "text_key",
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Report doc_id, contaminated, n_items and the closest item per row, including duplicate rows.

    The closest item is given by item_id, similarity, start and end; ties go to the lowest item_id.
    Clean documents have similarity 0 and nulls in the other three columns.
    """
    leak_lookup = _build_closest_leak_lookup(docs, benchmark, rule)
    joined = leak_lookup.attach(docs.select(doc_id(), text_key()), ["doc_id"])
    return joined.fillna(0, ["n_items", "similarity"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
        "start",
        "end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving all columns."""
    leak_lookup = _build_closest_leak_lookup(docs, benchmark, rule)
    joined = leak_lookup.attach(
        docs.select(wrap_row(), doc_id(), text_key()), ["doc_id"]
    )
    return unwrap_row(joined.filter(F.col("n_items").isNull()))
