"""Redact personal data (PII) and the terms that could be used to re-identify it.

Protected entities are the direct identifiers in the corpus plus any names the caller supplies.
Masking an entity is not enough if another term, such as a rare surname, seldom occurs without it.
Following Sanchez and Batet ("C-sanitized", 2016), term t discloses entity c when

    PMI(c; t) = log(N n(c, t) / (n(c) n(t)))   >=   IC(c) / alpha = log(N / n(c)) / alpha.

N is the number of documents, n(t) and n(c) are the document frequencies of t and c, and n(c, t) is
the number of documents containing both. In a document containing c, every occurrence of a
disclosing term is generalised to its stem (a short prefix) if the stem is safe under the same test,
and removed otherwise. Documents with no entities are unchanged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.llm.corpus import doc_id, text_key, unwrap_row, wrap_row, text_or_empty
from pricewright.llm.entities import EntityFinder, entity_key
from pricewright.llm.identifiers import Span
from pricewright.llm.key_filter import SLOT_BITS, KeyFilter
from pricewright.llm.tasks import WorkerCachedValue, materialise, split_text_batches
from pricewright.llm.terms import RUN_BYTES, Terms
from pricewright.operators.common.arrays import Batches
from pricewright.operators.common.joins import LookupTable

GENERALISED, REMOVED = "generalised", "removed"

_STEM_LENGTH = 3
_COUNT_BATCH_BYTES = 2**20
_MENTION_SCHEMA = "text_key binary, entities array<bigint>, terms array<bigint>"
_FINDINGS_SCHEMA = (
    "spans array<struct<kind:string,start:int,end:int>>, rewritten string"
)


@dataclass(frozen=True)
class DisclosureRule:
    """Settings that determine when a term discloses an entity.

    A safe term reveals less than 1 / ``alpha`` of an entity's information content. If an entity
    occurs only once, every rare term in its text is flagged. To keep those terms, at the cost of
    exposing such entities to inference, increase ``support``: the minimum number of distinct texts
    in which the term and entity must co-occur.

    ``names`` lists entities to protect in addition to the identifiers, such as people or diagnoses.
    The full list is broadcast to every executor.
    """

    alpha: float = 1.5
    support: int = 1
    filter_bits: int = SLOT_BITS
    names: tuple[str, ...] = ()


DEFAULT_RULE = DisclosureRule()


def _extract_terms_and_stems(
    finder: EntityFinder, texts: pa.Array
) -> tuple[Terms, np.ndarray]:
    """Return the terms and a two-row array of term keys and stem keys, which never collide."""
    terms = finder.splitter.split(texts, _STEM_LENGTH)
    return terms, np.stack([terms.keys, ~terms.stems]).view(np.int64)


def _spans_to_term_slices(terms: Terms, spans: Sequence[Span]) -> list[slice]:
    """Return the slice of terms that each span overlaps, for a single text."""
    start_indices = np.searchsorted(
        terms.ends, [span.start for span in spans], side="right"
    )
    return list(
        map(
            slice,
            start_indices,
            np.searchsorted(terms.starts, [span.end for span in spans]),
        )
    )


def _uncovered_term_mask(terms: Terms, covered_slices: Sequence[slice]) -> np.ndarray:
    is_uncovered = np.ones(len(terms.keys), bool)
    for term_slice in covered_slices:
        is_uncovered[term_slice] = False
    return is_uncovered


def _extract_mentions(
    docs: DataFrame, finder: WorkerCachedValue[EntityFinder]
) -> DataFrame:
    """Return text_key, entities, terms (including stems) and copies per distinct text with entities."""

    def iter_mentions(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[bytes, list[int], np.ndarray]]:
        for key, text in zip(batch["text_key"], batch["text"]):
            if spans := finder.get().find(text := text.as_py()):
                terms = np.unique(
                    _extract_terms_and_stems(finder.get(), pa.array([text]))[1]
                )
                yield key.as_py(), sorted(
                    {entity_key(text, span) for span in spans}
                ), terms

    def scan_partition(batches: Batches) -> Batches:
        key_list_type = pa.list_(pa.int64())
        fields = {
            "text_key": pa.binary(),
            "entities": key_list_type,
            "terms": key_list_type,
        }
        for chunk in split_text_batches(batches, _COUNT_BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(
                pa.array(iter_mentions(chunk), pa.struct(fields))
            )

    mentions_df = docs.select(text_key(), text_or_empty()).mapInArrow(
        scan_partition, _MENTION_SCHEMA
    )
    return mentions_df.groupBy(mentions_df.columns).agg(F.count("*").alias("copies"))


def _compute_document_frequencies(
    docs: DataFrame, term_filter: KeyFilter, finder: WorkerCachedValue[EntityFinder]
) -> DataFrame:
    """Return the document frequency (n_term) of each term or stem that matches ``term_filter``."""
    broadcast_filter = WorkerCachedValue(docs.sparkSession, term_filter)

    def get_distinct_terms_per_doc(texts: pa.Array) -> pa.Table:
        terms, keys = _extract_terms_and_stems(finder.get(), texts)
        matches, _ = broadcast_filter.get().find(keys.ravel().view(np.uint64))
        occurrences = pa.table(
            {"term": keys.ravel()[matches], "row": np.tile(terms.rows, 2)[matches]}
        )
        return (
            occurrences.group_by(["term", "row"], use_threads=False)
            .aggregate([])
            .select(["term"])
        )

    def count_terms(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 32 * _COUNT_BATCH_BYTES):
            doc_terms = pa.concat_tables(
                get_distinct_terms_per_doc(chunk["text"])
                for chunk in split_text_batches([batch], RUN_BYTES)
            )
            yield pa.record_batch(
                doc_terms["term"].value_counts().flatten(), names=["term", "n"]
            )

    partial_counts_df = docs.select(text_or_empty()).mapInArrow(
        count_terms, "term bigint, n bigint"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("n").alias("n_term"))


def _is_disclosure(n_both: Column, n_docs: int, rule: DisclosureRule) -> Column:
    """Return whether a row's term discloses its entity, given their co-occurrence count."""
    information_content = F.log(n_docs / F.col("n_entity"))
    pmi = information_content + F.log(n_both / F.col("n_term"))
    has_positive_pmi = n_both * float(n_docs) > F.col("n_entity").cast(
        "double"
    ) * F.col("n_term")
    return has_positive_pmi & (pmi >= information_content / rule.alpha)


def _find_candidate_pairs(
    docs: DataFrame,
    mentions_df: DataFrame,
    n_docs: int,
    finder: WorkerCachedValue[EntityFinder],
    rule: DisclosureRule,
) -> DataFrame:
    """Return each text's (entity, term) pairs, pruning those whose counts rule out a disclosure."""
    terms_df = mentions_df.select("text_key", F.explode("terms").alias("term"))
    term_filter = KeyFilter.of(terms_df, "term", F.lit(1), rule.filter_bits)
    term_lookup = LookupTable(
        materialise(_compute_document_frequencies(docs, term_filter, finder)).rows,
        "term",
    )
    entities_df = mentions_df.select(
        "text_key", F.explode("entities").alias("entity"), "copies"
    )
    entity_counts_df = entities_df.groupBy("entity").agg(
        F.sum("copies").alias("n_entity")
    )
    entity_lookup = LookupTable(materialise(entity_counts_df).rows, "entity")
    text_lookup = LookupTable(
        materialise(entity_lookup.attach(entities_df, ["text_key"])).rows, "text_key"
    )
    pairs_df = text_lookup.attach(term_lookup.attach(terms_df, ["text_key"]), ["term"])
    return pairs_df.where(_is_disclosure(F.least("n_entity", "n_term"), n_docs, rule))


def _build_risky_term_lookup(
    docs: DataFrame, finder: WorkerCachedValue[EntityFinder], rule: DisclosureRule
) -> LookupTable:
    """Build a lookup from each text with entities to its terms and stems that disclose any of them."""
    mentions_df = materialise(_extract_mentions(docs, finder)).rows
    n_docs = docs.count()
    candidates_df = materialise(
        _find_candidate_pairs(docs, mentions_df, n_docs, finder, rule)
    ).rows
    disclosures = materialise(
        candidates_df.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where(
            _is_disclosure(F.col("n_both"), n_docs, rule)
            & (F.col("n_texts") >= rule.support)
        )
        .select("entity", "term", F.col("term").alias("risky"))
    )
    flagged_df = LookupTable(disclosures.rows, "entity", "term").attach(
        candidates_df, ["text_key"]
    )
    entity_texts_df = mentions_df.select("text_key", F.lit(None).cast("bigint"))
    grouped_by_text = (
        flagged_df.select("text_key", "risky")
        .union(entity_texts_df)
        .groupBy("text_key")
    )
    return LookupTable(
        materialise(grouped_by_text.agg(F.collect_set("risky").alias("risky"))).rows,
        "text_key",
    )


def _find_redaction_spans(
    text: str, risky_keys: list[int], finder: EntityFinder
) -> list[Span]:
    """Return the spans of entities, then of terms to generalise, then of terms to remove."""
    spans = finder.find(text)
    if not risky_keys:
        return spans
    terms, keys = _extract_terms_and_stems(finder, pa.array([text]))
    term_is_risky, stem_is_risky = np.isin(keys, risky_keys)
    needs_redaction = term_is_risky & _uncovered_term_mask(
        terms, _spans_to_term_slices(terms, spans)
    )
    has_safe_stem = ~stem_is_risky & (terms.ends - terms.starts > _STEM_LENGTH)
    for kind, kind_mask in ((GENERALISED, has_safe_stem), (REMOVED, ~has_safe_stem)):
        offsets = zip(
            terms.starts[needs_redaction & kind_mask].tolist(),
            terms.ends[needs_redaction & kind_mask].tolist(),
        )
        spans += (Span(kind, start, end) for start, end in offsets)
    return spans


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first placeholder."""
    segments, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            stem = text[start : start + _STEM_LENGTH]
            placeholder = f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]"
            segments += text[position:start], placeholder
        position = max(position, end)
    return "".join([*segments, text[position:]])


def _compute_findings(finder: WorkerCachedValue[EntityFinder]) -> Column:
    """Compute spans and redacted text where ``risky`` is non-null. Other texts stay in the JVM."""
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA)))

    def redact_text(
        text: str | None, risky_keys: list[int]
    ) -> tuple[list[Span], str | None]:
        if text is None:
            return [], None
        spans = _find_redaction_spans(text, risky_keys, finder.get())
        return spans, _redact_spans(text, spans)

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def redact_udf(texts: pa.Array, risky_keys: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), risky_keys.to_pylist()), result_type
        )

    return redact_udf(F.when(F.col("risky").isNotNull(), F.col("row.text")), "risky")


def sanitise(docs: DataFrame, rule: DisclosureRule = DEFAULT_RULE) -> DataFrame:
    """Add or replace the ``spans`` and ``sanitised`` columns on a DataFrame with doc_id and text.

    Each span has a kind and start and end offsets, in code points of the original text. Identifiers
    are listed first and become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. Next are the rule's
    names, which become ``[PROTECTED]``, then disclosing terms, which become ``Abc*`` or ``[REMOVED]``.

    All rows are preserved, and identical texts get identical results regardless of id. Null or empty
    text has no spans and is unchanged. A score equal to the threshold counts as a disclosure.
    """
    finder = WorkerCachedValue(docs.sparkSession, EntityFinder(rule.names))
    keyed_df = docs.select(wrap_row(), doc_id(), text_key())
    flagged_df = _build_risky_term_lookup(docs, finder, rule).attach(
        keyed_df, ["doc_id"]
    )
    findings_df = flagged_df.withColumn("found", _compute_findings(finder))
    return unwrap_row(
        findings_df,
        spans=F.col("found.spans"),
        sanitised=F.coalesce("found.rewritten", "row.text"),
    )


def with_sanitised_text(
    docs: DataFrame, rule: DisclosureRule = DEFAULT_RULE
) -> DataFrame:
    """Replace text with its sanitised version and update n_chars if present, keeping all rows and columns."""
    sanitised_df = sanitise(docs.select(wrap_row(), "doc_id", "text"), rule)
    column_updates = {"text": F.col("sanitised")}
    if "n_chars" in docs.columns:
        new_length = F.when(F.size("spans") > 0, F.length("sanitised"))
        n_chars_type = docs.schema["n_chars"].dataType
        column_updates["n_chars"] = F.coalesce(
            new_length.cast(n_chars_type), "row.n_chars"
        )
    return unwrap_row(sanitised_df, **column_updates)
