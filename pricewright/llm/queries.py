"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import (
    decontamination,
    packing,
    records,
    sanitisation,
    sharding,
    simhash,
)
from pricewright.llm.chat import format_conversations
from pricewright.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    text_or_empty,
)
from pricewright.llm.identifiers import IDENTIFIER_KINDS
from pricewright.llm.language_id import LanguageIdentifier
from pricewright.llm.nearest import TreeIndex
from pricewright.llm.pitman_yor import PitmanYorModel
from pricewright.sources import storage
from pricewright.sources.scratch import materialize, new_scratch_path

PACKING_END_ID = 1
RECORD_END_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(folds=3, fold=1)
    identifier = LanguageIdentifier.fit(docs.filter(~held_out))
    predictions = identifier.transform(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a hash of its PII spans, and all sanitised spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sanitisation.sanitise(docs).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding a seventh out of training."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(folds=7, fold=2)
    model = PitmanYorModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    index = TreeIndex.build(embeddings)
    visits, recall = index.calibrate(queries, k)
    neighbours = index.search(queries, k, visits)
    return neighbours.withColumns(
        {"leaf_visits": F.lit(visits), "calibrated_recall": F.lit(recall)}
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in packed sequences of 2,048 tokens."""
    docs = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(docs, PACKING_END_ID, tokenizer=tokenizer)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as record files, then read them back and compute checksums.

    Without ``output_dir``, the files are temporary and last until the application ends.
    """
    if output_dir is None:
        output_dir = new_scratch_path(spark, "token-records")
        storage.make_session_folder(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    records.write_records(docs, output_dir, RECORD_END_ID, tokenizer)
    sequences = records.read_records(spark, output_dir)
    return sequences.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and length.

    ``law`` names the quantity being balanced. Changing the shard count moves every shard
    boundary, so ``grown_shard`` is always null.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    dimensions = [F.col("lang"), F.col("source"), F.log("size")]
    assigned = sharding.assign_shards(
        materialize(doc_metadata),
        dimensions,
        F.col("size"),
        F.col("text_hash"),
        shards=shards,
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
