"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return documents with their input columns preserved, regardless of column names.
Empty input produces empty output, and texts are never truncated.

    python corpus_pipeline.py prepare_corpus DATA_DIR --output-dir FOLDER
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.cli import main
from pricewright.llm import decontamination, packing, sanitisation, simhash
from pricewright.llm.corpus import read_corpus_table, read_documents
from pricewright.llm.language_id import LanguageIdentifier
from pricewright.llm.queries import PACKING_END_ID
from pricewright.llm.tasks import sparing_writes, materialise_result
from pricewright.llm.tokenizing import read_tokenizer_definition
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import working_tables
from pricewright.sources.stage_cache import StageCache, fingerprint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language is likely wrong.

    The identifier is trained on the documents' own labels. If there are no labels, only texts
    without letters (including null and empty texts) are dropped. Rows with a null id or label are
    classified by their text like any other, and duplicate rows get the same result.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identifier.keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within a Hamming distance of 3.

    Each group keeps the document with the lowest doc_id, with nulls ordered last. Null and blank
    texts form a single group, and exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Matching uses only the text, so identical texts get the same result. Null and empty texts are
    kept, and an empty benchmark table drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers, and generalise or remove terms that could reveal them.

    All rows are kept and n_chars is updated to match. Null and empty texts are unchanged, and
    identical texts produce identical output.
    """
    return sanitisation.with_sanitised_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields one chunk containing only the end token id. Rows with a null or
    duplicate id are packed independently. Input columns other than doc_id and text are dropped.
    """
    chunks = packing.chunk_documents(docs, PACKING_END_ID)
    return packing.pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet.

    The shared directory holds the input, working tables and output of at most one stage at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        result = materialise_result(partial(stage, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def prepare_corpus(spark: SparkSession, data_dir: str, *, output_dir: str) -> DataFrame:
    """Clean and pack the documents, caching each stage's output so the job can resume on restart.

    A cached stage is reused unless the documents have changed, or the benchmark or tokenizer read
    by that stage or an upstream one has. The ``stages`` report lists each stage's row count, path
    and cache outcome.
    """

    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> None:
        with sparing_writes(spark), working_tables():
            stage(spark, docs, data_dir).write.parquet(path)

    output = Output.at(spark, output_dir)
    cache = StageCache(spark, output.path("stages"))
    report = {}
    extra_dependencies = {
        drop_benchmark_leaks: fingerprint(spark, f"{data_dir}/benchmark.parquet"),
        pack_sequences: read_tokenizer_definition(spark),
    }
    docs = read_documents(spark, data_dir)
    upstream_key = fingerprint(spark, f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        dependencies = {"docs": upstream_key, "other": extra_dependencies.get(stage)}
        entry = cache.fetch(name, dependencies, partial(write_stage, stage, docs))
        docs, upstream_key = spark.read.parquet(entry.path), entry.key
        report[name] = {
            "rows": docs.count(),
            "path": entry.path,
            "outcome": entry.outcome,
        }
    output.report("stages", **report)
    return docs


if __name__ == "__main__":
    main(jobs={"prepare_corpus": prepare_corpus})
