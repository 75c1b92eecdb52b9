"""End-to-end tests that the packed sequences reflect every stage. The corpus is synthetic."""

import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricewright.sources import storage
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import get_checkpoint_dir
from pricewright.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

SYLLABLES = {
    "en": ["th", "ing", "wh", "ed", "ly"],
    "fr": ["eau", "é", "oi", "ment", "que"],
}
BENCHMARK_ITEM = generate_text(500, 30, SYLLABLES["en"])


def english(seed, n_words=80):
    return generate_text(seed, n_words, SYLLABLES["en"])


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run every stage and return the cleaned documents and the pieces packed from them."""
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for index, (_, stage) in enumerate(cleaning_stages):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{index}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{index}")
        assert docs_df.dtypes == input_df.dtypes
    return docs_df, pack(spark, docs_df, data_dir)


def list_scratch_tables(spark):
    names = storage.list_child_names(spark, get_checkpoint_dir(spark))
    return {name for name in names if name.startswith("scratch-")}


def remove_unique_entity_words(text, other_texts):
    """Mask words with at least 2/3 of the information content of an entity unique to the text."""
    corpus = [set(doc.split()) for doc in (text, *other_texts)]

    def is_disclosive(doc_matches):
        return math.log(len(corpus) / sum(doc_matches)) >= math.log(len(corpus)) / 1.5

    def sanitise_word(word):
        if not is_disclosive(word in words for words in corpus):
            return word
        prefix_matches = (
            word[:3] in {other[:3] for other in words} for words in corpus
        )
        return (
            "[REMOVED]"
            if len(word) <= 3 or is_disclosive(prefix_matches)
            else f"{word[:3]}*"
        )

    return " ".join(map(sanitise_word, text.split()))


def test_packs_only_clean_text_and_discards_intermediate_tables(spark, folder):
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    clean_rows.append((40, english(40, 3_000), "en"))
    dirty_rows = [
        (50, "12 34 !!", "en"),
        (51, "这是另一种文字写成的句子", None),
        (52, clean_rows[0][1].upper(), "en"),
        (53, f"{english(40, 3_000)} thed", "en"),
        (54, f"{english(54)} {BENCHMARK_ITEM} {english(55)}", "en"),
        (56, f"{english(56)} someone@example.org", "en"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    token_ids_by_doc = {}
    tables_before = list_scratch_tables(spark)
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    sanitised = remove_unique_entity_words(
        english(56), [text for _, text, _ in clean_rows]
    )
    assert decoded_texts == {doc_id: text for doc_id, text, _ in clean_rows} | {
        56: f"{sanitised} [EMAIL]"
    }
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_rerun_recomputes_only_stages_invalidated_by_new_benchmark_item(spark, folder):
    def run_pipeline():
        pieces_df = corpus_pipeline.prepare_corpus(
            spark, folder, output_dir=f"{folder}/out"
        )
        report = Output.at(spark, f"{folder}/out").load_report("stages")
        stages = [report[name] for name, _ in corpus_pipeline.STAGES]
        return {row.doc_id for row in pieces_df.collect()}, [
            (s["outcome"], s["rows"]) for s in stages
        ]

    rows = [(1, english(1)), (2, english(1)), (3, english(3)), (4, "12 34")]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert run_pipeline() == ({1, 3}, [("computed", 3), *[("computed", 2)] * 4])
    assert run_pipeline() == ({1, 3}, [("loaded", 3), *[("loaded", 2)] * 4])

    new_item_df = create_small_dataframe(
        spark, [(2, english(3))], "item_id bigint, text string"
    )
    new_item_df.write.mode("append").parquet(f"{folder}/benchmark.parquet")
    assert run_pipeline() == (
        {1},
        [("loaded", 3), ("loaded", 2), *[("computed", 1)] * 3],
    )


def test_all_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_docs, folder):
    cleaned_df, pieces_df = run_pipeline_stages(spark, odd_docs, folder)
    expected_rows = {EDGE_CASE_ROWS[i] for i in (0, 4, 5, 7, 8, 10, 11)}
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        {r for r in odd_docs.collect() if r[:2] in expected_rows}
    )
    assert pieces_df.filter("start = 0").count() == len(expected_rows)


def test_all_stages_handle_empty_corpus(spark, no_docs, folder):
    assert run_pipeline_stages(spark, no_docs, folder)[1].isEmpty()
