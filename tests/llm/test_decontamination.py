"""Tests for fuzzy matching of benchmark items in documents. All items here are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.alignment import align
from pricewright.llm.decontamination import (
    LeakRule,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from pricewright.llm.queries import benchmark_contamination
from pricewright.llm.terms import TermSplitter
from pricewright.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support.tables import load_table

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=12).map(np.array)


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(item, passage)
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_term_splitter_ignores_case_and_punctuation_and_returns_offsets():
    values = ["“Été,” ÉTÉ 🙂été7", "", "字句 x"]
    terms = TermSplitter().split(texts(*values), stem_length=3)
    spans = zip(terms.rows, terms.starts, terms.ends)
    actual = [values[row][start:end] for row, start, end in spans]
    assert actual == ["Été", "ÉTÉ", "été7", "字", "句", "x"]
    assert (
        terms.keys[0] == terms.keys[1] == terms.stems[2] and len(set(terms.keys)) == 5
    )


def test_detects_edited_copies_without_false_positives(spark):
    words = generate_text(100, 45).split()
    template = generate_text(101, 15)
    copies = {
        "exact": words,
        "shouted": [f"{word.upper()}!!" for word in words],
        "every third replaced": [
            "other" if i % 3 == 2 else word for i, word in enumerate(words)
        ],
        "shortened": [word for i, word in enumerate(words) if i % 5],
        "padded": [word + " well" * (i % 4 == 0) for i, word in enumerate(words)],
        "half": words[:22],
    }
    hard_negatives = [words[:6], words[::-1], template.split()]
    passages = [*copies.values(), *hard_negatives, *[words] * 300]
    rows = [
        (n, f"{generate_text(n, 200)} {' '.join(passage)} {n}")
        for n, passage in enumerate(passages, 200)
    ]
    items = [(7, " ".join(words)), (8, " ".join(words))]
    items += [(n, f"{template} {generate_text(n, 10)}") for n in range(20, 50)]
    report_df = contamination_report(
        documents(spark, rows), create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    actual = report_df.orderBy("doc_id").collect()
    assert [row.item_id for row in actual] == [7] * len(copies) + [None] * 3 + [7] * 300
    assert rows[0][1][actual[0].start : actual[0].end] == " ".join(words)
    assert [row.similarity for row in actual[:3]] == pytest.approx(
        [1, 1, (60 - 14) / 90]
    )


def test_template_only_item_retains_its_seeds(spark, as_on_a_cluster):
    template = generate_text(101, 15)
    items = [
        (0, template),
        *((n, f"{template} {generate_text(n, 10)}") for n in range(1, 60)),
    ]
    docs_df = documents(spark, [(1, f"{generate_text(200, 300)} {template}")])
    leaks_df = find_leaks(
        docs_df,
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        LeakRule(template_items=4),
    )
    assert [(row.item_id, row.similarity) for row in leaks_df.collect()] == [(0, 1.0)]


def test_shared_text_matches_every_item_unless_it_is_boilerplate(
    spark, as_on_a_cluster
):
    passage = generate_text(300, 200)
    template = generate_text(301, 15)
    question = generate_text(3000, 12).split()
    problem = f"{generate_text(302, 9)} {{}} {generate_text(303, 9)}"
    items = [(n, f"{passage} {generate_text(n, 10)}") for n in range(1000, 1070)]
    items += [(n, problem.format(n)) for n in range(2000, 2017)]
    items += [(n, f"{template} {generate_text(n, 12)}") for n in range(3000, 3017)]
    without_seed = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question)
    )
    excerpt = " ".join(passage.split()[50:70])
    copies = [
        passage,
        excerpt,
        problem.format(7),
        f"{template} {without_seed}",
        template,
    ]
    rows = [
        (n, f"{generate_text(n, 50)} {text} {generate_text(n + 10, 50)}")
        for n, text in enumerate(copies)
    ]
    report_df = contamination_report(
        documents(spark, rows), create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    actual = report_df.orderBy("doc_id").collect()
    assert [row.n_items for row in actual] == [70, 70, 17, 1, 0]
    assert [row.item_id for row in actual] == [1000, 1000, 2000, 3000, None]
    assert rows[0][1][actual[0].start : actual[0].end] == passage
    assert actual[0].similarity == pytest.approx(200 / 210)


def test_edge_case_rows_are_dropped_only_if_contaminated(
    spark, odd_docs, as_on_a_cluster
):
    long_doc_suffix = " ".join(generate_text(5, 70_000).split()[-30:])
    items = [
        (None, long_doc_suffix),
        (1, generate_text(6, 40)),
        (1, None),
        (2, ""),
        (3, "two words"),
    ]
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    expected = [
        row
        for row in odd_docs.collect()
        if row.doc_id != 5 and row.text != generate_text(6, 40)
    ]
    assert to_sorted_tuples(
        drop_contaminated(odd_docs, benchmark_df)
    ) == to_sorted_tuples(expected)


def test_empty_benchmark_reports_no_contamination(spark, odd_docs):
    report_df = contamination_report(
        odd_docs, create_small_dataframe(spark, [], ITEMS_SCHEMA)
    ).drop("doc_id")
    assert report_df.collect() == [(False, 0, None, 0.0, None, None)] * odd_docs.count()


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, small_dir):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = list(map(normalise, load_table(small_dir, "benchmark")["text"].to_pylist()))
    rows = load_table(small_dir, "documents").to_pylist()
    text_by_id = {row["doc_id"]: normalise(row["text"]) for row in rows}
    expected_ids = {
        doc_id
        for doc_id, text in text_by_id.items()
        if any(item in text for item in items)
    }
    contaminated_df = benchmark_contamination(spark, small_dir).filter("contaminated")
    assert {row.doc_id for row in contaminated_df.collect()} == expected_ids != set()
