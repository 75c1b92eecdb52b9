"""Tests for detecting and redacting PII and quasi-identifiers. All personal data here is synthetic."""

import hashlib
import re
import time
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pricewright.llm.entities import EntityFinder
from pricewright.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from pricewright.llm.queries import personal_data
from pricewright.llm.sanitisation import DisclosureRule, sanitise, with_sanitised_text
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import load_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ ()é01",
    "b@c.d",
    "1.2.3",
    "256",
    "0004",
    "4111111111111111",
    "+1 555 0100",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return {
        "email": lambda: True,
        "ip": lambda: max(map(int, value.split("."))) <= 255,
        "card": lambda: 13 <= len(digits) <= 19
        and sum(d // 10 + d for d in luhn_terms) % 10 == 0,
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def reference_identifiers(text):
    matches = (
        (kind, match)
        for kind in IDENTIFIER_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 +4111111111111111")
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_scans_long_words_and_numbers_in_linear_time():
    start_time = time.process_time()
    assert find_identifiers("a" * 300_000 + " +" + "1" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 5


def test_quasi_identifiers_are_generalised_or_removed(spark):
    background_rows = [
        (n, f"Please write to Marble Street, {generate_text(n, 9)}") for n in range(100)
    ]
    pii_rows = [
        (100, "Please write to Marchetti Xylo at m@example.org. Thank Marchetti."),
        (101, "M@example.org belongs to xylo marchetti"),
        (102, "Solo Quill, 192.0.2.7"),
        (103, "Solo Quill, 192.0.2.7"),
        (104, "Marchetti has no address here"),
    ]
    actual = (
        sanitise(documents(spark, background_rows + pii_rows))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.sanitised == row.text and row.spans == [] for row in actual[:100])
    assert [row.sanitised for row in actual[100:]] == [
        # "at", "Thank" and "belongs" are removed too: here they only occur with the email address.
        "Please write to Mar* [REMOVED] [REMOVED] [EMAIL]. [REMOVED] Mar*.",
        "[EMAIL] [REMOVED] to [REMOVED] mar*",
        "[REMOVED] [REMOVED], [IP]",
        "[REMOVED] [REMOVED], [IP]",
        "Marchetti has no address here",
    ]
    removed_spans = [("removed", 14, 21), ("removed", 25, 29)]
    assert actual[101].spans == [
        ("email", 0, 13),
        ("generalised", 30, 39),
        *removed_spans,
    ]


@pytest.mark.parametrize("rule", [DisclosureRule(), DisclosureRule(filter_bits=0)])
def test_quasi_identifier_is_redacted_regardless_of_distance_from_entity(spark, rule):
    filler = "and so on " * 20
    background_rows = [(n, f"{filler} Marble {n}") for n in range(100)]
    pii_rows = [
        (100, "Marchetti m@example.org"),
        (101, "m@example.org Marchetti"),
        (102, f"Marchetti {filler} m@example.org"),
        (103, f"Marchetti {filler} other@example.org"),
    ]
    sanitised_df = sanitise(documents(spark, background_rows + pii_rows), rule).filter(
        "doc_id >= 102"
    )
    assert dict(sanitised_df.select("doc_id", "sanitised").collect()) == {
        102: f"Mar* {filler} [EMAIL]",
        103: f"Mar* {filler} [EMAIL]",
    }


def test_term_never_near_its_entity_is_redacted_only_in_documents_with_that_entity(
    spark,
):
    filler = "and so on " * 20
    background_rows = [(n, f"{filler} Marble {n}") for n in range(100)]
    entity_rows = [
        (100 + n, f"Marchetti {filler * n} m@example.org") for n in range(1, 7)
    ]
    unrelated_rows = [(107, "Marchetti other@example.org")]
    sanitised_df = sanitise(
        documents(spark, background_rows + entity_rows + unrelated_rows)
    ).filter("doc_id > 100")
    assert dict(sanitised_df.select("doc_id", "sanitised").collect()) == {
        **{100 + n: f"Mar* {filler * n} [EMAIL]" for n in range(1, 7)},
        107: "Marchetti [EMAIL]",
    }


@pytest.mark.parametrize(
    "rule, expected",
    [(DisclosureRule(), "Mar*"), (DisclosureRule(support=2), "Marchetti")],
)
def test_one_distinct_text_triggers_redaction_unless_min_support_is_raised(
    spark, rule, expected
):
    rows = [
        *((n, f"Marble {n}") for n in range(100)),
        *[(100, "Marchetti m@example.org")] * 2,
    ]
    sanitised_df = sanitise(documents(spark, rows), rule).filter("doc_id = 100")
    assert [row.sanitised for row in sanitised_df.collect()] == [
        f"{expected} [EMAIL]"
    ] * 2


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", []),
        ("Adamant lovelace", []),
        ("🙂 ADA-Quill, ada", ["ADA-Quill", "ada"]),
        ("Ada Quill Fever", ["Ada Quill"]),
        ("字句 ada@example.org", ["ada@example.org", "字句", "ada"]),
    ],
)
def test_names_use_leftmost_longest_whole_term_matching(text, expected):
    finder = EntityFinder(["Ada", "Ada Quill", "quill fever", "字句", "ada", "", "?!"])
    assert [text[start:end] for _, start, end in finder.find(text)] == expected


def test_protected_name_and_its_quasi_identifiers_are_redacted(spark):
    background_rows = [
        (n, f"Anyone takes Zorro for {generate_text(n, 9)}") for n in range(100)
    ]
    pii_rows = [
        (100, "Anyone takes Zorbitol for marsh fever"),
        (101, "MARSH-FEVER: zorbitol, 192.0.2.7"),
        (102, None),
    ]
    rule = DisclosureRule(names=("Marsh Fever",))
    sanitised_df = sanitise(documents(spark, background_rows + pii_rows), rule).filter(
        "size(spans) > 0"
    )
    assert dict(sanitised_df.select("doc_id", "sanitised").collect()) == {
        100: "Anyone takes Zor* for [PROTECTED]",
        101: "[PROTECTED]: zor*, [IP]",
    }


def test_edge_case_rows_change_only_if_they_contain_identifiers(
    spark, odd_docs, as_on_a_cluster
):
    def union_with_edge_cases(*extra_rows):
        return odd_docs.union(with_conflicting_columns(documents(spark, extra_rows)))

    long_text = generate_text(9, 70_000)
    input_df = union_with_edge_cases(
        (None, "🙂 +4222222222222 é"), (6, f"{long_text} a@example.org")
    )
    word_sets = [
        set(re.findall(r"[^\W_]+", (row.text or "").lower()))
        for row in input_df.collect()
    ]
    word_doc_freq = Counter(word for doc_words in word_sets for word in doc_words)
    stem_doc_freq = Counter(
        stem for doc_words in word_sets for stem in {word[:3] for word in doc_words}
    )

    def sanitise_word(word):
        # For an entity in one of N documents, the threshold simplifies to n(t) ** 3 <= N.
        if word_doc_freq[word] ** 3 > len(word_sets):
            return word
        has_safe_stem = len(word) > 3 and stem_doc_freq[word[:3]] ** 3 > len(word_sets)
        return f"{word[:3]}*" if has_safe_stem else "[REMOVED]"

    sanitised_text = " ".join(map(sanitise_word, long_text.split()))
    expected_df = union_with_edge_cases(
        (None, "🙂 [PHONE] [REMOVED]"), (6, f"{sanitised_text} [EMAIL]")
    )
    assert to_sorted_tuples(with_sanitised_text(input_df)) == to_sorted_tuples(
        expected_df
    )


def test_job_counts_and_digests_match_reference(spark, small_dir):
    actual_by_id = {
        row.doc_id: row for row in personal_data(spark, small_dir).collect()
    }
    for row in load_table(small_dir, "documents").to_pylist():
        spans, actual = reference_identifiers(row["text"] or ""), actual_by_id.pop(
            row["doc_id"]
        )
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        assert list(actual[1:6]) == [
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        ]
        assert actual.spans.startswith(serialised_spans) and bool(actual.spans) == bool(
            spans
        )
    assert not actual_by_id
