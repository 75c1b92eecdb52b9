"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from pricewright.llm.components import connected_components
from pricewright.llm.hamming_trie import find_close_pairs
from pricewright.llm.queries import near_duplicates
from pricewright.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_cluster,
)
from pricewright.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, to_sorted_tuples
from tests.support.tables import load_table


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    members = list(
        zip(
            (doc_id for doc_id, _ in rows),
            fingerprints,
            reference_connected_components(fingerprints),
        )
    )
    members_with_id = sorted(
        (member for member in members if member[0] is not None), reverse=True
    )
    min_id_by_label = {label: doc_id for doc_id, _, label in members_with_id}
    return to_sorted_tuples(
        (doc_id, f"{fp:016x}", min_id_by_label.get(label))
        for doc_id, fp, label in members
    )


def generate_clustered_fingerprints(seed):
    """Generate isolated fingerprints, a long chain of neighbours and one dense cluster."""
    rng = random.Random(seed)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1, 2**63]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [flip_bits(fingerprints[0], rng.randrange(6)) for _ in range(500)]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 3, 7])
def test_trie_finds_each_pair_within_hamming_distance_once(monkeypatch, budget):
    monkeypatch.setattr("pricewright.llm.hamming_trie._PAIRS_AT_ONCE", 500)
    values = generate_clustered_fingerprints(budget)
    expected = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= budget, 1)
    )
    actual = [
        pair
        for batch in find_close_pairs(values, budget)
        for pair in np.transpose(batch).tolist()
    ]
    assert sorted(actual) == expected.tolist()


def test_repartitioning_oversized_subtree_preserves_clusters(spark):
    values = generate_clustered_fingerprints(9)
    signed = values.view(np.int64)
    labels = reference_connected_components(values)
    fingerprints_df = create_small_dataframe(
        spark, enumerate(signed.tolist()), "doc_id bigint, fingerprint bigint"
    )
    actual = with_cluster(fingerprints_df, subtree_size=200).orderBy("doc_id").collect()
    assert [row.cluster for row in actual] == [
        signed[labels == label].min() for label in labels
    ]


def test_connected_components_handles_paths_and_high_degree_nodes(
    spark, as_on_a_cluster
):
    edges = [(5, 9), (9, 2), (2, 7), (3, 3), *((999, leaf) for leaf in range(100, 200))]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert sorted(components_df.collect()) == [
        *((node, 2) for node in (5, 7, 9)),
        *((node, 100) for node in (*range(101, 200), 999)),
    ]


def test_edge_case_rows_are_assigned_to_expected_groups(odd_docs):
    assert to_sorted_tuples(near_duplicate_groups(odd_docs)) == expected_groups(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, as_on_a_cluster):
    retained_rows = {EDGE_CASE_ROWS[i] for i in (0, 1, 4, 5, 7, 8, 10, 11)}
    expected = {row for row in odd_docs.collect() if row[:2] in retained_rows}
    assert to_sorted_tuples(drop_near_duplicates(odd_docs)) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    table = load_table(small_dir, "documents")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert to_sorted_tuples(near_duplicates(spark, small_dir)) == expected_groups(rows)
