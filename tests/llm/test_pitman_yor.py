"""Tests for the table-count sampler against exact distributions and the model against token counts."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm.integer_codec import decode, encode
from pricewright.llm.pitman_yor import PitmanYorModel, SamplingConfig
from pricewright.llm.queries import language_model_scores
from pricewright.llm.seating import PitmanYorParams, TableSampler
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import load_table

END_TOKEN = None
SHORT_CHAIN = SamplingConfig(burn_in=0, samples=2, cell_bytes=80_000)


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_base_metrics(text, counts):
    """Return the expected n_tokens, n_known and base_score for a text."""
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    base_score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return np.array([len(tokens), sum(token in counts for token in tokens), base_score])


def log_stirling_numbers(customers, discount):
    """Return the log generalised Stirling numbers, log S(customers, t), for t = 1..customers."""
    log_values = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        existing_table_terms = log_values + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_values = np.logaddexp(
            [*existing_table_terms, -np.inf], [-np.inf, *log_values]
        )
    return log_values[1:]


def kolmogorov_distance(samples, log_weights):
    """Return the Kolmogorov distance between sampled table counts and their exact distribution."""
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    return np.abs(
        np.cumsum(np.bincount(samples - 1, minlength=len(pmf)) / len(samples) - pmf)
    ).max()


@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))),
    st.booleans(),
)
def test_integer_codec_round_trip(lists, sort_values):
    lists = [sorted(values) if sort_values else values for values in lists]
    assert [
        array.tolist()
        for array in decode(encode(*(np.array(values, int) for values in lists)))
    ] == lists


@pytest.mark.parametrize("customers", [1, 2, 7, 40, 512, 3_000])
@pytest.mark.parametrize("pull", [0.01, 3.0, 900.0])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    rng, n_samples = np.random.default_rng(0), 8_000
    samples = TableSampler(0.8).draw(
        np.full(n_samples, customers), np.full(n_samples, pull), rng
    )
    log_weights = log_stirling_numbers(customers, 0.8) + np.arange(
        customers
    ) * math.log(pull)
    assert kolmogorov_distance(samples, log_weights) < 0.025


def test_gibbs_sampler_converges_to_table_count_posterior():
    params = PitmanYorParams(0.5, 2.0)
    rng = np.random.default_rng(0)
    n_chains = 10_000
    sampler = TableSampler(0.5)
    table_counts = np.ones(n_chains, int)
    for _ in range(12):
        new_table_weights = params.draw_openness(table_counts, rng) * 0.7
        table_counts = sampler.draw(np.full(n_chains, 30), new_table_weights, rng)
    log_table_weights = np.cumsum(np.log((2.0 + 0.5 * np.arange(30)) * 0.7))
    assert (
        kolmogorov_distance(
            table_counts, log_stirling_numbers(30, 0.5) + log_table_weights
        )
        < 0.02
    )


def test_deterministic_seating_matches_closed_form_probabilities(spark):
    # No token repeats, so every table has exactly one customer at both levels of the hierarchy.
    train_tokens = tokenize("a b c d e f")
    sampling = SamplingConfig(
        PitmanYorParams(0.5, 2.0), PitmanYorParams(0.25, 1.0), 0, 2, cell_bytes=2
    )
    model = PitmanYorModel.fit(documents(spark, [(1, "A b\tc d\ne f")]), sampling)
    assert model.side == 3

    def compute_probability(context, word):
        unigram_prob = ((word in train_tokens) * 0.75 + (1 + 0.25 * 7) / 8) / (1 + 7)
        is_known_bigram = (context, word) in pairwise([END_TOKEN, *train_tokens])
        return (
            (is_known_bigram * 0.5 + 2.5 * unigram_prob) / 3
            if context in train_tokens
            else unigram_prob
        )

    rows = list(enumerate(["a b c", "f a new b", "", "new new f"]))
    actual = model.score(documents(spark, rows)).orderBy("doc_id").toPandas()
    token_probs = [
        [compute_probability(*pair) for pair in pairwise([END_TOKEN, *tokenize(text)])]
        for _, text in rows
    ]
    assert actual.score.tolist() == pytest.approx(
        [np.log10(probs).sum() for probs in token_probs]
    )
    perplexities = [np.prod(probs) ** (-1 / len(probs)) for probs in token_probs]
    assert actual.perplexity.tolist() == pytest.approx(perplexities)


def test_edge_case_scores_are_independent_of_partitioning(odd_docs, monkeypatch):
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokenize(text))
    model = PitmanYorModel.fit(odd_docs, SHORT_CHAIN)
    assert model.totals[:2] == (len(counts), counts.total()) and model.side == 3
    actual_by_id = {row.doc_id: row for row in model.score(odd_docs).collect()}
    assert actual_by_id.keys() == dict(EDGE_CASE_ROWS).keys()
    for doc_id, row in actual_by_id.items():
        expected = sum(
            compute_base_metrics(text, counts)
            for input_id, text in EDGE_CASE_ROWS
            if input_id == doc_id
        )
        assert row[1:4] == pytest.approx(expected) and row.score < 0

    # The grid is three cells wide, so routing each bigram to its cell now takes two shuffles.
    monkeypatch.setattr("pricewright.llm.bigram_grid._REGIONS_ACROSS", 2)
    monkeypatch.setattr("pricewright.llm.bigram_grid._RUN_BIGRAMS", 20)
    refitted = PitmanYorModel.fit(odd_docs.coalesce(1), SHORT_CHAIN)
    small_cell_model = replace(
        refitted, sampling=replace(SHORT_CHAIN, cell_bytes=8_000)
    )
    repartitioned_scores = dict(
        small_cell_model.score(odd_docs).select("doc_id", "score").collect()
    )
    assert repartitioned_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in actual_by_id.items()}
    )


def test_untrained_model_treats_all_tokens_as_unknown(spark, no_docs):
    model = PitmanYorModel.fit(no_docs, SHORT_CHAIN)
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(no_docs).isEmpty()


def test_model_learns_word_order(spark):
    sentences = [generate_text(seed, 12) for seed in range(5)]
    model = PitmanYorModel.fit(documents(spark, enumerate(sentences * 30)), SHORT_CHAIN)
    rows = enumerate([sentences[0], " ".join(reversed(sentences[0].split()))])
    original_row, reversed_row = (
        model.score(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 4 and reversed_row.perplexity > 40


def test_save_load_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n % 7, 30, "ab")) for n in range(20)])
    model = PitmanYorModel.fit(docs_df, replace(SHORT_CHAIN, cell_bytes=2_000))
    model.save(spark, str(tmp_path))
    loaded = PitmanYorModel.load(spark, str(tmp_path))
    assert (loaded.side, loaded.totals, loaded.sampling) == (
        2,
        model.totals,
        model.sampling,
    )
    before, after = (
        m.score(docs_df).select("doc_id", "score").collect() for m in (model, loaded)
    )
    assert dict(after) == pytest.approx(dict(before))


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    table = load_table(small_dir, "documents").sort_by("doc_id")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    texts = table["text"].to_pylist()
    train_texts = (
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    actual = language_model_scores(spark, small_dir).toPandas().sort_values("doc_id")
    assert actual.held_out.tolist() == held_out and set(actual.train_tokens) == {
        counts.total()
    }
    expected = [compute_base_metrics(text, counts) for text in texts]
    np.testing.assert_allclose(
        actual[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-9
    )
    held_out_totals = actual[actual.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2
