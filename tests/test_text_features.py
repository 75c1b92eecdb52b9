"""Tests for text SVD (checked against NumPy), approximate counts and sentence embeddings."""

from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pricewright.operators.text.components import TextModel
from pricewright.operators.text.sentence_models import WORD_VECTOR_SETTINGS, WordVectors
from pricewright.plans.categories import category_cardinality_approx
from pricewright.plans.inputs import (
    read_parsed_for_text,
    summarize_per_dataset,
    load_term_rules,
)
from pricewright.plans.text import (
    ngram_counts,
    sentence_embed,
    svd_explained_variance,
    term_price_effects,
    text_svd_features,
    tfidf_train_weights,
    tfidf_vocabulary,
    word_vector_embed,
)
from pricewright.settings import DEFAULT_TEXT_SETTINGS
from pricewright.sources.outputs import Output, get_current_path
from pricewright.sources.tables import create_small_dataframe
from tests.support.comparing import index_by_key, to_dicts
from tests.support.odd_tables import make_catalog_content
from tests.support.onnx_models import build_token_lookup_model
from tests.support.tables import read_train_prices, write_tables
from tests.support.term_weights import dense_weights


def write_catalog(data_dir, *names):
    products = [
        (sample_id, make_catalog_content(name), None, 1.0)
        for sample_id, name in enumerate(names)
    ]
    return write_tables(
        data_dir, train_products=products, test_products=[], stop_words=[]
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_components_approximate_exact_svd(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    components_df = text_svd_features(spark, data_dir, output_dir=str(tmp_path))
    model = TextModel.load(spark, get_current_path(spark, f"{tmp_path}/text_model"))
    weights = dense_weights(data_dir)
    rows_by_key = index_by_key(components_df, "dataset", "sample_id")
    for dataset, weights_pdf in weights.items():
        projected = np.array(
            [
                rows_by_key[dataset, sample_id]["components"]
                for sample_id in weights_pdf.index
            ]
        )
        np.testing.assert_allclose(
            projected, weights_pdf.to_numpy() @ model.directions, atol=1e-9
        )

    train = weights["train"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(train @ train.T)
    exact_singular_values = np.sqrt(eigenvalues.clip(0))[::-1][: min(300, *train.shape)]
    norms = np.linalg.norm(train @ model.directions, axis=0)
    np.testing.assert_allclose(model.singular_values, norms, atol=1e-5)
    np.testing.assert_allclose(norms, exact_singular_values, rtol=0.08, atol=1e-3)
    assert 0.96 <= (norms**2).sum() / (exact_singular_values**2).sum() <= 1 + 1e-6

    basis = model.directions[:, norms > 1e-3].astype(float)
    np.testing.assert_allclose(basis.T @ basis, np.eye(basis.shape[1]), atol=1e-6)
    expected_ratio = (
        eigenvectors[:, ::-1][:, : len(exact_singular_values)] * exact_singular_values
    ).var(axis=0).sum() / train.var(axis=0).sum()
    report = Output.at(spark, str(tmp_path)).load_report("text_model")
    assert report["explained_variance"] == pytest.approx(expected_ratio, rel=0.04)


def test_svd_recovers_small_singular_values_with_many_duplicate_texts(spark, tmp_path):
    rare_texts = [f"rare{i} other{i}" for i in range(20)] * 2
    data_dir = write_catalog(tmp_path, *["plain green tea"] * 20_000, *rare_texts)
    result = svd_explained_variance(spark, data_dir).toPandas().sort_values("component")
    expected = [20_000**0.5] + [2**0.5] * 20 + [0] * 45
    np.testing.assert_allclose(result.singular_value, expected, atol=1e-3)
    assert result.cumulative_ratio.iloc[-1] == pytest.approx(1)


def test_identical_texts_have_zero_explained_variance(spark, tmp_path):
    rows = to_dicts(
        svd_explained_variance(spark, write_catalog(tmp_path, *["green tea"] * 4))
    )
    assert [row["variance_ratio"] for row in rows] == [0, 0, 0]


def test_empty_vocabulary_yields_no_components(spark, tmp_path):
    rows = to_dicts(text_svd_features(spark, write_catalog(tmp_path, "one", "two")))
    assert [row["components"] for row in rows] == [[], []]


def test_missing_stop_words_table_defaults_to_english(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_products=[(1, make_catalog_content("Tea for the road"))]
    )
    terms = {row.term for row in ngram_counts(spark, data_dir).collect()}
    assert terms == {"tea", "road", "tea road"}


def test_max_terms_keeps_most_frequent_and_breaks_ties_lexicographically(
    spark, tmp_path
):
    data_dir = write_catalog(tmp_path, "zz zz éé bb once", "zz éé bb")
    vocabulary_df = tfidf_vocabulary(
        spark, data_dir, text=replace(DEFAULT_TEXT_SETTINGS, max_terms=2, max_words=1)
    )
    assert sorted(map(tuple, vocabulary_df.collect())) == [
        ("bb", 0, 2, 2, 1.0),
        ("zz", 1, 2, 3, 1.0),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_approx_cardinalities_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    products = read_parsed_for_text(spark, data_dir).toPandas()
    terms = summarize_per_dataset(
        spark,
        data_dir,
        load_term_rules(spark, data_dir, DEFAULT_TEXT_SETTINGS).frequencies,
    ).toPandas()
    estimates = index_by_key(
        category_cardinality_approx(spark, data_dir), "dataset", "feature"
    )
    assert len(estimates) == 12
    for (dataset, feature), row in estimates.items():
        source = terms if feature == "term" else products
        exact_count = source[(source.dataset == dataset) | (dataset == "all")][
            feature
        ].nunique()
        assert row["n_distinct"] == pytest.approx(exact_count, rel=0.03)


def test_words_with_same_context_have_similar_embeddings(spark):
    drinks = [f"hot {drink} brewed daily" for drink in ("tea", "coffee")]
    tools = [f"steel {tool} forged well" for tool in ("hammer", "chisel")]
    texts_df = create_small_dataframe(
        spark, zip((drinks + tools) * 3), "full_text string"
    )
    model = WordVectors.fit(texts_df, (), replace(WORD_VECTOR_SETTINGS, components=8))
    words_df = create_small_dataframe(
        spark, zip(["tea", "coffee", "hammer", "unseen", None]), "full_text string"
    )
    embeddings = {
        row.full_text: np.array(row.embedding)
        for row in model.transform(words_df).collect()
    }
    assert embeddings["tea"] @ embeddings["coffee"] == pytest.approx(1)
    assert embeddings["tea"] @ embeddings["hammer"] == pytest.approx(0, abs=1e-3)
    assert not embeddings["unseen"].any() and not embeddings[None].any()


def test_svd_logs_when_not_converged(spark, tiny_dir, monkeypatch, caplog):
    monkeypatch.setattr("pricewright.operators.text.decomposition._MOST_PASSES", 1)
    monkeypatch.setattr("pricewright.operators.text.decomposition._SETTLED_GAIN", 0.0)
    svd_explained_variance(
        spark, tiny_dir, text=replace(DEFAULT_TEXT_SETTINGS, components=20)
    )
    assert "still growing after 1 passes" in caplog.text


def test_term_effects_minimize_ridge_loss(spark, tiny_dir, empty_dir):
    result = term_price_effects(spark, tiny_dir).toPandas().sort_values("effect_rank")
    prices = read_train_prices(tiny_dir)
    weights = tfidf_train_weights(spark, tiny_dir).toPandas()
    matrix = weights.pivot(index="sample_id", columns="term", values="weight")
    matrix = (
        matrix.reindex(index=list(prices), columns=result.term).fillna(0).to_numpy()
    )
    labels = np.log1p(list(prices.values()))
    centred = matrix - matrix.mean(axis=0)
    target = labels - labels.mean()
    min_loss = target @ np.linalg.solve(
        centred @ centred.T + np.eye(len(labels)), target
    )

    (intercept,), effects = result.intercept.unique(), result.effect.to_numpy()
    loss = np.square(intercept + matrix @ effects - labels).sum() + effects @ effects
    assert (
        loss == pytest.approx(min_loss, rel=1e-3)
        and result.effect.is_monotonic_decreasing
    )
    assert result.n_products.tolist() == np.count_nonzero(matrix, axis=0).tolist()
    assert term_price_effects(spark, empty_dir).isEmpty()


def test_every_product_gets_a_sentence_embedding(spark, odd_dir):
    rows_by_key = index_by_key(
        word_vector_embed(spark, odd_dir), "dataset", "sample_id"
    )
    assert len(rows_by_key) == read_parsed_for_text(spark, odd_dir).count()
    norms = np.linalg.norm([row["embedding"] for row in rows_by_key.values()], axis=1)
    assert set(norms.round(6)) == {0, 1}


def test_pretrained_model_embeds_long_text_without_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "tea": 1, "cup": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_token_lookup_model(np.eye(3)))
    data_dir = write_catalog(tmp_path, "tea " * 600 + "cup " * 800, "Cup", "")
    rows_by_key = index_by_key(
        sentence_embed(spark, data_dir, model_dir=str(tmp_path)), "sample_id"
    )
    embeddings = [rows_by_key[sample_id]["embedding"] for sample_id in range(3)]
    np.testing.assert_allclose(embeddings, [[0, 0.6, 0.8], [0, 0, 1], [0, 0, 0]])
