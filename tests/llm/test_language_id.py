"""Tests for language identification on held-out texts, including closely related languages."""

import pytest

from pricewright.llm.language_id import LanguageIdentifier
from pricewright.llm.queries import language_predictions
from tests.llm.support import documents, to_sorted_tuples, generate_text
from tests.support.tables import load_table

# Synthetic languages. The first three share all syllables but one.
SHARED_SYLLABLES = ["sk", "en", "or", "til", "ha", "ve", "ri", "de"]
SYLLABLES = {
    "da": [*SHARED_SYLLABLES, "øj"],
    "nb": [*SHARED_SYLLABLES, "øy"],
    "sv": [*SHARED_SYLLABLES, "öj"],
    "it": ["zi", "one", "gli", "tto", "la", "ra"],
    "made up": ["xq", "uu", "wz", "ka"],
}


def generate_labelled_docs(first_seed, docs_per_language, n_words):
    seeds = range(first_seed, first_seed + docs_per_language * len(SYLLABLES))
    languages = list(SYLLABLES) * docs_per_language
    return [
        (n, generate_text(n, n_words, SYLLABLES[lang]), lang)
        for n, lang in zip(seeds, languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "da"), (2, "12 34", "digits"), (3, "no label", None)]
    return LanguageIdentifier.fit(
        documents(spark, generate_labelled_docs(0, 60, 40) + invalid_rows),
        sample_size=200,
    )


def test_distinguishes_related_languages_within_a_family(identifier):
    families = [
        (family.languages, family.pair_weights.shape[1])
        for family in identifier.families
    ]
    assert families == [(["da", "nb", "sv"], 3), (["it"], 0), (["made up"], 0)]
    held_out = generate_labelled_docs(1_000, 40, 25)
    assert (
        sum(identifier.identify(text)[0] == lang for _, text, lang in held_out) >= 198
    )


def test_confidence_is_lower_for_ambiguous_text_and_unknown_languages(identifier):
    _, unambiguous_score = identifier.identify(
        generate_text(7_000, 60, SYLLABLES["nb"])
    )
    _, ambiguous_score = identifier.identify(generate_text(7_000, 60, SHARED_SYLLABLES))
    _, unknown_score = identifier.identify("这是另一种文字写成的句子")
    assert unknown_score < 0.5 and ambiguous_score < 0.8 < unambiguous_score <= 1


def test_scores_all_edge_case_rows_and_leaves_retained_rows_unchanged(
    identifier, odd_docs
):
    predictions_df = identifier.transform(odd_docs)
    assert predictions_df.columns == [*odd_docs.columns, "lang_pred"]
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES and 0 < row.score <= 1) == has_letter
        assert ((row.lang_pred, row.score) == ("und", 0)) != has_letter
    with_letters_df = odd_docs.where(odd_docs.text.rlike("[a-z]"))
    assert to_sorted_tuples(
        identifier.keep_identified(odd_docs, 0)
    ) == to_sorted_tuples(with_letters_df)


def test_untrained_model_predicts_und_and_monolingual_model_predicts_its_language(
    spark, no_docs
):
    untrained = LanguageIdentifier.fit(no_docs)
    assert (
        untrained.identify("some words") == ("und", 0)
        and untrained.transform(no_docs).isEmpty()
    )
    monolingual = LanguageIdentifier.fit(documents(spark, [(1, "word", "en")] * 3))
    assert monolingual.identify("autre chose") == ("en", 1)


def test_save_load_preserves_predictions_and_overwrites_previous_model(
    spark, identifier, no_docs, tmp_path
):
    texts = [text for _, text, _ in generate_labelled_docs(2_000, 2, 10)] + ["字句 til"]
    for saved in (identifier, LanguageIdentifier.fit(no_docs)):
        saved.save(spark, str(tmp_path))
        loaded = LanguageIdentifier.load(spark, str(tmp_path))
        assert list(map(loaded.identify, texts)) == list(map(saved.identify, texts))


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    ground_truth = load_table(small_dir, "documents").to_pandas()
    predictions = (
        language_predictions(spark, small_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(ground_truth)
        and 0.25 < len(held_out) / len(predictions) < 0.4
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
