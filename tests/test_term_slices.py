"""Tests that n-grams are generated in slices with a bounded token count."""

from pricewright.operators.text import terms
from pricewright.operators.text.tfidf import Vocabulary
from pricewright.settings import DEFAULT_TEXT_SETTINGS
from pricewright.sources.tables import create_small_dataframe


def test_long_texts_are_processed_in_slices_without_dropping_terms(spark):
    class TokenLimitedTermRules(terms.TermRules):
        def find(self, token_lists):
            if len(token_lists.flatten()) > 200_000:
                raise MemoryError
            return super().find(token_lists)

    texts = [(None,), *[("green tea " * 10_000,)] * 20, ("",)]
    parsed_df = create_small_dataframe(spark, texts, "full_text string").coalesce(1)
    rules = TokenLimitedTermRules((), DEFAULT_TEXT_SETTINGS.max_words)
    vocabulary = Vocabulary.of(rules.frequencies(parsed_df), rules, len(texts))
    counts_per_doc = dict.fromkeys(["green", "tea", "green tea"], 10_000)
    counts_per_doc |= dict.fromkeys(
        ["tea green", "green tea green", "tea green tea"], 9_999
    )
    entries = vocabulary.entries.to_pylist()
    actual = {
        entry["term"]: (entry["doc_count"], entry["total_count"]) for entry in entries
    }
    assert actual == {term: (20, 20 * count) for term, count in counts_per_doc.items()}
    expected_bag = b"".join(
        bytes([index]) * counts_per_doc[term]
        for index, term in enumerate(sorted(counts_per_doc))
    )
    bags = [bytes(bag) for (bag,) in parsed_df.select(vocabulary.term_bag).collect()]
    assert bags == [b"", *[expected_bag] * 20, b""]
