"""DuckDB reference queries for the text jobs."""

from pricewright.plans.catalog_sql import CATALOG_PARSE

_TERM_COUNT_CTES = rf"""
tokens AS (
    SELECT dataset, sample_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(full_text, '[\pL\pN_][\pL\pN_]+') AS found
          FROM ({CATALOG_PARSE}))
), phrases AS (
    SELECT dataset, sample_id, token AS one,
           token || ' ' || lead(token) OVER onward AS two,
           token || ' ' || lead(token) OVER onward || ' ' || lead(token, 2) OVER onward AS three
    FROM tokens
    WHERE token NOT IN (SELECT word FROM stop_words)
    WINDOW onward AS (PARTITION BY dataset, sample_id ORDER BY place)
), counts AS MATERIALIZED (
    SELECT dataset, sample_id, term, n_words, count(*) AS tf
    FROM (SELECT *, unnest([one, two, three]) AS term, unnest([1, 2, 3]) AS n_words FROM phrases)
    WHERE term IS NOT NULL
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS doc_count, sum(tf)::BIGINT AS total_count,
           ln((1 + (SELECT count(*) FROM train_products)) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE dataset = 'train'
    GROUP BY term HAVING count(*) >= 2
    ORDER BY total_count DESC, term LIMIT 30000
)"""


def _build_tfidf_query(dataset: str) -> str:
    return f"""
WITH {_TERM_COUNT_CTES}
SELECT sample_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY sample_id)) AS weight
FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
WHERE dataset = '{dataset}'
"""


NGRAM_COUNTS = f"WITH {_TERM_COUNT_CTES} SELECT * EXCLUDE (dataset) FROM counts WHERE dataset = 'train'"

TFIDF_VOCABULARY = f"""
WITH {_TERM_COUNT_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
       doc_count, total_count, idf
FROM vocabulary
"""

TFIDF_TRAIN_WEIGHTS = _build_tfidf_query("train")

TFIDF_TEST_WEIGHTS = _build_tfidf_query("test")

VOCABULARY_COVERAGE = f"""
WITH {_TERM_COUNT_CTES}
SELECT dataset, n_words, sum(tf)::BIGINT AS n_occurrences,
       sum(if(idf IS NULL, 0, tf))::BIGINT AS n_covered,
       count(DISTINCT term) AS n_terms,
       count(DISTINCT term) FILTER (idf IS NOT NULL) AS n_terms_covered,
       n_covered / n_occurrences AS covered_share
FROM counts LEFT JOIN vocabulary USING (term)
GROUP BY dataset, n_words
"""
