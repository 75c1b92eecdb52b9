"""DuckDB reference queries for the catalog jobs."""

from pricewright.plans.images_sql import IMAGE_LISTING
from pricewright.plans.inputs_sql import CATALOGS, IS_PRICED

_WHITESPACE_CHARS = r"\t\n\x0B\f\r\x{85}\p{Z}"


def _fields(label: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(catalog_content, '{label}([^\n]*)\n', 1),
        lambda field: regexp_replace(field, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g'))"""


def build_parse_query(products_query: str) -> str:
    """Build a query that parses the catalog fields of the rows from ``products_query``."""
    return rf"""
WITH found AS (
    SELECT dataset, sample_id, catalog_content IS NOT NULL AS has_content,
           {_fields("Item Name: ")}[1] AS first_name,
           {_fields(r"Bullet Point \p{Nd}+: ")} AS bullets,
           {_fields("Unit: ")}[1] AS first_unit,
           {_fields("Value: ")}[1] AS written
    FROM ({products_query})
), numbered AS (
    SELECT *, try_cast(
        CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN written
             ELSE regexp_extract(written, '\d+\.?\d*') END AS DOUBLE) AS number
    FROM found
)
SELECT dataset, sample_id,
       CASE WHEN has_content THEN coalesce(first_name, '') END AS item_name,
       CASE WHEN has_content THEN coalesce(array_to_string(bullets, ' '), '') END AS bullet_points,
       len(bullets)::INTEGER AS num_bullets,
       lower(item_name || ' ' || bullet_points) AS full_text,
       CASE WHEN has_content THEN coalesce(first_unit, 'unknown') END AS unit,
       CASE WHEN isfinite(number) THEN number END AS value
FROM numbered
"""


def build_brand_query(parse_query: str) -> str:
    """Build a query that extracts the brands of the parsed products from ``parse_query``."""
    return f"""
SELECT dataset, sample_id,
       CASE WHEN length(item_name) < 3 THEN 'unknown' ELSE words[1][:20] END AS brand,
       CASE WHEN length(item_name) < 3 THEN 'unknown'
            WHEN words[1] IN ('the', 'a', 'an') AND len(words) > 1 THEN words[2][:20]
            ELSE words[1][:20] END AS brand_no_article
FROM (SELECT *, regexp_extract_all(lower(item_name), '[^{_WHITESPACE_CHARS}]+') AS words
      FROM ({parse_query}))
"""


CATALOG_PARSE = build_parse_query(CATALOGS)

BRAND_EXTRACT = build_brand_query(CATALOG_PARSE)

NUMERIC_FEATURES = rf"""
SELECT dataset, sample_id,
       coalesce(p.value, 0) AS value,
       coalesce(length(full_text), 0)::INTEGER AS text_length,
       coalesce(len(words), 0)::INTEGER AS word_count,
       coalesce(p.num_bullets, 0) AS num_bullets,
       (p.value IS NOT NULL)::INTEGER AS has_value,
       coalesce(list_avg(list_transform(words, lambda word: length(word))), 0) AS avg_word_length,
       coalesce(regexp_matches(full_text, '\p{{Nd}}'), false)::INTEGER AS has_numbers,
       coalesce(p.value, 0) * has_value AS value_x_has_value,
       word_count / (text_length + 1) AS text_density
FROM (SELECT *, regexp_extract_all(full_text, '[^{_WHITESPACE_CHARS}]+') AS words FROM ({CATALOG_PARSE})) p
"""

CATALOG_FIELD_COVERAGE = f"""
SELECT dataset,
       count(sample_id) AS n_products,
       count(sample_id) FILTER (catalog_content IS NULL) AS n_null_content,
       count(*) FILTER (item_name = '') AS n_no_name,
       count(*) FILTER (num_bullets = 0) AS n_no_bullets,
       count(catalog_content) FILTER (value IS NULL) AS n_no_value,
       count(*) FILTER (unit IN ('unknown', '')) AS n_no_unit,
       count(sample_id) FILTER (coalesce(image_link, '') = '') AS n_no_link
FROM (VALUES ('train'), ('test')) datasets(dataset)
LEFT JOIN ({CATALOGS}) USING (dataset)
LEFT JOIN ({CATALOG_PARSE}) USING (dataset, sample_id)
GROUP BY dataset
"""

CATALOG_PREPARE = f"""
SELECT dataset, sample_id, catalog_content, image_link, file_path AS local_path,
       (file_path IS NOT NULL)::INTEGER AS has_image, price, ln(1 + price) AS label
FROM ({CATALOGS}) LEFT JOIN ({IMAGE_LISTING}) USING (dataset, sample_id)
WHERE dataset = 'test' OR (file_path IS NOT NULL AND {IS_PRICED})
"""
