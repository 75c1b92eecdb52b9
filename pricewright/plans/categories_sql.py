"""DuckDB reference queries for the category jobs."""

from pricewright.plans.catalog_sql import BRAND_EXTRACT, CATALOG_PARSE
from pricewright.plans.inputs_sql import CATALOGS, ID_HASH, IS_PRICED, smape_expr

_CATEGORY_VALUES_CTE = f"""
cells AS MATERIALIZED (
    SELECT dataset, sample_id, price, ({ID_HASH} % 5)::INTEGER AS fold,
           CASE WHEN {IS_PRICED} THEN ln(1 + price) END AS label,
           unnest(['brand', 'unit']) AS feature, unnest([brand, unit]) AS category
    FROM ({CATALOGS})
    JOIN ({CATALOG_PARSE}) USING (dataset, sample_id)
    JOIN ({BRAND_EXTRACT}) USING (dataset, sample_id)
)"""

# Fit six encodings: one per held-out fold, plus one on all labelled products (left_out = -1).
_ENCODING_CTES = f"""{_CATEGORY_VALUES_CTE},
seen AS (
    SELECT * FROM (SELECT *, unnest(range(-1, 5)) AS left_out FROM cells WHERE label IS NOT NULL)
    WHERE fold <> left_out
), overall AS (
    SELECT left_out, avg(label) AS global_mean FROM seen GROUP BY left_out
), fits AS (
    SELECT left_out, feature, category, count(*) AS n_rows, avg(label) AS mean_label, global_mean,
           (sum(label) + 10 * global_mean) / (count(*) + 10) AS encoding
    FROM seen JOIN overall USING (left_out)
    WHERE category IS NOT NULL
    GROUP BY left_out, feature, category, global_mean
), encoded AS MATERIALIZED (
    SELECT copies.*, encoding AS own, coalesce(encoding, overall.global_mean) AS enc
    FROM (SELECT *, unnest(range(-1, 5)) AS left_out FROM cells) copies
    LEFT JOIN fits USING (left_out, feature, category)
    LEFT JOIN overall USING (left_out)
)"""

_ENCODING_COLUMNS = """
avg(enc) FILTER (feature = 'brand') AS brand_enc, avg(enc) FILTER (feature = 'unit') AS unit_enc
"""

CATEGORY_CARDINALITY = f"""
WITH {_CATEGORY_VALUES_CTE}, counts AS (
    SELECT feature, count_if(dataset = 'train') AS train, count_if(dataset = 'test') AS test
    FROM cells WHERE category IS NOT NULL GROUP BY feature, category
)
SELECT feature, count(*) FILTER (train > 0) AS n_train, count(*) FILTER (test > 0) AS n_test,
       count(*) FILTER (train = 1) AS n_single, count(*) FILTER (train = 0) AS n_unseen,
       coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS n_unseen_rows
FROM (VALUES ('brand'), ('unit')) features(feature) LEFT JOIN counts USING (feature)
GROUP BY feature
"""

TARGET_ENCODING_FIT = (
    f"WITH {_ENCODING_CTES} SELECT * EXCLUDE (left_out) FROM fits WHERE left_out = -1"
)

TARGET_ENCODING_APPLY = f"""
WITH {_ENCODING_CTES}
SELECT dataset, sample_id, {_ENCODING_COLUMNS} FROM encoded WHERE left_out = -1 GROUP BY ALL
"""

TARGET_ENCODING_OUT_OF_FOLD = f"""
WITH {_ENCODING_CTES}
SELECT sample_id, fold, {_ENCODING_COLUMNS}
FROM encoded WHERE left_out = fold AND label IS NOT NULL GROUP BY ALL
"""

TARGET_ENCODING_HIERARCHICAL = f"""
WITH {_ENCODING_CTES}
SELECT sample_id, if(own IS NULL, 'global', feature) AS source, enc AS encoding
FROM encoded
WHERE left_out = -1 AND dataset = 'test'
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY own IS NULL, feature) = 1
"""

ENCODING_LEAK_REPORT = f"""
WITH {_ENCODING_CTES}
SELECT feature, count(*) FILTER (left_out = -1) AS n_rows,
       {smape_expr("enc")} FILTER (left_out = -1) AS smape_in_sample,
       {smape_expr("enc")} FILTER (left_out = fold) AS smape_out_of_fold,
       smape_out_of_fold - smape_in_sample AS optimism
FROM (VALUES ('brand'), ('unit')) features(feature)
LEFT JOIN (SELECT * FROM encoded WHERE label IS NOT NULL) USING (feature)
GROUP BY feature
"""

ENCODING_SMOOTHING_SEARCH = f"""
WITH {_ENCODING_CTES}, tried AS (
    SELECT feature, price, n_rows, mean_label, overall.global_mean,
           unnest([0, 1, 2, 5, 10, 20, 50, 100])::DOUBLE AS smoothing
    FROM (SELECT *, fold AS left_out FROM cells WHERE label IS NOT NULL)
    LEFT JOIN fits USING (left_out, feature, category)
    LEFT JOIN overall USING (left_out)
), predicted AS (
    SELECT *, global_mean + coalesce((mean_label - global_mean) * n_rows / (n_rows + smoothing), 0)
              AS pred
    FROM tried
)
SELECT feature, smoothing, {smape_expr("pred")} AS smape,
       row_number() OVER (PARTITION BY feature ORDER BY round(smape, 9), smoothing) = 1 AS is_best
FROM predicted GROUP BY feature, smoothing
"""

ONEHOT_CAPPED = f"""
WITH {_CATEGORY_VALUES_CTE}, filled AS (
    SELECT dataset, sample_id, feature, coalesce(category, 'unknown') AS category FROM cells
), ranked AS (
    SELECT feature, category, if(feature = 'unit', 50, 100) AS cap,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category DESC) AS place
    FROM filled WHERE dataset = 'train' GROUP BY feature, category
), slots AS (
    SELECT *, least(row_number() OVER (PARTITION BY feature ORDER BY place >= cap, category), cap)
              - 1 AS slot
    FROM ranked
)
SELECT dataset, sample_id,
       max(slot::INTEGER) FILTER (feature = 'unit') AS unit_slot,
       max(slot::INTEGER) FILTER (feature = 'brand') AS brand_slot,
       (SELECT count(DISTINCT slot) FROM slots WHERE feature = 'unit')::INTEGER AS unit_width,
       (SELECT count(DISTINCT slot) FROM slots WHERE feature = 'brand')::INTEGER AS brand_width
FROM filled LEFT JOIN slots USING (feature, category)
GROUP BY dataset, sample_id
"""

ENCODING_BASELINE_RUN = f"""
WITH {_ENCODING_CTES}, learners AS (
    SELECT dataset, sample_id, price, {_ENCODING_COLUMNS}
    FROM encoded
    WHERE if(dataset = 'test', left_out >= 0, left_out = fold AND label IS NOT NULL)
    GROUP BY ALL
), best AS (
    SELECT weight_a, {smape_expr("weight_a * brand_enc + (1 - weight_a) * unit_enc")} AS cv_smape
    FROM (SELECT *, unnest(range(21)) / 20 AS weight_a FROM learners WHERE dataset = 'train')
    GROUP BY weight_a ORDER BY round(cv_smape, 9), weight_a LIMIT 1
)
SELECT sample_id, greatest(0, exp(weight_a * brand_enc + (1 - weight_a) * unit_enc) - 1) AS price,
       weight_a, cv_smape
FROM learners JOIN best ON dataset = 'test' AND cv_smape IS NOT NULL
"""
