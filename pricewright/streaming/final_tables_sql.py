"""DuckDB SQL for the expected contents of the streaming tables once all input is processed."""

from pricewright.plans.catalog_sql import build_brand_query, build_parse_query
from pricewright.plans.categories_sql import TARGET_ENCODING_FIT
from pricewright.plans.deliveries_sql import LATEST_RECORDS
from pricewright.plans.evaluation_sql import FOLD_AVERAGE, DEFAULT_BLEND
from pricewright.plans.inputs_sql import IS_PRICED, smape_expr

STREAM_CATALOG_UPSERT = f"""
WITH latest AS MATERIALIZED ({LATEST_RECORDS}), fields AS ({build_parse_query("FROM latest")})
SELECT dataset, sample_id, file_id, item_name, brand, unit, value, image_link, price
FROM latest
JOIN fields USING (dataset, sample_id)
JOIN ({build_brand_query("FROM fields")}) USING (dataset, sample_id)
"""

STREAM_TARGET_ENCODING = (
    f"SELECT feature, category, n_rows, encoding FROM ({TARGET_ENCODING_FIT})"
)

STREAM_FOLD_AVERAGE = f"""
SELECT sample_id, pred_a, pred_b, greatest(0, exp({DEFAULT_BLEND}) - 1) AS price
FROM ({FOLD_AVERAGE}) WHERE folds_a + folds_b = 10
"""

STREAM_SMAPE_MONITOR = f"""
SELECT scored_at::DATE AS score_date, learner, count(*) AS n_scores,
       {smape_expr("pred::DOUBLE")} AS smape
FROM (SELECT DISTINCT * FROM model_scores) JOIN train_products USING (sample_id)
WHERE learner IN ('a', 'b') AND isfinite(pred) AND {IS_PRICED}
GROUP BY ALL
"""

STREAM_FETCH_FAILURES = """
SELECT lower(regexp_extract(image_link, '://([^/]*)', 1)) AS host,
       replied_at::DATE AS reply_date, hour(replied_at)::INTEGER AS reply_hour,
       count(*) AS n_replies,
       count(*) FILTER (status = 200 AND octet_length(body) > 0) AS n_ok,
       count(*) FILTER (status IN (429, 503)) AS n_throttled,
       n_replies - n_ok - n_throttled AS n_failed
FROM (SELECT DISTINCT * FROM host_replies)
GROUP BY host, reply_date, reply_hour
"""
