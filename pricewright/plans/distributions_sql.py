"""DuckDB reference queries that compute the exact results of the distribution jobs."""

from pricewright.operators.catalog import parsing
from pricewright.plans.catalog_sql import NUMERIC_FEATURES
from pricewright.plans.inputs_sql import IS_PRICED

PRICE_DISTRIBUTION = f"""
WITH amounts AS (
    SELECT *, avg(amount) OVER (PARTITION BY measure) AS mean
    FROM (SELECT unnest(['price', 'label']) AS measure, unnest([price, ln(1 + price)]) AS amount
          FROM train_products WHERE {IS_PRICED})
)
SELECT measure, count(amount) AS n_rows,
       (SELECT count(*) FROM train_products WHERE NOT {IS_PRICED}) AS n_unusable,
       min(amount) AS min_value,
       quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75,
       max(amount) AS max_value, avg(amount) AS mean_value, stddev_pop(amount) AS std_dev,
       CASE WHEN min_value < max_value THEN avg((amount - mean) ^ 3) / std_dev ^ 3 END AS skewness
FROM (VALUES ('price'), ('label')) measures(measure) LEFT JOIN amounts USING (measure)
GROUP BY measure
"""


def _robust_scale_expr(name: str) -> str:
    def quantile(probability: float) -> str:
        return f"(SELECT quantile_cont({name}, {probability}) FROM numbers WHERE dataset = 'train')"

    divisor = f"coalesce(nullif({quantile(0.75)} - {quantile(0.25)}, 0), 1)"
    return f"({name} - {quantile(0.5)}) / {divisor} AS {name}"


ROBUST_SCALE = f"""
WITH numbers AS MATERIALIZED ({NUMERIC_FEATURES})
SELECT dataset, sample_id, {", ".join(map(_robust_scale_expr, parsing.NUMERIC_FEATURES))}
FROM numbers
"""

TRAIN_TEST_DRIFT = f"""
WITH amounts AS (
    SELECT dataset, unnest({list(parsing.NUMERIC_FEATURES)}) AS feature,
           unnest([{", ".join(parsing.NUMERIC_FEATURES)}]) AS amount
    FROM ({NUMERIC_FEATURES})
), shares AS (
    SELECT *,
        count_if(dataset = 'train') OVER so_far / nullif(count_if(dataset = 'train') OVER whole, 0)
        - count_if(dataset = 'test') OVER so_far / nullif(count_if(dataset = 'test') OVER whole, 0)
        AS gap
    FROM amounts
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, avg(amount) FILTER (dataset = 'train') AS train_mean,
       avg(amount) FILTER (dataset = 'test') AS test_mean, max(abs(gap)) AS max_gap
FROM unnest({list(parsing.NUMERIC_FEATURES)}) features(feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""
