"""DuckDB reference queries for the pseudo-label jobs that do not use random sampling."""

from pricewright.plans.evaluation_sql import SCORES_BY_FOLD

PSEUDO_SELECT_BY_SPREAD = f"""
WITH blends AS (
    SELECT sample_id, sum(score * if(learner = 'a', 0.05, 0.95)) AS blend
    FROM ({SCORES_BY_FOLD}) SEMI JOIN test_products USING (sample_id)
    GROUP BY sample_id, fold HAVING count(*) = 2
)
SELECT sample_id, avg(blend) AS label, stddev_pop(blend) AS spread
FROM blends GROUP BY sample_id HAVING count(*) = 5
QUALIFY row_number() OVER (ORDER BY round(spread, 9), sample_id)
        <= (SELECT count(*) // 5 FROM test_products)
"""
