"""DuckDB reference queries that compute the exact results of the evaluation jobs."""

from pricewright.plans.catalog_sql import BRAND_EXTRACT, CATALOG_PARSE
from pricewright.plans.inputs_sql import CATALOGS, IS_PRICED, smape_expr

_IS_USABLE = (
    "coalesce(learner IN ('a', 'b') AND fold BETWEEN 0 AND 4 AND isfinite(pred), false)"
)

DEFAULT_BLEND = "(0.05 * pred_a + 0.95 * pred_b)"


def _build_latest_scores_query(keys: str) -> str:
    return f"""
SELECT sample_id, learner, fold, pred::DOUBLE AS score FROM model_scores
WHERE {_IS_USABLE}
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY scored_at DESC, pred DESC, fold DESC) = 1
"""


SCORES_BY_FOLD = _build_latest_scores_query("sample_id, learner, fold")

OOF_ALIGN = f"""
WITH latest AS ({_build_latest_scores_query("sample_id, learner")})
SELECT sample_id, a.fold, price, ln(1 + price) AS label, a.score AS pred_a, b.score AS pred_b
FROM train_products JOIN latest a USING (sample_id) JOIN latest b USING (sample_id)
WHERE a.learner = 'a' AND b.learner = 'b' AND {IS_PRICED}
"""

FOLD_AVERAGE = f"""
SELECT sample_id,
       avg(score) FILTER (learner = 'a') AS pred_a, avg(score) FILTER (learner = 'b') AS pred_b,
       (count(*) FILTER (learner = 'a'))::INTEGER AS folds_a,
       (count(*) FILTER (learner = 'b'))::INTEGER AS folds_b
FROM test_products LEFT JOIN ({SCORES_BY_FOLD}) USING (sample_id)
GROUP BY sample_id
"""

SCORE_COMPLETENESS_CHECK = f"""
WITH tallies AS (
    SELECT dataset, learner, sample_id, if(dataset = 'train', 1, 5) AS expected,
           count(fold) AS scores, count(fold) FILTER (NOT {_IS_USABLE}) AS unusable,
           count(DISTINCT fold) FILTER ({_IS_USABLE}) AS folds
    FROM (VALUES ('train', 'a'), ('train', 'b'), ('test', 'a'), ('test', 'b')) k(dataset, learner)
    LEFT JOIN ({CATALOGS}) USING (dataset)
    LEFT JOIN model_scores USING (sample_id, learner)
    GROUP BY ALL
)
SELECT dataset, learner, count(sample_id) AS n_products,
       sum(scores)::BIGINT AS n_scores, sum(unusable)::BIGINT AS n_unusable,
       count(sample_id) FILTER (folds = 0) AS n_unscored,
       count(*) FILTER (folds > 0 AND folds < expected) AS n_short,
       count(*) FILTER (folds = expected) AS n_complete,
       count(*) FILTER (folds > expected) AS n_excess
FROM tallies GROUP BY dataset, learner
"""


def _build_unpivot_query(blend_expr: str) -> str:
    return f"""
SELECT fold, price, unnest(['a', 'b', 'blend']) AS model, unnest([pred_a, pred_b, {blend_expr}]) AS pred
FROM ({OOF_ALIGN})
"""


SMAPE_BY_FOLD = f"""
SELECT fold, model, count(*) AS n_rows, {smape_expr("pred")} AS smape
FROM ({_build_unpivot_query("0.7 * pred_a + 0.3 * pred_b")}) GROUP BY fold, model
"""

CV_SUMMARY = f"""
SELECT model, count(*)::INTEGER AS n_folds, avg(smape) AS mean_smape,
       stddev_pop(smape) AS std_smape, min(smape) AS min_smape, max(smape) AS max_smape
FROM ({SMAPE_BY_FOLD}) GROUP BY model
"""

REGRESSION_METRICS = f"""
SELECT model, count(price) AS n_rows, {smape_expr("pred")} AS smape,
       avg(abs(exp(pred) - 1 - price)) AS mae, sqrt(avg((exp(pred) - 1 - price) ^ 2)) AS rmse,
       CASE WHEN min(price) < max(price) THEN 1 - rmse ^ 2 / var_pop(price) END AS r2
FROM (VALUES ('a'), ('b'), ('blend')) models(model)
LEFT JOIN ({_build_unpivot_query(DEFAULT_BLEND)}) USING (model)
GROUP BY model
"""

BLEND_WEIGHT_SEARCH = f"""
WITH scores AS (
    SELECT step, {smape_expr("step / 20 * pred_a + (1 - step / 20) * pred_b")} AS smape
    FROM (SELECT *, unnest(range(21)) AS step FROM ({OOF_ALIGN})) GROUP BY step
)
SELECT step::INTEGER AS step, step / 20 AS weight_a, smape,
       row_number() OVER (ORDER BY coalesce(round(smape, 9), abs(step - 10)), step) = 1 AS is_best
FROM range(21) steps(step) LEFT JOIN scores USING (step)
"""

STACKED_BLEND = f"""
WITH aligned AS ({OOF_ALIGN}), moments AS (
    SELECT left_out AS fold, avg(pred_a) AS a, avg(pred_b) AS b, avg(label) AS y,
           var_pop(pred_a) AS aa, var_pop(pred_b) AS bb, covar_pop(pred_a, pred_b) AS ab,
           covar_pop(pred_a, label) AS ya, covar_pop(pred_b, label) AS yb,
           CASE WHEN aa * bb - ab * ab > 1e-13 * aa * bb THEN aa * bb - ab * ab END AS determinant
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS left_out FROM aligned) copies
    WHERE copies.fold <> left_out GROUP BY left_out
), stacks AS (
    SELECT fold, (ya * bb - yb * ab) / determinant AS coef_a,
           (yb * aa - ya * ab) / determinant AS coef_b, y - coef_a * a - coef_b * b AS intercept
    FROM moments
)
SELECT fold, count(*) AS n_rows, intercept, coef_a, coef_b,
       {smape_expr("intercept + coef_a * pred_a + coef_b * pred_b")} AS smape
FROM aligned LEFT JOIN stacks USING (fold) GROUP BY fold, intercept, coef_a, coef_b
"""

PRICE_RANGE_REPORT = f"""
SELECT price_range, count(price) AS n_rows, {smape_expr(DEFAULT_BLEND)} AS smape
FROM (VALUES ('0-10', 0, 10), ('10-20', 10, 20), ('20-50', 20, 50), ('50-100', 50, 100),
             ('100+', 100, 'infinity'::DOUBLE)) ranges(price_range, low, high)
LEFT JOIN ({OOF_ALIGN}) ON price >= low AND price < high
GROUP BY price_range
"""

_OOF_BRAND_JOIN = f"FROM ({OOF_ALIGN}) JOIN ({BRAND_EXTRACT}) USING (sample_id) WHERE dataset = 'train'"

TOP_BRAND_REPORT = f"""
SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand)::INTEGER AS brand_rank,
       count(*) AS n_rows, avg(price) AS mean_price, {smape_expr(DEFAULT_BLEND)} AS smape
FROM ({_OOF_BRAND_JOIN}) WHERE brand IS NOT NULL
GROUP BY brand QUALIFY brand_rank <= 10
"""

RARE_BRAND_ERROR_REPORT = f"""
SELECT CASE WHEN support = 0 THEN 'new' WHEN support < 10 THEN 'rare' ELSE 'known' END
           AS brand_group,
       count(*) AS n_rows, count(DISTINCT brand) AS n_brands, {smape_expr(DEFAULT_BLEND)} AS smape
FROM (SELECT *, count(brand) OVER (PARTITION BY brand)
                - count(brand) OVER (PARTITION BY brand, fold) AS support
      FROM ({_OOF_BRAND_JOIN}))
GROUP BY brand_group
"""

PRICE_INTERVALS = f"""
WITH units AS MATERIALIZED (SELECT dataset, sample_id, unit FROM ({CATALOG_PARSE})),
residuals AS (
    SELECT unit, label - {DEFAULT_BLEND} AS residual
    FROM ({OOF_ALIGN}) JOIN units USING (sample_id) WHERE dataset = 'train'
), by_unit AS (
    SELECT unit, quantile_cont(residual, [0.1, 0.9]) AS own
    FROM residuals GROUP BY unit HAVING count(*) >= 30
), blended AS (
    SELECT sample_id, {DEFAULT_BLEND} AS pred, own,
           coalesce(own, (SELECT quantile_cont(residual, [0.1, 0.9]) FROM residuals)) AS ends
    FROM ({FOLD_AVERAGE}) JOIN units USING (sample_id) LEFT JOIN by_unit USING (unit)
    WHERE dataset = 'test' AND pred IS NOT NULL
)
SELECT sample_id, greatest(0, exp(pred) - 1) AS price,
       CASE WHEN ends IS NOT NULL THEN greatest(0, exp(pred + ends[1]) - 1) END AS price_low,
       CASE WHEN ends IS NOT NULL THEN greatest(0, exp(pred + ends[2]) - 1) END AS price_high,
       if(own IS NULL, 'global', 'unit') AS source
FROM blended
"""

SUSPECT_PRICE_REPORT = f"""
WITH residuals AS (
    SELECT *, label - {DEFAULT_BLEND} AS residual,
           quantile_cont(residual, 0.25) OVER () AS low,
           quantile_cont(residual, 0.75) OVER () AS high
    FROM ({OOF_ALIGN})
)
SELECT sample_id, price, greatest(0, exp({DEFAULT_BLEND}) - 1) AS expected_price, residual,
       if(residual > high, 'too_high', 'too_low') AS finding
FROM residuals WHERE greatest(residual - high, low - residual) > 3 * (high - low)
"""
