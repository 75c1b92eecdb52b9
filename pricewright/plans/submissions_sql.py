"""DuckDB reference queries for the submission jobs."""

from pricewright.plans.evaluation_sql import BLEND_WEIGHT_SEARCH, FOLD_AVERAGE
from pricewright.plans.inputs_sql import CATALOGS, ID_HASH, IS_PRICED

SUBMISSION_WRITE = f"""
SELECT sample_id,
       greatest(0, exp(coalesce(w * pred_a + (1 - w) * pred_b, pred_a, pred_b, usual, 0)) - 1)
           AS price
FROM (SELECT *, (SELECT weight_a FROM ({BLEND_WEIGHT_SEARCH}) WHERE is_best) AS w,
             (SELECT avg(ln(1 + price)) FROM train_products WHERE {IS_PRICED}) AS usual
      FROM ({FOLD_AVERAGE}))
"""

PREDICTION_STATS = f"""
SELECT *, printf('$%.2f', amount) AS shown
FROM (SELECT unnest(['min', 'mean', 'median', 'max']) AS statistic,
             unnest([min(price), avg(price), median(price), max(price)]) AS amount
      FROM ({SUBMISSION_WRITE}))
"""

SUBMISSION_CHECK = f"""
WITH expected AS (
    SELECT submission_id, sample_id
    FROM submissions s JOIN ({CATALOGS}) c ON c.dataset = if(s.dataset = 'train', 'train', 'test')
), findings AS (
    SELECT submission_id, 'line' AS kind FROM submission_lines
    UNION ALL
    SELECT submission_id, 'missing'
    FROM expected ANTI JOIN submission_lines USING (submission_id, sample_id)
    UNION ALL
    SELECT submission_id, 'unexpected'
    FROM submission_lines ANTI JOIN expected USING (submission_id, sample_id)
    UNION ALL
    SELECT submission_id, 'repeated'
    FROM submission_lines GROUP BY submission_id, sample_id HAVING count(sample_id) > 1
    UNION ALL
    SELECT submission_id, 'bad_price' FROM submission_lines WHERE NOT {IS_PRICED}
)
SELECT submission_id, count(*) FILTER (kind = 'line') AS n_lines,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'unexpected') AS n_unexpected,
       count(*) FILTER (kind = 'repeated') AS n_repeated,
       count(*) FILTER (kind = 'bad_price') AS n_bad_price,
       count(kind) = n_lines AS accepted
FROM submissions LEFT JOIN findings USING (submission_id)
GROUP BY submission_id
"""

LEADERBOARD_SCORE = f"""
WITH errors AS (
    SELECT submission_id, {ID_HASH} % 3 = 0 AS is_public,
           200 * abs(offer.price - truth.price) / (offer.price + truth.price) AS error
    FROM submission_lines offer JOIN (FROM train_products WHERE {IS_PRICED}) truth USING (sample_id)
), scores AS (
    SELECT submission_id, team, sent_at,
           avg(error) FILTER (is_public) AS public_smape, avg(error) AS final_smape
    FROM submissions
    JOIN ({SUBMISSION_CHECK}) USING (submission_id)
    LEFT JOIN errors USING (submission_id)
    WHERE dataset = 'train' AND accepted
    GROUP BY ALL
)
SELECT submission_id, team, public_smape, final_smape,
       row_number() OVER (ORDER BY round(public_smape, 6), sent_at, submission_id)::INTEGER
           AS public_rank,
       row_number() OVER (ORDER BY round(final_smape, 6), sent_at, submission_id)::INTEGER
           AS final_rank
FROM scores
"""
