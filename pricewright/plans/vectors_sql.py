"""DuckDB reference queries for the image vector jobs."""

from pricewright.plans.inputs_sql import CATALOGS

_VECTOR_CTES = f"""
products AS (
    SELECT dataset, sample_id, embedding::DOUBLE[] AS supplied,
           (image_vectors.sample_id IS NOT NULL)::INTEGER AS has_image,
           coalesce(len(embedding) = 64
                    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64, false) AS usable
    FROM ({CATALOGS}) LEFT JOIN image_vectors USING (sample_id)
), marked AS (
    SELECT *, row_number() OVER by_id <= 500 AND count_if(usable) OVER by_id <= 100 AS sampled
    FROM products
    WINDOW by_id AS (PARTITION BY dataset ORDER BY sample_id)
), elements AS (
    SELECT dataset, sampled, unnest(range(64)) AS dim, unnest(supplied) AS x
    FROM marked WHERE usable
), means AS (
    SELECT dataset, dim::INTEGER AS dim,
           coalesce(avg(x) FILTER (sampled), 0) AS sample_mean,
           count(*) FILTER (sampled) AS n_sample,
           coalesce(avg(x), 0) AS full_mean, count(x) AS n_usable
    FROM (SELECT dataset, unnest(range(64)) AS dim FROM (VALUES ('train'), ('test')) d(dataset))
    LEFT JOIN elements USING (dataset, dim)
    GROUP BY ALL
)"""

FALLBACK_VECTOR = f"WITH {_VECTOR_CTES} SELECT * FROM means"

VECTOR_IMPUTE = f"""
WITH {_VECTOR_CTES}
SELECT dataset, sample_id, if(usable, supplied, mean) AS embedding, NOT usable AS imputed, has_image
FROM products
JOIN (SELECT dataset, list(full_mean ORDER BY dim) AS mean FROM means GROUP BY ALL) USING (dataset)
"""
