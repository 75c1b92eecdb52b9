"""DuckDB reference queries that compute the exact results of image jobs that decode no pixels."""

from pricewright.plans.inputs_sql import CATALOGS

IMAGE_LISTING = r"""
SELECT dataset, sample_id, max(file_path) AS file_path, count(*) AS n_files
FROM (SELECT file_path, split_part(file_path, '/', 1) AS dataset,
             try_cast(regexp_extract(
                 file_path, '^(?:train|test)/([+-]?\d+)\.(?i:jpg|jpeg|png|gif|bmp|webp)$', 1
             ) AS BIGINT) AS sample_id
      FROM image_files)
WHERE sample_id IS NOT NULL
GROUP BY dataset, sample_id
"""

IMAGE_COVERAGE = f"""
SELECT dataset, count(sample_id) AS n_products, count(file_path) AS n_with_image,
       100 * n_with_image / nullif(n_products, 0) AS coverage_percent
FROM (VALUES ('train'), ('test')) datasets(dataset)
LEFT JOIN ({CATALOGS}) USING (dataset)
LEFT JOIN ({IMAGE_LISTING}) USING (dataset, sample_id)
GROUP BY dataset
"""
