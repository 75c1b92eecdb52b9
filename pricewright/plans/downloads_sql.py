"""DuckDB reference queries that compute the exact results of the download jobs."""

from pricewright.plans.inputs_sql import CATALOGS

_REQUIRED_FILES_QUERY = f"""
SELECT regexp_extract(image_link, '([^/]+)/*$', 1) AS file_name, min(image_link) AS image_link,
       count(DISTINCT image_link) AS n_links, count(*) AS n_products
FROM ({CATALOGS})
GROUP BY 1
HAVING file_name <> ''
"""

IMAGE_FETCH_MANIFEST = f"""
SELECT * FROM ({_REQUIRED_FILES_QUERY})
WHERE 'downloads/' || file_name NOT IN (SELECT file_path FROM image_files)
"""

IMAGE_DOWNLOAD_RUN = f"""
WITH successes AS (
    SELECT image_link, attempt, octet_length(body) AS size
    FROM host_replies
    WHERE status = 200 AND octet_length(body) > 0 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY image_link ORDER BY attempt, body DESC) = 1
)
SELECT file_name, image_link,
       CASE WHEN file_path IS NOT NULL THEN 'present'
            WHEN attempt IS NOT NULL THEN 'fetched' ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'present' THEN 0 ELSE coalesce(attempt, 3) END AS attempts,
       CASE WHEN outcome = 'fetched' THEN size END AS n_bytes
FROM ({_REQUIRED_FILES_QUERY})
LEFT JOIN successes USING (image_link)
LEFT JOIN image_files ON file_path = 'downloads/' || file_name
"""
