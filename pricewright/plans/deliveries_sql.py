"""DuckDB reference queries for the delivery jobs."""

from pricewright.plans.inputs_sql import CATALOGS

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?[^,\n]*"

_RECORDS_QUERY = rf"""
WITH records AS (
    SELECT file_id, dataset, exported_at, unnest(regexp_extract_all(
        regexp_replace(csv_text, '^[^\n]*\n?', ''), '({_FIELD_PATTERN}?(?:,{_FIELD_PATTERN}?)*)(?:\r?\n|$)', 1
    )) AS record
    FROM catalog_files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record, ',({_FIELD_PATTERN})', 1),
        lambda field: nullif(replace(regexp_extract(field, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                             || regexp_replace(field, '^{_QUOTED_FIELD_PATTERN}', ''), '')) AS fields
    FROM records
    WHERE record <> ''
)
SELECT file_id, dataset, exported_at,
       CASE WHEN regexp_full_match(fields[1], '[+-]?\d+')
            THEN try_cast(fields[1] AS BIGINT) END AS sample_id,
       fields[2] AS catalog_content,
       fields[3] AS image_link,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(fields[4] AS DOUBLE) END AS price,
       CASE WHEN len(fields) <> if(dataset = 'train', 4, 3) THEN 'field_count'
            WHEN sample_id IS NULL THEN 'bad_id'
            WHEN fields[4] IS NOT NULL AND NOT coalesce(isfinite(price), false) THEN 'bad_price'
       END AS reason
FROM split
"""

LATEST_RECORDS = f"""
SELECT * FROM ({_RECORDS_QUERY})
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, sample_id
    ORDER BY exported_at DESC, file_id DESC, price DESC NULLS LAST,
             catalog_content DESC NULLS LAST, image_link DESC NULLS LAST) = 1
"""

CATALOG_CSV_INGEST = f"""
SELECT file_id, dataset, sample_id, catalog_content, image_link, price
FROM ({_RECORDS_QUERY})
WHERE reason IS NULL
"""

CATALOG_INGEST_AUDIT = f"""
SELECT f.file_id, f.dataset,
       count(r.file_id) AS n_records,
       count(r.file_id) FILTER (reason IS NULL) AS n_accepted,
       count(DISTINCT sample_id) FILTER (reason IS NULL) AS n_products,
       count(*) FILTER (reason = 'field_count') AS n_field_count,
       count(*) FILTER (reason = 'bad_id') AS n_bad_id,
       count(*) FILTER (reason = 'bad_price') AS n_bad_price
FROM catalog_files f LEFT JOIN ({_RECORDS_QUERY}) r ON r.file_id = f.file_id
GROUP BY f.file_id, f.dataset
"""

CATALOG_UPSERT = f"""
SELECT dataset, sample_id,
       if(file_id IS NULL, was.catalog_content, sent.catalog_content) AS catalog_content,
       if(file_id IS NULL, was.image_link, sent.image_link) AS image_link,
       if(file_id IS NULL, was.price, sent.price) AS price,
       CASE WHEN was.sample_id IS NULL THEN 'inserted'
            WHEN file_id IS NULL THEN 'unchanged'
            WHEN was.catalog_content IS DISTINCT FROM sent.catalog_content
              OR was.image_link IS DISTINCT FROM sent.image_link
              OR was.price IS DISTINCT FROM sent.price THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       file_id
FROM ({CATALOGS}) was FULL JOIN ({LATEST_RECORDS}) sent USING (dataset, sample_id)
WHERE dataset IN ('train', 'test')
"""
