"""DuckDB reference queries for `plans.ingestion`."""

from policyloom.plans.dataset_sql import (
    BRONZE_CTE,
    LANDED_FILES_CTE,
    LANDED_DOCUMENTS_CTE,
    LATEST_DELIVERIES_CTE,
    REFRESH_TIMESTAMP,
)

BRONZE_INGEST = f"""
WITH {LANDED_DOCUMENTS_CTE}
SELECT file_name, source_file, path, category, content, record_id, content_hash, 'dev' AS environment,
       {REFRESH_TIMESTAMP} AS ingested_at, DATE '2025-03-15' AS ingestion_date
FROM landed"""

LANDING_FILE_VALIDATION = f"""
WITH {LANDED_FILES_CTE},
gaps AS (
    SELECT file_name,
           list_filter(['content', 'path', 'source_file'], lambda name: NOT list_contains(json_keys(object), name))
               AS lacking
    FROM objects),
counts AS (
    SELECT file_name, count(*) AS documents, count(*) FILTER (len(lacking) > 0) AS incomplete,
           array_to_string(list_sort(list_distinct(flatten(list(lacking)))), ',') AS missing
    FROM gaps GROUP BY file_name)
SELECT file_name,
       CASE WHEN NOT is_sound THEN 'malformed' WHEN documents IS NULL THEN 'empty'
            WHEN incomplete > 0 THEN 'incomplete' ELSE 'ok' END AS status,
       coalesce(documents, 0) AS documents, coalesce(incomplete, 0) AS incomplete_documents,
       coalesce(missing, '') AS missing_fields
FROM files LEFT JOIN counts USING (file_name)"""

LANDING_SCHEMA_INFERENCE = f"""
WITH RECURSIVE {LANDED_FILES_CTE},
members AS (
    SELECT file_name, landed_at, m.key AS field_path, m.value, m.type FROM objects, json_each(object) m
    UNION ALL
    SELECT file_name, landed_at, field_path || '.' || m.key, m.value, m.type
    FROM members parent, json_each(parent.value) m WHERE parent.type = 'OBJECT'),
census AS (
    SELECT field_path,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS occurrences, count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at
    FROM members GROUP BY ALL)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_path) > 1 AS conflicting FROM census"""

LATEST_DOCUMENT_VERSIONS = f"""
WITH {LATEST_DELIVERIES_CTE}
SELECT record_id, content_hash, source_file, path, category, content, source_path, ingested_at, deliveries, versions
FROM latest
JOIN (SELECT record_id, count(*) AS deliveries, count(DISTINCT content_hash) AS versions FROM bronze GROUP BY ALL)
USING (record_id)"""

RECORD_ID_COLLISIONS = f"""
WITH {BRONZE_CTE}
SELECT record_id, source_file, path, count(*) OVER (PARTITION BY record_id) AS identities, count(*) AS deliveries,
       count(DISTINCT content_hash) AS versions, max(ingested_at) AS last_ingested_at
FROM bronze GROUP BY record_id, source_file, path
QUALIFY identities > 1 OR (source_file IS NULL AND path IS NULL)"""

LATE_DELIVERY_REGRESSIONS = f"""
WITH {BRONZE_CTE},
winning AS (
    SELECT DISTINCT ON (record_id) * FROM bronze
    ORDER BY ingested_at DESC, source_path DESC, content_hash DESC, revised_at DESC NULLS LAST),
newest AS (
    SELECT DISTINCT ON (record_id) * FROM bronze WHERE revised_at IS NOT NULL
    ORDER BY revised_at DESC, content_hash DESC)
SELECT record_id, w.content_hash AS winning_hash, w.revised_at AS winning_revised_at,
       n.content_hash AS newest_hash, n.revised_at AS newest_revised_at,
       (epoch_us(n.revised_at) - epoch_us(w.revised_at)) // 1000000 AS seconds_behind
FROM winning w JOIN newest n USING (record_id)
WHERE w.revised_at < n.revised_at AND w.content_hash <> n.content_hash"""
