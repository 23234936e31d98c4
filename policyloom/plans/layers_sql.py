"""DuckDB reference queries for `plans.layers`."""

from policyloom.plans.dataset_sql import (
    BRONZE_CTE,
    CHUNK_COLUMNS,
    LANDED_DOCUMENTS_CTE,
    LATEST_DELIVERIES_CTE,
    LIVE_CHUNKS_CTE,
    MERGE_TIMESTAMP,
    REFRESH_TIMESTAMP,
    SEARCHABLE_CTE,
    chunk_deliveries_sql,
    gold_worklist_sql,
    hash_embedding_sql,
    latest_deliveries_sql,
    live_chunks_sql,
    silver_merge_sql,
    usable,
)

REFRESH_FIRST_RUN = f"""
WITH {LANDED_DOCUMENTS_CTE},
ingested AS (SELECT *, {REFRESH_TIMESTAMP} AS ingested_at FROM landed),
latest AS {latest_deliveries_sql("ingested")},
chunks AS {chunk_deliveries_sql("latest")}
SELECT {CHUNK_COLUMNS}, embedding, 'hash-256' AS embedding_model, {REFRESH_TIMESTAMP} AS embedded_at
FROM {hash_embedding_sql("chunks", "chunk", 256)}"""

# CTEs that apply one refresh from the landing files to the existing Bronze and Silver tables.
_REFRESH_CTE = f"""{LANDED_DOCUMENTS_CTE}, {BRONZE_CTE},
ingested AS (SELECT * FROM bronze UNION ALL BY NAME SELECT *, {REFRESH_TIMESTAMP} AS ingested_at FROM landed),
latest AS {latest_deliveries_sql("ingested")},
{silver_merge_sql(REFRESH_TIMESTAMP)},
live AS {live_chunks_sql("merged")}"""

REFRESH_INCREMENTAL = f"""
WITH {_REFRESH_CTE}, {gold_worklist_sql()},
tagged AS (
    SELECT record_id, 'bronze' AS tag FROM ingested
    UNION ALL SELECT record_id, if(is_current, 'current', 'past') FROM merged
    UNION ALL SELECT record_id, 'closed' FROM closed
    UNION ALL SELECT record_id, 'opened' FROM opened
    UNION ALL SELECT record_id, 'kept' FROM chunk_embeddings WHERE record_id NOT IN (FROM stale)
    UNION ALL SELECT record_id, 'embedded' FROM to_embed)
SELECT record_id, count(*) FILTER (tag = 'bronze') AS bronze_rows,
       count(*) FILTER (tag IN ('current', 'past')) AS silver_rows, count(*) FILTER (tag = 'current') AS current_rows,
       count(*) FILTER (tag = 'closed') AS closed_rows, count(*) FILTER (tag = 'opened') AS opened_rows,
       count(*) FILTER (tag IN ('kept', 'embedded')) AS gold_rows, count(*) FILTER (tag = 'embedded') AS embedded_rows
FROM tagged GROUP BY record_id"""

REFRESH_NAMED_TABLES = f"""
WITH {_REFRESH_CTE}, {gold_worklist_sql()},
silver AS (SELECT 'before' AS stage, * FROM chunk_history UNION ALL BY NAME SELECT 'after' AS stage, * FROM merged),
held (stage, layer, category, record_id, content_hash, written_at) AS (
    SELECT 'before', 'bronze', category, record_id, content_hash, ingested_at FROM bronze
    UNION ALL SELECT 'after', 'bronze', category, record_id, content_hash, ingested_at FROM ingested
    UNION ALL SELECT stage, 'silver', category, record_id, content_hash, processed_at FROM silver
    UNION ALL SELECT stage, 'silver_current', category, record_id, content_hash, processed_at FROM silver
              WHERE is_current
    UNION ALL SELECT 'before', 'gold', category, record_id, content_hash, embedded_at FROM chunk_embeddings
    UNION ALL SELECT 'after', 'gold', category, record_id, content_hash, embedded_at FROM chunk_embeddings
              WHERE record_id NOT IN (FROM stale)
    UNION ALL SELECT 'after', 'gold', category, record_id, content_hash, {REFRESH_TIMESTAMP} FROM to_embed)
SELECT stage, layer, coalesce(category, '(none)') AS category, count(*) AS total_rows,
       count(DISTINCT record_id) AS documents, count(DISTINCT (record_id, content_hash)) AS versions,
       max(written_at) AS last_written_at
FROM held GROUP BY 1, 2, 3"""

# The offline Gold table after one refresh.
REFRESHED_OFFLINE_GOLD = f"""
WITH {_REFRESH_CTE}, {gold_worklist_sql("offline_embeddings")}
SELECT * FROM offline_embeddings WHERE record_id NOT IN (FROM stale)
UNION ALL BY NAME
SELECT {CHUNK_COLUMNS}, embedding, 'hash-128' AS embedding_model, {REFRESH_TIMESTAMP} AS embedded_at
FROM {hash_embedding_sql("to_embed", "chunk", 128)}"""

PENDING_WORK = f"""
WITH {LATEST_DELIVERIES_CTE}, {silver_merge_sql(MERGE_TIMESTAMP)}, live AS {live_chunks_sql("merged")}, {gold_worklist_sql()}
SELECT batch_size, (SELECT count(*) FROM changed) AS changed_documents, (SELECT count(*) FROM closed) AS rows_to_close,
       (SELECT count(*) FROM opened) AS chunks_to_open, (SELECT count(*) FROM stale) AS stale_documents,
       (SELECT count(*) FROM chunk_embeddings WHERE record_id IN (FROM stale)) AS rows_to_delete,
       (SELECT count(*) FROM to_embed) AS chunks_to_embed,
       ceil((SELECT count(*) FROM to_embed) / batch_size)::BIGINT AS batches
FROM (VALUES (1), (32)) sizes (batch_size)"""

LAYER_SUMMARY = f"""
WITH {BRONZE_CTE},
held AS (
    SELECT 'bronze' AS layer, record_id, content_hash, ingested_at AS written_at FROM bronze
    UNION ALL SELECT 'silver', record_id, content_hash, processed_at FROM chunk_history
    UNION ALL SELECT 'silver_current', record_id, content_hash, processed_at FROM chunk_history WHERE is_current
    UNION ALL SELECT 'gold', record_id, content_hash, embedded_at FROM chunk_embeddings)
SELECT layer, count(record_id) AS total_rows, count(DISTINCT record_id) AS documents,
       count(DISTINCT record_id || '/' || content_hash) AS versions, max(written_at) AS last_written_at
FROM (VALUES ('bronze'), ('silver'), ('silver_current'), ('gold')) layers (layer) LEFT JOIN held USING (layer)
GROUP BY layer"""

LAYER_RECONCILIATION = f"""
WITH {LATEST_DELIVERIES_CTE}, {LIVE_CHUNKS_CTE},
documents AS (
    SELECT record_id FROM latest UNION SELECT record_id FROM chunk_history
    UNION SELECT record_id FROM chunk_embeddings),
current AS (SELECT record_id, list(DISTINCT content_hash) AS hashes FROM chunk_history WHERE is_current GROUP BY ALL),
stored AS (SELECT DISTINCT record_id, chunk_key FROM chunk_embeddings),
lags AS (
    SELECT d.record_id,
           CASE WHEN content_hash IS NULL THEN false
                WHEN hashes IS NULL THEN coalesce(length(content), 0) > 50
                ELSE hashes <> [content_hash] END AS silver_behind,
           (SELECT count(*) FROM live l
            WHERE l.record_id = d.record_id AND l.chunk_key NOT IN (SELECT chunk_key FROM stored)) AS unembedded,
           (SELECT count(*) FROM stored s
            WHERE s.record_id = d.record_id AND s.chunk_key NOT IN (SELECT chunk_key FROM live)) AS outdated,
           (SELECT count(*) FROM stored s
            WHERE s.record_id = d.record_id AND s.chunk_key NOT IN (SELECT chunk_key FROM index_entries)) AS unindexed
    FROM documents d LEFT JOIN latest USING (record_id) LEFT JOIN current USING (record_id))
SELECT *, NOT silver_behind AND unembedded + outdated + unindexed = 0 AS in_sync FROM lags"""

DUPLICATE_CHUNK_KEYS = """
SELECT layer, chunk_key, count(*) AS copies, count(DISTINCT written_at) AS writes,
       count(*) OVER (PARTITION BY layer) AS layer_duplicates
FROM (SELECT 'silver' AS layer, chunk_key, valid_from AS written_at FROM chunk_history WHERE is_current
      UNION ALL SELECT 'gold', chunk_key, embedded_at FROM chunk_embeddings)
GROUP BY layer, chunk_key HAVING count(*) > 1"""

EMBEDDING_QUALITY_GATE = f"""
WITH graded AS (
    SELECT embedding_model,
           CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) = 0 THEN 'empty'
                WHEN len(embedding) <> 64 THEN 'length'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'non_finite'
                WHEN NOT {usable("embedding")} THEN 'zero' ELSE 'usable' END AS grade,
           if(grade = 'usable', sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))), NULL) AS norm
    FROM chunk_embeddings)
SELECT embedding_model, count(*) AS total_rows, count(*) FILTER (grade = 'null') AS null_vectors,
       count(*) FILTER (grade = 'empty') AS empty_vectors, count(*) FILTER (grade = 'length') AS wrong_length,
       count(*) FILTER (grade = 'non_finite') AS non_finite, count(*) FILTER (grade = 'zero') AS zero_vectors,
       count(norm) AS usable_vectors, min(norm) AS min_norm, max(norm) AS max_norm, count(norm) = count(*) AS passed
FROM graded GROUP BY embedding_model"""

INDEX_READINESS_CHECK = f"""
WITH {SEARCHABLE_CTE},
counts AS (
    SELECT count(s.chunk_key) AS expected, count(e.chunk_key) AS indexed,
           count(*) FILTER (e.chunk_key IS NULL) AS missing,
           count(*) FILTER (s.chunk_key = e.chunk_key AND (
               s.source_file IS DISTINCT FROM e.source_file OR s.category IS DISTINCT FROM e.category
               OR s.embedding_model <> e.embedding_model OR s.embedding IS DISTINCT FROM e.embedding)) AS stale,
           count(*) FILTER (s.chunk_key IS NULL) AS orphaned
    FROM searchable s FULL JOIN index_entries e ON s.chunk_key = e.chunk_key)
SELECT *, expected > 0 AND missing + stale + orphaned = 0 AS ready FROM counts"""
