"""DuckDB reference queries for `plans.embeddings`."""

from policyloom.plans.dataset_sql import (
    CHUNK_COLUMNS,
    LIVE_CHUNKS_CTE,
    MERGE_TIMESTAMP,
    LATEST_EMBEDDINGS_CTE,
    QUESTIONS_CTE,
    SEARCHABLE_CTE,
    gold_worklist_sql,
    hash_embedding_sql,
    usable,
)

# `replies` has one row for each chunk sent in each logged call.
_REPLIES_CTE = r"""
calls AS (SELECT DISTINCT *, TRY_CAST(response AS JSON) AS reply FROM embedding_calls),
listed AS (
    SELECT *, list_transform(
        if(json_array_length(reply, '$.data') > 0, reply -> '$.data[*]', reply -> '$.predictions[*]'),
        lambda item: if(json_array_length(item, '$.embedding') > 0,
                        json_extract_string(item, '$.embedding[*]'),
                        json_extract_string(item, '$.embeddings[*]'))) AS items
    FROM calls),
graded AS (
    SELECT *, CASE
        WHEN response IS NULL THEN 'call_failed'
        WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len(list_filter(items, lambda v: len(v) > 0 AND len(v) = len(list_filter(
                 v, lambda x: regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))))) < len(items)
            THEN 'bad_item'
        WHEN len(items) <> len(chunk_keys) THEN 'count_mismatch'
        ELSE 'ok' END AS status
    FROM listed),
replies AS MATERIALIZED (
    SELECT call_id, item_no::INT AS item_no, chunk_keys[item_no + 1] AS chunk_key, status,
           if(status = 'ok', TRY_CAST(items[item_no + 1] AS DOUBLE[])::FLOAT[], NULL) AS embedding,
           embedding_model, called_at
    FROM (SELECT *, unnest(range(len(chunk_keys))) AS item_no FROM graded))"""

GOLD_FIRST_BUILD = f"""
WITH {LIVE_CHUNKS_CTE}
SELECT {CHUNK_COLUMNS}, embedding, 'hash-256' AS embedding_model, {MERGE_TIMESTAMP} AS embedded_at
FROM {hash_embedding_sql("live", "chunk", 256)}"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {LIVE_CHUNKS_CTE}, {gold_worklist_sql()}
SELECT {CHUNK_COLUMNS}, embedding_model, embedded_at, NULL::FLOAT[] AS new_embedding
FROM chunk_embeddings WHERE record_id NOT IN (FROM stale)
UNION ALL
SELECT {CHUNK_COLUMNS}, 'hash-64', {MERGE_TIMESTAMP}, embedding FROM {hash_embedding_sql("to_embed", "chunk", 64)}"""

GOLD_REFRESH_WITH_PRUNING = f"""
WITH {LIVE_CHUNKS_CTE}, pruned AS (SELECT * FROM chunk_embeddings SEMI JOIN live USING (chunk_key)), {gold_worklist_sql("pruned")}
SELECT chunk_key, record_id, 'kept' AS action, embedding_model, embedded_at, NULL::FLOAT[] AS new_embedding
FROM pruned WHERE record_id NOT IN (FROM stale)
UNION ALL
SELECT chunk_key, record_id, 'added', 'hash-64', {MERGE_TIMESTAMP}, embedding FROM {hash_embedding_sql("to_embed", "chunk", 64)}"""

GOLD_REFRESH_WITH_REUSE = f"""
WITH {LIVE_CHUNKS_CTE}, {gold_worklist_sql("offline_embeddings")},
newest AS (SELECT DISTINCT ON (chunk_key) * FROM offline_embeddings ORDER BY embedded_at DESC),
donors AS (
    SELECT DISTINCT ON (chunk) chunk, chunk_key AS donor_key, embedding AS given FROM newest
    WHERE embedding_model = 'hash-128' AND {usable("embedding", 128)} ORDER BY embedded_at DESC, chunk_key)
SELECT {CHUNK_COLUMNS}, embedding_model, embedded_at, 'kept' AS action, NULL::VARCHAR AS donor_key,
       NULL::FLOAT[] AS new_embedding
FROM offline_embeddings WHERE record_id NOT IN (FROM stale)
UNION ALL
SELECT {CHUNK_COLUMNS}, 'hash-128', {MERGE_TIMESTAMP}, if(donor_key IS NULL, 'embedded', 'reused'), donor_key,
       coalesce(given, embedding)
FROM {hash_embedding_sql("to_embed", "chunk", 128)} LEFT JOIN donors USING (chunk)"""

EMBEDDING_WORKLIST = f"""
WITH {LIVE_CHUNKS_CTE}, {gold_worklist_sql()}
SELECT chunk_key, record_id, content_hash, chunk_index, chunk,
       CASE WHEN record_id NOT IN (SELECT record_id FROM chunk_embeddings) THEN 'new_document'
            WHEN record_id IN (FROM stale) THEN 'changed_document' ELSE 'missing_chunk' END AS reason
FROM to_embed"""

EMBED_QUESTIONS = f"""
WITH {QUESTIONS_CTE}
SELECT question_id, question, embedding, 'hash-256' AS embedding_model FROM {hash_embedding_sql("questions", "question", 256)}"""

PARSE_EMBEDDING_REPLIES = f"WITH {_REPLIES_CTE} SELECT call_id, item_no, chunk_key, status, embedding FROM replies"

EMBEDDING_RETRY_BATCHES = """
WITH failed AS (
    SELECT DISTINCT call_id, chunk_keys, len(chunk_keys) // 2 AS half,
           contains(lower(error_text), 'timeout') OR contains(lower(error_text), 'timed out') AS timed_out
    FROM embedding_calls WHERE error_text IS NOT NULL),
pieces AS (
    SELECT call_id, 1 AS piece, 'retry' AS action, chunk_keys[:half] AS chunk_keys
    FROM failed WHERE timed_out AND half > 0
    UNION ALL SELECT call_id, 2, 'retry', chunk_keys[half + 1:] FROM failed WHERE timed_out AND half > 0
    UNION ALL SELECT call_id, 0, if(timed_out, 'single_timeout', 'other_error'), chunk_keys
              FROM failed WHERE NOT (timed_out AND half > 0))
SELECT *, len(chunk_keys)::INT AS batch_size FROM pieces"""

UPSERT_EMBEDDING_REPLIES = f"""
WITH {_REPLIES_CTE}, {LIVE_CHUNKS_CTE}, {LATEST_EMBEDDINGS_CTE},
winners AS (
    SELECT DISTINCT ON (chunk_key) r.*, l.record_id FROM replies r JOIN live l USING (chunk_key)
    WHERE status = 'ok' AND {usable("embedding")}
    ORDER BY called_at DESC, call_id DESC, item_no DESC),
applied AS (
    SELECT chunk_key, w.record_id, if(g.embedded_at IS NULL, 'inserted', 'updated') AS action, w.embedding_model,
           called_at AS embedded_at, w.embedding AS new_embedding
    FROM winners w LEFT JOIN newest g USING (chunk_key)
    WHERE g.embedded_at IS NULL OR called_at > g.embedded_at)
SELECT * FROM applied
UNION ALL
SELECT chunk_key, record_id, 'kept', embedding_model, embedded_at, NULL
FROM newest ANTI JOIN applied USING (chunk_key)"""

EMBEDDING_MODEL_MIGRATION = f"""
WITH {LATEST_EMBEDDINGS_CTE},
graded AS (
    SELECT *, CASE WHEN embedding_model = 'enc-v1' THEN 'migrated'
                   WHEN NOT {usable("embedding")} THEN 'repaired' ELSE 'kept' END AS action
    FROM newest),
redone AS (SELECT * FROM graded WHERE action <> 'kept')
SELECT chunk_key, record_id, action, embedding_model, embedded_at, NULL::FLOAT[] AS new_embedding
FROM graded WHERE action = 'kept'
UNION ALL
SELECT chunk_key, record_id, action, 'hash-64', {MERGE_TIMESTAMP}, new_embedding
FROM {hash_embedding_sql("redone", "chunk", 64, "new_embedding")}"""

PRUNE_ORPHAN_EMBEDDINGS = f"""
WITH {LIVE_CHUNKS_CTE}
SELECT record_id, count(*) FILTER (NOT is_live) AS rows_deleted, count(*) FILTER (is_live) AS rows_kept,
       record_id NOT IN (SELECT record_id FROM live) AS withdrawn
FROM (SELECT record_id, chunk_key IN (SELECT chunk_key FROM live) AS is_live FROM chunk_embeddings)
GROUP BY record_id"""

REUSE_UNCHANGED_EMBEDDINGS = f"""
WITH {LIVE_CHUNKS_CTE}, {SEARCHABLE_CTE}
SELECT DISTINCT ON (l.chunk_key) l.chunk_key, l.record_id, d.chunk_key AS donor_key, d.embedding,
       d.chunk_key IS NULL AS needs_model
FROM live l LEFT JOIN searchable d ON d.chunk = l.chunk AND d.embedding_model = 'enc-v2'
WHERE l.chunk_key NOT IN (SELECT chunk_key FROM chunk_embeddings)
ORDER BY d.embedded_at DESC, d.chunk_key"""

GOLD_CHANGE_FEED = f"""
WITH {SEARCHABLE_CTE},
before AS (SELECT chunk_key, source_file, category, embedding_model, embedding FROM index_entries),
after AS (SELECT chunk_key, source_file, category, embedding_model, embedding FROM searchable)
SELECT chunk_key, if(chunk_key IN (SELECT chunk_key FROM after), 'update_preimage', 'delete') AS change_type,
       * EXCLUDE (chunk_key)
FROM (FROM before EXCEPT FROM after)
UNION ALL
SELECT chunk_key, if(chunk_key IN (SELECT chunk_key FROM before), 'update_postimage', 'insert'), * EXCLUDE (chunk_key)
FROM (FROM after EXCEPT FROM before)"""
