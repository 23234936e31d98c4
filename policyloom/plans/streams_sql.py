"""DuckDB reference queries that reproduce the exact final results of `plans.streams`."""

from policyloom.plans.dataset_sql import (
    LATEST_DELIVERIES_CTE,
    LIVE_CHUNKS_CTE,
    chunk_deliveries_sql,
    hash_embedding_sql,
    usable,
)

STREAM_LATEST_VERSIONS = f"""
WITH {LATEST_DELIVERIES_CTE}
SELECT record_id, content_hash, source_path, ingested_at, first_ingested_at, deliveries
FROM latest
JOIN (SELECT record_id, min(ingested_at) AS first_ingested_at, count(*) AS deliveries FROM bronze GROUP BY ALL)
USING (record_id)"""

STREAM_SILVER_MERGE = f"""
WITH {LATEST_DELIVERIES_CTE}
SELECT chunk_key, record_id, content_hash, chunk_index, chunk, chunk_length FROM {chunk_deliveries_sql("latest")}"""

STREAM_INGEST_METRICS = """
SELECT to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AS window_start, label AS category,
       count(*) AS deliveries, sum(n)::BIGINT AS content_chars,
       sum(greatest(ceil((n - 50) / 400), 0))::BIGINT AS chunks,
       count(*) FILTER (n <= 50) AS without_chunks,
       count(*) FILTER (epoch_us(ingested_at) - epoch_us(revised_at) > 168 * 3600000000) AS late_revisions
FROM (SELECT ingested_at, revised_at, coalesce(category, '(none)') AS label, coalesce(length(content), 0) AS n
      FROM policy_deliveries)
GROUP BY ALL"""

STREAM_GOLD_REFRESH = f"""
WITH {LIVE_CHUNKS_CTE},
added AS (SELECT * FROM live ANTI JOIN chunk_embeddings USING (chunk_key))
SELECT chunk_key, record_id, content_hash, chunk_index, embedding, 'hash-64' AS embedding_model
FROM {hash_embedding_sql("added", "chunk", 64)}"""

STREAM_INDEX_SYNC = f"""
SELECT DISTINCT ON (chunk_key) chunk_key, source_file, category, embedding_model, embedding, embedded_at
FROM (SELECT * FROM chunk_embeddings WHERE {usable("embedding")} UNION ALL BY NAME SELECT * FROM index_entries)
ORDER BY embedded_at DESC NULLS LAST"""

STREAM_REQUEST_REPLY_JOIN = """
SELECT q.question_id, count(reply_id) AS timely_replies,
       first(reply_id ORDER BY replied_at, reply_id) AS first_reply_id,
       min(epoch_us(replied_at) - epoch_us(asked_at)) // 1000 AS latency_ms, count(reply_id) = 0 AS overdue
FROM ask_requests q
LEFT JOIN (SELECT DISTINCT * FROM answer_replies WHERE response IS NOT NULL) r
       ON r.question_id = q.question_id AND epoch_us(replied_at) - epoch_us(asked_at) BETWEEN 0 AND 300000000
GROUP BY q.question_id"""
