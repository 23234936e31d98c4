"""DuckDB reference queries for `plans.history`."""

from policyloom.plans.dataset_sql import (
    BRONZE_CTE,
    LATEST_DELIVERIES_CTE,
    LIVE_CHUNKS_CTE,
    MERGE_TIMESTAMP,
    QUARTER_END,
    QUARTER_START,
    chunk_deliveries_sql,
    open_chunks_sql,
    silver_merge_sql,
    windows,
)

CHUNK_DOCUMENTS = f"""
SELECT doc_id, chunk_index, start::INT AS start_offset, chunk, chunk_length FROM {windows("documents", "text")}"""

CHUNK_SETTING_COSTS = f"""
WITH {LATEST_DELIVERIES_CTE},
settings (chunk_size, overlap) AS (VALUES (250, 50), (500, 0), (500, 100), (1000, 200)),
trials AS (SELECT chunk_size, overlap, record_id, content FROM settings, latest),
kept AS {windows("trials", "content", "chunk_size", "chunk_size - overlap")},
volume AS (
    SELECT chunk_size, overlap, count(*) AS chunks, sum(chunk_length) AS chars, count(DISTINCT chunk) AS texts
    FROM kept GROUP BY ALL),
coverage AS (
    SELECT chunk_size, overlap, sum(reach) AS covered, count(*) AS documents
    FROM (SELECT chunk_size, overlap, record_id, max(start + chunk_length) AS reach FROM kept GROUP BY ALL)
    GROUP BY ALL)
SELECT chunk_size, overlap, coalesce(chunks, 0) AS chunks, coalesce(chars, 0)::BIGINT AS chunk_chars,
       coalesce(texts, 0) AS distinct_texts,
       ((SELECT coalesce(sum(length(content)), 0) FROM latest) - coalesce(covered, 0))::BIGINT AS lost_chars,
       (SELECT count(*) FROM latest) - coalesce(documents, 0) AS empty_documents
FROM settings LEFT JOIN volume USING (chunk_size, overlap) LEFT JOIN coverage USING (chunk_size, overlap)"""

CHANGED_DOCUMENTS = f"""
WITH {LATEST_DELIVERIES_CTE}, {silver_merge_sql(MERGE_TIMESTAMP)}
SELECT record_id, content_hash,
       CASE WHEN record_id IN (SELECT record_id FROM closed) THEN 'edited'
            WHEN record_id IN (SELECT record_id FROM chunk_history) THEN 'returned' ELSE 'new' END AS change_kind,
       (SELECT count(*) FROM closed c WHERE c.record_id = d.record_id) AS rows_to_close,
       (SELECT count(*) FROM opened o WHERE o.record_id = d.record_id) AS chunks_to_open
FROM changed d"""

SILVER_FIRST_LOAD = f"WITH {LATEST_DELIVERIES_CTE} SELECT * FROM {open_chunks_sql('latest', MERGE_TIMESTAMP)}"

SILVER_INCREMENTAL_MERGE = f"WITH {LATEST_DELIVERIES_CTE}, {silver_merge_sql(MERGE_TIMESTAMP)} SELECT * FROM merged"

SILVER_MERGE_CHANGES = f"""
WITH {LATEST_DELIVERIES_CTE}, {silver_merge_sql(MERGE_TIMESTAMP)}
SELECT chunk_key, valid_from, 'insert' AS change_type, record_id, chunk, valid_to, is_current FROM opened
UNION SELECT chunk_key, valid_from, 'update_preimage', record_id, chunk, valid_to, is_current FROM closed
UNION SELECT chunk_key, valid_from, 'update_postimage', record_id, chunk, {MERGE_TIMESTAMP}, false FROM closed"""

HISTORY_BACKFILL = f"""
WITH {BRONZE_CTE},
counting AS (SELECT DISTINCT ON (record_id, ingested_at) * FROM bronze ORDER BY source_path DESC, content_hash DESC),
starts AS (
    SELECT * FROM counting
    QUALIFY content_hash IS DISTINCT FROM lag(content_hash) OVER (PARTITION BY record_id ORDER BY ingested_at)),
versions AS (SELECT *, lead(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at) AS valid_to FROM starts)
SELECT chunk_key, ingested_at AS valid_from, record_id, content_hash, chunk_index, chunk, valid_to,
       valid_to IS NULL AS is_current
FROM {chunk_deliveries_sql("versions")}"""

CHUNKS_AS_OF = f"""
SELECT chunk_key, record_id, content_hash, chunk_index, chunk, source_file, valid_from, valid_to,
       chunk_key IN (SELECT chunk_key FROM chunk_history WHERE is_current) AS current_now
FROM chunk_history
WHERE valid_from <= {QUARTER_START} AND (valid_to IS NULL OR valid_to > {QUARTER_START})
QUALIFY row_number() OVER (PARTITION BY chunk_key ORDER BY valid_from DESC) = 1"""

SILVER_CHANGE_FEED = f"""
WITH snapshots AS (
    SELECT DISTINCT moment, chunk_key, valid_from, record_id, chunk, if(valid_to <= moment, valid_to, NULL) AS valid_to
    FROM chunk_history, (VALUES ({QUARTER_START}), ({QUARTER_END})) moments (moment)
    WHERE valid_from <= moment),
earlier AS (SELECT * EXCLUDE (moment) FROM snapshots WHERE moment = {QUARTER_START}),
later AS (SELECT * EXCLUDE (moment) FROM snapshots WHERE moment = {QUARTER_END}),
feed AS (
    SELECT 'insert' AS change_type, * FROM later ANTI JOIN earlier USING (chunk_key, valid_from)
    UNION ALL SELECT 'update_preimage', * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT 'update_postimage', * FROM (FROM later EXCEPT FROM earlier)
              SEMI JOIN earlier USING (chunk_key, valid_from))
SELECT chunk_key, valid_from, change_type, record_id, chunk, valid_to, valid_to IS NULL AS is_current FROM feed"""

HISTORY_INTEGRITY_AUDIT = """
WITH periods AS (
    SELECT record_id, content_hash, valid_from, valid_to,
           list_sort(list(DISTINCT chunk_index)) <> range(count(DISTINCT chunk_index)) AS is_broken
    FROM chunk_history GROUP BY record_id, content_hash, valid_from, valid_to),
by_period AS (
    SELECT record_id, count(*) AS periods, count(*) FILTER (does_overlap) AS overlapping_periods,
           count(*) FILTER (is_broken) AS broken_periods
    FROM (SELECT *, EXISTS (FROM periods e
                            WHERE e.record_id = p.record_id AND e.valid_from < p.valid_from
                              AND (e.valid_to IS NULL OR e.valid_to > p.valid_from)) AS does_overlap
          FROM periods p)
    GROUP BY record_id),
by_row AS (
    SELECT record_id, count(DISTINCT content_hash) FILTER (is_current) AS current_versions,
           count(*) - count(DISTINCT h) AS repeated_rows,
           count(*) FILTER (chunk IS NULL OR length(chunk) <= 50 OR chunk_length IS DISTINCT FROM length(chunk))
               AS bad_chunks
    FROM chunk_history h GROUP BY record_id)
SELECT *, current_versions <= 1 AND overlapping_periods + broken_periods + repeated_rows + bad_chunks = 0 AS sound
FROM by_period JOIN by_row USING (record_id)"""

DOCUMENT_VERSION_CHANGES = """
WITH versions AS (
    SELECT record_id, valid_from, content_hash, list_distinct(list(chunk)) AS texts FROM chunk_history GROUP BY ALL),
ordered AS (
    SELECT *, (row_number() OVER in_order)::INT AS version_no, lag(content_hash) OVER in_order AS hash_before,
           coalesce(lag(texts) OVER in_order, []) AS texts_before,
           row_number() OVER (PARTITION BY record_id, content_hash ORDER BY valid_from) > 1 AS seen_before
    FROM versions WINDOW in_order AS (PARTITION BY record_id ORDER BY valid_from, content_hash)),
counted AS (
    SELECT *, len(list_intersect(texts, texts_before)) AS texts_kept, len(texts) - texts_kept AS texts_added,
           len(texts_before) - texts_kept AS texts_removed
    FROM ordered)
SELECT record_id, version_no, valid_from, content_hash,
       CASE WHEN version_no = 1 THEN 'first' WHEN content_hash = hash_before THEN 'repeat'
            WHEN seen_before THEN 'revert' WHEN texts_added + texts_removed = 0 THEN 'same_text'
            ELSE 'edit' END AS change_kind,
       texts_added, texts_kept, texts_removed
FROM counted"""

REASSEMBLE_DOCUMENTS = f"""
WITH {LIVE_CHUNKS_CTE},
pieces AS (
    SELECT *, lead(chunk_key) OVER (PARTITION BY record_id, content_hash ORDER BY chunk_index, chunk_key) IS NULL
              AS is_last
    FROM live),
stitched AS (
    SELECT record_id, content_hash,
           string_agg(if(is_last, chunk, substr(chunk, 1, 400)), '' ORDER BY chunk_index, chunk_key) AS content,
           count(*) AS chunks, list_sort(list(chunk_index)) = range(count(*)) AS contiguous,
           first(category ORDER BY chunk_index, chunk_key) AS category
    FROM pieces GROUP BY record_id, content_hash)
SELECT * EXCLUDE (category), content_hash = sha256(concat_ws('||', content, category)) AS verified FROM stitched"""
