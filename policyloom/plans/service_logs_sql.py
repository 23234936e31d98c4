"""DuckDB reference queries for `plans.service_logs`."""

from policyloom.plans.dataset_sql import (
    HITS_CTE,
    LATEST_DELIVERIES_CTE,
    QUESTIONS_CTE,
    WHITE_SPACE,
    usable,
)

# Defines `parsed` (each reply's answer and status) and `final` (each question's latest valid answer and verdict).
_ANSWERS_CTE = r"""
shapes AS (
    SELECT *, reply -> '$.choices[0].message.content' AS content, reply -> '$.predictions[0]' AS prediction
    FROM (SELECT DISTINCT *, TRY_CAST(response AS JSON) AS reply FROM answer_replies)),
texts AS (
    SELECT *, CASE
        WHEN json_array_length(reply, '$.choices') > 0 THEN CASE json_type(reply, '$.choices[0].message.content')
            WHEN 'NULL' THEN ''
            WHEN 'VARCHAR' THEN content ->> '$'
            WHEN 'ARRAY' THEN coalesce(array_to_string(list_transform(
                list_filter(json_extract(content, '$[*]'),
                            lambda part: (part ->> '$.type') = 'text' AND json_type(part, '$.text') = 'VARCHAR'),
                lambda part: part ->> '$.text'), ''), '') END
        WHEN json_type(prediction) = 'VARCHAR' THEN prediction ->> '$'
        WHEN json_type(prediction) = 'OBJECT' THEN coalesce(
            if(json_type(prediction, '$.content') = 'VARCHAR', nullif(prediction ->> '$.content', ''), NULL),
            if(json_type(prediction, '$.text') = 'VARCHAR', nullif(prediction ->> '$.text', ''), NULL),
            if(json_type(prediction, '$.generated_text') = 'VARCHAR', prediction ->> '$.generated_text', NULL), '')
        END AS text
    FROM shapes),
parsed AS (
    SELECT reply_id, question_id, replied_at, nullif(text, '') AS answer,
           CASE WHEN response IS NULL THEN 'call_failed' WHEN text IS NULL THEN 'unsupported'
                WHEN text = '' THEN 'empty' ELSE 'ok' END AS status
    FROM texts),
final AS (
    SELECT DISTINCT ON (question_id) *,
           coalesce(nullif(regexp_extract(lower(answer), '^\PL*(allowed|not allowed|conditional|not found)(\PL|$)', 1),
                           ''), 'none') AS verdict
    FROM parsed WHERE status = 'ok' ORDER BY replied_at DESC, reply_id DESC)"""

PARSE_ANSWER_REPLIES = (
    f"WITH {_ANSWERS_CTE} SELECT reply_id, question_id, status, answer FROM parsed"
)

ANSWER_VERDICTS = f"""
WITH {_ANSWERS_CTE},
best AS (SELECT question_id, first(category ORDER BY hit_rank) AS area FROM served_hits GROUP BY question_id),
counts AS (
    SELECT coalesce(area, '(none)') AS category, verdict, count(*) AS questions
    FROM final LEFT JOIN best USING (question_id) GROUP BY ALL)
SELECT *, questions / sum(questions) OVER (PARTITION BY category) AS share FROM counts"""

ANSWER_CITATION_CHECK = f"""
WITH {_ANSWERS_CTE}
SELECT f.question_id, reply_id, count(DISTINCT source_file)::INT AS served_files,
       coalesce(list_sort(list(DISTINCT source_file) FILTER (contains(answer, source_file))), []) AS cited_files,
       min(hit_rank) FILTER (contains(answer, source_file)) AS best_cited_rank
FROM final f LEFT JOIN served_hits h ON h.question_id = f.question_id AND source_file <> ''
GROUP BY f.question_id, reply_id"""

ASK_OUTCOMES_DAILY = f"""
WITH {_ANSWERS_CTE},
outcomes AS (
    SELECT make_timestamp(epoch_us(asked_at))::DATE AS asked_on, CASE
        WHEN num_results < 1 THEN 'bad_k'
        WHEN NOT {usable("query_vector")} THEN 'no_embedding'
        WHEN question_id NOT IN (SELECT question_id FROM served_hits) THEN 'no_hits'
        WHEN question_id NOT IN (SELECT question_id FROM answer_replies) THEN 'no_reply'
        WHEN question_id NOT IN (SELECT question_id FROM final) THEN 'no_answer'
        ELSE 'answered' END AS stage
    FROM ask_requests)
SELECT asked_on, count(*) AS requests, count(*) FILTER (stage = 'bad_k') AS bad_k,
       count(*) FILTER (stage = 'no_embedding') AS no_embedding, count(*) FILTER (stage = 'no_hits') AS no_hits,
       count(*) FILTER (stage = 'no_reply') AS no_reply, count(*) FILTER (stage = 'no_answer') AS no_answer,
       count(*) FILTER (stage = 'answered') AS answered, answered / requests AS success_rate
FROM outcomes GROUP BY asked_on"""

UNANSWERED_QUESTIONS = f"""
WITH {_ANSWERS_CTE}, {QUESTIONS_CTE},
folded AS (
    SELECT * REPLACE (regexp_replace(lower(question), '{WHITE_SPACE}+', ' ', 'g') AS question)
    FROM questions WHERE question IS NOT NULL)
SELECT question, count(*) AS requests, count(verdict) AS answered, count(*) FILTER (verdict = 'not found') AS misses,
       max(asked_at) FILTER (verdict = 'not found') AS last_missed_at
FROM folded LEFT JOIN final USING (question_id) GROUP BY question HAVING misses > 0"""

STALE_CITATIONS = f"""
WITH {HITS_CTE},
judged AS (
    SELECT question_id, hit_rank, chunk_key, asked_at, max(valid_to) FILTER (valid_to <= asked_at) AS ended,
           CASE WHEN count(valid_from) = 0 THEN 'unknown'
                WHEN bool_or(valid_from <= asked_at AND (valid_to IS NULL OR valid_to > asked_at)) THEN 'in_force'
                WHEN ended IS NOT NULL THEN 'superseded' ELSE 'not_yet' END AS validity
    FROM hits JOIN ask_requests USING (question_id) LEFT JOIN chunk_history USING (chunk_key)
    GROUP BY question_id, hit_rank, chunk_key, asked_at)
SELECT question_id, hit_rank, chunk_key, validity,
       if(validity = 'superseded', (epoch_us(asked_at) - epoch_us(ended)) // 1000000, NULL) AS stale_seconds
FROM judged"""

ANSWERS_AFFECTED_BY_CHANGES = f"""
WITH {HITS_CTE}, {LATEST_DELIVERIES_CTE},
expiring AS (
    SELECT chunk_key, bool_or(coalesce(length(content), 0) <= 50) AS is_withdrawn
    FROM chunk_history h JOIN latest d USING (record_id)
    WHERE is_current AND h.content_hash <> d.content_hash GROUP BY chunk_key)
SELECT question_id, count(*) AS hits, count(is_withdrawn) AS expiring_hits,
       count(*) FILTER (is_withdrawn) AS withdrawn_hits,
       min(hit_rank) FILTER (is_withdrawn IS NOT NULL) AS best_expiring_rank
FROM hits LEFT JOIN expiring USING (chunk_key) GROUP BY question_id HAVING expiring_hits > 0"""

DOCUMENT_USAGE = f"""
WITH {HITS_CTE},
owned AS (SELECT record_id, chunk_key, bool_or(is_current) AS is_current FROM chunk_history GROUP BY ALL)
SELECT record_id, count(hit_rank) AS hits, count(*) FILTER (hit_rank = 1) AS top_hits,
       count(DISTINCT h.question_id) AS questions, count(DISTINCT h.chunk_key) AS chunks_served,
       max(asked_at) AS last_asked_at, bool_or(is_current) AS has_current
FROM owned o LEFT JOIN hits h ON h.chunk_key = o.chunk_key LEFT JOIN ask_requests r ON r.question_id = h.question_id
GROUP BY record_id"""
