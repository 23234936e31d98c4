"""DuckDB reference queries that reproduce the exact results of `plans.asking`."""

from policyloom.operators.prompts import DEFAULT_INSTRUCTIONS
from policyloom.plans.dataset_sql import (
    HITS_CTE,
    LATEST_DELIVERIES_CTE,
    LIVE_CHUNKS_CTE,
    QUESTIONS_CTE,
    QUOTED_ANSWER,
    SEARCHABLE_CTE,
    USABLE_SUITE_CTE,
    top_k_hits_sql,
    chunk_deliveries_sql,
    hash_embedding_sql,
    usable,
)

_CONTEXTS_CTE = f"""{HITS_CTE},
contexts AS (
    SELECT question_id, count(*)::INT AS sources, string_agg(block, chr(10) || chr(10) ORDER BY hit_rank) AS context
    FROM (SELECT *, concat_ws(chr(10),
                              '[Source ' || row_number() OVER (PARTITION BY question_id ORDER BY hit_rank) || ']',
                              'source_file: ' || coalesce(source_file, 'None'),
                              'category: ' || coalesce(category, 'None'),
                              'chunk_key: ' || chunk_key, 'text: ' || chunk) AS block
          FROM hits)
    GROUP BY question_id)"""

_ANSWERS_CTE = f"""
answers AS (
    SELECT question_id, list(chunk_key ORDER BY hit_rank) AS chunk_keys, max(score) AS top_score,
           {QUOTED_ANSWER} AS answer
    FROM hits GROUP BY question_id)"""

RESOLVE_QUESTIONS = f"""
WITH {QUESTIONS_CTE}
SELECT question_id, question, origin, coalesce(num_results, 3) AS num_results, coalesce(num_results, 3) > 0 AS accepted
FROM questions"""

ASSEMBLE_CONTEXT = f"""
WITH {_CONTEXTS_CTE}
SELECT question_id, context, sources, length(context)::INT AS context_length FROM contexts"""

LIST_SOURCES = f"""
WITH {HITS_CTE}
SELECT question_id,
       string_agg('- source_file=' || coalesce(source_file, 'None') || ', category=' || coalesce(category, 'None')
                  || ', chunk_key=' || chunk_key, chr(10) ORDER BY hit_rank) AS sources,
       count(*)::INT AS hits, count(DISTINCT source_file)::INT AS files
FROM hits GROUP BY question_id"""

BUILD_PROMPTS = f"""
WITH {QUESTIONS_CTE}, {_CONTEXTS_CTE}
SELECT question_id, concat_ws(chr(10), 'Policy context:', context, '', 'Question:', question, '') AS prompt_tail,
       $${DEFAULT_INSTRUCTIONS}$$ || prompt_tail AS prompt
FROM questions JOIN contexts USING (question_id) WHERE question IS NOT NULL"""

ASK_ONE_QUESTION = f"""
WITH {LIVE_CHUNKS_CTE},
gold AS MATERIALIZED {hash_embedding_sql("live", "chunk", 256)},
chosen AS (SELECT 0 AS question_id, question FROM question_presets WHERE preset = 'leave allowance'),
asked AS MATERIALIZED {hash_embedding_sql("chosen", "question", 256, "query_vector")},
hits AS {top_k_hits_sql("asked", "gold", 3)},
{_ANSWERS_CTE}
SELECT hit_rank AS source_no, question, chunk_key, source_file, category, score, answer
FROM hits JOIN chosen USING (question_id) JOIN answers USING (question_id)"""

SMOKE_TEST_SUITE = f"""
WITH {SEARCHABLE_CTE}, {USABLE_SUITE_CTE}, hits AS {top_k_hits_sql("suite", "searchable", 5)}, {_ANSWERS_CTE}
SELECT question_id,
       CASE WHEN NOT {usable("query_vector")} THEN 'no_embedding' WHEN answer IS NULL THEN 'no_hits' ELSE 'ok' END
           AS status,
       chunk_keys, answer, count(answer) OVER () AS successes, count(*) OVER () - count(answer) OVER () AS failures
FROM suite_questions LEFT JOIN answers USING (question_id)"""

REFRESH_THEN_ASK = f"""
WITH {LATEST_DELIVERIES_CTE},
chunks AS {chunk_deliveries_sql("latest")},
gold AS MATERIALIZED {hash_embedding_sql("chunks", "chunk", 256)},
texts AS (SELECT question_id, question FROM suite_questions),
suite AS MATERIALIZED {hash_embedding_sql("texts", "question", 256, "query_vector")},
hits AS {top_k_hits_sql("suite", "gold", 3)},
{_ANSWERS_CTE}
SELECT question_id, if(answer IS NULL, 'no_hits', 'ok') AS status, chunk_keys, top_score, answer
FROM suite_questions LEFT JOIN answers USING (question_id)"""
