"""DuckDB reference queries for the exact-search plans in `plans.search`."""

from policyloom.plans.dataset_sql import (
    QUARTER_START,
    SEARCHABLE_CTE,
    USABLE_SUITE_CTE,
    top_k_hits_sql,
    cosine,
    hash_embedding_sql,
    live_chunks_sql,
    windows,
)

_VALID_AT_QUARTER_START = f"valid_from <= {QUARTER_START} AND (valid_to IS NULL OR valid_to > {QUARTER_START})"

SEARCH_TOP_K = f"""
WITH {SEARCHABLE_CTE}, {USABLE_SUITE_CTE}
SELECT question_id, hit_rank, chunk_key, score, chunk, source_file, category
FROM {top_k_hits_sql("suite", "searchable", 5)}"""

SEARCH_OTHER_METRICS = f"""
WITH {SEARCHABLE_CTE}, {USABLE_SUITE_CTE},
scored AS (
    SELECT question_id, metric, chunk_key, source_file,
           round(if(metric = 'l2', list_distance(query_vector::DOUBLE[], embedding::DOUBLE[]),
                    list_dot_product(query_vector::DOUBLE[], embedding::DOUBLE[])), 6) AS score
    FROM suite, searchable, (VALUES ('l2'), ('dot')) metrics (metric))
SELECT question_id, metric,
       (row_number() OVER (PARTITION BY question_id, metric ORDER BY if(metric = 'l2', score, -score), chunk_key))::INT
           AS hit_rank,
       chunk_key, score, source_file
FROM scored QUALIFY hit_rank <= 3"""

SEARCH_WITHIN_CATEGORY = f"""
WITH {SEARCHABLE_CTE}, {USABLE_SUITE_CTE},
best_of_document AS (
    SELECT question_id, record_id, chunk_key, source_file, {cosine("query_vector", "embedding")} AS score
    FROM suite q JOIN searchable c ON q.category IS NULL OR lower(trim(q.category, ' ')) = lower(trim(c.category, ' '))
    QUALIFY row_number() OVER (PARTITION BY question_id, record_id ORDER BY score DESC, chunk_key) = 1)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_key))::INT AS hit_rank,
       record_id, chunk_key, source_file, score
FROM best_of_document QUALIFY hit_rank <= 3"""

PASSAGE_SEARCH = f"""
WITH chunks AS {windows("documents", "text")},
corpus AS MATERIALIZED (SELECT doc_id, chunk_index, embedding FROM {hash_embedding_sql("chunks", "chunk", 256)}),
passages AS MATERIALIZED (
    SELECT item_id AS question_id, query_vector FROM {hash_embedding_sql("benchmark", "text", 256, "query_vector")})
SELECT question_id AS item_id, hit_rank, doc_id, chunk_index, score, chunk, source
FROM {top_k_hits_sql("passages", "corpus", 3, "doc_id, chunk_index")} JOIN chunks USING (doc_id, chunk_index)"""

SEARCH_AS_OF = f"""
WITH in_force AS {live_chunks_sql("chunk_history", _VALID_AT_QUARTER_START)},
corpus AS MATERIALIZED {hash_embedding_sql("in_force", "chunk", 256)},
texts AS (SELECT question_id, question FROM suite_questions),
suite AS MATERIALIZED {hash_embedding_sql("texts", "question", 256, "query_vector")}
SELECT question_id, hit_rank, chunk_key, score, source_file, valid_to FROM {top_k_hits_sql("suite", "corpus", 3)}"""

RETRIEVAL_QUALITY = f"""
WITH {SEARCHABLE_CTE}, {USABLE_SUITE_CTE},
hits AS {top_k_hits_sql("suite", "searchable", 5)},
judged AS (
    SELECT q.question_id, lower(trim(q.category, ' ')) AS area, count(hit_rank) AS relevant, min(hit_rank) AS first_rank
    FROM suite_questions q
    LEFT JOIN hits h ON h.question_id = q.question_id AND lower(trim(h.category, ' ')) = lower(trim(q.category, ' '))
    WHERE q.category IS NOT NULL GROUP BY ALL)
SELECT area AS category, count(*) AS questions, sum(relevant) / (5 * count(*)) AS precision_at_5,
       avg((relevant > 0)::INT) AS hit_rate, avg(coalesce(1 / first_rank, 0)) AS mean_reciprocal_rank
FROM judged GROUP BY area"""
