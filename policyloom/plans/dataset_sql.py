"""Shared CTEs and SQL fragments for the plans' DuckDB reference queries.

The queries favor readability over scalability: they use cross joins
wherever that is the simplest way to define a result.
"""

MERGE_TIMESTAMP = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
REFRESH_TIMESTAMP = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
QUARTER_START = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
QUARTER_END = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"

CHUNK_COLUMNS = "chunk_key, record_id, chunk_index, chunk, chunk_length, category, source_file, path, content_hash"
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

KEY_EXPRESSIONS = """
    sha256(concat_ws('||', source_file, path)) AS record_id,
    sha256(concat_ws('||', content, category)) AS content_hash"""


def usable(vector: str, dimensions: int = 64) -> str:
    """Build a predicate checking that `vector` has exactly `dimensions` values, all finite and not all zero."""
    return f"""coalesce(len({vector}) = {dimensions}
        AND len(list_filter({vector}, lambda x: isfinite(x))) = {dimensions}
        AND len(list_filter({vector}, lambda x: x <> 0)) > 0, false)"""


def cosine(left: str, right: str) -> str:
    """Build an expression for the cosine similarity of two vectors, rounded to six decimal places."""

    def dot(a: str, b: str) -> str:
        return f"list_dot_product({a}::DOUBLE[], {b}::DOUBLE[])"

    return (
        f"round({dot(left, right)} / sqrt({dot(left, left)} * {dot(right, right)}), 6)"
    )


def hash_embedding_sql(
    relation: str, text_col: str, dimensions: int, output_col: str = "embedding"
) -> str:
    """Build a subquery that embeds `text_col` as word counts hashed into buckets with MD5."""
    return rf"""(
    SELECT * EXCLUDE (buckets),
           list_transform(range({dimensions}), lambda b: len(list_filter(buckets, lambda x: x = b)))::FLOAT[] AS {output_col}
    FROM (SELECT *, list_transform(regexp_extract_all(lower(coalesce({text_col}, '')), '[\p{{L}}\p{{N}}]+'),
                                   lambda word: ('0x' || md5(word)[1:8])::BIGINT % {dimensions}) AS buckets
          FROM {relation}))"""


def windows(relation: str, text_col: str, size: str = "500", step: str = "400") -> str:
    """Build a subquery that explodes `text_col` into sliding-window chunks, keeping those over 50 characters."""
    return f"""(
    SELECT *, length(chunk)::INT AS chunk_length
    FROM (SELECT * EXCLUDE ({text_col}), (start // ({step}))::INT AS chunk_index, substr({text_col}, start + 1, {size}) AS chunk
          FROM (SELECT *, unnest(range(0, length({text_col}), {step})) AS start FROM {relation}))
    WHERE length(chunk) > 50)"""


def chunk_deliveries_sql(deliveries: str) -> str:
    """Build a subquery that splits `deliveries` into chunks and adds `chunk_key`."""
    return f"""(
    SELECT *, sha256(concat_ws('||', record_id, content_hash, chunk_index)) AS chunk_key
    FROM {windows(deliveries, "content")})"""


def latest_deliveries_sql(bronze: str) -> str:
    """Build a subquery for the latest delivery of each document in `bronze`."""
    return f"""(
    SELECT * FROM {bronze}
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY ingested_at DESC, source_path DESC, content_hash DESC) = 1)"""


def live_chunks_sql(history: str, condition: str = "is_current") -> str:
    """Build a subquery that filters `history` by `condition` and chunk length, then keeps the latest row per key."""
    return f"""(
    SELECT * FROM {history} WHERE {condition} AND chunk IS NOT NULL AND chunk_length > 50
    QUALIFY row_number() OVER (PARTITION BY chunk_key ORDER BY valid_from DESC) = 1)"""


def open_chunks_sql(deliveries: str, timestamp: str) -> str:
    """Build a subquery that chunks `deliveries` into current history rows valid from `timestamp`."""
    return f"""(
    SELECT {CHUNK_COLUMNS}, ingested_at, {timestamp} AS processed_at, {timestamp} AS valid_from,
           NULL::TIMESTAMPTZ AS valid_to, true AS is_current
    FROM {chunk_deliveries_sql(deliveries)})"""


def silver_merge_sql(timestamp: str) -> str:
    """Build the SCD Type 2 CTEs `changed`, `closed`, `opened` and `merged` from `latest` and `chunk_history`."""
    return f"""
changed AS (
    SELECT * FROM latest d
    WHERE NOT EXISTS (FROM chunk_history h WHERE h.record_id = d.record_id AND is_current)
       OR EXISTS (FROM chunk_history h
                  WHERE h.record_id = d.record_id AND is_current AND h.content_hash <> d.content_hash)),
closed AS (SELECT * FROM chunk_history WHERE is_current AND record_id IN (SELECT record_id FROM changed)),
opened AS {open_chunks_sql("changed", timestamp)},
merged AS (
    SELECT * FROM chunk_history WHERE NOT (is_current AND record_id IN (SELECT record_id FROM changed))
    UNION ALL BY NAME SELECT * REPLACE ({timestamp} AS valid_to, false AS is_current) FROM closed
    UNION ALL BY NAME SELECT * FROM opened)"""


def gold_worklist_sql(gold: str = "chunk_embeddings") -> str:
    """Build the `stale` (documents) and `to_embed` (chunks) CTEs from `live` and `gold`."""
    return f"""
stale AS (
    SELECT DISTINCT l.record_id
    FROM (SELECT DISTINCT record_id, content_hash FROM live) l
    LEFT JOIN (SELECT DISTINCT record_id, content_hash FROM {gold}) g ON g.record_id = l.record_id
    WHERE g.content_hash IS DISTINCT FROM l.content_hash),
to_embed AS (SELECT * FROM live WHERE record_id IN (FROM stale) OR chunk_key NOT IN (SELECT chunk_key FROM {gold}))"""


def top_k_hits_sql(
    questions: str, corpus: str, k: int, tiebreak_cols: str = "chunk_key"
) -> str:
    """Build a subquery for the top `k` rows of `corpus` per question by cosine similarity, excluding zero vectors."""
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, {tiebreak_cols}))::INT AS hit_rank
    FROM (SELECT q.question_id, c.* EXCLUDE (embedding), {cosine("q.query_vector", "c.embedding")} AS score
          FROM {questions} q, {corpus} c
          WHERE list_dot_product(q.query_vector::DOUBLE[], q.query_vector::DOUBLE[]) > 0
            AND list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[]) > 0)
    QUALIFY hit_rank <= {k})"""


BRONZE_CTE = f"bronze AS (SELECT *, {KEY_EXPRESSIONS} FROM policy_deliveries)"

LATEST_DELIVERIES_CTE = f"{BRONZE_CTE},\nlatest AS {latest_deliveries_sql('bronze')}"

LIVE_CHUNKS_CTE = f"live AS {live_chunks_sql('chunk_history')}"

LATEST_EMBEDDINGS_CTE = """newest AS MATERIALIZED (
    SELECT * FROM chunk_embeddings QUALIFY row_number() OVER (PARTITION BY chunk_key ORDER BY embedded_at DESC) = 1)"""

SEARCHABLE_CTE = f"{LATEST_EMBEDDINGS_CTE},\nsearchable AS MATERIALIZED (SELECT * FROM newest WHERE {usable('embedding')})"

USABLE_SUITE_CTE = f"suite AS MATERIALIZED (SELECT * FROM suite_questions WHERE {usable('query_vector')})"

# Parse each landed file into its top-level `elements`, and unnest the well-formed files into `objects`.
LANDED_FILES_CTE = r"""
files AS (
    SELECT *, coalesce(len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements), false) AS is_sound
    FROM (SELECT file_name, landed_at,
                 CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN []::JSON[]
                      WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_extract(TRY_CAST(body AS JSON), '$[*]')
                      ELSE [TRY_CAST(body AS JSON)] END AS elements
          FROM landing_files)),
objects AS (SELECT file_name, landed_at, unnest(elements) AS object FROM files WHERE is_sound)"""

LANDED_DOCUMENTS_CTE = f"""{LANDED_FILES_CTE},
landed AS (
    SELECT *, file_name AS source_path, {KEY_EXPRESSIONS}
    FROM (SELECT file_name, landed_at, object ->> 'source_file' AS source_file, object ->> 'path' AS path,
                 object ->> 'category' AS category, object ->> 'content' AS content
          FROM objects))"""

QUESTIONS_CTE = f"""
questions AS (
    SELECT r.* EXCLUDE (question, typed),
           coalesce(typed, p.question, (SELECT question FROM question_presets WHERE preset = 'leave allowance'))
               AS question,
           CASE WHEN typed IS NOT NULL THEN 'custom' WHEN p.preset IS NOT NULL THEN 'preset' ELSE 'default' END
               AS origin
    FROM (SELECT *, nullif(regexp_replace(question, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '') AS typed
          FROM ask_requests) r
    LEFT JOIN question_presets p ON p.preset = r.preset)"""

HITS_CTE = "hits AS (SELECT DISTINCT * FROM served_hits)"

QUOTED_ANSWER = (
    "first(chunk || ' (' || coalesce(source_file, 'None') || ')' ORDER BY hit_rank)"
)
