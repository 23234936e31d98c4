"""DuckDB equivalents of the `queries` that can be expressed in SQL, written for readability rather than scale."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(sha1(payload), n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]), '')
           AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM payloads"""

URL_VERDICTS = f"""
WITH addresses AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules (domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT DISTINCT ON (page_id) page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
ORDER BY length(domain || prefix) DESC"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_CASE}), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
                                                  lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2])))
                            AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
