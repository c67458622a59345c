"""Plain SQL, in DuckDB's dialect, for the corpus queries whose result SQL can state.

It ignores how the work scales, which makes it the yardstick that the tests hold the queries to.
"""

WARC_ROUND_TRIP = """
WITH stored AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder,
           strlen(payload) >= 1000 AND holder > page_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN holder END AS refers_to
FROM stored
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
    FROM placed
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place <= greatest(n - 2, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY ALL
), members AS (
    SELECT * FROM shingled JOIN sets USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT links.doc_id, reached.other FROM links JOIN reached ON links.other = reached.doc_id
)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""
