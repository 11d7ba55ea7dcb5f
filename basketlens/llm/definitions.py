"""Reference SQL for two corpus queries, used to validate their results with DuckDB.

The statements are written for clarity, not speed, and expect the corpus tables as views.
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
located AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
    arg_max(site || start, length(site || start)) AS rule,
    coalesce(arg_max(verdict, length(site || start)), 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
GROUP BY page_id, host, path
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle
    FROM (
        SELECT doc_id, len(words) AS n,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = r.doc_id) AS n_shingles,
    min(reached) AS component_id
FROM reachable r
GROUP BY doc_id
"""
