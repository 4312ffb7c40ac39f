"""DuckDB SQL reference implementations of selected corpus queries, for validating results on small tables."""

EXACT_DUPLICATES_SQL = r"""
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept,
    sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""

SIMILARITY_CLUSTERS_SQL = r"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        coalesce(array_to_string(words[place:place + 4], ' '), '') FOR place IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, class_id, n_links, class_size, doc_id = class_id AS kept
FROM (SELECT doc_id, min(partner) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

URL_VERDICTS_SQL = """
WITH
sites(site, prefix, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
judged AS (
    SELECT parts.*, site || prefix AS rule, verdict, [
        pattern FOR pattern IN [
            '*casino*', '*-bets.*', '*-pills.*', '*porn*', '*.xxx', '*.adult-*', '*.spam-*', '*.ads.*', '*.ads-*'
        ] IF site IS NULL AND ('.' || host) GLOB pattern
    ][1] AS host_glob
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(host_glob IS NULL, 'allow', 'block')) AS verdict, host_glob
FROM judged
"""
