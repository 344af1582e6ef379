"""DuckDB SQL reference implementations of the corpus queries, written for clarity over speed."""

import string

_TEXT = "coalesce(text, '')"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


URL_VERDICTS = f"""
WITH located AS (
    SELECT page_id,
        {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
judged AS (
    SELECT page_id, host, path,
        arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS verdict
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY ALL
),
flagged AS (
    SELECT page_id, '*^' || last(word ORDER BY length(word), word) || '^*' AS pattern
    FROM (SELECT page_id, unnest(regexp_extract_all(host, '[a-z0-9]+')) AS word, rule FROM judged)
    WHERE rule IS NULL
        AND word IN ('ads', 'adult', 'bets', 'casino', 'pills', 'porn', 'spam', 'xxx')
    GROUP BY ALL
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM judged LEFT JOIN flagged USING (page_id)"""

EXACT_DUPLICATES = rf"""
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY length({_TEXT}) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace({_TEXT}, '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM worded
    )
    QUALIFY place <= greatest(n - 5, 0)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *,
        regexp_replace({_ascii_lower("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')
            AS content,
        length(content) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY content) AS stays
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
