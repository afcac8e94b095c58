"""Brute-force DuckDB reference queries for two corpus jobs. Intended for small tables only."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tokens AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM tokens QUALIFY place = 0 OR place + 5 <= n
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
),
tokens AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
diagonals AS (
    SELECT d.id AS doc_id, d.n, i.id AS item_id, i.n AS item_n, least(i.n, 13) AS width,
        d.place - i.place AS shift, list(i.place) AS equal
    FROM tokens d JOIN tokens i USING (word) WHERE i.is_item AND NOT d.is_item
    GROUP BY ALL HAVING count(*) >= 8
),
windows AS (SELECT *, unnest(range(item_n - width + 1)) AS start FROM diagonals),
found AS (
    SELECT doc_id, item_id, start + shift AS place, width FROM windows
    WHERE start + shift BETWEEN 0 AND n - width
      AND len(list_intersect(equal, range(start, start + width))) >= if(width = 13, 11, width)
)
SELECT doc_id, count(place) > 0 AS contaminated, count(DISTINCT place) AS n_overlaps,
    min(place) AS first_word, max(place + width - 1) AS last_word, min(item_id) AS item_id
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""
