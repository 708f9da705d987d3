"""DuckDB reference SQL for validating the text queries, written for clarity rather than scale."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),"
    r" '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOW_SQL = "array_to_string(words[start + 1:start + width], ' ') AS run"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item_windows AS (
    SELECT item_id, {_WINDOW_SQL}
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS start FROM items WHERE width > 0)
),
doc_windows AS (
    SELECT doc_id, start, width, {_WINDOW_SQL}
    FROM (
        SELECT *, unnest(range(len(words) - width + 1)) AS start
        FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
    )
),
findings AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM doc_windows JOIN item_windows USING (run)
    )
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN findings USING (doc_id)
"""
