"""Brute-force DuckDB SQL versions of the exact corpus reports, used as references in tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(words_table: str, key_col: str, size: int) -> str:
    """Build SQL for the n-gram (``run``) of up to ``size`` words at each 1-based ``place``."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
    FROM (SELECT {key_col}, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM {words_table})"""


SUBSTRING_DEDUP = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
runs AS ({_ngrams_sql("worded", "doc_id", 13)}),
judged AS (
    SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS copied FROM runs),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DEDUP = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("worded", "doc_id", 5)})
    WHERE place = 1 OR place + 4 <= n),
sizes AS (
    SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
meetings AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS (
    SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

DECONTAMINATION = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place:place + 9] AS wanted
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM items)
    WHERE place = 1 OR place + 9 <= len(words)),
openings AS (
    SELECT doc_id, place, string_split(run, ' ')[1:size] AS wanted
    FROM ({_ngrams_sql("worded", "doc_id", 10)}), (SELECT DISTINCT len(wanted) AS size FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(wanted))) AS hit
    FROM openings JOIN windows USING (wanted))
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""
