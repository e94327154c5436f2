"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_positions_sql(
    words_expr: str, table: str = "documents", key: str = "doc_id"
) -> str:
    return f"""
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM (SELECT {key}, {words_expr} AS words FROM {table})"""


def _ngram_sql(length: int, key: str = "doc_id") -> str:
    window_frame = f"ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY {key} {window_frame})"


SUBSTRING_DEDUP = f"""
WITH windows AS (SELECT *, {_ngram_sql(50)} AS passage FROM ({_word_positions_sql(_WORDS)})),
judged AS (
    SELECT *, place + 49 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_later
    FROM windows),
marked AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM benchmark),
patterns AS (
    SELECT CAST(item_id AS VARCHAR) AS id, word, least(n, 10) AS length,
        {_ngram_sql(10, "line")} AS pattern
    FROM ({_word_positions_sql(_ALPHANUMERIC, "items", "line, item_id")}) QUALIFY place + length <= n + 1),
windows AS (SELECT *, {_ngram_sql(10)} AS passage FROM ({_word_positions_sql(_ALPHANUMERIC)})),
hits AS (
    SELECT doc_id, id, unnest(range(place, place + length)) AS hit
    FROM windows JOIN patterns USING (word) WHERE starts_with(passage || ' ', pattern || ' '))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT id, ',' ORDER BY id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len({_ALPHANUMERIC}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
