"""DuckDB SQL equivalents of the text queries."""

from newsloom.queries.common_sql import (
    WHITESPACE_CHARS,
    TERM_PATTERN,
    trim_sql,
    utc_day_sql,
    strip_punctuation_sql,
)
from newsloom.queries.segmentation_sql import segment_sql

_LINE_BREAK = r"[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]"
_TITLE_AND_BODY = "concat(title, '. ', text)"
_FOOTER_MARKERS = """
(SELECT coalesce(list(DISTINCT entry), []) AS markers FROM word_lists WHERE kind = 'footer')
"""
_STOP_WORDS = "(SELECT entry FROM word_lists WHERE kind = 'stop')"
_URL = f"https?://[^{WHITESPACE_CHARS}]+"
_EMAIL = f"[^{WHITESPACE_CHARS}]+@[^{WHITESPACE_CHARS}]+"
_NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"


def _strip_footer_sql(records_sql: str, text_expr: str) -> str:
    """Build a query that adds ``lines``, ``cut`` (footer start) and ``kept`` (unique body lines)."""
    return f"""
    SELECT *, list_filter(lines, lambda line, place:
        (cut IS NULL OR place < cut) AND list_position(lines, line) = place) AS kept
    FROM (
        SELECT *, list_position(list_transform(lines, lambda line:
            len(list_filter(markers, lambda marker: contains(line, marker))) > 0), true) AS cut
        FROM (
            SELECT *, list_filter(list_transform(
                regexp_split_to_array(coalesce({text_expr}, ''), '{_LINE_BREAK}'),
                lambda line: {trim_sql("line")}), lambda line: line != '') AS lines
            FROM ({records_sql}), {_FOOTER_MARKERS}))"""


def preprocess_sql(records_sql: str, key: str) -> str:
    """Build a query that adds ``processed_text`` to ``records_sql``. ``key`` must be unique."""
    stripped_sql = _strip_footer_sql("FROM keyed", _TITLE_AND_BODY)
    docs_sql = f"SELECT id, array_to_string(kept, ' ') AS text FROM ({stripped_sql})"
    return f"""
    WITH keyed AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {key}) AS id FROM ({records_sql}))
    SELECT keyed.* EXCLUDE (id), {strip_punctuation_sql("segmented_text")} AS processed_text
    FROM keyed JOIN ({segment_sql(docs_sql)}) USING (id)"""


_PROCESSED_WORDS = f"""
SELECT article_id, source, word, place, word IN {_STOP_WORDS} AS is_stop
FROM (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(processed_text, '[^ ]+') AS words
          FROM ({preprocess_sql("FROM articles", "article_id")})))
"""

STRIP_BOILERPLATE = f"""
SELECT article_id, coalesce(array_to_string(kept, chr(10)), '') AS clean_text,
    CAST(len(kept) AS INTEGER) AS n_lines, cut IS NOT NULL AS was_cut
FROM ({_strip_footer_sql("FROM articles", "text")})
"""

NORMALIZE_TEXT = f"""
SELECT article_id, {strip_punctuation_sql("lower(nfc_normalize(coalesce(text, '')))")} AS normal_text,
    nfc_normalize(text) IS DISTINCT FROM text AS was_recomposed
FROM articles
"""

TONE_MARKS = """
WITH spellings AS (
    SELECT concat(string_agg(regexp_escape(entry) || '|', '' ORDER BY length(entry) DESC), '(?s).')
        AS pattern, list(entry) AS entries, list(replacement) AS replacements
    FROM word_lists WHERE kind = 'tone' AND entry != '' AND replacement IS NOT NULL),
texts AS (
    SELECT *, regexp_extract_all(nfc_normalize(coalesce(text, '')), pattern) AS parts
    FROM articles, spellings)
SELECT article_id, coalesce(array_to_string(list_transform(
        parts, lambda part: coalesce(replacements[list_position(entries, part)], part)), ''), '')
    AS mapped_text,
    CAST(len(list_filter(parts, lambda part: list_contains(entries, part))) AS INTEGER)
        AS n_replaced
FROM texts
"""

REMOVE_STOPWORDS = f"""
SELECT article_id,
    coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_stop), '') AS content_text,
    CAST(count(*) FILTER (NOT is_stop) AS INTEGER) AS n_kept,
    CAST(count(*) FILTER (is_stop) AS INTEGER) AS n_removed
FROM articles LEFT JOIN ({_PROCESSED_WORDS}) USING (article_id) GROUP BY article_id
"""

EXTRACT_PATTERNS = " UNION ALL ".join(
    f"""SELECT article_id, '{kind}' AS kind,
        CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS match_pos, unnest(found) AS match_text
    FROM (SELECT article_id, regexp_extract_all(text, '{pattern}') AS found FROM articles)"""
    for kind, pattern in (("url", _URL), ("email", _EMAIL), ("number", _NUMBER))
)

MASK_PATTERNS = f"""
SELECT article_id, regexp_replace(no_emails, '{_NUMBER}', '<NUM>', 'g') AS masked_text,
    CAST(len(regexp_extract_all(whole, '{_URL}')) AS INTEGER) AS n_urls,
    CAST(len(regexp_extract_all(no_urls, '{_EMAIL}')) AS INTEGER) AS n_emails,
    CAST(len(regexp_extract_all(no_emails, '{_NUMBER}')) AS INTEGER) AS n_numbers
FROM (
    SELECT article_id, coalesce(text, '') AS whole,
        regexp_replace(whole, '{_URL}', '<URL>', 'g') AS no_urls,
        regexp_replace(no_urls, '{_EMAIL}', '<EMAIL>', 'g') AS no_emails
    FROM articles)
"""

TRUNCATE_DOCS = f"""
SELECT article_id,
    coalesce(array_to_string(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')[:200], ' '), '') AS by_words,
    coalesce(left(text, 200), '') AS by_chars,
    coalesce(array_to_string(regexp_extract_all(text, '{TERM_PATTERN}')[:200], ' '), '') AS by_terms
FROM articles
"""

FOOTER_MARKER_HITS = f"""
SELECT source, marker,
    count(*) AS n_articles, CAST(sum(len(lines) - cut + 1) AS BIGINT) AS n_lines_cut,
    count(*) FILTER (cut = 1) AS n_emptied
FROM (SELECT *, unnest(markers) AS marker FROM ({_strip_footer_sql("FROM articles", _TITLE_AND_BODY)}))
WHERE contains(lines[cut], marker) GROUP BY ALL
"""

FOOTER_CANDIDATES = f"""
WITH attributed AS ({_strip_footer_sql("FROM articles WHERE source IS NOT NULL AND url IS NOT NULL", "text")}),
totals AS (SELECT source, count(DISTINCT url) AS total FROM attributed GROUP BY source)
SELECT source, line, count(DISTINCT url) AS n_urls, n_urls / total AS url_share
FROM (SELECT source, url, unnest(kept) AS line FROM attributed) JOIN totals USING (source)
GROUP BY source, line, total HAVING n_urls >= 3 AND 5 * n_urls >= total
"""

WORD_FREQUENCIES = f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT article_id) AS n_articles,
    count(DISTINCT source) AS n_sources, is_stop
FROM ({_PROCESSED_WORDS}) GROUP BY word, is_stop
"""

RISING_WORDS = f"""
WITH dated AS (
    SELECT article_id, url, {utc_day_sql("published_ms")} AS day FROM articles
    WHERE url IS NOT NULL AND published_ms IS NOT NULL),
days AS (SELECT day, count(DISTINCT url) AS n FROM dated GROUP BY day),
words AS MATERIALIZED (
    SELECT day, word, count(DISTINCT url) AS n_urls
    FROM dated JOIN ({_PROCESSED_WORDS}) USING (article_id) WHERE NOT is_stop GROUP BY ALL),
compared AS (
    SELECT own.*, n,
        (SELECT coalesce(sum(n_urls), 0) FROM words
         WHERE word = own.word AND own.day - day BETWEEN 1 AND 7) AS n_before,
        (SELECT coalesce(sum(n), 0) FROM days WHERE own.day - day BETWEEN 1 AND 7) AS all_before
    FROM words AS own JOIN days USING (day) WHERE n_urls >= 5)
SELECT day, word, n_urls, CAST(n_before AS BIGINT) AS n_before,
    n_urls * (all_before + 1) / (n * (n_before + 1)) AS lift
FROM compared WHERE n_urls * (all_before + 1) >= 3 * n * (n_before + 1)
"""
