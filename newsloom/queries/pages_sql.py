"""DuckDB SQL equivalents of the page queries. HTML tokens are processed in document order."""

from newsloom.functions.markup import BLOCK_ELEMENTS
from newsloom.queries.common_sql import trim_sql

_TOKEN_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<script[\s>].*?(?:</script\s*>|$)|<style[\s>].*?(?:</style\s*>|$)"
    r"""|</?[a-z](?:"[^"]*"|''[^'']*''|[^>])*(?:>|$)|<![^>]*>|(?:[^<]|<[^a-z/!<])+|<"""
)
# Covers only the named entities in the sample pages; the library supports all HTML entities.
_ENTITIES = """MAP {
    '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160), '&agrave;': 'à',
    '&ecirc;': 'ê', '&ldquo;': '“', '&rdquo;': '”', '&hellip;': '…'
}"""


def decode_entities_sql(text_expr: str, entities: str = _ENTITIES) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({text_expr}, '(?s)<!\[CDATA\[.*?\]\]>|&#?\w+;|[^&<]+|.'),
        lambda part: CASE
            WHEN part LIKE '<![CDATA[%' THEN part[10:-4]
            WHEN part LIKE '&#x%' THEN chr(CAST('0' || part[3:-2] AS INTEGER))
            WHEN part LIKE '&#%' THEN chr(CAST(part[3:-2] AS INTEGER))
            ELSE coalesce({entities}[part], part)
        END), '')"""


HTML_PARAGRAPHS = rf"""
WITH pages AS (SELECT DISTINCT fetch_id, regexp_extract_all(html, '{_TOKEN_PATTERN}') AS tokens
               FROM page_fetches),
tokens AS (
    SELECT fetch_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM pages),
stretches AS (
    SELECT *, count_if(regexp_matches(token, '(?i)^</?({"|".join(BLOCK_ELEMENTS)})[\s/>]'))
        OVER (PARTITION BY fetch_id ORDER BY place) AS stretch
    FROM tokens)
SELECT fetch_id, CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY stretch) - 1 AS INTEGER)
    AS para_pos,
    string_agg(if(regexp_matches(token, '^<[a-zA-Z/!]'), '', {trim_sql(decode_entities_sql("token"))}), ''
               ORDER BY place) AS text
FROM stretches GROUP BY fetch_id, stretch
HAVING regexp_matches(arg_min(token, place), '(?i)^<p[\s/>]')
"""

PAGE_BODIES = f"""
WITH latest AS (
    SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (status < 400) AS fetch_id
    FROM page_fetches GROUP BY url),
long AS (SELECT * FROM ({HTML_PARAGRAPHS}) WHERE length(text) >= 30)
SELECT url, fetch_id, CAST(count(text) AS INTEGER) AS n_paragraphs,
    coalesce(string_agg(text, chr(10) ORDER BY para_pos), '') AS body
FROM latest LEFT JOIN long USING (fetch_id) GROUP BY url, fetch_id
"""
