"""DuckDB SQL equivalents of the feed queries."""

from newsloom.queries.common_sql import trim_sql
from newsloom.queries.pages_sql import PAGE_BODIES, decode_entities_sql

_XML_ENTITIES = (
    """MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}"""
)
_RFC_2822 = r"^(?:[a-z]+,? +)?(\d\d?) +([a-z]{3}) +(\d{4}|\d\d) +(\d\d?:\d\d)(:\d\d)?(?: +(\S+).*)?$"
_ISO_8601 = (
    r"^(\d{4}-\d\d-\d\d)t(\d\d:\d\d:\d\d)(?:(\.\d{1,3})\d*)?(z|[+-]\d\d:?\d\d)?$"
)


def _element_text_sql(tag_pattern: str) -> str:
    content = f"regexp_extract(entry, '(?s)<{tag_pattern}(?: [^>]*)?>(.*?)</{tag_pattern}>', 1)"
    return trim_sql(decode_entities_sql(content, _XML_ENTITIES))


def publish_time_sql(entries: str) -> str:
    """Build SQL that adds ``published_ms``, ``is_fallback`` and the corrected time ``meant_ms``."""
    return rf"""
    WITH texts AS (SELECT *, lower({trim_sql("date_text")}) AS written FROM ({entries})),
    parts AS (
        SELECT *,
            regexp_extract(written, '{_RFC_2822}', ['d', 'm', 'y', 'hm', 's', 'zone']) AS rfc,
            regexp_extract(written, '{_ISO_8601}', ['date', 'time', 'fraction', 'zone']) AS iso
        FROM texts),
    clocks AS (
        SELECT *, concat(rfc.zone, iso.zone) AS zone,
            epoch_ms(try_strptime(concat(
                rfc.d, ' ', rfc.m, ' ',
                CASE WHEN length(rfc.y) = 4 THEN '' WHEN rfc.y >= '69' THEN '19' ELSE '20' END,
                rfc.y, ' ', rfc.hm, coalesce(nullif(rfc.s, ''), ':00')
            ), '%d %b %Y %H:%M:%S')) AS rfc_ms,
            epoch_ms(TRY_CAST(concat(iso.date, ' ', iso.time, iso.fraction) AS TIMESTAMP)) AS iso_ms
        FROM parts),
    zones AS (
        SELECT *, CASE
            WHEN regexp_full_match(zone, '[+-]\d+')
                THEN CAST(zone AS INTEGER) // 100 * 60 + CAST(zone AS INTEGER) % 100
            WHEN regexp_full_match(zone, '[ecmp][sd]t')
                THEN -60 * (3 + strpos('ecmp', zone[1]) + CAST(zone[2] = 's' AS INTEGER))
            ELSE 0 END AS minutes,
            regexp_extract(zone, '^(?:gmt|utc)?([+-])(\d\d?)(?::(\d\d))?$', ['sign', 'h', 'm'])
                AS loose
        FROM clocks)
    SELECT *, coalesce(rfc_ms - minutes * 60000, epoch_ms(run_at)) AS published_ms,
        rfc_ms IS NULL AS is_fallback,
        coalesce(rfc_ms, iso_ms) - 60000 * coalesce(
            TRY_CAST(loose.sign || '1' AS INTEGER)
                * (60 * TRY_CAST(loose.h AS INTEGER) + coalesce(TRY_CAST(loose.m AS INTEGER), 0)),
            minutes) AS meant_ms
    FROM zones"""


def rank_entries_sql(entries: str) -> str:
    window = "PARTITION BY rss, run_at ORDER BY published_ms DESC, entry_pos"
    return f"SELECT *, row_number() OVER ({window}) AS rank FROM ({publish_time_sql(entries)})"


_ATOM_LINK = (
    """regexp_extract(entry, '<link (?:rel="alternate" )?href="([^"]*)"/>', 1)"""
)

# DuckDB has no XML parser, so a document is treated as well formed if its root element is closed.
FEED_ENTRIES = rf"""
WITH documents AS (
    SELECT DISTINCT rss, run_at,
        regexp_extract_all(xml, '(?s)<item>.*?</item>|<entry>.*?</entry>') AS entries
    FROM feed_payloads WHERE regexp_matches(xml, '</(rss|feed)>\s*$')),
entries AS (
    SELECT rss, run_at, generate_subscripts(entries, 1) - 1 AS entry_pos, unnest(entries) AS entry
    FROM documents)
SELECT rss, run_at, entry_pos, {_element_text_sql("title")} AS title,
    if(entry LIKE '<item>%', {_element_text_sql("link")}, {trim_sql(decode_entities_sql(_ATOM_LINK, _XML_ENTITIES))})
        AS link,
    coalesce(nullif({_element_text_sql("(?:pubDate|published)")}, ''), {_element_text_sql("updated")}) AS date_text
FROM entries
"""

_LOGGED_ENTRIES = f"""
SELECT DISTINCT rss, run_at, entry_pos, {trim_sql("title")} AS title, {trim_sql("link")} AS link,
    coalesce(nullif(published, ''), updated) AS date_text
FROM raw_entries
"""

PUBLISH_TIME = f"SELECT rss, run_at, entry_pos, published_ms, is_fallback FROM ({publish_time_sql(_LOGGED_ENTRIES)})"

PUBLISH_TIME_REPAIRED = f"""
SELECT rss, run_at, entry_pos, coalesce(meant_ms, epoch_ms(run_at)) AS published_ms,
    meant_ms IS NULL AS is_fallback,
    coalesce(meant_ms, epoch_ms(run_at)) - entries.published_ms AS shift_ms
FROM ({publish_time_sql(_LOGGED_ENTRIES)}) AS entries
"""

NEWEST_PER_FEED = f"""
SELECT rss, run_at, CAST(rank AS INTEGER) AS rank, entry_pos, title, link, published_ms
FROM ({rank_entries_sql(_LOGGED_ENTRIES)}) WHERE rank <= 15
"""

ARTICLE_RECORDS = f"""
SELECT source, link AS url, title, published_ms, coalesce(nullif(body, ''), title) AS text
FROM ({publish_time_sql(_LOGGED_ENTRIES)}) JOIN feeds USING (rss)
    LEFT JOIN ({PAGE_BODIES}) AS pages ON pages.url = link
QUALIFY row_number() OVER (
    PARTITION BY link ORDER BY run_at, feed_pos, published_ms DESC, entry_pos) = 1
"""

UNSEEN_ENTRIES = f"""
SELECT link AS url, min(run_at) AS first_run_at,
    count(*) AS n_entries, count(DISTINCT rss) AS n_feeds
FROM ({_LOGGED_ENTRIES}) ANTI JOIN articles ON articles.url = link GROUP BY link
"""

ADVANCE_SEEN = f"""
SELECT link AS url, min(run_at) AS added_at
FROM ({NEWEST_PER_FEED}) ANTI JOIN articles ON articles.url = link GROUP BY link
UNION SELECT url, NULL FROM articles WHERE url IS NOT NULL
"""

MISSED_ENTRIES = f"""
SELECT link AS url, min(rank) AS best_rank, count(*) AS n_entries
FROM ({rank_entries_sql(_LOGGED_ENTRIES)}) GROUP BY link HAVING min(rank) > 15
"""

FEED_HEALTH = f"""
WITH listed AS (SELECT rss, arg_min(source, feed_pos) AS source FROM feeds GROUP BY rss),
fetched AS (SELECT rss, count(DISTINCT run_at) AS n FROM feed_payloads GROUP BY rss)
SELECT rss, source, coalesce(n, 0) AS n_fetches,
    coalesce(n, 0) - count(DISTINCT run_at) AS n_empty_fetches, count(entry_pos) AS n_entries,
    count(DISTINCT link) FILTER (link != '') AS n_links,
        count(*) FILTER (is_fallback) AS n_bad_dates,
    max(published_ms) FILTER (NOT is_fallback) AS newest_ms
FROM listed FULL JOIN fetched USING (rss) LEFT JOIN ({publish_time_sql(FEED_ENTRIES)}) USING (rss)
GROUP BY rss, source, n
"""

CRAWL_FUNNEL = f"""
WITH entries AS (
    SELECT run_at, link, rank <= 15 AND rss IN (SELECT rss FROM feeds) AS is_picked
    FROM ({rank_entries_sql(FEED_ENTRIES)})),
judged AS (
    SELECT *, is_picked AND run_at = min(run_at) FILTER (is_picked) OVER (PARTITION BY link)
        AND link NOT IN (SELECT url FROM articles WHERE url IS NOT NULL) AS is_new
    FROM entries LEFT JOIN ({PAGE_BODIES}) ON url = link)
SELECT run_at, n_payloads, count(link) AS n_entries, count(*) FILTER (is_picked) AS n_picked,
    count(DISTINCT link) FILTER (is_picked) AS n_links,
    count(DISTINCT link) FILTER (is_new) AS n_new,
    count(DISTINCT link) FILTER (is_new AND body != '') AS n_with_body
FROM (SELECT run_at, count(DISTINCT rss) AS n_payloads FROM feed_payloads GROUP BY run_at)
LEFT JOIN judged USING (run_at) GROUP BY run_at, n_payloads
"""

SOURCE_OVERLAP = f"""
WITH links AS (SELECT DISTINCT source, link
    FROM ({_LOGGED_ENTRIES}) JOIN feeds USING (rss) WHERE link != ''),
sized AS (SELECT *, count(*) OVER (PARTITION BY source) AS n FROM links)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.link = b.link AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
"""
