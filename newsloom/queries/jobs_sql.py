"""DuckDB SQL equivalents of the batch job outputs."""

from newsloom.queries.batches_sql import LATEST_RECORDS, READ_BATCHES, SEEN_URLS
from newsloom.queries.feeds_sql import FEED_ENTRIES, rank_entries_sql
from newsloom.queries.pages_sql import PAGE_BODIES
from newsloom.queries.text_sql import preprocess_sql
from newsloom.queries.topics_sql import keywords_sql, representatives
from newsloom.queries.vectors_sql import DENSITY_CLUSTERS

_ARTICLE_COLUMNS = "batch_id, source, url, title, published_ms, text"

_SELECTED_ENTRIES = f"""
SELECT run_at, strftime(epoch_ms(epoch_ms(run_at)), 'news_%Y%m%d_%H%M%S') AS batch_id, source,
    link AS url, title, published_ms, coalesce(nullif(body, ''), title) AS text
FROM ({rank_entries_sql(FEED_ENTRIES)}) JOIN feeds USING (rss)
LEFT JOIN ({PAGE_BODIES}) AS pages ON pages.url = link WHERE rank <= 15
QUALIFY row_number() OVER (PARTITION BY run_at, link ORDER BY feed_pos, rank) = 1
"""

INGEST_ARTICLES = f"""
WITH RECURSIVE picks AS MATERIALIZED (
    FROM ({_SELECTED_ENTRIES}) JOIN (
        SELECT run_at, row_number() OVER (ORDER BY run_at) AS run FROM feed_payloads GROUP BY run_at
    ) USING (run_at)),
batches AS (
    SELECT 0 AS run, coalesce(list(url), []) AS urls FROM ({SEEN_URLS})
    UNION ALL
    SELECT run + 1, (SELECT coalesce(list(url), []) FROM picks
                     WHERE picks.run = batches.run + 1 AND NOT list_contains(urls, url))
    FROM batches WHERE run < (SELECT max(run) FROM picks))
SELECT {_ARTICLE_COLUMNS}
    FROM picks SEMI JOIN (SELECT run, unnest(urls) AS url FROM batches) USING (run, url)
"""

INGEST_INTO_ARCHIVE = f"""
SELECT {_ARTICLE_COLUMNS} FROM ({_SELECTED_ENTRIES}) ANTI JOIN articles USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_at) = 1
"""

CLEAN_LATEST_BATCH = preprocess_sql(LATEST_RECORDS, "record_pos")

CLEAN_BATCH_BACKLOG = preprocess_sql(READ_BATCHES, "file_name, record_pos")

PREPROCESS_ARTICLES = f"""
SELECT article_id, batch_id, url, processed_text FROM ({preprocess_sql("FROM articles", "article_id")})
"""

INGEST_AND_CLEAN = preprocess_sql(INGEST_ARTICLES, "batch_id, url")

PUBLISH_BATCHES = f"SELECT {_ARTICLE_COLUMNS} FROM articles"

UPSERT_ARTICLES = f"""
WITH versions AS (
    SELECT {_ARTICLE_COLUMNS}, false AS is_record, article_id AS place FROM articles
    UNION ALL
    SELECT {_ARTICLE_COLUMNS}, true, record_pos
        FROM (SELECT *, file_name[:-6] AS batch_id FROM ({READ_BATCHES})))
SELECT {_ARTICLE_COLUMNS}, CASE
    WHEN bool_and(is_record) OVER (PARTITION BY url) THEN 'inserted'
    WHEN is_record THEN 'updated' ELSE 'kept' END AS action
FROM versions WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY batch_id DESC, is_record DESC, place) = 1
"""

REFILL_FAILED_BODIES = f"""
SELECT article_id, url, coalesce(body, text) AS text, body IS NOT NULL AS refilled
FROM articles LEFT JOIN (FROM ({PAGE_BODIES}) WHERE body != '') USING (url)
WHERE text IS NULL OR text = '' OR text = title
"""

_CLUSTERED_ARTICLES = "FROM articles JOIN clusters USING (article_id)"

VECTOR_TRENDS = f"""
WITH clusters AS MATERIALIZED ({DENSITY_CLUSTERS})
SELECT topic, count(*) AS n_articles, if(topic != -1, concat_ws('_', topic, terms), NULL) AS name,
    lead_article_id
FROM clusters
LEFT JOIN (
    SELECT topic, string_agg(term, '_' ORDER BY rank) AS terms
    FROM ({keywords_sql(_CLUSTERED_ARTICLES)}) WHERE rank <= 4 GROUP BY topic) USING (topic)
LEFT JOIN (
    SELECT topic, article_id AS lead_article_id FROM ({representatives(_CLUSTERED_ARTICLES)}) WHERE rank = 1
) USING (topic)
GROUP BY topic, terms, lead_article_id
"""
