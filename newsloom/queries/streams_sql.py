"""DuckDB SQL equivalents of the streaming job outputs after all available input is processed."""

from newsloom.queries.feeds_sql import ARTICLE_RECORDS
from newsloom.queries.jobs_sql import CLEAN_BATCH_BACKLOG, INGEST_INTO_ARCHIVE
from newsloom.queries.topics_sql import TOPIC_KEYWORDS
from newsloom.queries.vectors_sql import ASSIGN_NEW_ARTICLES

STREAM_CLEAN = CLEAN_BATCH_BACKLOG

STREAM_INGEST = INGEST_INTO_ARCHIVE

STREAM_ATTACH_PAGES = ARTICLE_RECORDS

STREAM_TOPIC_KEYWORDS = TOPIC_KEYWORDS

STREAM_TOPIC_SIZES = f"""
SELECT topic, count(*) FILTER (is_filed) AS n_filed, count(*) FILTER (NOT is_filed) AS n_new,
    count(*) AS n_total
FROM (SELECT topic, true AS is_filed FROM article_topics
      UNION ALL SELECT topic, false FROM ({ASSIGN_NEW_ARTICLES}))
GROUP BY topic
"""
