"""DuckDB SQL equivalents of the article reports."""

from newsloom.queries.common_sql import TERM_PATTERN, utc_day_sql

RECRAWLED_ARTICLES = """
SELECT url, arg_min(article_id, (batch_id, article_id)) AS article_id, min(batch_id) AS first_batch,
    max(batch_id) AS last_batch, count(*) AS n_copies, count(DISTINCT [text]) AS n_texts
FROM articles WHERE url IS NOT NULL GROUP BY url
"""

SOURCE_DAILY_COUNTS = f"""
SELECT source, {utc_day_sql("published_ms")} AS day,
    count(*) AS n_articles, count(DISTINCT url) AS n_urls,
    count(*) FILTER (text IS NULL OR text = '' OR text = title) AS n_without_body,
    CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS n_chars
FROM articles GROUP BY ALL
"""

EXACT_SOURCE_VOCABULARY = f"""
SELECT source, count(*) AS n_articles, count(DISTINCT url) AS n_urls,
    list_unique(flatten(list(regexp_extract_all(lower(coalesce(text, '')), '{TERM_PATTERN}')))) AS n_terms
FROM articles GROUP BY source
"""
