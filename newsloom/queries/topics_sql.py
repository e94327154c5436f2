"""DuckDB SQL versions of the topic queries. ``docs`` is a query returning ``topic`` and ``text``."""

from newsloom.queries.common_sql import (
    TERM_PATTERN,
    trim_sql,
    utc_day_sql,
    strip_punctuation_sql,
)
from newsloom.queries.text_sql import REMOVE_STOPWORDS, STRIP_BOILERPLATE, TRUNCATE_DOCS

_ASSIGNED_ARTICLES = "FROM articles JOIN article_topics USING (article_id)"
_TERMS = f"unnest(regexp_extract_all(lower(text), '{TERM_PATTERN}')) AS term"


def _term_counts_sql(docs: str) -> str:
    return f"""
    SELECT topic, term, count(*) AS n FROM (SELECT topic, {_TERMS} FROM ({docs})) GROUP BY ALL"""


def _term_weights_sql(docs: str) -> str:
    return f"""
    WITH counts AS MATERIALIZED ({_term_counts_sql(docs)})
    SELECT topic, term, ln(1 + mean_length / sum(n) OVER (PARTITION BY term)) AS idf,
        n / sum(n) OVER (PARTITION BY topic) * idf AS score
    FROM counts, (SELECT sum(n) // count(DISTINCT topic) AS mean_length FROM counts)"""


def keywords_sql(docs: str) -> str:
    window_spec = "PARTITION BY topic ORDER BY round(score, 9) DESC, term"
    return f"""
    SELECT topic, CAST(row_number() OVER ({window_spec}) AS INTEGER) AS rank, term, score
    FROM ({_term_weights_sql(docs)}) QUALIFY rank <= 10"""


def _candidate_ctes_sql(docs: str) -> str:
    return f"""
    WITH weights AS MATERIALIZED (
        SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY topic)) AS direction
        FROM ({_term_weights_sql(docs)})),
    vectors AS MATERIALIZED (
        SELECT topic, article_id, term, direction, count(*) * idf
            / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY article_id)) AS weight
        FROM (SELECT article_id, topic, {_TERMS} FROM ({docs})) JOIN weights USING (topic, term)
        WHERE topic != -1 GROUP BY topic, article_id, term, direction, idf),
    candidates AS MATERIALIZED (
        SELECT topic, article_id, sum(weight * direction) AS similarity
            FROM vectors GROUP BY ALL)"""


def representatives(docs: str) -> str:
    window_spec = "PARTITION BY topic ORDER BY round(similarity, 9) DESC, article_id"
    return f"""{_candidate_ctes_sql(docs)}
    SELECT topic, CAST(row_number() OVER ({window_spec}) AS INTEGER) AS rank, article_id, similarity
    FROM candidates QUALIFY rank <= 4"""


def _mmr_step_sql(rank: int) -> str:
    return f"""
    picks_{rank} AS MATERIALIZED (
        FROM picks_{rank - 1} UNION ALL
        SELECT topic, {rank}, article_id, similarity
        FROM candidates ANTI JOIN picks_{rank - 1} USING (article_id) LEFT JOIN (
            SELECT article_id, max(cosine) AS likeness FROM (
                SELECT own.article_id, sum(own.weight * picked.weight) AS cosine
                FROM vectors AS own
                JOIN (FROM vectors SEMI JOIN picks_{rank - 1} USING (article_id)) AS picked
                USING (topic, term) GROUP BY own.article_id, picked.article_id)
            GROUP BY article_id) USING (article_id)
        QUALIFY row_number() OVER (PARTITION BY topic
            ORDER BY round(0.7 * similarity - 0.3 * coalesce(likeness, 0), 9) DESC,
                article_id) = 1)"""


TOPIC_TERM_COUNTS = _term_counts_sql(_ASSIGNED_ARTICLES)

CLASS_TFIDF = (
    f"SELECT topic, term, score FROM ({_term_weights_sql(_ASSIGNED_ARTICLES)})"
)

TOPIC_KEYWORDS = f"SELECT * FROM ({keywords_sql(_ASSIGNED_ARTICLES)}) WHERE topic != -1"

_CONTENT_DOCS = f"""
SELECT topic, content_text AS text FROM ({REMOVE_STOPWORDS}) JOIN article_topics USING (article_id)
"""
SEGMENTED_TOPIC_KEYWORDS = (
    f"SELECT * FROM ({keywords_sql(_CONTENT_DOCS)}) WHERE topic != -1"
)

_SOURCE_DOCS = f"""
SELECT source AS topic, {strip_punctuation_sql("lower(nfc_normalize(clean_text))")} AS text
FROM articles JOIN ({STRIP_BOILERPLATE}) USING (article_id) WHERE source IS NOT NULL
"""
SOURCE_KEYWORDS = (
    f"SELECT topic AS source, rank, term, score FROM ({keywords_sql(_SOURCE_DOCS)})"
)

RENUMBER_TOPICS = """
SELECT article_id, topic AS old_topic, coalesce(number, -1) AS topic
FROM article_topics LEFT JOIN (
    SELECT topic, row_number() OVER (ORDER BY count(*) DESC, min(article_id)) - 1 AS number
    FROM article_topics WHERE topic != -1 GROUP BY topic) USING (topic)
"""

REPRESENTATIVE_DOCS = representatives(_ASSIGNED_ARTICLES)

DIVERSE_DOCS = f"""{_candidate_ctes_sql(_ASSIGNED_ARTICLES)},
picks_1 AS MATERIALIZED (
    SELECT topic, 1 AS rank, article_id, similarity FROM candidates
    QUALIFY row_number() OVER (PARTITION BY topic
        ORDER BY round(similarity, 9) DESC, article_id) = 1),
{", ".join(_mmr_step_sql(rank) for rank in (2, 3, 4))}
SELECT * FROM picks_4
"""

TOPIC_PROMPTS = f"""
SELECT topic, coalesce(listed, '') AS keywords, concat(
    'Keywords: ', listed, chr(10), 'Articles:', chr(10), documents, chr(10), 'Headline:') AS prompt
FROM (SELECT DISTINCT topic {_ASSIGNED_ARTICLES} WHERE topic != -1)
LEFT JOIN (
    SELECT topic, string_agg(term, ', ' ORDER BY rank) AS listed
        FROM ({TOPIC_KEYWORDS}) GROUP BY topic
) USING (topic)
LEFT JOIN (
    SELECT topic, string_agg('- ' || by_words, chr(10) ORDER BY rank) AS documents
    FROM ({REPRESENTATIVE_DOCS}) JOIN ({TRUNCATE_DOCS}) USING (article_id) GROUP BY topic
) USING (topic)
"""

CLEAN_LABELS = f"""
SELECT reply_id, topic, if(is_fallback, 'Lỗi API',
    replace(regexp_replace({trim_sql("reply")}, '["'']', '', 'g'), chr(10), ' ')) AS label,
    is_fallback, error
FROM (SELECT *, error IS NOT NULL OR reply IS NULL OR reply = '' AS is_fallback FROM label_replies)
"""

LABEL_TOPICS = f"""
WITH labels AS (
    SELECT label_replies.topic, arg_max(label, (replied_at, reply_id)) AS label
    FROM label_replies JOIN ({CLEAN_LABELS}) USING (reply_id) GROUP BY ALL),
places AS (
    SELECT topic, CAST(unnest(range(11)) AS INTEGER) AS rank
    FROM (SELECT DISTINCT topic {_ASSIGNED_ARTICLES} WHERE topic != -1))
SELECT topic, rank AS pos, if(rank = 0, coalesce(label, 'Lỗi API'), coalesce(term, '')) AS entry,
    if(rank = 0, 1, coalesce(score, 0)) AS score
FROM places LEFT JOIN labels USING (topic) LEFT JOIN ({TOPIC_KEYWORDS}) USING (topic, rank)
WHERE rank < 10 OR term IS NOT NULL
"""

TOPIC_SUMMARY = f"""
SELECT topic, count(*) AS n_articles, name {_ASSIGNED_ARTICLES} LEFT JOIN (
    SELECT topic, topic || '_' || string_agg(entry, '_' ORDER BY pos) AS name
    FROM ({LABEL_TOPICS}) WHERE pos < 4 GROUP BY topic) USING (topic)
GROUP BY topic, name
"""

TOPIC_SOURCE_COVERAGE = f"""
SELECT topic, count(*) AS n_articles, count(DISTINCT source) AS n_sources,
    first(source ORDER BY n DESC, source) AS top_source, max(n) / count(*) AS top_share,
    first(source ORDER BY published_ms, article_id) FILTER (published_ms IS NOT NULL)
        AS first_source,
    min(published_ms) AS first_ms
FROM (SELECT *, count(*) OVER (PARTITION BY topic, source) AS n {_ASSIGNED_ARTICLES}
      WHERE topic != -1 AND source IS NOT NULL)
GROUP BY topic
"""

DAILY_TOP_TOPICS = f"""
WITH sizes AS (
    SELECT {utc_day_sql("published_ms")} AS day, topic, count(DISTINCT url) AS n_urls {_ASSIGNED_ARTICLES}
    WHERE topic != -1 AND url IS NOT NULL AND published_ms IS NOT NULL GROUP BY ALL)
SELECT today.day, CAST(row_number() OVER (
        PARTITION BY today.day ORDER BY today.n_urls DESC, today.topic) AS INTEGER) AS rank,
    today.topic, today.n_urls, coalesce(earlier.n_urls, 0) AS n_previous
FROM sizes AS today
LEFT JOIN sizes AS earlier ON earlier.topic = today.topic AND earlier.day = today.day - 1
QUALIFY rank <= 10
"""

TOPIC_COHERENCE = f"""
WITH chosen AS MATERIALIZED (
    SELECT topic, term, count(*) OVER (PARTITION BY term) AS n_topics FROM ({TOPIC_KEYWORDS})),
held AS MATERIALIZED (
    SELECT term, list(DISTINCT article_id) AS ids
    FROM (SELECT article_id, {_TERMS} {_ASSIGNED_ARTICLES}) SEMI JOIN chosen USING (term) GROUP BY term),
pairs AS (
    SELECT topic, len(list_intersect(x.ids, y.ids)) / n AS p, len(x.ids) * len(y.ids) / n / n AS q
    FROM (FROM chosen JOIN held USING (term)) AS x
    JOIN (FROM chosen JOIN held USING (term)) AS y USING (topic), (SELECT count(*) AS n {_ASSIGNED_ARTICLES})
    WHERE x.term < y.term),
means AS (
    SELECT topic, avg(CASE p WHEN 0 THEN -1 WHEN 1 THEN 1 ELSE ln(p / q) / -ln(p) END) AS coherence
    FROM pairs GROUP BY topic)
SELECT topic, CAST(count(*) AS INTEGER) AS n_keywords, coherence,
    CAST(count(*) FILTER (n_topics = 1) AS INTEGER) AS n_exclusive
FROM chosen LEFT JOIN means USING (topic) GROUP BY topic, coherence
"""
