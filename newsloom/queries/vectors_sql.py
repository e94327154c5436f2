"""Exact vector queries in DuckDB SQL. These compare all pairs, so they only suit small tables."""

_VALID_VECTORS = """
SELECT article_id, CAST(vector AS DOUBLE[]) AS vector FROM article_vectors
WHERE len(vector) = 64 AND len(list_filter(vector, lambda x: isfinite(x))) = 64
    AND len(list_filter(vector, lambda x: x != 0)) > 0
"""

CUSTOM_ENCODER = """
SELECT article_id, CAST(dim AS INTEGER) AS dim,
    len(list_filter(chars, lambda c: unicode(c) % 16 = dim)) / greatest(len(chars), 1) AS value
FROM (SELECT article_id, regexp_extract_all(coalesce(text, ''), '(?s).') AS chars FROM articles),
    range(16) AS axes(dim)
"""

MEMBERSHIP_STRENGTH = f"""
WITH RECURSIVE usable AS MATERIALIZED ({_VALID_VECTORS}),
links AS MATERIALIZED (
    SELECT a.article_id, b.article_id AS other_id, list_distance(a.vector, b.vector) AS distance
    FROM usable AS a JOIN usable AS b ON a.article_id != b.article_id WHERE distance <= 0.25),
reached AS (
    SELECT article_id, article_id AS origin
        FROM links GROUP BY ALL HAVING article_id < min(other_id)
    UNION SELECT other_id, origin FROM reached JOIN links USING (article_id)),
members AS (SELECT article_id, min(origin) AS origin FROM reached GROUP BY article_id),
topics AS (
    SELECT origin, row_number() OVER (ORDER BY count(*) DESC, origin) - 1 AS topic
    FROM members GROUP BY origin),
cores AS (SELECT article_id, min(distance) AS core
    FROM links WHERE distance > 0 GROUP BY article_id)
SELECT article_id, coalesce(topic, -1) AS topic,
    if(origin IS NULL, 0, coalesce(min(core) OVER (PARTITION BY origin) / core, 1)) AS probability
FROM article_vectors LEFT JOIN members USING (article_id) LEFT JOIN topics USING (origin)
LEFT JOIN cores USING (article_id)
"""

DENSITY_CLUSTERS = f"SELECT article_id, topic FROM ({MEMBERSHIP_STRENGTH})"

_NEAREST_CENTROID = f"""
WITH usable AS MATERIALIZED ({_VALID_VECTORS}),
centres AS (
    SELECT topic, list(mean ORDER BY axis) AS centre FROM (
        SELECT topic, axis, avg(vector[axis]) AS mean
        FROM usable JOIN article_topics USING (article_id), range(1, 65) AS axes(axis)
        WHERE topic != -1 GROUP BY ALL)
    GROUP BY topic HAVING bool_or(mean != 0))
SELECT article_id, topic AS nearest_topic, list_cosine_similarity(vector, centre) AS similarity
FROM usable, centres
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(similarity, 9) DESC, topic) = 1
"""

ASSIGN_NEW_ARTICLES = f"""
SELECT article_id, coalesce(nearest_topic, -1) AS topic, similarity
FROM article_vectors ANTI JOIN article_topics USING (article_id)
LEFT JOIN ({_NEAREST_CENTROID}) USING (article_id)
"""

MISFILED_ARTICLES = f"""
SELECT article_id, topic, nearest_topic, similarity
FROM article_topics JOIN ({_NEAREST_CENTROID}) USING (article_id)
WHERE topic NOT IN (nearest_topic, -1)
"""

MATCH_TRENDS = f"""
WITH shared AS (
    SELECT found.topic, filed.topic AS filed_topic, count(*) AS n, count(filed.topic) AS n_shared
    FROM ({DENSITY_CLUSTERS}) AS found
    LEFT JOIN (FROM article_topics WHERE topic != -1) AS filed USING (article_id)
    WHERE found.topic != -1 GROUP BY ALL)
SELECT topic, CAST(sum(n) OVER (PARTITION BY topic) AS BIGINT) AS n_articles, filed_topic, n_shared
FROM shared QUALIFY row_number() OVER (PARTITION BY topic ORDER BY n_shared DESC, filed_topic) = 1
"""
