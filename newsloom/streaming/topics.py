"""Incrementally update topic sizes and keywords as articles arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.centres import NearestCentre, topic_centres
from newsloom.operators.keywords import count_terms, extract_topic_keywords
from newsloom.sources.store import Table
from newsloom.streaming.runner import start_stream

KEYWORD_SCHEMA = "topic bigint, rank int, term string, score double"


def start_topic_sizes_stream(
    vectors: DataFrame,
    assigned_vectors: DataFrame,
    assignments: DataFrame,
    dimensions: int,
    sizes: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count streamed ``vectors`` by nearest topic, skipping articles already in ``assignments``.

    Centroids are computed from ``assigned_vectors`` on the first run and persisted, so they stay
    fixed. ``sizes`` has the columns ``topic``, ``n_filed``, ``n_new`` and ``n_total``.
    """
    centroids = Table(sizes.spark, sizes.folder / "_centres")
    if not sizes.exists():
        centroids.replace(
            topic_centres(assigned_vectors.join(assignments, "article_id"), dimensions)
        )
        sizes.replace(
            _sum_topic_counts(
                assignments.selectExpr("topic", "1L AS n_filed", "0L AS n_new")
            )
        )
    nearest_centroid = NearestCentre(centroids.read(), dimensions)

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        new_assignments = nearest_centroid.assign(
            batch_df.join(assignments, "article_id", "left_anti")
        )
        new_counts = new_assignments.selectExpr("topic", "0L AS n_filed", "1L AS n_new")
        sizes.replace(
            _sum_topic_counts(sizes.read().drop("n_total").unionByName(new_counts)), tag
        )

    return start_stream(vectors, sizes, commit_batch, trigger_interval)


def start_topic_keywords_stream(
    articles: DataFrame,
    assignments: DataFrame,
    keywords: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, store the topic keywords for all ``articles`` seen so far.

    Cumulative term counts are persisted, so earlier articles are never reread.
    """
    term_counts = Table(keywords.spark, keywords.folder / "_counts")

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = count_terms(batch_df.join(assignments, "article_id"), "topic")
        if term_counts.exists():
            counts_df = (
                counts_df.union(term_counts.read())
                .groupBy("topic", "term")
                .agg(F.expr("sum(n) AS n"))
            )
        term_counts.replace(counts_df, tag)
        keywords.replace(extract_topic_keywords(term_counts.read()), tag)

    return start_stream(
        articles.select("article_id", "text"), keywords, commit_batch, trigger_interval
    )


def _sum_topic_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic").agg(
        F.expr("sum(n_filed) AS n_filed"),
        F.expr("sum(n_new) AS n_new"),
        F.expr("sum(n_filed + n_new) AS n_total"),
    )
