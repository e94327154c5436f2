"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.queries import inputs
from newsloom.sources.scratch import new_scratch_folder
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables
from newsloom.streaming.cleaning import PROCESSED_SCHEMA, start_cleaning_stream
from newsloom.streaming.crawl import (
    ARTICLE_SCHEMA,
    CRAWLED_SCHEMA,
    FETCH_LIST_SCHEMA,
    start_attach_pages_stream,
    start_new_urls_stream,
    start_ingest_stream,
)
from newsloom.streaming.topics import (
    KEYWORD_SCHEMA,
    start_topic_keywords_stream,
    start_topic_sizes_stream,
)


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the records of each batch that arrives in a monitored drop folder."""
    tables = Tables(spark, folder)
    work_dir = new_scratch_folder(spark, "stream")
    sink = Table(spark, work_dir / "processed", PROCESSED_SCHEMA)
    drop_folder = inputs.restore_drop_folder(tables, work_dir)
    quarantine = Table(spark, work_dir / "quarantine")
    start_cleaning_stream(
        drop_folder, sink, quarantine, inputs.build_cleaner(tables)
    ).awaitTermination()
    return sink.read()


def stream_new_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Build a deduplicated fetch list from the entry stream, excluding URLs already stored."""
    tables = Tables(spark, folder)
    sink = Table(spark, new_scratch_folder(spark, "stream"), FETCH_LIST_SCHEMA)
    entries = tables.stream("raw_entries")
    start_new_urls_stream(entries, tables.arrivals("articles"), sink).awaitTermination()
    return sink.read()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new articles from a continuous crawl, deduplicated by URL."""
    tables = Tables(spark, folder)
    sink = Table(
        spark,
        new_scratch_folder(spark, "stream"),
        CRAWLED_SCHEMA,
        partition_by="batch_id",
    )
    # A crawl run can span files, so read all available files together to avoid splitting it.
    payloads = tables.arrivals("feed_payloads", "rss", "run_at")
    fetches = tables.arrivals("page_fetches", "fetch_id")
    articles = tables.arrivals("articles")
    start_ingest_stream(
        tables.read("feeds"), payloads, fetches, articles, sink
    ).awaitTermination()
    return sink.read()


def stream_attach_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert articles from the entry and page streams, regardless of arrival order."""
    tables = Tables(spark, folder)
    sink = Table(spark, new_scratch_folder(spark, "stream"), ARTICLE_SCHEMA, key="url")
    entries = tables.stream("raw_entries", "rss", "entry_pos")
    fetches = tables.stream("page_fetches", "fetch_id")
    start_attach_pages_stream(
        tables.read("feeds"), entries, fetches, sink
    ).awaitTermination()
    return sink.read()


def stream_topic_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles per topic, including previously unassigned ones from the vector stream."""
    tables = Tables(spark, folder)
    sink = Table(spark, new_scratch_folder(spark, "stream"))
    vector_stream = tables.stream("article_vectors")
    stored_vectors = tables.read("article_vectors")
    assignments = tables.read("article_topics")
    start_topic_sizes_stream(
        vector_stream, stored_vectors, assignments, inputs.VECTOR_DIMENSIONS, sink
    ).awaitTermination()
    return sink.read()


def stream_topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's keywords, refreshed as articles arrive."""
    tables = Tables(spark, folder)
    sink = Table(spark, new_scratch_folder(spark, "stream"), KEYWORD_SCHEMA)
    articles = tables.stream("articles", "article_id")
    start_topic_keywords_stream(
        articles, tables.read("article_topics"), sink
    ).awaitTermination()
    return sink.read()
