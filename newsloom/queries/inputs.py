"""Shared query and command inputs derived from the crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.functions.text import concat_title_and_body
from newsloom.operators.cleaning import TextCleaner
from newsloom.operators.encoders import Encoder
from newsloom.operators.segmentation import Segmenter
from newsloom.operators.word_vectors import WordVectorEncoder
from newsloom.sources.batch_folder import BatchFolder
from newsloom.sources.files import Location
from newsloom.sources.tables import Tables
from newsloom.sources.word_lists import WordLists

# Dimensionality of the vectors in article_vectors.
VECTOR_DIMENSIONS = 64


def load_word_lists(tables: Tables) -> WordLists:
    return WordLists.from_table(tables.read("word_lists"))


def segmenter(tables: Tables) -> Segmenter:
    return Segmenter(tables.read("lexicon"), tables.read("segment_rules"))


def build_cleaner(tables: Tables, word_lists: WordLists | None = None) -> TextCleaner:
    return TextCleaner(
        (word_lists or load_word_lists(tables)).footer_markers, segmenter(tables)
    )


def read_articles(tables: Tables) -> DataFrame:
    """Read the articles table, partitioned for expensive text processing."""
    return tables.spread("articles", "article_id")


def read_topic_texts(tables: Tables, encoder: Encoder | None) -> DataFrame:
    """Return each article's title and body as ``text``, cleaned for a ``WordVectorEncoder``."""
    if isinstance(encoder, WordVectorEncoder):
        cleaned = build_cleaner(tables).apply(read_articles(tables))
        return cleaned.selectExpr("article_id", "processed_text AS text")
    return read_articles(tables).select(
        "article_id", concat_title_and_body().alias("text")
    )


def read_assigned_articles(tables: Tables) -> DataFrame:
    """Return the articles that have an assignment in ``article_topics``, with their ``topic``."""
    return read_articles(tables).join(tables.read("article_topics"), "article_id")


def read_crawl_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the feed registry, raw feed payloads and page fetches."""
    payloads = tables.spread("feed_payloads", "rss", "run_at")
    return tables.read("feeds"), payloads, tables.spread("page_fetches")


def restore_drop_folder(tables: Tables, work_dir: Location) -> BatchFolder:
    """Write the rows of ``batch_files`` as files to a drop folder under ``work_dir``."""
    return BatchFolder(tables.spark, work_dir / "drop").restore(
        tables.read("batch_files")
    )
