"""End-to-end pipeline that runs all three stages, from landed feeds and pages to named trends."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsloom.operators.cleaning import TextCleaner, drop_stop_words
from newsloom.operators.skew import first_per_key, rank_all
from newsloom.plans.cleaning import crawl_and_clean, read_processed
from newsloom.plans.topics import Discovery, TopicFolder, discover
from newsloom.sources.batch_folder import BatchFolder
from newsloom.sources.files import Location, PathLike
from newsloom.sources.scratch import checkpoint


def crawl_clean_and_discover(
    feeds: DataFrame,
    payloads: DataFrame,
    fetches: DataFrame,
    drop_folder: BatchFolder,
    output_path: PathLike,
    cleaner: TextCleaner,
    settings: Discovery,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Crawl into ``drop_folder``, clean into ``output_path/processed`` and discover topics.

    Every stage persists its result, and a restart resumes at the first unfinished one. Returns each
    crawled URL with the source and processed text of its earliest batch, and its topic's size and
    name.
    """
    processed = BatchFolder(drop_folder.spark, Location(output_path) / "processed")
    crawl_and_clean(feeds, payloads, fetches, drop_folder, processed, cleaner)

    records = read_processed(processed).select(
        "url", "source", "processed_text", "file_name"
    )
    articles = checkpoint(
        first_per_key(records, ["url"], ["file_name"]).drop("file_name")
    )
    # IDs are assigned in URL order, so topics of equal size are numbered by their smallest URL.
    ids = rank_all(articles.select("url"), [], ["url"]).withColumnRenamed(
        "rank", "article_id"
    )
    corpus = checkpoint(articles.join(ids, "url"))
    content = drop_stop_words(corpus, stop_words)
    docs = content.selectExpr("article_id", "url", "content_text AS text")

    topics = TopicFolder(drop_folder.spark, output_path)
    (input_hash,) = (
        processed.published().selectExpr("bit_xor(xxhash64(file_name, part))").first()
    )
    stop_words_hash = zlib.crc32(" ".join(sorted(stop_words)).encode())
    discover(docs, topics, settings, tag=f"{input_hash}-without-{stop_words_hash:08x}")
    return corpus.join(topics.named_assignments(), ["article_id", "url"])
