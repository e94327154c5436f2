"""Crawl input tables, each a Parquet file or directory read with an explicit schema."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources.files import Location, PathLike

SCHEMAS = {
    "feeds": "feed_pos bigint, source string, rss string",
    "feed_payloads": "rss string, run_at timestamp, xml string",
    "raw_entries": (
        "rss string, run_at timestamp, entry_pos bigint, title string, link string, "
        "published string, updated string"
    ),
    "page_fetches": "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    "batch_files": "file_name string, content string",
    "articles": (
        "article_id bigint, batch_id string, source string, url string, title string, "
        "published_ms bigint, text string"
    ),
    "article_vectors": "article_id bigint, vector array<float>",
    "article_topics": "article_id bigint, topic bigint",
    "label_replies": (
        "reply_id bigint, topic bigint, replied_at timestamp, reply string, error string"
    ),
    "lexicon": "word string",
    "segment_rules": "line_no bigint, line string",
    "word_lists": "kind string, entry string, replacement string",
}

FILES_PER_BATCH = 1000

_ROW_GROUP_BYTES = 128 << 20


class Tables:
    """A directory containing the tables in ``SCHEMAS``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Location(folder)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            str(self.folder / f"{name}.parquet")
        )

    def spread(self, name: str, *keys: str) -> DataFrame:
        """Read a table with enough partitions to parallelize expensive per-row work.

        Parquet row groups are not splittable, so a table of a few small files would leave most
        cores idle. Only such tables are repartitioned, by ``keys`` if given; large ones are not.
        """
        return self._spread(self.read(name), name, keys)

    def stream(
        self, name: str, *keys: str, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a table as a file stream. Small tables are repartitioned if ``keys`` are given."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts only directories and globs, and a table may be a single file.
        stream_df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return self._spread(stream_df, name, keys) if keys else stream_df

    def arrivals(self, name: str, *keys: str) -> DataFrame:
        """Return a ``stream`` that reads all available new files in each micro-batch."""
        return self.stream(name, *keys, files_per_batch=None)

    def _spread(self, df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        files = (self.read(name) if df.isStreaming else df).inputFiles()
        if len(files) >= parallelism:
            return df
        if (
            sum(Location(unquote(file)).size() for file in files)
            >= parallelism * _ROW_GROUP_BYTES
        ):
            return df
        return df.repartition(parallelism, *keys)
