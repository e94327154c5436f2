"""Reports on the article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import utc_day
from newsloom.operators.pages import LACKS_BODY
from newsloom.operators.sketches import merge_vocabulary, sketch_vocabulary
from newsloom.queries import inputs
from newsloom.sources.files import PathLike
from newsloom.sources.scratch import new_scratch_folder
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables


def recrawled_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's earliest copy, number of stored copies and number of distinct texts."""
    articles = Tables(spark, folder).read("articles").filter("url IS NOT NULL")
    # Compare texts by their SHA-256 to avoid shuffling the full text.
    versions = articles.groupBy("url", F.sha2("text", 256)).agg(
        F.expr("min(struct(batch_id, article_id)) AS earliest"),
        F.expr("max(batch_id) AS last_batch"),
        F.expr("count(1) AS n_copies"),
    )
    return versions.groupBy("url").agg(
        F.expr("min(earliest).article_id AS article_id"),
        F.expr("min(earliest).batch_id AS first_batch"),
        F.expr("max(last_batch) AS last_batch"),
        F.expr("sum(n_copies) AS n_copies"),
        F.expr("count(1) AS n_texts"),
    )


def source_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles, and those missing a body, per publisher and UTC day of publication."""
    articles = Tables(spark, folder).read("articles")
    return articles.groupBy("source", utc_day("published_ms").alias("day")).agg(
        F.expr("count(1) AS n_articles"),
        F.expr("count(DISTINCT url) AS n_urls"),
        F.expr(f"count_if({LACKS_BODY}) AS n_without_body"),
        F.expr("sum(coalesce(length(text), 0)) AS n_chars"),
    )


def approx_source_vocabulary(
    spark: SparkSession, folder: str, state_path: PathLike | None = None
) -> DataFrame:
    """Estimate each publisher's distinct URL and term counts from per-batch sketches.

    The sketches are stored in ``state_path``. Only those of the folder's batches are overwritten.
    """
    sketches = Table(
        spark,
        state_path or new_scratch_folder(spark, "vocabulary"),
        partition_by="batch_id",
    )
    sketches.replace_partitions(
        sketch_vocabulary(inputs.read_articles(Tables(spark, folder)))
    )
    return merge_vocabulary(sketches.read())
