"""Queries that extract text from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.pages import get_latest_bodies, with_paragraphs
from newsloom.sources.tables import Tables


def html_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text and position of each paragraph in each fetched page."""
    pages = Tables(spark, folder).spread("page_fetches").select("fetch_id", "html")
    parsed = with_paragraphs(pages).dropDuplicates(["fetch_id"])
    return parsed.select(
        "fetch_id", F.posexplode("paragraphs").alias("para_pos", "text")
    )


def page_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Build each URL's article body from the long paragraphs of its latest successful fetch."""
    return get_latest_bodies(Tables(spark, folder).spread("page_fetches"))
