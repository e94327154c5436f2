"""Extract article bodies from fetched pages. HTML is parsed map-side, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.markup import (
    decode_entities,
    join_fragments,
    extract_paragraph_fragments,
    extract_nested_fragments,
)
from newsloom.operators.skew import first_per_key, prefilter_by_keys
from newsloom.sources.scratch import MeasuredFrame, measure

MIN_PARAGRAPH_CHARS = 30

LACKS_BODY = "text IS NULL OR text = '' OR text <=> title"
BODY_OR_TITLE = "coalesce(nullif(body, ''), title)"


def with_paragraphs(pages: DataFrame, separator: str = "") -> DataFrame:
    """Replace ``html`` with ``paragraphs``. ``separator`` joins text split by inline tags."""
    with_fragments = pages.withColumn("pieces", extract_paragraph_fragments("html"))
    decoded = F.coalesce(
        extract_nested_fragments("html"), decode_entities(F.col("pieces"))
    )
    paragraphs = join_fragments(decoded, separator)
    return with_fragments.withColumn("paragraphs", paragraphs).drop("html", "pieces")


def extract_bodies(
    fetches: DataFrame, min_chars: int = MIN_PARAGRAPH_CHARS
) -> DataFrame:
    """Build each fetch's ``body`` from its paragraphs of at least ``min_chars`` characters.

    Failed fetches get an empty body and a null ``fetch_id`` and ``fetched_at``.
    """
    masked_cols = [
        f"if(status < 400, {c}, NULL) AS {c}"
        for c in ("fetch_id", "fetched_at", "html")
    ]
    long_paragraphs = F.expr(
        f"coalesce(filter(paragraphs, p -> length(p) >= {min_chars}), array())"
    )
    parsed = with_paragraphs(fetches.selectExpr("url", *masked_cols))
    return parsed.withColumn("paragraphs", long_paragraphs).select(
        "url",
        "fetch_id",
        "fetched_at",
        F.size("paragraphs").alias("n_paragraphs"),
        F.array_join("paragraphs", "\n").alias("body"),
    )


def get_latest_bodies(
    fetches: DataFrame, min_chars: int = MIN_PARAGRAPH_CHARS
) -> DataFrame:
    """Return the body of the latest successful fetch for each URL."""
    return _get_latest_fetches(extract_bodies(fetches, min_chars)).drop("fetched_at")


def get_bodies_for_urls(urls: MeasuredFrame, fetches: DataFrame) -> DataFrame:
    """Return ``url`` and ``body`` for each URL in ``urls`` that has a successful fetch.

    The latest fetches are selected using only the metadata columns. HTML is then read only for
    their ``fetch_id`` range, and if few fetches are selected, no other pages are parsed.
    """
    successes = fetches.filter("status < 400")
    metadata = prefilter_by_keys(
        successes.select("url", "fetched_at", "fetch_id"), urls, "url"
    )
    ids = _get_latest_fetches(metadata).select("fetch_id")
    latest_ids = measure(ids, "min(fetch_id) AS low", "max(fetch_id) AS high")
    in_range = F.col("fetch_id").between(
        latest_ids.totals["low"], latest_ids.totals["high"]
    )
    pages = prefilter_by_keys(successes.filter(in_range), latest_ids, "fetch_id")
    return get_latest_bodies(pages).select("url", "body")


def attach_text(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``text``: the body, falling back to the title. Assumes at most a few listings per URL."""
    measured = measure(listings)
    joined = measured.frame.join(get_bodies_for_urls(measured, fetches), "url", "left")
    return joined.selectExpr(*listings.columns, f"{BODY_OR_TITLE} AS text")


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return first_per_key(
        fetches, ["url"], [F.desc_nulls_last("fetched_at"), F.desc("fetch_id")]
    )
