"""Streaming crawl jobs. Late data is never dropped, so no watermarks are used.

All per-URL information is held in keyed streaming state. Stored articles and fetched pages are also
streamed into that state, so each is read once and the cost of a micro-batch scales with its input.
On restart, Spark replays the incomplete micro-batch from the same state and produces the same rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.dates import batch_id
from newsloom.operators.entries import (
    ENTRY_KEY,
    ENTRY_LIMIT,
    clean_logged_entries,
    get_latest_per_payload,
    tag_sources,
    with_publish_time,
)
from newsloom.operators.pages import BODY_OR_TITLE, extract_bodies
from newsloom.sources.scratch import checkpoint
from newsloom.sources.store import Table
from newsloom.streaming.runner import CommitCallback, start_stream

FETCH_LIST_SCHEMA = "url string, rss string, run_at timestamp, entry_pos bigint"
ARTICLE_SCHEMA = (
    "source string, url string, title string, published_ms bigint, text string"
)
CRAWLED_SCHEMA = f"batch_id string, {ARTICLE_SCHEMA}"

_ARTICLE_EXPRS = (
    "source",
    "url",
    "title",
    "-age AS published_ms",
    f"{BODY_OR_TITLE} AS text",
)
_FIRST_LISTING = "min(listing) AS listing"
_LATEST_PAGE = "max(page) AS page"


def start_new_urls_stream(
    raw_entries: DataFrame,
    articles: DataFrame,
    fetch_list: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each URL not in ``articles`` to ``fetch_list`` once, when it is first listed.

    Both inputs are streams, and ``articles`` must deliver all stored rows in one micro-batch.
    """
    listings = clean_logged_entries(raw_entries).select(
        "url", F.struct(*ENTRY_KEY).alias("listing")
    )
    new_urls = _get_new_url_state(listings, articles).select("url", "listing.*")
    return _start(new_urls, fetch_list, fetch_list.append, trigger_interval)


def start_ingest_stream(
    feeds: DataFrame,
    payloads: DataFrame,
    fetches: DataFrame,
    articles: DataFrame,
    crawled: Table,
    limit: int | None = ENTRY_LIMIT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an article to ``crawled`` for each selected URL not already there or in ``articles``.

    All inputs except ``feeds`` are streams. ``payloads`` should deliver complete runs in
    chronological order, and the other two all available data. Each page is parsed once, on arrival.
    """
    listings = _to_listing_events(get_latest_per_payload(payloads, limit), feeds)
    new_urls = _get_new_url_state(listings, articles, _to_page_events(fetches)).select(
        "url", "listing.*", "page.body"
    )
    new_articles = new_urls.select(
        batch_id().alias("batch_id"), *map(F.expr, _ARTICLE_EXPRS)
    )
    return _start(new_articles, crawled, crawled.append, trigger_interval)


def start_attach_pages_stream(
    feeds: DataFrame,
    raw_entries: DataFrame,
    fetches: DataFrame,
    articles_by_url: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each URL's first listing and latest page, regardless of which arrives first.

    Both streams feed one aggregation. Its state holds one listing and one page per URL, including
    pages with no matching listing yet, and each micro-batch writes only the URLs it updated.
    """
    listings = _to_listing_events(
        with_publish_time(clean_logged_entries(raw_entries)), feeds
    )
    state = _aggregate_by_url(
        [listings, _to_page_events(fetches)], _FIRST_LISTING, _LATEST_PAGE
    )
    listed_urls = state.filter("listing IS NOT NULL").select(
        "url", "listing.*", "page.body"
    )
    return _start(
        listed_urls.selectExpr(*_ARTICLE_EXPRS),
        articles_by_url,
        articles_by_url.upsert,
        trigger_interval,
    )


def _to_listing_events(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Pack each entry into a struct that sorts in crawl order, so ``min`` selects the first."""
    listing_expr = "struct(run_at, feed_pos, -published_ms AS age, entry_pos, source, title) AS listing"
    return tag_sources(entries, feeds).selectExpr("url", listing_expr)


def _to_page_events(fetches: DataFrame) -> DataFrame:
    bodies = extract_bodies(fetches.filter("status < 400"))
    return bodies.selectExpr("url", "struct(fetched_at, fetch_id, body) AS page")


def _aggregate_by_url(streams: list[DataFrame], *agg_exprs: str) -> DataFrame:
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
    return events.groupBy("url").agg(*map(F.expr, agg_exprs))


def _get_new_url_state(
    listings: DataFrame, articles: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Return the state of URLs first listed in this micro-batch and absent from ``articles``."""
    # In a stream, current_timestamp() is the micro-batch start time and is unchanged on replay.
    timestamped_listings = listings.withColumn("listed_at", F.current_timestamp())
    stored_urls = articles.filter("url IS NOT NULL").selectExpr(
        "url", "true AS is_stored"
    )
    time_exprs = "min(listed_at) AS first_at", "max(listed_at) AS last_at"
    agg_exprs = *time_exprs, "max(is_stored) AS is_stored", _FIRST_LISTING
    if pages is None:
        state = _aggregate_by_url([timestamped_listings, stored_urls], *agg_exprs)
    else:
        state = _aggregate_by_url(
            [timestamped_listings, stored_urls, pages], *agg_exprs, _LATEST_PAGE
        )
    return state.filter(
        "is_stored IS NULL AND first_at = last_at AND last_at = current_timestamp()"
    )


def _start(
    stream_df: DataFrame,
    output: Table,
    write: CommitCallback,
    trigger_interval: str | None,
) -> StreamingQuery:
    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        # State only advances when the batch is evaluated, so materialize it if already committed.
        write(checkpoint(batch_df) if output.is_at(tag) else batch_df, tag)

    return start_stream(
        stream_df, output, commit_batch, trigger_interval, mode="update"
    )
