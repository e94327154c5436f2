"""Parse feed payloads and select the entries to crawl.

An *entry* has ``rss``, ``run_at``, ``entry_pos``, ``title``, ``url`` and ``date_text``. URLs are
always compared by exact match, and an empty URL is treated like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.dates import iso_8601_ms, rfc_2822_ms, rfc_2822_sql
from newsloom.functions.feeds import with_entries
from newsloom.functions.text import trim
from newsloom.operators.skew import (
    first_per_key,
    join_lookup,
    rank_all,
    prefilter_by_keys,
    top_per_group,
)
from newsloom.sources.scratch import measure

ENTRY_LIMIT = 15
FETCH_KEY = ["rss", "run_at"]
ENTRY_KEY = ["rss", "run_at", "entry_pos"]


def parse_payloads(payloads: DataFrame, tolerant: bool = False) -> DataFrame:
    """Return one row per fetch with its parsed ``entries``, null if the payload is not a feed."""
    return with_entries(payloads.select(*FETCH_KEY, "xml"), tolerant).dropDuplicates(
        FETCH_KEY
    )


def explode_payload_entries(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``parse_payloads`` output. ``keep_empty`` emits a null entry for an empty fetch."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return parsed.select(
        "*", explode("entries").alias("entry_pos", "entry")
    ).selectExpr(
        *FETCH_KEY,
        "CAST(entry_pos AS bigint) AS entry_pos",
        "entry.title",
        "entry.link AS url",
        "entry.date_text",
        *parsed.drop(*FETCH_KEY, "entries").columns,
    )


def clean_logged_entries(raw_entries: DataFrame) -> DataFrame:
    """Convert crawl log rows to entries with trimmed fields. Duplicate rows are preserved."""
    return raw_entries.select(
        *ENTRY_KEY,
        trim("title").alias("title"),
        trim("link").alias("url"),
        F.expr("coalesce(nullif(published, ''), updated) AS date_text"),
    )


def with_publish_time(entries: DataFrame, repair: bool = False) -> DataFrame:
    """Add ``published_ms``. Unparseable dates fall back to ``run_at`` and set ``is_fallback``.

    ``repair`` also parses ISO 8601 dates and resolves non-standard time zone formats.
    """
    parsed_ms = rfc_2822_ms("date_text", loose_zones=repair)
    if repair:
        parsed_ms = F.coalesce(parsed_ms, iso_8601_ms("date_text"))
    return entries.withColumn("published_ms", parsed_ms).withColumns(
        {
            "published_ms": F.expr("coalesce(published_ms, unix_millis(run_at))"),
            "is_fallback": F.isnull("published_ms"),
        }
    )


def get_latest_per_fetch(
    entries: DataFrame, limit: int | None = ENTRY_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` entries per fetch (all if None), with their ``rank``."""
    order = [F.desc("published_ms"), "entry_pos"]
    if limit is None:
        return rank_all(entries, FETCH_KEY, order)
    return top_per_group(entries, FETCH_KEY, order, limit)


def deduplicate_feeds(feeds: DataFrame) -> DataFrame:
    """Deduplicate feeds by URL, keeping the source that is crawled first."""
    return first_per_key(
        feeds.select("rss", "feed_pos", "source"), ["rss"], ["feed_pos"]
    )


def tag_sources(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep entries from registered feeds and add the feed's ``feed_pos`` and ``source``."""
    return join_lookup(
        entries, deduplicate_feeds(feeds), ["rss"], spread_by=["run_at", "entry_pos"]
    )


def select_crawl_entries(
    feeds: DataFrame,
    payloads: DataFrame,
    limit: int | None = ENTRY_LIMIT,
    tolerant: bool = False,
) -> DataFrame:
    """Select the latest entries from each fetch of a registered feed as crawl candidates."""
    entries = with_publish_time(
        explode_payload_entries(parse_payloads(payloads, tolerant))
    )
    return tag_sources(
        get_latest_per_fetch(entries.drop("date_text", "is_fallback"), limit), feeds
    )


def get_latest_per_payload(
    payloads: DataFrame, limit: int | None = ENTRY_LIMIT
) -> DataFrame:
    """Return the latest entries per payload, ranking within each row to support streaming."""
    published_ms = f"coalesce({rfc_2822_sql('entry.date_text')}, unix_millis(run_at))"
    entry_struct = f"struct(-{published_ms} AS age, bigint(place) AS entry_pos, entry.title, entry.link AS url)"
    ranked = f"sort_array(transform(entries, (entry, place) -> {entry_struct}))"
    latest = ranked if limit is None else f"slice({ranked}, 1, {limit})"
    entries = with_entries(payloads).selectExpr(*FETCH_KEY, f"inline({latest})")
    return entries.selectExpr(*ENTRY_KEY, "title", "url", "-age AS published_ms")


def get_first_listing(entries: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the first entry per key in crawl order: by run, then feed, then newest first."""
    return first_per_key(
        entries, keys, ["run_at", "feed_pos", F.desc("published_ms"), "entry_pos"]
    )


def distinct_urls(df: DataFrame) -> DataFrame:
    return df.select("url").dropna().distinct()


def filter_unseen_urls(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` is not in ``seen``. Assumes ``df`` has at most a few rows per URL."""
    measured = measure(df)
    return measured.frame.join(
        distinct_urls(prefilter_by_keys(seen, measured, "url")), "url", "left_anti"
    )


def exclude_previous_batch(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop listings published by the previous run. Expects one row per ``run_no`` and ``url``.

    Runs are numbered from 1, and ``seen`` is the batch before run 1. A URL listed in consecutive
    runs alternates between published and dropped, so all runs can be resolved in one pass from
    its position in each streak. Each URL's window partition is bounded by the number of runs.
    """
    previous_batch = distinct_urls(seen).withColumn("run_no", F.lit(0))
    history = listings.unionByName(previous_batch, allowMissingColumns=True)
    window = Window.partitionBy("url").orderBy("run_no")
    streaks = history.withColumn("run_before", F.lag("run_no").over(window)).withColumn(
        "streak_start",
        F.expr("max(if(run_before = run_no - 1, NULL, run_no))").over(window),
    )
    return streaks.filter("run_no > 0 AND (run_no - streak_start) % 2 = 0").select(
        listings.columns
    )
