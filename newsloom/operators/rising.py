"""Detect trending words, whose daily document frequency spikes relative to the preceding days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import checkpoint

DAYS_BEFORE = 7
MIN_URLS = 5
MIN_LIFT = 3.0


def find_rising_words(
    docs: DataFrame, min_urls: int = MIN_URLS, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return ``day``, ``word``, ``n_urls``, ``n_before`` and ``lift`` for each trending word.

    ``docs`` must have ``day``, ``url`` and ``words``. Lift is the word's share of the day's
    distinct URLs divided by its share in the previous week, with add-one smoothing applied to both
    baseline counts.
    """
    counts = _count_urls(docs)
    lookback = (
        Window.partitionBy("word")
        .orderBy(F.expr("bigint(day)"))
        .rangeBetween(-DAYS_BEFORE, -1)
    )
    counts = counts.withColumn(
        "n_before", F.coalesce(F.sum("n_urls").over(lookback), F.lit(0))
    )
    counts = checkpoint(counts.filter(F.col("n_urls") >= min_urls))

    totals = counts.filter("word IS NULL").selectExpr(
        "day", "struct(n_urls, n_before) AS total"
    )
    words = join_lookup(
        counts.filter("word IS NOT NULL"), totals, ["day"], spread_by=["word"]
    )
    lift = "n_urls * (total.n_before + 1D) / (total.n_urls * (n_before + 1D)) AS lift"
    scored = words.selectExpr(
        "date_from_unix_date(day) AS day", "word", "n_urls", "n_before", lift
    )
    return scored.filter(F.col("lift") >= min_lift)


def _count_urls(docs: DataFrame) -> DataFrame:
    """Count distinct URLs per epoch ``day`` and ``word``. The null word holds the daily total.

    A distinct count keeps state for every (word, URL) pair, so it is only used for URLs with
    several articles on the same day, via a numeric surrogate key. The rest use a plain count.
    """
    articles = docs.selectExpr("unix_date(day) AS day", "url", "words")
    url_counts = articles.groupBy("day", "url").agg(F.expr("count(1) AS n_copies"))
    duplicates = url_counts.filter("n_copies > 1").withColumn(
        "url_no", F.monotonically_increasing_id()
    )
    joined = join_lookup(
        articles, duplicates, ["day", "url"], ["words"], "left", key_size="n_copies"
    )
    exploded = joined.selectExpr(
        "day",
        "url_no",
        "url IS NOT NULL AND url_no IS NULL AS is_single",
        "explode(array_distinct(array_append(words, NULL))) AS word",
    )
    n_urls = F.expr("count_if(is_single) + count(DISTINCT url_no) AS n_urls")
    return exploded.groupBy("day", "word").agg(n_urls)
