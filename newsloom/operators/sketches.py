"""Bloom filters and HyperLogLog sketches for sets too large to persist between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import extract_terms

URLS_PER_BLOCK = 24
SKETCH_BITS = 14

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def build_url_filter(articles: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of article URLs, with one row per 512-bit block.

    Each URL sets one bit in each of a block's eight 64-bit words. This uses about three bytes per
    article, with a false positive rate of about 1 in 3,000. The filter is built by an aggregation
    and probed by a join, so it never has to fit on one machine.
    """
    n_blocks = articles.count() // URLS_PER_BLOCK + 64
    hashed = _hash_urls(articles.select("url").dropna(), n_blocks)
    words = [
        F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    return (
        hashed.groupBy("block")
        .agg(*words)
        .withColumn("n_blocks", F.expr(f"{n_blocks}L"))
    )


def filter_unseen_urls(df: DataFrame, url_filter: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` is definitely not in the Bloom filter. Expects one row per URL."""
    metadata = url_filter.select("n_blocks").first()
    if metadata is None:
        return df
    probed = _hash_urls(df, metadata.n_blocks).join(url_filter, "block", "left")
    misses = [
        f"({word} & {_bit_mask_sql(index)}) = 0"
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    return probed.filter(" OR ".join(["n_blocks IS NULL", *misses])).select(df.columns)


def sketch_vocabulary(articles: DataFrame) -> DataFrame:
    """Count articles and build HyperLogLog sketches of URLs and terms per source and batch."""
    distinct_terms = F.array_distinct(
        F.transform(extract_terms(F.lower("text")), lambda t: F.xxhash64(t))
    )
    exploded = articles.select(
        "source",
        "batch_id",
        F.expr("if(url IS NULL, NULL, xxhash64(url)) AS url"),
        F.posexplode_outer(distinct_terms).alias("index", "term"),
    )
    first_row_filter = "FILTER (WHERE coalesce(index, 0) = 0)"
    return exploded.groupBy("source", "batch_id").agg(
        F.expr(f"count(1) {first_row_filter} AS n_articles"),
        F.expr(f"hll_sketch_agg(url, {SKETCH_BITS}) {first_row_filter} AS urls"),
        F.expr(f"hll_sketch_agg(term, {SKETCH_BITS}) AS terms"),
    )


def merge_vocabulary(sketches: DataFrame) -> DataFrame:
    """Merge stored ``sketch_vocabulary`` rows into per-source totals."""
    return sketches.groupBy("source").agg(
        F.expr("sum(n_articles) AS n_articles"),
        F.expr("hll_sketch_estimate(hll_union_agg(urls)) AS approx_urls"),
        F.expr("hll_sketch_estimate(hll_union_agg(terms)) AS approx_terms"),
    )


def _hash_urls(df: DataFrame, n_blocks: int) -> DataFrame:
    block = f"pmod(xxhash64(url), {n_blocks}) AS block"
    return df.selectExpr("*", block, "xxhash64(1, url) AS bits")


def _bit_mask_sql(index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))"
