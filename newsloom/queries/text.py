"""Queries for cleaning article text and maintaining the word lists used in cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import utc_day
from newsloom.functions.text import (
    normalize_nfc,
    null_to_empty,
    string_array,
    strip_punctuation,
    concat_title_and_body,
    truncate,
)
from newsloom.operators.cleaning import (
    drop_stop_words,
    find_patterns,
    is_in_sql,
    normalize_spellings,
    with_footer_start,
    with_deduplicated_lines,
    with_masked_text,
)
from newsloom.operators.rising import find_rising_words
from newsloom.operators.skew import join_lookup
from newsloom.queries import inputs
from newsloom.sources.tables import Tables


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the publisher's footer, blank lines and duplicate lines from each article."""
    tables = Tables(spark, folder)
    markers = inputs.load_word_lists(tables).footer_markers
    cleaned = with_deduplicated_lines(inputs.read_articles(tables), "text", markers)
    return cleaned.select(
        "article_id",
        F.array_join("kept_lines", "\n").alias("clean_text"),
        F.size("kept_lines").alias("n_lines"),
        "was_cut",
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each text to a single lowercase line in Unicode NFC, without punctuation."""
    normalized = inputs.read_articles(Tables(spark, folder)).withColumn(
        "composed", normalize_nfc("text")
    )
    return normalized.select(
        "article_id",
        strip_punctuation(F.lower("composed")).alias("normal_text"),
        (F.col("composed") != null_to_empty("text")).alias("was_recomposed"),
    )


def tone_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize tone mark placement to match the dictionary spelling."""
    tables = Tables(spark, folder)
    normalized = normalize_spellings(
        inputs.read_articles(tables),
        "text",
        inputs.load_word_lists(tables).tone_spellings,
    )
    return normalized.select("article_id", "mapped_text", "n_replaced")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and segment each article's text, then remove stop words."""
    tables = Tables(spark, folder)
    word_lists = inputs.load_word_lists(tables)
    cleaned = inputs.build_cleaner(tables, word_lists).apply(
        inputs.read_articles(tables)
    )
    filtered = drop_stop_words(cleaned, word_lists.stop_words)
    return filtered.select("article_id", "content_text", "n_kept", "n_removed")


def extract_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract URLs, email addresses and numbers from each article."""
    return find_patterns(inputs.read_articles(Tables(spark, folder)), ["article_id"])


def mask_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Replace URLs, email addresses and numbers with placeholders."""
    masked = with_masked_text(inputs.read_articles(Tables(spark, folder)))
    return masked.select("article_id", "masked_text", "n_urls", "n_emails", "n_numbers")


def truncate_docs(
    spark: SparkSession, folder: str, limit: int | None = 200
) -> DataFrame:
    """Truncate each text for prompting by words, characters and terms. None disables the limit."""
    units = ("words", "chars", "terms")
    truncated_cols = (
        truncate("text", limit, unit).alias(f"by_{unit}") for unit in units
    )
    return inputs.read_articles(Tables(spark, folder)).select(
        "article_id", *truncated_cols
    )


def footer_marker_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count truncated articles, removed lines and emptied articles per publisher and marker."""
    tables = Tables(spark, folder)
    markers = inputs.load_word_lists(tables).footer_markers
    footers = with_footer_start(
        inputs.read_articles(tables), concat_title_and_body(), markers
    ).selectExpr(
        "source",
        "get(lines, int(footer_start) - 1) AS cut_line",
        "size(lines) - footer_start + 1 AS n_lines_cut",
        "footer_start = 1 AS is_emptied",
    )
    matched_markers = F.filter(
        string_array(markers), lambda marker: F.contains("cut_line", marker)
    )
    grouped_hits = footers.withColumn("marker", F.explode(matched_markers)).groupBy(
        "source", "marker"
    )
    return grouped_hits.agg(
        F.expr("count(1) AS n_articles"),
        F.expr("sum(n_lines_cut) AS n_lines_cut"),
        F.expr("count_if(is_emptied) AS n_emptied"),
    )


def footer_candidates(
    spark: SparkSession, folder: str, min_urls: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Find candidate markers: lines that recur across a publisher's URLs after footer removal."""
    tables = Tables(spark, folder)
    has_source_and_url = "source IS NOT NULL AND url IS NOT NULL"
    markers = inputs.load_word_lists(tables).footer_markers
    cleaned = with_deduplicated_lines(
        inputs.read_articles(tables).filter(has_source_and_url), "text", markers
    )
    lines = cleaned.select(
        "source", "url", F.explode_outer("kept_lines").alias("line")
    ).dropna()
    counts = lines.groupBy("source", "line").agg(
        F.expr("count(DISTINCT url) AS n_urls")
    )
    by_source = tables.read("articles").filter(has_source_and_url).groupBy("source")
    totals = by_source.agg(F.expr("count(DISTINCT url) AS n_source_urls"))
    recurring_lines = join_lookup(
        counts.filter(f"n_urls >= {min_urls}"), totals, ["source"], ["line"]
    )
    shares = recurring_lines.selectExpr(
        "source", "line", "n_urls", "n_urls / n_source_urls AS url_share"
    )
    return shares.filter(F.col("url_share") >= min_share)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word frequencies in the cleaned articles, for maintaining the stop word list."""
    tables = Tables(spark, folder)
    word_lists = inputs.load_word_lists(tables)
    cleaned = inputs.build_cleaner(tables, word_lists).apply(
        inputs.read_articles(tables)
    )
    # Emit each article's words (for term frequency) and distinct words (for document frequency)
    # to avoid shuffling article IDs.
    words = (
        cleaned.selectExpr(
            "source", "array_remove(split(processed_text, ' '), '') AS words"
        )
        .selectExpr(
            "source",
            "posexplode(array(words, array_distinct(words))) AS (once, listed)",
        )
        .selectExpr("source", "once", "explode(listed) AS word")
    )
    counts = words.groupBy("word").agg(
        F.expr("sum(1 - once) AS n_occurrences"),
        F.expr("sum(once) AS n_articles"),
        F.expr("count(DISTINCT source) AS n_sources"),
    )
    return counts.withColumn(
        "is_stop", F.expr(is_in_sql("word", word_lists.stop_words))
    )


def rising_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words whose share of a UTC day's URLs is at least three times the prior week's."""
    tables = Tables(spark, folder)
    word_lists = inputs.load_word_lists(tables)
    dated_articles = inputs.read_articles(tables).filter(
        "url IS NOT NULL AND published_ms IS NOT NULL"
    )
    filtered = drop_stop_words(
        inputs.build_cleaner(tables, word_lists).apply(dated_articles),
        word_lists.stop_words,
    )
    words = F.expr("array_remove(split(content_text, ' '), '') AS words")
    return find_rising_words(
        filtered.select(utc_day("published_ms").alias("day"), "url", words)
    )
