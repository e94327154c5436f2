"""Queries that describe, label and report on existing topic assignments. Topic -1 is noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import utc_day
from newsloom.functions.text import normalize_lowercase
from newsloom.operators.cleaning import drop_stop_words, with_deduplicated_lines
from newsloom.operators.coherence import keyword_coherence
from newsloom.operators.headlines import (
    has_headline_length,
    keyword_headline,
    extract_headlines,
)
from newsloom.operators.keywords import (
    IS_TOPIC,
    count_terms,
    extract_topic_keywords,
    top_terms,
    compute_ctfidf,
)
from newsloom.operators.labels import (
    PLAIN_TEMPLATE,
    Generator,
    keyword_lists,
    latest_replies,
    replay_logged_reply,
    with_label,
    with_representation,
)
from newsloom.operators.numbering import renumber
from newsloom.operators.representatives import SAMPLE_SIZE, TopicProfiles, sample_topics
from newsloom.operators.skew import top_per_group
from newsloom.plans.topics import (
    Labelling,
    describe_topics,
    label_described_topics,
    topic_sizes,
)
from newsloom.queries import inputs
from newsloom.sources.files import PathLike
from newsloom.sources.scratch import checkpoint, new_scratch_folder
from newsloom.sources.tables import Tables


def topic_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each term per topic."""
    return count_terms(inputs.read_assigned_articles(Tables(spark, folder)), "topic")


def class_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class-based TF-IDF (c-TF-IDF) score of each term per topic."""
    return compute_ctfidf(topic_term_counts(spark, folder)).select(
        "topic", "term", "score"
    )


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms per topic by c-TF-IDF score."""
    return extract_topic_keywords(topic_term_counts(spark, folder))


def segmented_topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract whole-word topic keywords from cleaned, segmented text with stop words removed."""
    tables = Tables(spark, folder)
    word_lists = inputs.load_word_lists(tables)
    cleaned = inputs.build_cleaner(tables, word_lists).apply(
        inputs.read_assigned_articles(tables)
    )
    docs = drop_stop_words(cleaned, word_lists.stop_words).selectExpr(
        "topic", "content_text AS text"
    )
    return extract_topic_keywords(count_terms(docs, "topic"))


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's keyword coherence over the corpus and count its exclusive keywords."""
    docs = inputs.read_assigned_articles(Tables(spark, folder))
    return keyword_coherence(docs, topic_keywords(spark, folder))


def source_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms per publisher by c-TF-IDF score, excluding article footers."""
    tables = Tables(spark, folder)
    articles = inputs.read_articles(tables).filter("source IS NOT NULL")
    cleaned = with_deduplicated_lines(
        articles, "text", inputs.load_word_lists(tables).footer_markers
    )
    # The tokenizer splits on punctuation as well as whitespace, so there is no need to strip it.
    docs = cleaned.select(
        "source", normalize_lowercase(F.array_join("kept_lines", "\n")).alias("text")
    )
    return top_terms(compute_ctfidf(count_terms(docs, "source"), "source"), "source")


def renumber_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return article assignments with topics renumbered from 0 by descending size."""
    return renumber(Tables(spark, folder).read("article_topics"))


def sample_per_topic(
    spark: SparkSession, folder: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``size`` articles per topic and include the topic's total size."""
    assignments = Tables(spark, folder).read("article_topics")
    sampled = sample_topics(assignments, size, seed).join(
        topic_sizes(assignments), "topic"
    )
    return sampled.selectExpr("article_id", "topic", "count AS topic_size")


def representative_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four articles most similar to each topic's term vector."""
    return TopicProfiles(
        inputs.read_assigned_articles(Tables(spark, folder))
    ).representatives()


def diverse_docs(spark: SparkSession, folder: str, diversity: float = 0.3) -> DataFrame:
    """Select four representative articles per topic by maximal marginal relevance (MMR)."""
    docs = inputs.read_assigned_articles(Tables(spark, folder))
    return TopicProfiles(docs).representatives(diversity=diversity)


def topic_prompts(
    spark: SparkSession, folder: str, template: str = PLAIN_TEMPLATE
) -> DataFrame:
    """Render each topic's headline prompt from its keywords and truncated representative docs."""
    topics = _build_topic_descriptions(
        Tables(spark, folder), Labelling(template=template)
    )
    return topics.select("topic", "keywords", "prompt")


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each logged model reply to a label, using the fallback label for failed calls."""
    labelled = with_label(Tables(spark, folder).read("label_replies"))
    return labelled.select("reply_id", "topic", "label", "is_fallback", "error")


def label_topics(
    spark: SparkSession,
    folder: str,
    generator: Generator = replay_logged_reply,
    pause: float = 0.0,
    state: PathLike | None = None,
) -> DataFrame:
    """Return each topic's headline followed by its keywords. Replays logged replies by default.

    Replies are cached in ``state``, and a prompt with a cached reply is not sent again.
    """
    tables = Tables(spark, folder)
    cache_dir = state or new_scratch_folder(spark, "replies")
    labelling = Labelling(generator, PLAIN_TEMPLATE, pause=pause)
    latest = latest_replies(tables.read("label_replies"))
    logged_replies = latest.selectExpr(
        "topic", "reply AS logged_reply", "error AS logged_error"
    )
    topics = _build_topic_descriptions(tables, labelling).join(
        logged_replies, "topic", "left"
    )
    labelled = label_described_topics(topics, labelling, cache_dir)
    entries = labelled.selectExpr("topic", "posexplode(representation) AS (pos, item)")
    return entries.select("topic", "pos", "item.*")


def topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trend table: each topic's size and a name from its logged headline and keywords."""
    tables = Tables(spark, folder)
    assignments = tables.read("article_topics").join(
        tables.read("articles"), "article_id", "left_semi"
    )
    topics = keyword_lists(topic_sizes(assignments), topic_keywords(spark, folder))
    topics_with_replies = topics.join(
        latest_replies(tables.read("label_replies")), "topic", "left"
    )
    return with_representation(with_label(topics_with_replies)).selectExpr(
        "topic", "count AS n_articles", f"if({IS_TOPIC}, name, NULL) AS name"
    )


def generate_headlines(
    spark: SparkSession,
    folder: str,
    generator: Generator | None = None,
    pause: float = 0.0,
) -> DataFrame:
    """Generate a Vietnamese headline of three to seven words per topic, along with its ``origin``.

    ``generator`` is a caller-supplied language model. If it is omitted, fails or returns a headline
    of invalid length, fall back to an extract from the topic's titles, then to its keywords.
    """
    tables = Tables(spark, folder)
    articles = inputs.read_assigned_articles(tables).filter(IS_TOPIC)
    if generator is None:
        topics = checkpoint(
            keyword_lists(topic_sizes(articles), topic_keywords(spark, folder))
        )
        model_headline = F.expr("string(NULL)")
    else:
        labelling = Labelling(generator, pause=pause)
        cache_dir = new_scratch_folder(spark, "replies")
        topics = label_described_topics(
            _build_topic_descriptions(tables, labelling), labelling, cache_dir
        )
        model_headline = F.when(
            ~F.col("is_fallback") & has_headline_length("label"), F.col("label")
        )
    topics = topics.withColumns(
        {"written": model_headline, "label": keyword_headline()}
    )
    candidates = topics.join(extract_headlines(articles, topics), "topic", "left")
    return candidates.selectExpr(
        "topic",
        "coalesce(written, quote, label) AS headline",
        "nvl2(written, 'model', nvl2(quote, 'titles', 'keywords')) AS origin",
    )


def topic_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's publisher count, top publisher by volume and earliest publisher."""
    articles = _read_topic_articles(spark, folder).filter("source IS NOT NULL")
    sort_key = (
        "if(published_ms IS NULL, NULL, struct(published_ms, article_id, source))"
    )
    by_source = articles.groupBy("topic", "source").agg(
        F.expr("count(1) AS n"), F.expr(f"min({sort_key}) AS earliest")
    )
    return by_source.groupBy("topic").agg(
        F.expr("sum(n) AS n_articles"),
        F.expr("count(1) AS n_sources"),
        F.expr("min(struct(-n, source)).source AS top_source"),
        F.expr("max(n) / sum(n) AS top_share"),
        F.expr("min(earliest).source AS first_source"),
        F.expr("min(earliest).published_ms AS first_ms"),
    )


def daily_top_topics(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the top topics per UTC day by distinct URL count, with the previous day's count."""
    day = utc_day("published_ms").alias("day")
    daily_urls = _read_topic_articles(spark, folder).select(day, "topic", "url")
    counts = (
        daily_urls.dropna()
        .groupBy("day", "topic")
        .agg(F.expr("count(DISTINCT url) AS n"))
    )
    # Emit each count twice: for its own day, and as the next day's previous-day count.
    stack_expr = "stack(2, day, n, 0L, date_add(day, 1), 0L, n) AS (day, n, before)"
    stacked = counts.selectExpr("topic", stack_expr)
    totals = stacked.groupBy("day", "topic").agg(
        F.expr("sum(n) AS n_urls"), F.expr("sum(before) AS n_previous")
    )
    ranked = top_per_group(
        totals.filter("n_urls > 0"), ["day"], [F.desc("n_urls"), "topic"], limit
    )
    return ranked.select("day", "rank", "topic", "n_urls", "n_previous")


def _build_topic_descriptions(tables: Tables, labelling: Labelling) -> DataFrame:
    return describe_topics(
        inputs.read_articles(tables), tables.read("article_topics"), labelling
    )


def _read_topic_articles(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return tables.read("articles").join(
        tables.read("article_topics").filter(IS_TOPIC), "article_id"
    )
