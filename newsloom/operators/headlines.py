"""Extract topic headlines from article titles, without a language model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import PUNCTUATION, normalize_nfc, escape, words
from newsloom.operators.keywords import desc_rounded
from newsloom.operators.skew import first_per_key, join_lookup

MIN_WORDS, MAX_WORDS = 3, 7
# Vietnamese for "Top news". This three-word prefix pads keyword headlines that are too short.
HEADLINE_PREFIX = "Tin nổi bật"


def has_headline_length(text: Column | str) -> Column:
    return F.size(words(text)).between(MIN_WORDS, MAX_WORDS)


def keyword_headline() -> Column:
    """Build a 3-7 word headline from the top keywords in ``terms``, adding a prefix if needed."""
    top_words = words(
        F.translate(F.array_join(F.slice("terms.term", 1, 5), " "), "_", " ")
    )
    prefix = F.when(F.size(top_words) < MIN_WORDS, HEADLINE_PREFIX)
    return F.concat_ws(" ", prefix, F.slice(top_words, 1, MAX_WORDS))


def extract_headlines(titles: DataFrame, topics: DataFrame) -> DataFrame:
    """Select a ``quote`` per ``topic``: the best 3-7 word n-gram within a single title clause.

    ``topics`` holds each topic's keywords in ``terms``. A phrase's score is the total weight of its
    keywords, boosted by its frequency across titles. Phrases containing digits are excluded.
    """
    clauses = F.split(normalize_nfc("title"), f"[{escape(PUNCTUATION)}]")
    title_clauses = (
        titles.select("topic", "title")
        .distinct()
        .select("topic", clauses.alias("clauses"))
    )
    clause_words = title_clauses.select(
        "topic", F.explode(F.transform("clauses", words)).alias("words")
    )
    ngrams = (
        clause_words.selectExpr(
            "*", f"explode(sequence({MIN_WORDS}, {MAX_WORDS})) AS length"
        )
        .filter("length <= size(words)")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr(
            "topic", "length", "array_join(slice(words, start, length), ' ') AS written"
        )
        .filter(r"written NOT RLIKE r'\p{N}'")
    )
    phrases = ngrams.groupBy("topic", "length", "written").count()
    matched_terms = "filter(terms, t -> contains(' ' || lower(written) || ' ', ' ' || t.term || ' '))"
    score = f"aggregate({matched_terms}, 0D, (total, t) -> total + t.score) * (1 + ln(count))"
    scored = join_lookup(
        phrases, topics.select("topic", "terms"), ["topic"], spread_by=["written"]
    )
    best = first_per_key(scored, ["topic"], [desc_rounded(score), "length", "written"])
    return best.selectExpr(
        "topic", "upper(left(written, 1)) || substr(written, 2) AS quote"
    )
