"""Keyword extraction for groups of documents using class-based TF-IDF (c-TF-IDF)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import extract_terms
from newsloom.operators.skew import estimate_lookup_size, join_lookup, top_per_group
from newsloom.sources.scratch import measure

NOISE_TOPIC = -1
IS_TOPIC = f"topic != {NOISE_TOPIC}"
N_KEYWORDS = 10


def desc_rounded(expr: str) -> Column:
    """Sort descending at nine decimals, so floating-point summation order cannot affect ranks."""
    return F.expr(f"rint(({expr}) * 1e9)").desc()


def lower_case_terms() -> Column:
    return extract_terms(F.lower("text"))


def count_terms(docs: DataFrame, *keys: str) -> DataFrame:
    """Count occurrences (``n``) of each lower-cased ``term`` in ``text``, grouped by ``keys``."""
    term = F.explode(lower_case_terms()).alias("term")
    return docs.select(*keys, term).groupBy(*keys, "term").agg(F.expr("count(1) AS n"))


def compute_ctfidf(counts: DataFrame, group_col: str = "topic") -> DataFrame:
    """Add the c-TF-IDF ``score`` and the term's ``idf`` to the output of ``count_terms``.

    The score is the term's relative frequency in its group times ``idf = ln(1 + A / f)``, where A
    is the mean number of terms per group, rounded down, and f is the term's count in all groups.
    """
    measured = measure(counts)
    counts = measured.frame
    lengths = measure(
        counts.groupBy(group_col).agg(F.expr("sum(n) AS length")),
        "sum(length) AS total",
    )
    mean_length = lengths.totals["total"] // lengths.rows if lengths.rows else 0
    frequencies = counts.groupBy("term").agg(
        F.expr("sum(n) AS frequency"), F.expr(f"ln(1 + {mean_length}D / sum(n)) AS idf")
    )
    frequencies = estimate_lookup_size(measured, frequencies)
    with_lengths = join_lookup(
        counts, lengths, [group_col], spread_by=["term"], key_size="length"
    )
    weighted = join_lookup(
        with_lengths, frequencies, ["term"], spread_by=[group_col], key_size="frequency"
    )
    return weighted.selectExpr(
        group_col, "term", "n", "n / length * idf AS score", "idf"
    )


def top_terms(
    weights: DataFrame, group_col: str = "topic", limit: int = N_KEYWORDS
) -> DataFrame:
    """Return the highest-scoring terms per group, with their ``rank``."""
    scores = weights.select(group_col, "term", "score")
    ranked = top_per_group(scores, [group_col], [desc_rounded("score"), "term"], limit)
    return ranked.select(group_col, "rank", "term", "score")


def extract_topic_keywords(counts: DataFrame, limit: int = N_KEYWORDS) -> DataFrame:
    """Return each topic's keywords. The noise topic affects the weights but gets no keywords."""
    return top_terms(compute_ctfidf(counts).filter(IS_TOPIC), limit=limit)
