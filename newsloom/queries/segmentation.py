"""Queries for word segmentation and for maintaining the dictionary and segmentation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import normalize_nfc, normalize_lowercase
from newsloom.operators.annotation import annotate
from newsloom.operators.entities import TaggerLoader, find_mentions, build_name_index
from newsloom.operators.rules import parse_rules
from newsloom.operators.segmentation import Segmenter, tokenize_sentences
from newsloom.operators.skew import join_lookup
from newsloom.queries import inputs
from newsloom.sources.files import Location, PathLike
from newsloom.sources.scratch import measure, new_scratch_folder
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables

_KEY = ["article_id"]


def load_segment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rules into one row per condition, with the rule's depth, parent and conclusion."""
    rules = parse_rules(Tables(spark, folder).read("segment_rules"))
    return rules.selectExpr(
        "*", "posexplode_outer(tests) AS (test_pos, test)"
    ).selectExpr(
        "line_no",
        "coalesce(test_pos, 0) AS test_pos",
        "parent_line_no",
        "depth",
        "test.*",
        "conclusion",
    )


def syllable_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per syllable or punctuation mark, with its article, sentence and position."""
    sentences = tokenize_sentences(
        inputs.read_articles(Tables(spark, folder)), normalize_lowercase("text"), _KEY
    )
    return sentences.selectExpr(*_KEY, "sent", "posexplode(forms) AS (pos, form)")


def dictionary_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each sentence's initial word boundaries using longest-match dictionary lookup."""
    tables = Tables(spark, folder)
    return Segmenter(tables.read("lexicon")).dictionary_tags(
        inputs.read_articles(tables), "text", _KEY
    )


def rule_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens whose boundary tag the rule tree changes, with the rule applied."""
    tables = Tables(spark, folder)
    return inputs.segmenter(tables).corrections(
        inputs.read_articles(tables), "text", _KEY
    )


def segment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each article into words, joining each word's syllables with underscores."""
    tables = Tables(spark, folder)
    segmented = inputs.segmenter(tables).words(
        inputs.read_articles(tables), "text", _KEY
    )
    return segmented.select(*_KEY, "segmented_text", "n_words")


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens each rule matches, tags and changes, to find dead and shadowed rules."""
    tables = Tables(spark, folder)
    return inputs.segmenter(tables).rule_usage(
        inputs.read_articles(tables), "text", _KEY
    )


def dictionary_candidates(
    spark: SparkSession, folder: str, min_count: int = 5, min_lift: int = 10
) -> DataFrame:
    """Find two-syllable collocations that are missing from the dictionary.

    A bigram needs at least ``min_count`` occurrences and ``min_lift`` times its expected count.
    """
    tables = Tables(spark, folder)
    sentences = tokenize_sentences(
        inputs.read_articles(tables), normalize_lowercase("text"), _KEY
    )
    bigram_expr = (
        "inline(arrays_zip(forms, slice(forms, 2, size(forms)))) AS (head, tail)"
    )
    counts = (
        sentences.selectExpr(bigram_expr)
        .groupBy("head", "tail")
        .agg(F.expr("count(1) AS n"))
    )
    is_alphabetic = ~F.concat("head", "tail").rlike(r"[^\p{L}\p{M}]")
    bigrams = measure(counts.filter(is_alphabetic), "coalesce(sum(n), 0) AS total")

    frequent_bigrams = bigrams.frame.filter(f"n >= {min_count}")
    for join_key, other_col in (("head", "tail"), ("tail", "head")):
        totals = bigrams.frame.groupBy(join_key).agg(F.expr(f"sum(n) AS n_{join_key}"))
        frequent_bigrams = join_lookup(
            frequent_bigrams,
            totals,
            [join_key],
            spread_by=[other_col],
            key_size=f"n_{join_key}",
        )
    # The products overflow 64-bit integers on a large corpus; decimals keep the comparison exact.
    observed = f"CAST(n AS decimal(18)) * {bigrams.totals['total']}BD"
    expected = "CAST(n_head AS decimal(16)) * CAST(n_tail AS decimal(16))"
    candidates = frequent_bigrams.filter(
        f"{observed} >= {min_lift} * {expected}"
    ).selectExpr(
        "concat(head, ' ', tail) AS word",
        "n",
        f"ln(double({observed}) / double({expected})) AS pmi",
    )
    return candidates.join(tables.read("lexicon").distinct(), "word", "left_anti")


def annotate_articles(
    spark: SparkSession, folder: str, load_tagger: TaggerLoader | None = None
) -> DataFrame:
    """Annotate each word with its class, entity tag and head, induced unless a tagger is given."""
    tables = Tables(spark, folder)
    sentences = inputs.segmenter(tables).sentence_words(
        inputs.read_articles(tables), "text", _KEY
    )
    return annotate(sentences, load_tagger)


def entity_mentions(
    spark: SparkSession,
    folder: str,
    load_tagger: TaggerLoader | None = None,
    state: PathLike | None = None,
) -> DataFrame:
    """Return named entity mentions, saving ``mentions`` and a ``names`` index under ``state``."""
    state = Location(state or new_scratch_folder(spark, "entities"))
    sentences = tokenize_sentences(
        inputs.read_articles(Tables(spark, folder)), normalize_nfc("text"), _KEY
    )
    mentions_table = Table(spark, state / "mentions")
    mentions_table.replace(find_mentions(sentences, load_tagger))
    Table(spark, state / "names").replace(build_name_index(mentions_table.read()))
    return mentions_table.read()
