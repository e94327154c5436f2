"""Tests for part-of-speech tagging, dependency heads and named entity recognition."""

import random

import pytest
from pyspark.errors import PythonException

from newsloom.functions.text import normalize_nfc
from newsloom.operators.segmentation import tokenize_sentences
from newsloom.queries.segmentation import (
    annotate_articles,
    entity_mentions,
    segment_words,
)
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables
from tests.support import make_article, collect_rows


def make_articles(*texts):
    return [make_article(article_id, text) for article_id, text in enumerate(texts)]


def test_nouns_and_verbs_get_different_pos_tags(spark, folder_of):
    rng = random.Random(0)
    nouns, verbs = (
        [f"{prefix}{letter}" for letter in "abcdefghijklmnopqrst"] for prefix in "nv"
    )
    template = "the {} will {} it near a {} ."
    texts = [
        template.format(*map(rng.choice, (nouns, verbs, nouns))) for _ in range(600)
    ]
    folder = folder_of(articles=make_articles(*texts))
    tags = collect_rows(annotate_articles(spark, folder), "form", "pos_tag")
    noun_tags, verb_tags = (
        {tag for form, tag in tags if form in words} for words in (nouns, verbs)
    )
    assert noun_tags.isdisjoint(verb_tags) and all(
        tag[0] == "C" for tag in noun_tags | verb_tags
    )


def test_custom_tagger_receives_segmented_words(spark, data_dir):
    def tagger(sentences):
        return [
            [("N", "O", i, "dep") for i in range(len(forms))] for forms in sentences
        ]

    folder = str(data_dir / "sf0.001")
    words = annotate_articles(spark, folder, lambda: tagger).toPandas()
    assert (words["head"] == words["index"] - 1).all()
    texts = (
        words.sort_values(["sent", "index"]).groupby("article_id").form.agg(" ".join)
    )
    segmented = segment_words(spark, folder).where("n_words > 0").drop("n_words")
    assert sorted(texts.map(str.lower).items()) == collect_rows(segmented)


def test_distinguishes_entities_from_sentence_initial_and_all_caps_words(
    spark, folder_of, tmp_path
):
    texts = [
        "Rain hits Hà Nội. Ha\u0300 Nội waits",
        "RAIN HITS WHO",
        "rain hits WHO",
        " ",
        None,
    ]
    mentions = entity_mentions(
        spark, folder_of(articles=make_articles(*texts)), state=tmp_path / "state"
    )
    assert collect_rows(mentions) == [
        (0, 0, 2, 2, "Hà Nội", "LOC"),
        (0, 1, 0, 2, "Hà Nội", "LOC"),
        (1, 0, 2, 1, "WHO", "ORG"),
        (2, 0, 2, 1, "WHO", "ORG"),
    ]
    index = Table(spark, tmp_path / "state" / "names").read()
    assert collect_rows(index) == [("hà nội", 2, 1), ("who", 2, 2)]


def test_custom_entity_tagger_determines_mentions(spark, folder_of):
    folder = folder_of(articles=make_articles("a b c d e"))
    tags = ["B-PER", "I-PER", "B-PER", "O", "I-LOC"]
    mentions = entity_mentions(spark, folder, lambda: lambda sentences: [tags])
    assert collect_rows(mentions, "mention", "entity_type") == [
        ("a b", "PER"),
        ("c", "PER"),
        ("e", "LOC"),
    ]
    with pytest.raises(PythonException, match="one tag for each form"):
        entity_mentions(spark, folder, lambda: lambda sentences: [tags[:2]])


def test_mentions_cover_capitalised_forms_and_exclude_common_words(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    key_cols = ["article_id", "sent", "pos"]
    sentences = tokenize_sentences(
        Tables(spark, folder).read("articles"), normalize_nfc("text"), key_cols[:1]
    )
    tokens = sentences.selectExpr(
        *key_cols[:2], "posexplode(forms) AS (pos, form)"
    ).toPandas()
    positions_expr = "explode(sequence(pos, pos + n_tokens - 1)) AS pos"
    mention_positions = (
        entity_mentions(spark, folder)
        .selectExpr(*key_cols[:2], positions_expr, "1 AS hit")
        .toPandas()
    )
    tokens = (
        tokens[tokens.form.str.isalpha()]
        .merge(mention_positions, "left", validate="1:1")
        .fillna(0)
    )
    tokens = tokens.assign(
        capital=tokens.form.str[0].str.isupper(), inside=tokens.pos > 0
    )
    by_form = tokens.groupby(tokens.form.str.lower())
    capitalised_ratio = by_form.capital.transform("mean")
    name_tokens = tokens[
        (capitalised_ratio == 1) & (by_form.inside.transform("sum") >= 3)
    ]
    assert (
        name_tokens.hit.mean() >= 0.99
        and tokens[capitalised_ratio < 0.5].hit.sum() == 0
    )
