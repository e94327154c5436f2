"""Tests for topic descriptions and labels. The generator responses are stubbed."""

import os
from collections import Counter

import pytest
from newsloom.queries import topics
from tests.support import make_article, collect_as_dict, collect_rows, run_sql

DOCS_SCHEMA = "article_id bigint, topic bigint, text string"


def test_headlines_fall_back_from_model_to_titles_to_keywords(spark, folder_of):
    articles = [
        make_article(1, "giá vàng tăng", "Sáng nay, giá vàng tăng 5 lần liền"),
        make_article(2, "bão lớn", "Bão"),
        make_article(3, "bóng đá", "Tin bóng đá mới"),
        make_article(4, None),
        make_article(5, "a_b_c_d_e_f_g_h"),
    ]
    folder = folder_of(articles=articles, article_topics=[(n + 1, n) for n in range(5)])
    expected_fallbacks = [
        (0, "Giá vàng tăng", "titles"),
        (1, "Tin nổi bật bão lớn", "keywords"),
        (2, "Tin bóng đá", "titles"),
        (3, "Tin nổi bật", "keywords"),
        (4, "a b c d e f g", "keywords"),
    ]
    assert collect_rows(topics.generate_headlines(spark, folder)) == expected_fallbacks
    responses = {0: "Quá ngắn", 1: "dài " * 8, 2: "Mùa giải mới"}
    headlines_df = topics.generate_headlines(
        spark, folder, lambda request: responses[request["topic"]]
    )
    assert collect_rows(headlines_df) == [
        *expected_fallbacks[:2],
        (2, "Mùa giải mới", "model"),
        *expected_fallbacks[3:],
    ]


def test_every_topic_gets_a_headline_from_its_own_titles(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    sql = """SELECT topic, string_agg(lower(nfc_normalize(title)), ' | ') AS titles
             FROM articles JOIN article_topics USING (article_id) WHERE topic != -1 GROUP BY ALL"""
    titles = collect_as_dict(run_sql(sql, folder), "topic", "titles")
    headlines = collect_as_dict(
        topics.generate_headlines(spark, folder), "topic", "headline"
    )
    assert headlines.keys() == titles.keys()
    for topic, headline in headlines.items():
        assert 3 <= len(headline.split()) <= 7
        assert headline.lower() in " ".join(titles[topic].split())


def test_sampling_is_uniform_and_deterministic_per_seed(spark, folder_of):
    folder = folder_of(article_topics=[(n, -1 if n < 3000 else 4) for n in range(3020)])
    first_sample, same_seed_sample, other_seed_sample = (
        collect_rows(topics.sample_per_topic(spark, folder, seed=seed))
        for seed in (1, 1, 2)
    )
    assert first_sample == same_seed_sample != other_seed_sample
    assert Counter(row[1:] for row in first_sample) == {(-1, 3000): 500, (4, 20): 20}
    assert 210 < sum(row[0] < 1500 for row in first_sample) < 290
