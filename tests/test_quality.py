"""Evaluate approximate and ML-based queries against exact results or held-out topics."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from newsloom.queries import articles, articles_sql
from newsloom.sources.batch_folder import BatchFolder
from newsloom.sources.store import Table
from tests.support import make_article, collect_rows, run_sql

# Synthetic headlines.
TWO_TOPIC_TEXTS = [
    "Gold price climbs to a record on the bullion market",
    "Bullion market nervous as gold price slips",
    "Buyers queue while the gold price rises in every market",
    "Dollar steadies and gold price falls at the bullion counter",
    "Analysts expect a higher gold price in the bullion market",
    "Rings sell out after gold price jump shakes bullion dealers",
    "Storm brings heavy rain and floods to the coast",
    "Heavy rain from the storm floods mountain roads",
    "Schools shut as storm and heavy rain reach the coast",
    "Farmers count losses after storm floods and rain",
    "Coast guard warns of storm with heavy rain",
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def filed(sample):
    topics_pdf = pd.read_parquet(f"{sample}/article_topics.parquet").rename(
        columns={"topic": "filed"}
    )
    return topics_pdf[topics_pdf.filed != -1]


@pytest.fixture(scope="module")
def usable(sample):
    vectors_pdf = pd.read_parquet(f"{sample}/article_vectors.parquet").dropna()
    vectors_pdf = vectors_pdf[
        [len(v) == 64 and np.isfinite(v).all() and v.any() for v in vectors_pdf.vector]
    ]
    return vectors_pdf.article_id.to_numpy(), np.stack(vectors_pdf.vector).astype(float)


@pytest.fixture(scope="module")
def distinct(usable):
    unique_vectors, first_indices = np.unique(usable[1], axis=0, return_index=True)
    return usable[0][first_indices], unique_vectors


def assert_numbered_by_size(result_pdf, id_col):
    topic_stats = (
        result_pdf[result_pdf.topic >= 0].groupby("topic")[id_col].agg(["size", "min"])
    )
    sorted_stats = topic_stats.sort_values(["size", "min"], ascending=[False, True])
    assert (
        list(sorted_stats.index) == list(range(len(topic_stats)))
        and topic_stats["size"].min() >= 2
    )
    assert (
        result_pdf.topic_size == result_pdf.groupby("topic").topic.transform("size")
    ).all()
    assert (result_pdf.name.isna() == (result_pdf.topic == -1)).all()


def assert_matches_assigned_topics(result_pdf, labels_pdf, min_coverage, min_purity):
    labelled = result_pdf.merge(labels_pdf)
    clustered = labelled[labelled.topic != -1]
    majority_count = (
        clustered.groupby(["topic", "filed"]).size().groupby("topic").max().sum()
    )
    assert len(clustered) >= min_coverage * len(
        labelled
    ) and majority_count >= min_purity * len(clustered)


def test_vocabulary_sketches_are_within_tolerance(spark, sample):
    exact_rows = collect_rows(run_sql(articles_sql.EXACT_SOURCE_VOCABULARY, sample))
    expected = [
        (*row[:2], *(pytest.approx(n, rel=0.03) for n in row[2:])) for row in exact_rows
    ]
    assert collect_rows(articles.approx_source_vocabulary(spark, sample)) == expected


def test_sketches_count_empty_url_and_ignore_nulls(spark, folder_of):
    rows = [
        make_article(1, "aa AA b", url=""),
        make_article(2, "aa", url="", batch="news_2"),
        make_article(3, None, source=None),
    ]
    result_df = articles.approx_source_vocabulary(spark, folder_of(articles=rows))
    assert collect_rows(result_df) == [(None, 1, 0, 0), ("daily", 2, 1, 1)]
