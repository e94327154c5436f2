"""Tests for queries that resume from a previous run's state folder."""

import pytest
from newsloom.queries import topics
from newsloom.sources.batch_folder import BatchFolder
from tests.support import make_article, at_hour, collect_rows, write_tables

FEED_ENTRIES = [
    ("feed", at_hour(1), n, "", url, None, None) for n, url in enumerate(["old", "new"])
]


@pytest.fixture
def earlier(tmp_path):
    articles = [make_article(1, "aa bb", url="old"), make_article(2, "aa aa cc")]
    return write_tables(
        tmp_path / "earlier", {"articles": articles, "article_topics": [(1, 0)]}
    )


@pytest.fixture
def later(folder_of):
    return folder_of(articles=[make_article(1, "aa bb")], raw_entries=FEED_ENTRIES)


def test_cached_response_is_reused(spark, earlier, tmp_path):
    # The generator responses are stubbed.
    for generator in (lambda request: "First", lambda request: "Second"):
        labels_df = topics.label_topics(
            spark, earlier, generator, state=tmp_path / "state"
        )
        assert collect_rows(labels_df)[0] == (0, 0, "First", 1)
