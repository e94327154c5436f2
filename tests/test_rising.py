"""Tests for words trending day over day. All articles and URLs are synthetic."""

import re
from datetime import date

from newsloom.operators import rising
from newsloom.queries import text
from tests.support import make_article, collect_rows

DOCS_SCHEMA = "day date, url string, words array<string>"
FIRST = date(2025, 3, 9)
SECOND = date(2025, 3, 10)


def test_words_are_segmented_once_and_counted_without_grouping_by_url(
    spark, folder_of, monkeypatch, capsys
):
    checkpointed_dfs = []
    original_checkpoint = rising.checkpoint
    monkeypatch.setattr(
        rising,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    articles = [
        make_article(n, "rain", url=f"https://daily.example/{n // 2}", ms=0)
        for n in range(11)
    ]
    text.rising_words(spark, folder_of(articles=articles))
    assert collect_rows(checkpointed_dfs[0], "word", "n_urls") == [
        (None, 6),
        ("rain", 6),
    ]
    checkpointed_dfs[0].explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    grouping_keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert grouping_keys and not any("url#" in key for key in grouping_keys)
    assert plan.count("ArrowEvalPython") == 1
