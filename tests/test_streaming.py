"""Tests for streams fed in several batches, with a restart and a lost checkpoint commit in between."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from newsloom.operators.cleaning import TextCleaner
from newsloom.plans.archive import export_batches
from newsloom.queries import feeds_sql, streams_sql
from newsloom.queries.streams import stream_new_urls
from newsloom.sources import batch_folder
from newsloom.sources.batch_folder import BatchFolder
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables
from newsloom.streaming.cleaning import start_cleaning_stream
from newsloom.streaming.crawl import start_new_urls_stream, start_ingest_stream
from newsloom.streaming.topics import (
    start_topic_keywords_stream,
    start_topic_sizes_stream,
)
from tests.support import (
    make_article,
    assert_same_rows,
    at_hour,
    append_input_file,
    collect_rows,
    make_rss,
    run_sql,
)


@pytest.fixture
def sample(spark, data_dir):
    return Tables(spark, data_dir / "sf0.001")


@pytest.fixture
def arriving(spark, tmp_path):
    return Tables(spark, tmp_path / "arriving")


def get_shuffled_rows(tables, table_name):
    rows = list(
        zip(
            *pq.read_table(f"{tables.folder.path}/{table_name}.parquet")
            .to_pydict()
            .values()
        )
    )
    return random.Random(5).sample(rows, len(rows))


def run_and_drop_last_commit(query, sink):
    """Await the query, then delete its last checkpoint commit to simulate a crash after the sink write."""
    query.awaitTermination()
    commits_dir = sink.folder / "_checkpoint" / "commits"
    last_batch_id = max(
        (name for name in commits_dir.names() if name.isdigit()), key=int
    )
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        os.unlink((commits_dir / name).path)


def test_new_urls_are_emitted_exactly_once(spark, sample, arriving, tmp_path):
    entries = get_shuffled_rows(sample, "raw_entries")
    fetch_list = Table(spark, tmp_path / "out")
    snapshots = []
    for batch in (entries[:60], entries[40:]):
        append_input_file(arriving.folder.path, "raw_entries", batch)
        streams = arriving.stream("raw_entries"), sample.arrivals("articles")
        run_and_drop_last_commit(
            start_new_urls_stream(*streams, fetch_list), fetch_list
        )
        snapshots.append(collect_rows(fetch_list.read()))
    unseen_entries = run_sql(feeds_sql.UNSEEN_ENTRIES, sample.folder.path)
    assert collect_rows(fetch_list.read(), "url") == collect_rows(unseen_entries, "url")
    assert (
        set(snapshots[0])
        < set(snapshots[1])
        <= {((entry[4] or "").strip(), *entry[:3]) for entry in entries}
    )


def test_streaming_full_table_returns_unseen_urls(spark, sample):
    unseen_entries = run_sql(feeds_sql.UNSEEN_ENTRIES, sample.folder.path)
    assert collect_rows(
        stream_new_urls(spark, sample.folder.path), "url"
    ) == collect_rows(unseen_entries, "url")


def test_payloads_are_ingested_exactly_once(spark, sample, arriving, tmp_path):
    payloads = get_shuffled_rows(sample, "feed_payloads")
    sink = Table(spark, tmp_path / "out", partition_by="batch_id")
    first_run_time = min(payload[1] for payload in payloads)
    feeds_df = sample.read("feeds")
    fetches, articles = map(sample.arrivals, ("page_fetches", "articles"))
    for batch in (
        [payload for payload in payloads if payload[1] == first_run_time],
        payloads,
    ):
        append_input_file(arriving.folder.path, "feed_payloads", batch)
        query = start_ingest_stream(
            feeds_df, arriving.stream("feed_payloads"), fetches, articles, sink
        )
        run_and_drop_last_commit(query, sink)
    assert_same_rows(
        sink.read(), run_sql(streams_sql.STREAM_INGEST, sample.folder.path)
    )


def test_micro_batch_processes_only_new_rows(
    spark, frame, arriving, tmp_path, monkeypatch
):
    body = "A paragraph that is long enough to be kept."
    input_dir = arriving.folder.path
    append_input_file(
        input_dir, "articles", [make_article(n, "", url=f"old{n}") for n in range(500)]
    )
    append_input_file(
        input_dir,
        "page_fetches",
        [(n, f"u{n}", at_hour(0), 200, f"<p>{body}") for n in range(500)],
    )
    for run in range(20):
        append_input_file(
            input_dir,
            "feed_payloads",
            [("feed", at_hour(run), make_rss(f"u{run}", "u99", f"old{run}"))],
        )
    sink = Table(spark, tmp_path / "out")
    streams = [arriving.stream("feed_payloads", files_per_batch=1)]
    streams += map(arriving.arrivals, ("page_fetches", "articles"))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        query = start_ingest_stream(
            frame("feeds", [(1, "daily", "feed")]), *streams, sink
        )
        query.awaitTermination()
    batch_metrics = [
        (p.numInputRows, p.stateOperators[0].numRowsUpdated)
        for p in query.recentProgress
    ]
    assert batch_metrics == [(1001, 1000)] + [(1, 3)] * 19
    expected = sorted((f"u{n}", body) for n in [*range(20), 99])
    assert collect_rows(sink.read(), "url", "text") == expected


def test_topic_sizes_do_not_double_count_articles(spark, sample, arriving, tmp_path):
    vectors = get_shuffled_rows(sample, "article_vectors")
    sink = Table(spark, tmp_path / "out")
    vectors_df = sample.read("article_vectors")
    assignments_df = sample.read("article_topics")
    for batch, reference_df in (
        (vectors[:60], vectors_df),
        (vectors[60:], vectors_df.limit(0)),
    ):
        append_input_file(arriving.folder.path, "article_vectors", batch)
        query = start_topic_sizes_stream(
            arriving.stream("article_vectors"), reference_df, assignments_df, 64, sink
        )
        run_and_drop_last_commit(query, sink)
    assert_same_rows(
        sink.read(), run_sql(streams_sql.STREAM_TOPIC_SIZES, sample.folder.path)
    )


def test_keywords_do_not_double_count_articles(spark, sample, arriving, tmp_path):
    articles = get_shuffled_rows(sample, "articles")
    sink = Table(spark, tmp_path / "out")
    for batch in (articles[:100], articles[100:]):
        append_input_file(arriving.folder.path, "articles", batch)
        query = start_topic_keywords_stream(
            arriving.stream("articles"), sample.read("article_topics"), sink
        )
        run_and_drop_last_commit(query, sink)
    assert_same_rows(
        sink.read(), run_sql(streams_sql.STREAM_TOPIC_KEYWORDS, sample.folder.path)
    )


def test_each_landing_batch_is_cleaned_exactly_once(
    spark, frame, tmp_path, monkeypatch
):
    input_dir = tmp_path / "drop here"
    landing_folder = BatchFolder(spark, input_dir)
    sink = Table(spark, tmp_path / "out")
    quarantine = Table(spark, tmp_path / "quarantine")

    def write_files_and_run_stream(files):
        for name, content in files.items():
            (input_dir / name).parent.mkdir(exist_ok=True)
            (input_dir / name).write_text(content)
            os.utime(input_dir / name, (0, 1e9))
        run_and_drop_last_commit(
            start_cleaning_stream(landing_folder, sink, quarantine, TextCleaner()), sink
        )

    # The corrupt files and non-batch files are synthetic.
    valid_json = json.dumps([1, {"text": "Late"}])
    monkeypatch.setattr(batch_folder, "PART_BYTES", 1)
    export_batches(
        frame("articles", [make_article(n, "Part", batch="news_5") for n in (1, 2)]),
        landing_folder,
    )
    monkeypatch.undo()
    write_files_and_run_stream(
        {
            "news_6.json": "[{",
            "news_7.json": "",
            "news_8.json.tmp": valid_json,
            "old/news_9.json": valid_json,
        }
    )
    write_files_and_run_stream({"news_1.json": valid_json})
    write_files_and_run_stream({"news_2.json": ""})
    assert collect_rows(sink.read(), "file_name", "record_pos", "processed_text") == [
        ("news_1.json", 1, "late"),
        ("news_5.json", 0, "part"),
        ("news_5.json", 1, "part"),
    ]
    assert collect_rows(quarantine.read()) == [
        (f"news_{n}.json", "unreadable") for n in (2, 6, 7)
    ]
