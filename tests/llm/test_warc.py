import base64
import gzip
import hashlib
import os
from datetime import UTC, datetime
from itertools import accumulate, chain
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from newsloom.llm import capture_index as indexing
from newsloom.llm import warc
from newsloom.llm.capture_index import build_capture_index, merge_runs, url_key
from newsloom.llm.warc import parse_record, read_archives, write_archives
from tests.llm.corpus import SCHEMAS

PAGES_SCHEMA = SCHEMAS["pages"]


def read_archive_bytes(archive_uri):
    return Path(archive_uri.removeprefix("file://")).read_bytes()


def test_small_payloads_can_skip_dedup_and_rewrite_is_idempotent(frame, tmp_path):
    pages = frame(
        PAGES_SCHEMA, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    for _ in range(2):
        archives = write_archives(pages, tmp_path, min_revisit_bytes=3)
    assert [
        row.page_id for row in read_archives(archives).collect() if row.refers_to
    ] == [3]
    assert len(list(tmp_path.iterdir())) == archives.count()


def test_task_retry_after_publish_does_not_duplicate_records(
    frame, tmp_path, monkeypatch
):
    original_publish = warc._publish

    def publish_then_crash(folder, members):
        archive_entry = original_publish(folder, members)
        return archive_entry if TaskContext.get().attemptNumber() else os._exit(1)

    monkeypatch.setattr(warc, "_publish", publish_then_crash)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    archives = write_archives(
        frame(PAGES_SCHEMA, [(n, "u", str(n)) for n in range(40)]), tmp_path
    )
    assert sorted(row.page_id for row in read_archives(archives).collect()) == list(
        range(40)
    )


def test_detects_corrupt_records_and_truncated_archives(frame, tmp_path):
    (archive_entry,) = write_archives(
        frame(PAGES_SCHEMA, [(1, "u", "<p>right</p>")]), tmp_path
    ).collect()
    # Both the corruption and the truncation are injected deliberately.
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            gzip.decompress(read_archive_bytes(archive_entry.archive)).replace(
                b"right", b"wrong"
            )
        )
    (tmp_path / "cut.warc.gz").write_bytes(
        read_archive_bytes(archive_entry.archive)[:-9]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(
            frame("archive string", [(str(tmp_path / "cut.warc.gz"),)])
        ).collect()


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(runs):
    keys = list(chain(*runs))
    merged = merge_runs(keys, list(accumulate(map(len, runs), initial=0)))
    assert list(merged) == sorted(range(len(keys)), key=keys.__getitem__)


def test_url_keys(frame):
    expected = {
        "https://user@WWW.Example.org:443/A?x=1#top": "org,example)/a?x=1",
        "http://blog.example.org": "org,example,blog)/",
        "http://example.org:8080/a b": "org,example):8080/a%20b",
    }
    urls = frame("url string", [(url,) for url in expected])
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected


def test_index_is_globally_sorted_and_hot_url_spans_partitions(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 30_000)
    monkeypatch.setattr(indexing, "PART_BYTES", 50_000)
    urls = ["http://hot.example/"] * 3 + [
        "https://www.hot.example/#a",
        "http://z.example/",
        None,
    ]
    fetch_times = [
        datetime(2024, 1 + n * 7 % 12, 1 + n % 5, 23, tzinfo=UTC) for n in range(900)
    ]
    pages = [(n, urls[n % 6], f"page {n % 400}", fetch_times[n]) for n in range(900)]
    archives = write_archives(
        frame(f"{PAGES_SCHEMA}, fetched_at timestamp", pages), tmp_path
    )
    index = (
        build_capture_index(read_archives(archives)).orderBy("part", "line").collect()
    )

    sort_keys = [(row.url_key, row.timestamp, row.page_id) for row in index]
    assert archives.count() > 8 and sort_keys == sorted(sort_keys)
    expected_timestamps = {
        n: f"{fetched_at:%Y%m%d%H%M%S}" for n, fetched_at in enumerate(fetch_times)
    }
    assert (
        len(sort_keys) == 900
        and {n: timestamp for _, timestamp, n in sort_keys} == expected_timestamps
    )
    assert len({row.part for row in index if row.url_key == "example,hot)/"}) > 3
