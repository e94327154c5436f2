"""Test that shuffle, storage and memory usage do not outgrow the input. All data is synthetic."""

import re
import tracemalloc
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.functions import markup
from newsloom.functions.vectors import l2_normalize_rows
from newsloom.operators import (
    annotation,
    blocks,
    cells,
    coherence,
)
from newsloom.sources import batch_folder
from newsloom.sources.files import Location
from tests.support import collect_as_dict, collect_rows

CENTROIDS_SCHEMA = "topic bigint, vector array<double>"


def get_shuffled_columns(df):
    """Return the names of the columns shuffled in the DataFrame's physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_unit_vectors(count, seed=0):
    matrix = l2_normalize_rows(np.random.default_rng(seed).normal(size=(count, 64)))
    return matrix.astype(np.float32).astype(float)


def to_indexed_rows(matrix):
    return list(enumerate(matrix.tolist()))


def test_shared_keyword_does_not_cross_join_articles_and_topics(frame, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(coherence, "PAIR_BYTES_PER_TASK", 1000)
    rng = np.random.default_rng(0)
    vocabulary = [f"w{n}" for n in range(20)]
    texts = [{"all", *rng.choice(vocabulary, n % 9).tolist()} for n in range(40)]
    topics = [
        ["all", *rng.choice(vocabulary, 4, replace=False).tolist()] for _ in range(30)
    ]

    def compute_npmi(x, y):
        p_xy, p_x, p_y = (
            np.mean([terms <= text for text in texts]) for terms in ({x, y}, {x}, {y})
        )
        return np.log(p_xy / (p_x * p_y)) / -np.log(p_xy) if p_xy else -1

    rows = [
        (n, rank, term)
        for n, keywords in enumerate(topics)
        for rank, term in enumerate(keywords, 1)
    ]
    docs = frame(
        "article_id bigint, text string", list(enumerate(map(" ".join, texts)))
    )
    result = coherence.keyword_coherence(
        docs, frame("topic bigint, rank int, term string", rows)
    )
    assert "article_id" not in get_shuffled_columns(result)
    expected = [
        np.mean([compute_npmi(*pair) for pair in combinations(keywords, 2)])
        for keywords in topics
    ]
    assert collect_as_dict(result, "topic", "coherence") == pytest.approx(
        dict(enumerate(expected))
    )


def test_point_is_sent_to_tile_once_when_both_candidate_and_query(frame, monkeypatch):
    monkeypatch.setattr(cells, "TILE_ROWS", 5)
    original_as_points = cells.as_points

    def reject_duplicate_points(tile):
        if len(tile["point"].unique()) < len(tile):
            raise OverflowError("a tile got a point twice")
        return original_as_points(tile)

    def make_all_pairs(candidates, queries):
        return dict(
            zip("ab", (ids.ravel() for ids in np.meshgrid(candidates.ids, queries.ids)))
        )

    monkeypatch.setattr(cells, "as_points", reject_duplicate_points)
    rows = [(n, [1.0], n % 2, [0, 1][: n % 3]) for n in range(24)]
    routed_df = frame(
        "point bigint, vector array<float>, home int, visits array<int>", rows
    )
    result = cells.compare_in_tiles(
        routed_df, make_all_pairs, pa.schema({"a": "int64", "b": "int64"})
    )
    assert collect_rows(result) == [
        (a[0], b[0]) for a in rows for b in rows if a[2] in b[3]
    ]


def test_dependency_heads_are_assigned_without_word_level_shuffle(frame):
    rows = [(1, 0, ["(", "Lam", "Son_Ha", ",", "7"]), (1, 1, ["!", "?"]), (2, 0, [])]
    result = annotation.annotate(
        frame("article_id bigint, sent int, forms array<string>", rows)
    )
    assert "index" not in get_shuffled_columns(result)
    assert collect_rows(
        result, "sent", "index", "pos_tag", "entity", "head", "relation"
    ) == [
        (0, 1, "PUNCT", "O", 2, "punct"),
        (0, 2, "NAME", "B-MISC", 0, "root"),
        (0, 3, "NAME", "I-MISC", 2, "flat"),
        (0, 4, "PUNCT", "O", 2, "punct"),
        (0, 5, "NUM", "O", 2, "dep"),
        (1, 1, "PUNCT", "O", 0, "root"),
        (1, 2, "PUNCT", "O", 1, "punct"),
    ]


def test_large_batch_is_published_in_bounded_size_parts(spark, tmp_path):
    record_expr = "to_json(struct(repeat('x', 10000) AS text)) AS json"
    folder = batch_folder.BatchFolder(spark, tmp_path)
    records = spark.range(1200, numPartitions=1).selectExpr(
        "'news_1.json' AS file_name", record_expr
    )
    folder.publish(records)
    assert batch_folder.measure_files(folder.files()).totals["largest"] < 5 << 20
    assert collect_rows(folder.records(), "record_pos") == [(n,) for n in range(1200)]


def test_stream_caps_file_listing_parallelism_unless_configured(spark, tmp_path):
    session = spark.newSession()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.unset(key)
    batch_folder.BatchFolder(session, tmp_path).arrivals(10_000)
    assert session.conf.get(key) == "64"
    session.conf.set(key, 500)
    batch_folder.BatchFolder(session, tmp_path).arrivals(10_000)
    assert session.conf.get(key) == "500"


def test_records_are_converted_to_python_objects_incrementally():
    batch = pa.record_batch(
        {"file_name": ["a"] * 10_000, "json": ["x" * 1000] * 10_000}
    )

    def count_records():
        return [
            sum(1 for _ in rows)
            for _, rows in batch_folder._group_by_batch(iter([batch]))
        ]

    assert (
        count_records() == [10_000]
        and measure_peak_bytes(count_records) < batch.nbytes / 10
    )


def test_parallel_file_listing_bounds_pending_lookups(tmp_path):
    names = (f"news_{n}.json" for n in range(5000))
    files = batch_folder._list_files_parallel(Location(tmp_path), names)
    assert next(files) == {"file_name": "news_0.json", "size": None}
    assert len(list(names)) > 4000


def test_task_count_scales_with_backlog_size(spark, frame, tmp_path):
    files = batch_folder.measure_files(frame("size bigint", [(100_000,)] * 2000))
    assert (
        files.totals["total"]
        / batch_folder.BatchFolder(spark, tmp_path).tasks_for(files)
        < 5e6
    )


def test_large_crawl_batch_is_read_by_multiple_tasks(spark, tmp_path):
    record_expr = "to_json(struct(repeat('x', 100000) AS text)) AS json"
    folder = batch_folder.BatchFolder(spark, tmp_path)
    folder.publish(
        spark.range(100, numPartitions=1).selectExpr(
            "'news_1.json' AS file_name", record_expr
        )
    )
    assert folder.records(["news_1.json"]).rdd.getNumPartitions() >= 3


def test_batches_are_read_and_decoded_in_a_single_udf_pass(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"news_{i:03d}.json").write_text(f'[{{"n": {i}.0}}]')
    (tmp_path / "news_empty.json").touch()
    folder = batch_folder.BatchFolder(spark, tmp_path)
    result = folder.elements(
        batch_folder.measure_files(folder.files()), keep_members=True
    )
    records = [(f"news_{n:03d}.json", "record", f'"n": {n}.0') for n in range(300)]
    unreadable = ("news_empty.json", "unreadable", None)
    with redirect_stdout(StringIO()) as plan:
        result.explain()
    assert collect_rows(result, "file_name", "kind", "members") == [
        *records,
        unreadable,
    ]
    assert plan.getvalue().count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("parse", "page"),
    [
        (markup._unescape_pages, [["x" * 2000 + "&amp;"]]),
        (markup._parse_nested_pages, "<b><p>" + "x" * 2000 + "&amp;</b>"),
    ],
    ids=["entities", "unclosed paragraphs"],
)
def test_pages_are_converted_to_python_objects_incrementally(parse, page):
    pages = pa.array([page, None] * 1001)
    assert parse(pages).to_pylist() == [[["x" * 2000 + "&"]], None] * 1001
    assert parse(pages[:0]).to_pylist() == []
    assert measure_peak_bytes(lambda: parse(pages)) < pages.nbytes / 10
