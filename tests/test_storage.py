"""Tests for table storage and batch folders. The corrupt files are synthetic."""

import os
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from newsloom.plans.archive import export_batches
from newsloom.sources import batch_folder, batch_json, store
from newsloom.sources.batch_folder import BatchFolder, measure_files
from newsloom.sources.batch_json import get_rejected_batches
from newsloom.sources.files import Location
from newsloom.sources.scratch import measure, new_scratch_folder, get_scratch_root
from newsloom.sources.store import Table
from tests.support import (
    SimulatedCrash,
    make_article,
    collect_as_dict,
    read_published_records,
    collect_rows,
    crash_at_call,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def place(tmp_path):
    return tmp_path / "two words 100%"


def test_upserts_replace_by_key_and_compact(spark, frame, place, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPSERT_SHARE", 2.5)
    table = Table(spark, place, KEY_VALUE_SCHEMA, key="key")
    assert collect_rows(table.read()) == []
    table.replace(frame(KEY_VALUE_SCHEMA, [("a", 0), ("b", 0)]))
    snapshot_df = table.read()
    for value in (1, 2, 3):
        table.upsert(frame(KEY_VALUE_SCHEMA, [("b", value), (f"new {value}", value)]))
        assert collect_as_dict(table.read(), "key", "value")["b"] == value
    assert collect_rows(table.read()) == [
        ("a", 0),
        ("b", 3),
        ("new 1", 1),
        ("new 2", 2),
        ("new 3", 3),
    ]
    assert collect_rows(snapshot_df) == [("a", 0), ("b", 0)]
    assert [Location(path).name for path in table.superseded()] == [
        f"commit={n}" for n in (1, 2, 3, 4)
    ]


def test_small_upserts_do_not_compact_or_reread_commit_markers(
    spark, frame, place, monkeypatch
):
    table = Table(spark, place, key="key")
    files_read = []
    original_read = Location.read
    monkeypatch.setattr(
        Location,
        "read",
        lambda file: files_read.append(file.name) or original_read(file),
    )
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    )
    for value in range(20):
        table.upsert(frame(KEY_VALUE_SCHEMA, [("a", value)]))
    assert [commit.kind for commit in table.commits()] == ["replace"] + ["upsert"] * 20
    assert len(files_read) == len(set(files_read))
    assert collect_rows(table.read().filter("value > 0")) == [("a", 19)]


def test_append_is_atomic_and_idempotent_by_tag(spark, frame, place, monkeypatch):
    table = Table(spark, place)
    crash_at_call(monkeypatch, Location, "write_atomically", 2)
    table.append(frame(KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    with pytest.raises(SimulatedCrash):
        table.append(frame(KEY_VALUE_SCHEMA, [("b", 2)]), "second")
    assert collect_rows(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(frame(KEY_VALUE_SCHEMA, [("b", 2)]), "second")
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_partition_overwrite_preserves_other_partitions(spark, frame, place):
    table = Table(spark, place, partition_by="key")
    table.replace_partitions(
        frame(
            KEY_VALUE_SCHEMA,
            [("007", 1), ("a/b:{c},*", 2), ("", 3), ("x", 4), ("x", 5)],
        )
    )
    table.replace_partitions(frame(KEY_VALUE_SCHEMA, [("x", 0)]))
    assert table.read().count() == 4
    Table(spark, place).compact()
    table.replace_partitions(frame(KEY_VALUE_SCHEMA, [("x", 6)]))
    assert collect_rows(Table(spark, place).read()) == [
        ("", 3),
        ("007", 1),
        ("a/b:{c},*", 2),
        ("x", 6),
    ]


def test_cluster_scratch_folder_requires_shared_checkpoint_dir(tmp_path):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = str(tmp_path)
    assert new_scratch_folder(session, "x").parent.path == str(tmp_path)


def test_measure_includes_size_of_nested_values(frame):
    nested_df = frame(
        "id int, texts map<string, array<string>>",
        [(1, {"k": ["x" * 5000] * 2}), (2, None)],
    )
    measured = measure(nested_df, "sum(id) AS total")
    assert (measured.rows, measured.totals["total"]) == (2, 3)
    assert 10_000 < measured.bytes < 11_000


def test_only_valid_json_arrays_produce_records(spark, frame, place):
    valid_json = """[{"url": "a", "url": "b", "timestamp": 5, "title": 7, "meta": {"text": "x"}}, 3, null,
              [{"url": "nested"}], "{}", {"timestamp": 5.0, "text": " \\u1ec7\\ud800"},
              {"timestamp": true}, {"timestamp": 99999999999999999999}]"""
    invalid_cases = {
        "[{}] x": "unreadable",
        "[{}, {": "unreadable",
        "[NaN]": "unreadable",
        "": "unreadable",
    }
    invalid_cases |= {
        None: "unreadable",
        "[" * 100_000: "unreadable",
        "{}": "not_array",
        "null": "not_array",
    }
    files = [(f"news_{i}.json", content) for i, content in enumerate(invalid_cases)]
    files += [("news_good.json", valid_json), ("news_zero.json", "[]")]
    files += [
        (name, valid_json)
        for name in ("news_zz.json.tmp", "NEWS_1.JSON", "../news_1.json")
    ]
    folder = BatchFolder(spark, place).restore(frame("batch_files", files))

    assert folder.latest() == "news_zero.json"
    assert not (place.parent / "news_1.json").exists()
    rejected_df = get_rejected_batches(folder.elements(measure_files(folder.files())))
    assert [reason for _, reason in collect_rows(rejected_df)] == list(
        invalid_cases.values()
    )
    assert collect_rows(folder.records().drop("file_name")) == [
        (0, None, "b", None, 5, None),
        (5, None, None, None, None, " ệ?"),
        (6, None, None, None, None, None),
        (7, None, None, None, None, None),
    ]


def test_spark_decodes_ordinary_files_natively_and_matches_python(frame, monkeypatch):
    well_formed = [
        '[{"url": "a", "title": 7, "timestamp": -5, "more": {"text": "x"}}, 3, null, [{}], "{}"]',
        '[{"timestamp": 1.0}, {"timestamp": 1e3}, {"timestamp": "5"}, {"timestamp": true}]',
        '[{"timestamp": 9223372036854775808, "text": " \\u1ec7\\ud800", "url": null}]',
        *(" [ ]\n", "{}", "null", '"[]"'),
    ]
    malformed = [
        "[1] [2]",
        "[1],[2]",
        '[1], "x"]',
        "[1,]",
        "[01]",
        "\ufeff[]",
        "[1:2]",
        "['a']",
        " ",
    ]

    def decode_rows(contents, keep_members=False):
        files_df = frame("batch_files", [(content, content) for content in contents])
        return collect_rows(
            batch_json.decode_elements(files_df, keep_members=keep_members).drop(
                "members"
            )
        )

    assert {row[1] for row in decode_rows(malformed)} == {"unreadable"}
    python_rows = decode_rows(well_formed, keep_members=True)
    monkeypatch.setattr(batch_json, "_decode", lambda *_: None)
    assert decode_rows(well_formed) == python_rows


def test_spark_extracts_all_fields_of_irregular_records_in_one_pass(frame, capsys):
    # Synthetic file contents, some of them deliberately malformed.
    contents = [
        '[{"URL": "a", "url": "b", "Title": "c"}, {}, {"url": "b"}, {"url": "b"}, [], null, 1.5]',
        '[{"text": ["x"], "title": {"text": "y"}, "url": false, "source": "", "timestamp": null}]',
        *(
            '[{"url": "a", "url": "b"}]',
            "[null]",
            "[[]]",
            "[1]]",
            '[], "x"',
            "7",
            "",
            None,
        ),
    ]
    files_df = frame(
        "batch_files", [(str(n), content) for n, content in enumerate(contents)]
    )
    spark_decoded_df = batch_json.decode_elements(files_df.repartition(2))
    python_decoded_df = batch_json.decode_elements(files_df, keep_members=True).drop(
        "members"
    )
    spark_decoded_df.explain()
    assert capsys.readouterr().out.count("variant_get(") == 2
    assert collect_rows(spark_decoded_df) == collect_rows(python_decoded_df)
    assert collect_rows(
        spark_decoded_df.filter("file_name = '0'"), "record_pos", "kind", "url", "title"
    ) == [
        (0, "record", "b", None),
        (1, "record", None, None),
        *((pos, "record", "b", None) for pos in (2, 3)),
        *((pos, "skipped", None, None) for pos in (4, 5, 6)),
    ]


def test_export_preserves_values_and_overwrites_only_exported_batches(
    spark, frame, place
):
    special_chars = ' "q" \\ \0\x1f\r\n  é📈 '
    first_batch = [
        make_article(1, special_chars, "", ms=-(2**63)),
        make_article(2, None),
        make_article(3, None),
    ]
    folder = BatchFolder(spark, place)
    export_batches(
        frame("articles", [*first_batch, make_article(4, "old", batch="news_2")]),
        folder,
    )
    export_batches(frame("articles", [make_article(5, "new", batch="news_2")]), folder)

    published = read_published_records(place / "news_1.json")
    expected = {
        "source": "daily",
        "url": None,
        "title": "",
        "timestamp": -(2**63),
        "text": special_chars,
    }
    assert len(published) == 3 and expected in published
    assert collect_rows(folder.records(), "file_name", "text") == [
        ("news_1.json", None),
        ("news_1.json", None),
        ("news_1.json", special_chars),
        ("news_2.json", "new"),
    ]


def test_large_batch_is_written_in_parts_and_published_atomically(
    spark, frame, place, monkeypatch
):
    monkeypatch.setattr(batch_folder, "PART_BYTES", 500)
    articles_df = frame("articles", [make_article(i, f"text {i}") for i in range(100)])
    folder = BatchFolder(spark, place)
    with monkeypatch.context() as patch:
        patch.setattr(batch_folder, "MANIFEST", "never-finished")
        export_batches(articles_df, folder)
    assert folder.latest() is None and folder.files().count() == 0

    export_batches(articles_df, folder)
    records_df = folder.records()
    assert folder.files(["news_1.json"]).count() > 10
    assert collect_rows(records_df, "record_pos") == [(pos,) for pos in range(100)]
    assert collect_rows(records_df, "text") == collect_rows(articles_df, "text")


def test_batch_layout_is_independent_of_size(spark, frame, place, monkeypatch):
    monkeypatch.setattr(batch_folder, "PART_BYTES", 20)
    rows = [
        ("news_0.json", None),
        ("news_1.json", "{}"),
        *[("news_50.json", "{}")] * 50,
    ]
    BatchFolder(spark, place).publish(frame("file_name string, json string", rows))
    for size in (0, 1, 50):
        assert read_published_records(place / f"news_{size}.json") == [{}] * size
        assert list((place / f"news_{size}.json").glob("*/part-00000.json"))


@pytest.mark.parametrize("is_foreign", [False, True])
def test_failed_republish_preserves_previous_batch(
    spark, frame, place, monkeypatch, is_foreign
):
    folder = BatchFolder(spark, place)
    if is_foreign:
        (folder.folder.make_folder() / "news_1.json").write(b'[{"text": "old"}]')
    else:
        export_batches(frame("articles", [make_article(1, "old")]), folder)
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(Location, "write_atomically", lambda *_: 1 / 0)
        export_batches(frame("articles", [make_article(1, "new")]), folder)
    assert collect_rows(folder.records(), "text") == [("old",)]
    export_batches(frame("articles", [make_article(1, "new")]), folder)
    assert collect_rows(folder.records(), "text") == [("new",)]


def test_output_of_failed_task_attempt_is_not_published(
    spark, frame, place, monkeypatch
):
    original_write, files_written = Location.write, []

    def write_then_crash(location, content):
        original_write(location, content)
        files_written.append(location.name)
        task_context = TaskContext.get()
        if (
            task_context
            and task_context.attemptNumber() == 0
            and len(files_written) == 3
        ):
            os._exit(1)

    monkeypatch.setattr(Location, "write", write_then_crash)
    monkeypatch.setattr(batch_folder, "PART_BYTES", 500)
    articles_df = frame("articles", [make_article(i, f"text {i}") for i in range(100)])
    folder = BatchFolder(spark, place)
    export_batches(articles_df, folder)
    assert len(list((place / "_staging").iterdir())) == 3
    assert collect_rows(folder.records(), "text") == collect_rows(articles_df, "text")
