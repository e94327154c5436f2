"""Test the built-in corpus queries on the sample tables against plain Python references."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest

from newsloom.llm import queries, queries_sql
from tests.llm import corpus
from tests.llm.corpus import read_rows, split_words, write_corpus
from tests.support import assert_same_rows, collect_as_dict, collect_rows

QUERIES = [
    queries.substring_dedup,
    queries.language_model_scores,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.warc_captures,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.main_texts,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(read_rows(folder, "documents", "doc_id", "text"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_dir, folder, query):
    folder = str(data_dir / "odd") if (data_dir / "odd").exists() else folder
    with duckdb.connect() as connection:
        for name in corpus.SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)


def test_substring_dedup(spark, folder, docs):
    assert collect_rows(queries.substring_dedup(spark, folder)) == [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(deduped_words),
            sha256(" ".join(deduped_words)),
        )
        for (doc_id, text), deduped_words in zip(
            docs, corpus.remove_duplicate_windows(docs, 50)
        )
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, folder, docs
):
    rows = sorted(queries.language_model_scores(spark, folder).collect())
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_on_held_out_labels(spark, folder, query, label, accuracy):
    predicted = collect_as_dict(
        query(spark, folder).filter("held_out"), "doc_id", "predicted"
    )
    labels = read_rows(folder, "labels", "doc_id", label)
    is_correct = [
        predicted[doc_id] == value for doc_id, value in labels if doc_id in predicted
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 50


def test_warc_captures(spark, folder):
    sizes = {
        n: len(page.encode())
        for n, page in read_rows(folder, "pages", "page_id", "html")
    }
    assert (
        collect_as_dict(
            queries.warc_captures(spark, folder), "page_id", "payload_bytes"
        )
        == sizes
    )


def test_benchmark_contamination(spark, folder, docs):
    items = read_rows(folder, "benchmark", "item_id", "text")
    hits = corpus.find_benchmark_hits([text for _, text in docs], items, 10)
    assert collect_rows(queries.benchmark_contamination(spark, folder)) == [
        (
            doc_id,
            n_words,
            len(hit_words),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_words),
        )
        for (doc_id, _), (n_words, hit_words, item_ids) in zip(docs, hits)
    ]


def test_simhash_groups(spark, folder, docs):
    fingerprints = {doc_id: corpus.compute_simhash(text) for doc_id, text in docs}
    min_doc_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    groups = corpus.group_by_hamming_distance(min_doc_ids, 4)
    assert collect_rows(queries.simhash_groups(spark, folder)) == [
        (doc_id, f"{fingerprint:016x}", min(map(min_doc_ids.get, groups[fingerprint])))
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_main_texts(spark, folder):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", inner_html.replace("<b>", "").replace("<br>", " ")
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )

    expected = {
        n: extract_article_text(page)
        for n, page in read_rows(folder, "pages", "page_id", "html")
    }
    assert (
        collect_as_dict(queries.main_texts(spark, folder), "page_id", "text")
        == expected
    )


def test_source_mix(spark, folder, docs):
    rows = sorted(queries.source_mix(spark, folder).collect())
    sources = dict(read_rows(folder, "documents", "doc_id", "source"))
    assert [row["size"] for row in rows] == [len(split_words(text)) for _, text in docs]
    for source in set(sources.values()):
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert 2 * abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(r["size"] for r in source_rows)
        assert all(
            row.taken in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
