from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsloom.llm.decontamination import with_benchmark_hits
from newsloom.llm.merkle import with_fingerprints
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.llm.toxicity import ToxicityClassifier
from newsloom.llm.warc import write_archives
from newsloom.llm.wrappers import induce_wrappers, with_main_text
from tests.llm.corpus import SCHEMAS, generate_text, split_words, write_corpus
from tests.support import SimulatedCrash

# Column names that the operators create or use internally.
CONFLICTING_COLUMNS = (
    "row key _key _salt _ways count size score Label weight draw copies epoch removed n_removed "
    "spans variant identity fingerprint first items hit_words n_words host tree payload range a.b"
).split()


def make_document(doc_id, text, source="web"):
    return doc_id, text, "en", source, len(text or "")


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture
def planted(tmp_path):
    """Write clean documents (IDs 0-99), junk (100-159) and one case per downstream stage (200+)."""
    clean = [generate_text(seed, 1500 if seed == 1 else 300) for seed in range(100)]
    rows = [
        make_document(n, text, ["books", "web", None][n % 3])
        for n, text in enumerate(clean)
    ]
    # Deliberately corrupted synthetic text.
    rows += [
        make_document(n, generate_text(n, 200).replace(" ", "### "))
        for n in range(100, 160)
    ]
    rows += [
        make_document(200, clean[0]),
        make_document(201, f"{clean[1]} end"),
        make_document(202, f"{generate_text(202, 300)} {clean[2]}"),
        make_document(203, f"{generate_text(203, 300)} {generate_text(999, 12)}"),
        make_document(204, f"{clean[3]} {clean[4]}"),
        make_document(205, None),
        make_document(206, ""),
        make_document(207, generate_text(207, 60_000), "books"),
        make_document(None, generate_text(208, 300), "books"),
        rows[5],
    ]
    labels = [(n, int(n < 100), 0) for n in range(160)]
    return write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, generate_text(999, 12))]
    )


def test_pipeline_upsamples_filtered_corpus_to_budget(spark, data_dir):
    rows = corpus_pipeline.run(spark, str(data_dir / "sf0.01")).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert set(copy_counts.values()) == {1, 2} and 600 < len(copy_counts) < 850
    word_counts = {row.doc_id: len(split_words(row.text)) for row in rows}
    assert (
        1.5
        <= sum(word_counts[row.doc_id] for row in rows) / sum(word_counts.values())
        < 1.7
    )


def test_rerun_skips_checkpointed_stages_until_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, folder):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise SimulatedCrash
            return docs.filter(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def run_and_collect_ids():
        results = corpus_pipeline.run_with_checkpoints(
            spark, input_dir, tmp_path / "out"
        )
        return [
            sorted(row.doc_id for row in docs.collect()) for docs in results.values()
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    input_dir = write_corpus(
        tmp_path / "tables", documents=[make_document(n, "a") for n in (1, 2)]
    )
    with pytest.raises(SimulatedCrash):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [[2], []] and calls == [
        1,
        2,
        2,
    ]
    write_corpus(
        tmp_path / "tables", documents=[make_document(n, "a") for n in (1, 2, 3)]
    )
    assert run_and_collect_ids() == [[2, 3], [3]] and calls == [1, 2, 2, 1, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_operators_overwrite_only_their_output_columns(frame, tmp_path):
    schema = "doc_id bigint, text string, page_id bigint, url string, html string"
    df = with_conflicting_columns(
        frame(schema, [(1, "a b", 1, "http://a.example/", "<p>x")] * 2)
    )
    classifier = ToxicityClassifier.fit(df, frame("doc_id bigint, label int", [(1, 0)]))
    benchmark = frame(SCHEMAS["benchmark"], [])
    results = [
        (remove_repeated_passages(df), {"removed", "n_removed"}),
        (with_benchmark_hits(df, benchmark), {"items", "hit_words", "n_words"}),
        (with_fingerprints(df, ["html"]), {"fingerprint", "tree"}),
        (classifier.score(df), {"score"}),
        (with_main_text(df, induce_wrappers(df)), set()),
    ]
    for result, output_columns in results:
        first, second = result.collect()
        assert (
            first == second
            and {name for name in CONFLICTING_COLUMNS if first[name] != "mine"}
            == output_columns
        )
    assert sum(row.n_records for row in write_archives(df, tmp_path).collect()) == 2
