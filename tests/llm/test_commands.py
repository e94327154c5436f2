import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from newsloom.llm.cli import main
from tests.llm.corpus import DOCS_SCHEMA, SCHEMAS, generate_text, split_words
from tests.support import make_arrow_table


@pytest.fixture
def table(tmp_path):
    def write_table(name, schema, rows):
        pq.write_table(make_arrow_table(schema, rows), tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to ``tmp_path``, and return its output rows, if any."""

    def run_command(command):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        main(args, spark)
        return pq.read_table(args[-1]).to_pylist() if "--out" in args else None

    return run_command


def test_pages_are_archived_and_extracted(table, run):
    pages = [
        (n, f"http://a.example/{n % 2}", f"<nav>Home</nav><p>Story {n}")
        for n in range(3)
    ]
    table("pages", SCHEMAS["pages"], pages)
    assert len(run("archive --pages @pages --archives @warc --out @index")) == 3
    versions = run("history --index @index --url a.example/0 --out @versions")
    assert sorted(row["payload"].decode() for row in versions) == [
        pages[0][2],
        pages[2][2],
    ]
    docs = run("extract --pages @pages --out @docs")
    assert {row["doc_id"]: row["text"] for row in docs} == {
        n: f"Story {n}" for n in range(3)
    }
    assert (
        len(
            {row["fingerprint"] for row in run("fingerprint --docs @docs --out @roots")}
        )
        == 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint --docs @docs --out @roots")


def test_filter_commands_can_be_chained(table, run):
    texts = [
        generate_text(0, 40),
        generate_text(0, 40),
        f"{generate_text(2, 90)} {generate_text(0, 40)}",
        generate_text(3, 40),
    ]
    table(
        "docs",
        f"{DOCS_SCHEMA}, source string",
        [(*doc, "web") for doc in enumerate(texts)],
    )
    table("benchmark", SCHEMAS["benchmark"], [(1, texts[3])])
    table("weights", "source string, weight double", [("web", 1.0)])
    run("drop-copies --docs @docs --out @distinct")
    run("cut-repeats --docs @distinct --window 20 --out @cut")
    run("decontaminate --docs @cut --benchmark @benchmark --out @clean")
    rows = run("mix --docs @clean --weights @weights --budget 2 --out @mix")
    sampled = sorted((row["doc_id"], len(split_words(row["text"]))) for row in rows)
    assert sampled == [(0, 40), (0, 40), (2, 90), (2, 90)]


def test_saved_models_score_new_documents(table, run):
    # Odd-numbered documents contain deliberately corrupted synthetic text.
    texts = [
        generate_text(n, 80).replace(" ", "### " if n % 2 else " ") for n in range(62)
    ]
    table("docs", DOCS_SCHEMA, list(enumerate(texts[:60])))
    table("later", DOCS_SCHEMA, list(enumerate(texts[60:])))
    table("labels", "doc_id bigint, label int", [(n, 1 - n % 2) for n in range(60)])
    run(
        "train-classifier --docs @docs --labels @labels --kind quality --model @quality.json"
    )
    scored = run(
        "classify --docs @later --kind quality --model @quality.json --out @scored"
    )
    assert {row["doc_id"]: row["score"] > 0.5 for row in scored} == {0: True, 1: False}
    run("train-language --docs @docs --burn-in 0 --samples 1 --model @language")
    scored = run("perplexity --docs @later --model @language --out @perplexity")
    assert [row["n_tokens"] for row in scored if row["perplexity"] > 1] == [81, 81]
