import random
from collections import Counter

import numpy as np
import pytest

from newsloom.llm import blocks, substrings
from newsloom.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    remove_duplicate_windows,
    generate_text,
    split_words,
)


def assert_matches_brute_force(frame, docs, window):
    result = remove_repeated_passages(
        frame(DOCS_SCHEMA, docs).repartition(3), window
    ).collect()
    expected = [
        (doc_id, tuple(deduped_words), len(split_words(text)) - len(deduped_words))
        for (doc_id, text), deduped_words in zip(
            docs, remove_duplicate_windows(docs, window)
        )
    ]
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_removed) for row in result
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_every_difference_is_covered(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_window_length_duplicate_is_found_at_every_offset_pair(frame):
    docs = []
    for offset_a in range(31):
        for offset_b in range(31):
            passage = " ".join(f"p{offset_a}.{offset_b}.{i}" for i in range(50))
            docs += [
                (len(docs), "a " * offset_a + passage),
                (len(docs) + 1, "b " * offset_b + passage),
            ]
    result = remove_repeated_passages(frame(DOCS_SCHEMA, docs).repartition(4)).collect()
    assert {(row.doc_id % 2, row.n_removed) for row in result} == {(0, 0), (1, 50)}


@pytest.mark.parametrize("window", [1, 12, 50])
def test_dedup_of_random_shared_passages_matches_brute_force(
    frame, window, monkeypatch
):
    monkeypatch.setattr(blocks, "BUFFER_RECORDS", 500)
    rng = random.Random(window)
    source_words = generate_text(0, 3000).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + window + rng.randint(-2, 30)])

    texts = [
        f"{generate_text(n, n % 40)} {sample_passage()}\n{sample_passage()}\t{generate_text(-n, n % 7)}"
        for n in range(1, 90)
    ]
    assert_matches_brute_force(
        frame, list(zip(rng.sample(range(-50, 900), 89), texts)), window
    )


def test_preserves_whitespace_and_reports_removed_spans(frame):
    docs = [(1, " a b c "), (2, "x\ty a  b\nc z\n\nw"), (3, None)]
    first, second, third = sorted(
        remove_repeated_passages(frame(DOCS_SCHEMA, docs), 3).collect()
    )
    assert (first.text, second.text, third.text) == (" a b c ", "x\ty z\n\nw", None)
    assert [tuple(span) for span in second.removed] == [(2, 5)]


def test_local_dedup_emits_one_row_for_a_shared_hash():
    ids = np.arange(1000, 0, -1)
    records = np.stack([ids * 0 - 7, ids * 0, ids, ids * 0, ids * 0])
    resolved = substrings._resolve_local_duplicates(records).to_pylist()
    assert [row["doc_id"] for row in resolved if row["hash"] == -7] == [1]
    assert sum(row["is_later"] for row in resolved) == 999
