import random

import numpy as np
import pytest

from newsloom.llm import decontamination
from newsloom.llm.decontamination import (
    WuManber,
    drop_contaminated,
    with_benchmark_hits,
)
from tests.llm.corpus import DOCS_SCHEMA, SCHEMAS, find_benchmark_hits, generate_text


def build_search_tables(patterns):
    """Build Wu-Manber tables from a matrix, treating each row as a single-pattern benchmark item."""
    item_ids = np.arange(len(patterns))
    length = patterns.shape[1]
    return WuManber.build(patterns.ravel(), item_ids * length, length, item_ids)


def assert_matches_brute_force(frame, docs, items, window):
    result = with_benchmark_hits(
        frame(DOCS_SCHEMA, docs), frame(SCHEMAS["benchmark"], items), window
    )
    rows = result.collect()
    assert len(rows) == len(docs)
    expected = find_benchmark_hits([row.text for row in rows], items, window)
    assert [(row.n_words, row.hit_words, row["items"]) for row in rows] == list(
        expected
    )


@pytest.mark.parametrize("part_bytes", [4 << 20, 1000])
def test_overlapping_patterns_with_three_word_vocabulary(
    frame, part_bytes, monkeypatch
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(0)

    def make_random_text(max_words):
        return " ".join(rng.choices(["a", "B", "é"], k=rng.randint(4, max_words)))

    items = [(item_id, make_random_text(12)) for item_id in range(40)]
    docs = [(doc_id, make_random_text(600)) for doc_id in range(60)]
    assert_matches_brute_force(frame, docs + docs[:3], items, 7)


def test_edge_case_rows_match_brute_force(frame):
    item = generate_text(1, 30)
    fragments = " ".join(item.split()[:9]), " ".join(item.split()[9:18])
    items = [
        (10, item),
        (9, item),
        (9, item),
        (None, "no id"),
        (3, "Solo"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        None,
        "",
        *fragments,
        item.replace(" ", "_-"),
        "NO, id",
        "solos solo",
        "solo x",
    ]
    docs = [
        *enumerate(texts),
        (None, item),
        (20, f"{generate_text(2, 200_000)} {item}"),
    ]
    assert_matches_brute_force(frame, docs, items, 10)
    assert_matches_brute_force(frame, docs, [], 10)


def test_most_positions_are_skipped():
    patterns = np.arange(500).reshape(50, 10)
    tables = build_search_tables(patterns)
    text = np.concatenate([np.arange(1000, 6000), patterns[7], np.arange(6000, 11_000)])

    class AccessCountingArray(np.ndarray):
        looked_at = 0

        def __getitem__(self, indices):
            AccessCountingArray.looked_at += np.size(indices)
            return np.asarray(self)[indices]

    starts, pattern_ids = tables.find(text.view(AccessCountingArray))
    assert (starts.tolist(), tables.owners.take(pattern_ids).to_pylist()) == (
        [5000],
        [[7]],
    )
    assert AccessCountingArray.looked_at < len(text) / 4


def test_candidates_are_pruned_for_items_sharing_a_template():
    patterns = np.tile(np.arange(10), (20_000, 1))
    patterns[:, 4] = 100 + np.arange(20_000)
    tables = build_search_tables(patterns[::2])
    text = patterns[-1000:].ravel()
    assert tables.find(text)[0].tolist() == list(range(0, len(text), 20))
    assert len(tables.candidates(text)[0]) == 500


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(decontamination, "_ODD_MULTIPLIER", np.uint64(0))
    rng = np.random.default_rng(0)
    patterns = rng.integers(3, size=(120, 5))
    text = rng.integers(3, size=600)
    tables = build_search_tables(patterns)
    starts, pattern_ids = tables.find(text)
    items_per_match = tables.owners.take(pattern_ids).to_pylist()
    windows = np.lib.stride_tricks.sliding_window_view(text, 5)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(
            [start, item]
            for start, items in zip(starts, items_per_match)
            for item in items
        )
        == expected
    )


def test_drop_contaminated_keeps_clean_documents(frame):
    docs = frame(
        DOCS_SCHEMA, [(1, "what is two plus two"), (2, "what is it"), (3, None)]
    )
    clean_df = drop_contaminated(
        docs, frame(SCHEMAS["benchmark"], [(1, "Two plus two?")])
    )
    assert sorted(map(tuple, clean_df.collect())) == [(2, "what is it"), (3, None)]
