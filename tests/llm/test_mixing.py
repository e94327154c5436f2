from collections import Counter

import pytest
from newsloom.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_document_sizes,
    with_copy_counts,
)
from tests.support import collect_as_dict

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["hot"] * 6 + ["Zed", "a", "é", "\U0001f600", "Ａ", None]
DOCS = [(n, "w " * (n * 7 % 31), SOURCES[n % len(SOURCES)]) for n in range(1200)]


def test_mixes_are_nested_and_do_not_depend_on_partitioning(frame):
    docs = frame(SOURCE_DOCS_SCHEMA, DOCS)
    weights = frame(WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0), ("a", None)])

    def count_samples(df, budget):
        return Counter(
            mix_sources(df, weights, budget, 3).select("doc_id", "epoch").collect()
        )

    small_mix = count_samples(docs, 0.1)
    large_mix = count_samples(docs, 0.45)
    assert small_mix < large_mix and set(large_mix.values()) == {1}
    assert count_samples(docs.repartition(7), 0.45) == large_mix
    assert {DOCS[doc_id][2] for doc_id, _ in large_mix} == {"hot", None}
    assert {epoch for _, epoch in large_mix} == {0, 1, 2}


def test_oversized_budget_caps_every_source_at_max_epochs(frame):
    doc_sizes = compute_document_sizes(frame(SOURCE_DOCS_SCHEMA, DOCS))
    plan = plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, (1, 50)), 9, 2)
    assert set(collect_as_dict(plan, "source", "epochs").values()) == {2}
    assert set(collect_as_dict(plan, "source", "threshold").values()) == {0}
