import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm import merkle
from newsloom.llm.merkle import with_fingerprints
from tests.llm.corpus import generate_text

TEXTS = st.text("ab.!\n\r é\U0001f600", max_size=12)


def compare_versions(frame, pairs):
    versions = with_fingerprints(frame("text string, new string", pairs), ["new"])
    return [row.new_changes for row in versions.collect()]


@given(TEXTS, TEXTS)
def test_roots_match_iff_texts_match_and_diff_covers_all_changes(old, new):
    is_equal, similarity, removed, added = merkle._compare(
        merkle._build_tree(old)[1], merkle._build_tree(new)[1]
    )
    assert (
        is_equal
        == (old == new)
        == (merkle._build_tree(old)[0] == merkle._build_tree(new)[0])
    )
    assert 0 <= similarity <= 1

    def get_unchanged_chars(text, spans):
        return sorted(
            c
            for i, c in enumerate(text)
            if not any(start <= i < end for start, end in spans)
        )

    assert get_unchanged_chars(old, removed) == get_unchanged_chars(new, added)


def test_diff_reports_edited_spans(frame):
    old = "Title\n\nOne. Twö. Three.\nSame.\nSame.\n"
    pairs = [
        (old, old.replace("Twö", "2")),
        (old, old + "Same.\n"),
        (None, ""),
        (old, "Other"),
    ]
    edited, repeated, empty, unrelated = compare_versions(frame, pairs)
    assert [old[start:end] for start, end in edited.removed] == ["Twö. "]
    assert edited.likeness == pytest.approx(1 - 8 / (2 * len(old) - 2))
    assert (repeated.removed, [end - start for start, end in repeated.added]) == (
        [],
        [6],
    )
    assert (empty.is_equal, empty.likeness, unrelated.likeness) == (True, 1, 0)


def test_insertion_into_long_text_expands_few_nodes(monkeypatch):
    lines = generate_text(0, 200_000).splitlines(keepends=True)
    old = "".join(lines)
    new = "".join([*lines[:9], "Inserted.\n", *lines[9:]])
    expanded_nodes = []
    original_children = merkle._children

    def children_spy(tree, nodes):
        expanded_nodes.extend(nodes)
        return original_children(tree, nodes)

    monkeypatch.setattr(merkle, "_children", children_spy)
    _, _, removed, added = merkle._compare(
        merkle._build_tree(old)[1], merkle._build_tree(new)[1]
    )
    assert (removed, [new[start:end] for start, end in added]) == ([], ["Inserted.\n"])
    assert len(expanded_nodes) <= 6


def test_equal_texts_share_fingerprints_and_empty_input_returns_no_rows(frame):
    long_text = generate_text(1, 100_000)
    texts = frame(
        "text string", [(None,), ("",), (long_text,), (long_text,), (long_text + " ",)]
    )
    roots = [row.fingerprint for row in with_fingerprints(texts).collect()]
    assert [roots.index(root) for root in roots] == [0, 0, 2, 2, 4]
    assert compare_versions(frame, []) == []
