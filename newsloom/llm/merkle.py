"""Document fingerprints: Merkle trees over sections and paragraphs.

A paragraph is a line with its trailing line breaks. Its sentences are the leaves, so an edit can
be located within a long paragraph. A section ends at a blank line, or after a paragraph whose
digest is divisible by ``_SECTION_SIZE``. With this content-defined chunking, an insertion does not
shift later boundaries. The nodes cover every character, so equal roots imply equal texts.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    limit_arrow_batch_size,
    temp_column_name,
    make_struct_udf,
)

_SECTION_SIZE = 8
_PARAGRAPH = re.compile(r"[^\n]+[\r\n]*|[\r\n]+")
_SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_LEVELS = (b"sentence", b"paragraph", b"section", b"document")

# Node layout: digest, code point span (start, end) and child index range (first, stop).
_NODE = "<16s4i"
_NODE_BYTES = struct.calcsize(_NODE)
_Node = tuple[bytes, int, int, int, int]
_SPANS = "array<struct<start: int, end: int>>"


def merkle_tree(text: Column | str) -> Column:
    """Return a struct of the hex ``root`` digest and packed ``nodes``, treating null as empty."""

    def build(texts: pa.Array) -> Iterator[tuple]:
        return zip(*(_build_tree(text or "") for text in texts.to_pylist()))

    return make_struct_udf(build, "root string, nodes binary")(text)


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two ``merkle_tree`` values without their texts, traversing only differing branches.

    Returns a struct of ``is_equal``, ``likeness`` (the fraction of both texts' characters in
    shared nodes; 1 for two empty texts) and the code point spans ``removed`` from the old text
    and ``added`` in the new one. A repeated node is matched as many times as it occurs in both
    texts. A moved node counts as shared, although the texts are not equal. A null tree is treated
    as the tree of an empty text.
    """

    def compare(old_nodes: pa.Array, new_nodes: pa.Array) -> Iterator[tuple]:
        empty_tree = _build_tree("")[1]
        trees = (
            nodes.fill_null(empty_tree).to_pylist() for nodes in (old_nodes, new_nodes)
        )
        return zip(*map(_compare, *trees))

    schema = f"is_equal boolean, likeness double, removed {_SPANS}, added {_SPANS}"
    return make_struct_udf(compare, schema)(old["nodes"], new["nodes"])


def with_fingerprints(docs: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Add the Merkle ``tree`` of ``text`` and its root digest as ``fingerprint``.

    ``versions`` lists other text columns. For each one, ``<name>_fingerprint`` holds its root
    digest and ``<name>_changes`` holds the ``compare_trees`` diff from ``text`` to that column.
    """
    limit_arrow_batch_size(docs.sparkSession)
    temp_cols = {name: temp_column_name(docs) + name for name in versions}
    trees = {
        "tree": merkle_tree("text"),
        **{temp_cols[name]: merkle_tree(name) for name in versions},
    }
    new_cols = {"fingerprint": F.col("tree.root")}
    for name in versions:
        new_cols[f"{name}_fingerprint"] = F.col(temp_cols[name])["root"]
        new_cols[f"{name}_changes"] = compare_trees(
            F.col("tree"), F.col(temp_cols[name])
        )
    return docs.withColumns(trees).withColumns(new_cols).drop(*temp_cols.values())


def _build_tree(text: str) -> tuple[str, bytes]:
    paragraphs = _PARAGRAPH.findall(text)
    sentences = [_SENTENCE.findall(paragraph) for paragraph in paragraphs]
    leaves = [sentence for paragraph in sentences for sentence in paragraph]
    spans = pairwise(accumulate(map(len, leaves), initial=0))
    nodes = [
        (_digest(0, leaf.encode()), *span, 0, 0) for leaf, span in zip(leaves, spans)
    ]

    def add_level(level: int, bounds: Sequence[int]) -> None:
        for first, stop in pairwise(bounds):
            digest = _digest(level, b"".join([node[0] for node in nodes[first:stop]]))
            span = (nodes[first][1], nodes[stop - 1][2]) if first < stop else (0, 0)
            nodes.append((digest, *span, first, stop))

    add_level(1, list(accumulate(map(len, sentences), initial=0)))
    section_bounds = {len(leaves), len(nodes)}
    for node_index, paragraph in enumerate(paragraphs, len(leaves)):
        if paragraph.count("\n") > 1 or nodes[node_index][0][0] % _SECTION_SIZE == 0:
            section_bounds.add(node_index + 1)
    add_level(2, sorted(section_bounds))
    add_level(3, [max(section_bounds), len(nodes)])
    return nodes[-1][0].hex(), b"".join([struct.pack(_NODE, *node) for node in nodes])


def _digest(level: int, content: bytes) -> bytes:
    return blake2b(_LEVELS[level] + content, digest_size=16).digest()


def _compare(old: bytes, new: bytes) -> tuple[bool, float, list, list]:
    removed, added = (
        [struct.unpack(_NODE, tree[-_NODE_BYTES:])] for tree in (old, new)
    )
    if removed[0][0] == added[0][0]:
        return True, 1.0, [], []
    total_chars = removed[0][2] + added[0][2]
    for _ in _LEVELS[1:]:
        removed, added = _children(old, removed), _children(new, added)
        removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
            added, removed
        )
    removed, added = _merge_spans(removed), _merge_spans(added)
    changed_chars = sum(end - start for start, end in removed + added)
    return False, 1 - changed_chars / total_chars, removed, added


def _children(tree: bytes, nodes: list[_Node]) -> list[_Node]:
    packed = [
        tree[first * _NODE_BYTES : stop * _NODE_BYTES] for *_, first, stop in nodes
    ]
    return list(struct.iter_unpack(_NODE, b"".join(packed)))


def _find_unmatched_nodes(left: list[_Node], right: list[_Node]) -> list[_Node]:
    digest_counts = Counter([node[0] for node in right])
    unmatched = []
    for node in left:
        if digest_counts.get(node[0]):
            digest_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_spans(nodes: list[_Node]) -> list[tuple[int, int]]:
    starts = {node[1] for node in nodes}
    ends = {node[2] for node in nodes}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))
