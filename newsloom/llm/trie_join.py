"""Hamming-distance self-join of 64-bit fingerprints using pairs of binary trie nodes.

The traversal descends two nodes together, counts the mismatched bits in their paths and prunes the
pair once that exceeds the error budget. Treat the 64 bits as a ring of ``max_distance + 1`` blocks.
By the cycle lemma, two fingerprints within that distance always have a starting block from which
the first ``j`` blocks contain fewer than ``j`` mismatches. There is therefore one trie per
rotation, each with a budget that starts at zero and grows by one per block, which prunes early
without missing any pair.

Spark traverses the top of the tries, one shuffle per step, until a node pair is small enough for a
single task. Large clusters of near-duplicates are therefore split further and never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import store, store_with_metrics
from newsloom.operators.components import union_nodes
from newsloom.operators.skew import join_lookup

LEAVES_PER_PAIR = 32_768

_STEP_BITS = 4
_PAIRS_AT_ONCE = 1 << 16
_NODE_PAIR = ["rotation", "path", "errors"]


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(a, b)`` edges with the same connected components as pairs within ``max_distance``.

    Input ``fingerprint`` values must be distinct. Each task emits only a spanning forest of the
    pairs it finds, so a cluster produces roughly as many edges as it has members.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance lies between 0 and 31 bits")
    blocks = max_distance + 1
    rotations = F.explode(F.lit([64 * block // blocks for block in range(blocks)]))
    # A leaf's bit prefix identifies its own node in the pair; XOR with ``errors`` gives the other.
    leaves = fingerprints.select("fingerprint", rotations.alias("rotation")).selectExpr(
        "rotation",
        "0L AS errors",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS leaf",
    )
    depth, finished_parts = 64 // blocks, []
    while True:
        prefix = f"shiftrightunsigned(leaf, {64 - depth})"
        leaves = leaves.withColumn(
            "path", F.expr(f"least({prefix}, {prefix} ^ errors)")
        )
        has_both_nodes = F.expr(
            f"errors = 0 OR min({prefix}) != max({prefix}) AS has_both"
        )
        pair_sizes = leaves.groupBy(*_NODE_PAIR).agg(
            F.count("*").alias("size"), has_both_nodes
        )
        oversized = store_with_metrics(
            pair_sizes.filter(F.col("size") > LEAVES_PER_PAIR)
        )
        if not oversized.rows:
            finished_parts.append(leaves)
            break
        joined = store(
            join_lookup(
                leaves, oversized, _NODE_PAIR, ["leaf"], "left", key_size="size"
            )
        )
        finished_parts.append(joined.filter("size IS NULL").select(leaves.columns))
        step = min(_STEP_BITS, 64 - depth)
        depth += step
        children_sql = (
            f"explode(sequence(errors << {step}, (errors + 1 << {step}) - 1)) AS errors"
        )
        leaves = joined.filter("has_both").selectExpr("rotation", children_sql, "leaf")
        leaves = leaves.filter(F.bit_count("errors") < math.ceil(depth * blocks / 64))

    sorted_leaves = F.sort_array(F.collect_list("leaf")).alias("leaves")
    pairs = reduce(
        DataFrame.union,
        (part.groupBy(*_NODE_PAIR).agg(sorted_leaves) for part in finished_parts),
    )
    walk = partial(_walk_batches, blocks=blocks)
    return pairs.filter("size(leaves) > 1").mapInArrow(walk, "a bigint, b bigint")


def _walk_batches(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["leaves"].value_lengths().to_numpy()
        leaves = batch["leaves"].flatten().to_numpy().view(np.uint64)
        tries = _Tries(leaves, sizes)
        # For a node paired with itself, compare the two children of every internal node below it.
        is_self_pair = np.repeat(batch["errors"].to_numpy() == 0, sizes)
        branches = np.flatnonzero(tries.first < tries.last)
        branches = branches[
            is_self_pair[tries.first[branches]] | (branches < len(sizes))
        ]
        roots = tries.connect(tries.child[branches], tries.child[branches] + 1, blocks)

        rotations = np.repeat(batch["rotation"].to_numpy(), sizes).astype(np.uint64)
        fingerprints = ((leaves >> rotations) | (leaves << (64 - rotations) % 64)).view(
            np.int64
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )


class _Tries:
    """Path-compressed tries over sorted runs of leaves, with the root nodes stored first.

    A node covers the leaves from ``first`` to ``last``. Its children are ``child`` and
    ``child + 1``, and ``known`` is the bit mask of its prefix.
    """

    def __init__(self, leaves: np.ndarray, sizes: np.ndarray):
        self.leaves = leaves
        # For adjacent leaves, pack the highest differing bit position and the index into one key.
        heights = np.bitwise_count(
            _fill_lower_bits(leaves ^ np.roll(leaves, -1))
        ).astype(np.int64)
        split_keys = heights << 32 | np.arange(len(leaves))
        levels = [np.stack([sizes.cumsum() - sizes, sizes.cumsum() - 1], axis=1)]
        while len(branches := levels[-1][levels[-1][:, 0] < levels[-1][:, 1]]):
            splits = np.maximum.reduceat(split_keys, branches.ravel())[::2] & 0xFFFFFFFF
            child_ranges = np.stack(
                [branches[:, 0], splits, splits + 1, branches[:, 1]], axis=1
            )
            levels.append(child_ranges.reshape(-1, 2))
        self.first, self.last = np.concatenate(levels).T
        self.child = len(sizes) + 2 * ((self.first < self.last).cumsum() - 1)
        self.known = ~_fill_lower_bits(leaves[self.first] ^ leaves[self.last])

    def connect(self, a: np.ndarray, b: np.ndarray, blocks: int) -> np.ndarray:
        """Traverse the node pairs depth-first and return the union-find root of each leaf."""
        roots = np.arange(len(self.leaves))
        run_ids, stack = roots.copy(), [(a, b)]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_AT_ONCE:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            first_a, first_b = self.first[a], self.first[b]
            errors = (
                (self.leaves[first_a] ^ self.leaves[first_b])
                & self.known[a]
                & self.known[b]
            )
            # Prune pairs whose leaves already belong to a single component.
            is_active = (roots[first_a] != roots[first_b]) | (
                run_ids[first_a] != run_ids[self.last[a]]
            )
            is_active |= run_ids[first_b] != run_ids[self.last[b]]
            for block in range(1, blocks + 1):
                is_active &= (
                    np.bitwise_count(errors >> (64 - 64 * block // blocks)) < block
                )
            a, b = a[is_active], b[is_active]

            a_is_shallower = self.known[a] <= self.known[b]
            shallower = np.where(a_is_shallower, a, b)
            deeper = np.where(a_is_shallower, b, a)
            is_leaf = self.first[shallower] == self.last[shallower]
            if is_leaf.any():
                union_nodes(
                    roots, self.first[shallower[is_leaf]], self.first[deeper[is_leaf]]
                )
                run_ids = (np.diff(roots, prepend=0) != 0).cumsum()
            if not is_leaf.all():
                children = self.child[shallower[~is_leaf]]
                stack.append(
                    (np.append(children, children + 1), np.tile(deeper[~is_leaf], 2))
                )
        return roots


def _fill_lower_bits(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits
