"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    attach,
    limit_arrow_batch_size,
    temp_column_name,
    store,
    store_with_metrics,
    make_struct_udf,
)
from newsloom.llm.trie_join import find_hamming_edges
from newsloom.llm.words import Words, xxh64
from newsloom.operators.components import connected_components
from newsloom.operators.skew import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SHINGLES_PER_BATCH = 1 << 16
_LANES = (1 << 32) + 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle, and a text with no words hashes to 0.
    """
    simhash_udf = make_struct_udf(
        lambda texts: [_compute_fingerprints(texts, shingle_words)], "bits bigint"
    )
    return simhash_udf(text)["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group of each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words are grouped like any others. ``component_id`` is the group's smallest
    ``doc_id``, null only if all its ids are null, and ``is_first`` flags that document's rows.
    If different texts share that ``doc_id``, the smallest ``text_hash`` breaks the tie.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = store(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")

    # Deduplicate identical fingerprints before comparing them.
    nodes = store(hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))
    components = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    linked_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical = linked_nodes.groupBy("component").agg(
        F.min("first").alias("linked_first")
    )
    canonical_by_node = join_lookup(
        components, canonical, ["component"], spread_by=["node"]
    )
    nodes = nodes.join(
        canonical_by_node.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    nodes = nodes.selectExpr("fingerprint", "coalesce(linked_first, first) AS first")

    grouped = attach(hashed, nodes, {"fingerprint": F.col("fingerprint")})
    is_first = (sort_key == F.col("first")).alias("is_first")
    return grouped.select(
        *hashed.columns, F.col("first.doc_id").alias("component_id"), is_first
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one ``is_first`` row per ``near_duplicate_groups`` group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    count_col = temp_column_name(docs)
    doc_key = F.struct("doc_id", "text_hash").alias("identity")
    canonical_counts = groups.groupBy(doc_key).agg(
        F.count_if("is_first").alias(count_col)
    )
    # Include only keys to drop or deduplicate, which keeps most of the corpus out of the lookup.
    lookup = store_with_metrics(
        canonical_counts.filter(F.col(count_col) != 1),
        f"max({count_col}) > 1 AS has_repeats",
    )
    join_keys = {"identity": F.struct("doc_id", F.xxhash64("text").alias("text_hash"))}
    unique_docs = attach(docs, lookup, join_keys, how="left_anti")
    if not lookup.totals["has_repeats"]:
        return unique_docs
    duplicate_keys = replace(lookup, frame=lookup.frame.filter(F.col(count_col) > 1))
    return unique_docs.union(
        attach(docs, duplicate_keys, join_keys, how="semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.lower_case(texts)
    counts, row_ids = words.counts, words.rows
    bit_counts = np.zeros((len(counts), 64), np.uint64)
    n_starts = len(row_ids) - shingle_words + 1
    for offset in range(0, n_starts, _SHINGLES_PER_BATCH):
        size = min(_SHINGLES_PER_BATCH, n_starts - offset)
        shifted = (words.values.slice(offset + i, size) for i in range(shingle_words))
        hashes = xxh64(pc.binary_join_element_wise(*shifted, " "))
        batch_row_ids = row_ids[offset : offset + size]
        hashes[batch_row_ids != row_ids[offset + shingle_words - 1 :][:size]] = 0
        starts = np.flatnonzero(np.diff(batch_row_ids, prepend=-1))
        # Each sum counts two bit positions at once, one in each 32-bit lane of a 64-bit integer.
        sums = np.stack(
            [np.add.reduceat((hashes >> bit) & _LANES, starts) for bit in range(32)], 1
        )
        bit_counts[batch_row_ids[starts]] += np.hstack([sums & 0xFFFFFFFF, sums >> 32])

    is_set = 2 * bit_counts > (counts - shingle_words + 1).clip(0)[:, None]
    fingerprints = np.packbits(is_set, axis=1, bitorder="little").view("<u8").ravel()
    short_rows = np.flatnonzero((counts > 0) & (counts < shingle_words))
    word_lists = pa.LargeListArray.from_arrays(words.offsets, words.values)
    fingerprints[short_rows] = xxh64(pc.binary_join(word_lists.take(short_rows), " "))
    return fingerprints.view(np.int64)
