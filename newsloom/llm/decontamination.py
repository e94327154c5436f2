"""Detect benchmark contamination in a corpus with word-level Wu-Manber multi-pattern search.

A shift table maps the block of words at the end of the search window to the distance the window
can advance without missing a pattern. The block's bucket is probed only when the shift is zero,
and patterns with a matching prefix hash are then verified word by word. Items generated from the
same template therefore cost no more than others, even though they share a bucket. The corpus is
searched map-side, as it is scanned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    attach,
    temp_column_name,
    store_with_metrics,
    make_struct_udf,
    with_struct_fields,
)
from newsloom.llm.words import Words, hash_combine

WINDOW = 10
PART_BYTES = 24 << 20

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HITS = "n_words bigint, hit_words array<int>, items array<string>"
_LISTS = ("hit_words", "items")


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    The patterns are an item's n-grams of ``window`` words, or the whole item if it is shorter.
    Adds ``n_words``, ``hit_words`` (zero-based indices of the words covered by a match) and
    ``items`` (distinct ids of the matched items, as sorted strings). An item without words
    matches nothing. An item with a null id contributes to ``hit_words`` but not to ``items``.

    The benchmark is broadcast in partitions of at most ``PART_BYTES`` plus one item, and the
    corpus is scanned once per partition.
    """
    main_search, *other_searches = (
        _search_benchmark_partition(part, window)
        for part in _partition_benchmark(benchmark)
    )
    annotated = with_struct_fields(docs, main_search)
    if not other_searches:
        return annotated

    join_key = F.sha2("text", 256)
    temp_col = temp_column_name(annotated)
    scans = (
        with_struct_fields(docs.select("text"), search) for search in other_searches
    )
    hits = (
        df.filter("size(hit_words) > 0").select(join_key.alias("key"), *_LISTS)
        for df in scans
    )
    stored_hits = [
        store_with_metrics(part.dropDuplicates(["key"])).frame for part in hits
    ]
    collected = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _LISTS)
    )
    hits_by_text = (
        reduce(DataFrame.union, stored_hits)
        .groupBy("key")
        .agg(collected.alias(temp_col))
    )
    merged_cols = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col(temp_col)[name], F.array()))
        )
        for name in _LISTS
    }
    return (
        attach(annotated, hits_by_text, {"key": join_key})
        .withColumns(merged_cols)
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows that ``with_benchmark_hits`` matches, leaving the others unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = with_benchmark_hits(wrapped, benchmark, window)
    return annotated.filter("size(hit_words) = 0").select("row.*")


def _partition_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    items = (
        benchmark.selectExpr("CAST(item_id AS string)", "text")
        .filter("text != ''")
        .distinct()
    )
    items = store_with_metrics(items, "coalesce(max(octet_length(text)), 0) AS longest")
    n_parts = max(1, math.ceil(items.bytes / PART_BYTES))
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        sizes = items.frame.groupBy(partition_id).agg(
            F.sum(F.octet_length("text")).alias("size")
        )
        oversized = sizes.filter(F.col("size") > PART_BYTES + items.totals["longest"])
        if n_parts == 1 or oversized.isEmpty():
            return [items.frame.filter(partition_id == part) for part in range(n_parts)]
        n_parts += 1 + n_parts // 4


def _search_benchmark_partition(items: DataFrame, window: int) -> Column:
    """Return a ``_HITS`` struct column that matches ``text`` against one benchmark partition."""
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    words = Words.alphanumeric(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = words.rows.astype(np.int32)
    lengths = np.minimum(words.counts, window).astype(np.int32)[rows]
    in_bounds = np.arange(len(rows)) + lengths <= words.offsets[rows + 1]
    tables = []
    for length in np.unique(lengths).tolist():
        starts = np.flatnonzero(in_bounds & (lengths == length)).astype(np.int32)
        tables.append(vars(WuManber.build(codes, starts, length, rows[starts])))
    broadcast = items.sparkSession.sparkContext.broadcast(
        (encoded.dictionary, ids, tables)
    )
    return make_struct_udf(lambda texts: _find_hits(texts, *broadcast.value), _HITS)(
        "text"
    )


def _find_hits(
    texts: pa.Array, vocabulary: pa.Array, ids: pa.Array, tables: list[dict]
) -> list:
    words = Words.alphanumeric(texts)
    codes = pc.index_in(words.values, vocabulary).fill_null(len(vocabulary)).to_numpy()
    rows = words.rows
    is_hit = np.zeros(len(codes), bool)
    items = [set() for _ in range(len(texts))]
    for table in (WuManber(**fields) for fields in tables):
        starts, patterns = table.find(codes)
        within_row = rows[starts] == rows[starts + table.length - 1]
        starts = starts[within_row]
        patterns = patterns[within_row]
        for offset in range(table.length):
            is_hit[starts + offset] = True
        hit_rows, first_indices = np.unique(rows[starts], return_index=True)
        for row, row_patterns in zip(hit_rows, np.split(patterns, first_indices[1:])):
            item_indices = table.owners.take(np.unique(row_patterns)).flatten()
            items[row].update(ids.take(item_indices.unique()).drop_null().to_pylist())
    hit_indices = np.flatnonzero(is_hit)
    positions = (hit_indices - words.offsets[rows[hit_indices]]).astype(np.int32)
    hit_words = pa.ListArray.from_arrays(
        hit_indices.searchsorted(words.offsets).astype(np.int32), positions
    )
    return [words.counts, hit_words, list(map(sorted, items))]


@dataclass(frozen=True)
class WuManber:
    """Wu-Manber search tables for the distinct patterns of a single ``length``.

    Each length has its own tables so that a one-word item does not limit the shift distance for
    longer patterns. Patterns overlap, so they are stored as offsets (``starts``) into the
    benchmark's ``words``. ``buckets`` sorts them by last-block hash, then by prefix hash.
    """

    words: np.ndarray
    starts: np.ndarray
    length: int
    owners: pa.ListArray
    shifts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ) -> WuManber:
        lookback = min(_BLOCK_WORDS, length) - 1
        size = 1 << max(16, (4 * len(starts)).bit_length())
        shifts = np.full(size, length - lookback, np.min_scalar_type(length))
        for end in range(lookback, length):
            slots = _hash_buckets(
                words[starts + end - lookback], words[starts + end], size
            )
            shifts[slots] = length - 1 - end
        buckets = slots << 32 | _prefix_hashes(words, starts, length)
        order = np.argsort(buckets)
        starts, buckets = starts[order], buckets[order]
        is_new = np.diff(buckets, prepend=-1) != 0
        same_hash = np.flatnonzero(~is_new)
        is_new[same_hash] = ~_sequences_equal(
            words, starts[same_hash], words, starts[same_hash - 1], length
        )
        offsets = np.append(np.flatnonzero(is_new), len(order)).astype(np.int32)
        items_by_pattern = pa.ListArray.from_arrays(offsets, item_indices[order])
        return cls(
            words, starts[is_new], length, items_by_pattern, shifts, buckets[is_new]
        )

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, sorted by offset."""
        starts, patterns = self.candidates(codes)
        is_match = _sequences_equal(
            codes, starts, self.words, self.starts[patterns], self.length
        )
        matches = np.flatnonzero(is_match)
        matches = matches[np.argsort(starts[matches])]
        return starts[matches], patterns[matches]

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern indices of hash matches, before verification."""
        ends, slots = self.stops(codes)
        starts = ends - self.length + 1
        lookup_keys = slots << 32 | _prefix_hashes(codes, starts, self.length)
        first, stop = (
            self.buckets.searchsorted(lookup_keys, side) for side in ("left", "right")
        )
        counts = stop - first
        patterns = np.repeat(stop - counts.cumsum(), counts) + np.arange(counts.sum())
        return np.repeat(starts, counts), patterns

    def stops(self, codes: np.ndarray) -> np.ndarray:
        """Return the window end positions with a zero shift, and their shift table slots.

        The scan is vectorized across many cursors, each covering its own segment of the text.
        """
        lookback = min(_BLOCK_WORDS, self.length) - 1
        cursors = np.arange(self.length - 1, len(codes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(codes))
        stops = [np.empty((2, 0), np.int64)]
        while len(cursors):
            slots = _hash_buckets(
                codes[cursors - lookback], codes[cursors], len(self.shifts)
            )
            shifts = self.shifts[slots]
            stops.append(np.stack([cursors[shifts == 0], slots[shifts == 0]]))
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.hstack(stops)


def _hash_buckets(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    return (
        hash_combine(first.astype(np.int64), last.astype(np.int64)) & (size - 1)
    ).view(np.int64)


def _prefix_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the words before the last block of each sequence."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length - _BLOCK_WORDS):
        hashes += words[starts + offset].astype(np.uint64)
        hashes *= _ODD_MULTIPLIER
    return (hashes >> 32).view(np.int64)


def _sequences_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal
