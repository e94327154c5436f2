"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. If short word n-grams (anchors) are
hashed only at cover positions, two copies of a long window therefore still share an anchor,
regardless of their offsets. For 50-word windows, this samples 6 of every 31 positions.

Each shared anchor is expanded to the full windows around it, and only those candidates are
compared, using a 128-bit hash. Occurrences are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.blocks import buffer_matrices, run_starts
from newsloom.llm.frames import attach, limit_arrow_batch_size, split_batch
from newsloom.llm.words import Words, hash_combine, ngram_hashes

WINDOW = 50

# Perfect difference sets of the small projective planes, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_OCCURRENCES_SCHEMA = (
    "hash bigint, second_hash bigint, doc_id bigint, variant int, positions array<int>, "
    "is_later boolean, is_shared boolean"
)
_REMOVE_SPANS_SQL = r"""
    transform(array(regexp_extract_all(text, '\\S+\\s*', 0)), words -> array_join(zip_with(
        array_prepend(removed.end, 0), array_append(removed.start, size(words)),
        (first, stop) -> array_join(slice(words, first + 1, stop - first), '')), ''))[0]"""


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence also found under a smaller ``doc_id``.

    Adds ``removed``, the removed spans as word indices (zero-based ``start``, exclusive ``end``),
    and ``n_removed``. Duplicates are detected on the original input. Retained words keep their
    trailing whitespace, and texts with nothing to remove, including nulls, are unchanged. Repeats
    within a document are kept, and rows with the same ``doc_id`` are not deduplicated against each
    other. Rows with a null ``doc_id`` cannot be ordered, so they are excluded from matching.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window
    )
    join_keys = {"doc_id": F.col("doc_id").cast("bigint"), "variant": F.hash("text")}
    texts = docs.select(
        "text", *(value.alias(name) for name, value in join_keys.items())
    )
    texts = texts.filter("doc_id IS NOT NULL")

    candidate_spans = _merge_spans(
        _find_shared_anchors(texts, window, period), before=period - 1, after=1
    )
    candidates = attach(texts, candidate_spans, join_keys, how="inner")
    removed_spans = _merge_spans(
        _find_duplicate_windows(candidates, window), before=0, after=window
    )

    annotated = attach(
        docs, removed_spans.withColumnRenamed("spans", "removed"), join_keys
    )
    annotated = annotated.withColumn("removed", F.coalesce("removed", F.array()))
    return annotated.withColumns(
        {
            "text": F.expr(f"if(size(removed) = 0, text, {_REMOVE_SPANS_SQL})"),
            "n_removed": F.expr(
                "aggregate(removed, 0L, (n, span) -> n + span.end - span.start)"
            ),
        }
    )


def _find_shared_anchors(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return occurrences of anchors shared across documents. False positives only cost time."""
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(words: Words, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        doc_lengths = np.repeat(words.counts, words.counts)
        in_bounds = (doc_lengths >= window) & (positions + anchor_length <= doc_lengths)
        starts = np.flatnonzero(in_cover[positions % period] & in_bounds)
        return (
            starts,
            ngram_hashes(words.hashes(), anchor_length)[starts],
            np.zeros_like(starts),
        )

    occurrences = _extract_occurrences(texts, hash_anchors).drop("second_hash")
    by_hash = Window.partitionBy("hash", "is_later")
    in_multiple_docs = F.min("doc_id").over(by_hash) != F.max("doc_id").over(by_hash)
    return _filter_by_condition(occurrences, F.col("is_shared") | in_multiple_docs)


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return the windows that start within ``spans`` and also occur in an earlier document."""

    def hash_windows(
        words: Words, positions: np.ndarray, spans: pa.Array
    ) -> tuple[np.ndarray, ...]:
        rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
        deltas = np.zeros(len(positions) + 1, np.int64)
        for boundary, delta in zip(spans.flatten().flatten(), (1, -1)):
            clipped = boundary.to_numpy().clip(0, words.counts[rows] - window + 1)
            np.add.at(deltas, words.offsets[rows] + clipped, delta)
        starts = np.flatnonzero(deltas.cumsum())
        hashes = words.hashes()
        return starts, *(
            ngram_hashes(hash_combine(hashes, seed), window)[starts] for seed in (1, 2)
        )

    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("hash", "second_hash", "is_later")
    )
    is_duplicate = F.col("is_later") | (min_doc_id < F.col("doc_id"))
    return _filter_by_condition(
        _extract_occurrences(candidates, hash_windows), is_duplicate
    )


def _extract_occurrences(
    texts: DataFrame, extract_ngrams: Callable[..., tuple[np.ndarray, ...]]
) -> DataFrame:
    """Return ``_OCCURRENCES_SCHEMA`` rows for n-grams selected and hashed by ``extract_ngrams``."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for text, doc_id, variant, *extra_columns in split_batch(batch.columns):
                words = Words.split(text)
                rows = words.rows
                positions = np.arange(len(rows)) - words.offsets[rows]
                starts, *hashes = extract_ngrams(words, positions, *extra_columns)
                doc_keys = [
                    column.to_numpy()[rows[starts]] for column in (doc_id, variant)
                ]
                yield np.stack(
                    [*(h.view(np.int64) for h in hashes), *doc_keys, positions[starts]]
                )

    return texts.mapInArrow(
        lambda batches: map(
            _resolve_local_duplicates, buffer_matrices(iter_records(batches))
        ),
        _OCCURRENCES_SCHEMA,
    )


def _resolve_local_duplicates(records: np.ndarray) -> pa.RecordBatch:
    """Resolve duplicates map-side so that frequent hashes do not become hot keys.

    Only the earliest document for each hash stays keyed by that hash. Occurrences in the other
    documents are already known to be duplicates and are emitted as one row per document.
    """
    order = np.lexsort(records[2::-1])
    starts = run_starts(records[:2, order])
    group_sizes = np.diff(starts, append=len(order))
    doc_ids = records[2, order]
    is_later = doc_ids > np.repeat(doc_ids[starts], group_sizes)
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(is_later[starts + group_sizes - 1], group_sizes)

    unresolved = order[~is_later]
    duplicates = np.sort(order[is_later])
    records[:2, duplicates] = records[2, duplicates]
    order = np.append(unresolved, duplicates)
    starts = run_starts(records[:4, order])
    first_hash, second_hash, doc_id, variant = records[:4, order[starts]]
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "hash": np.ascontiguousarray(first_hash),
            "second_hash": np.ascontiguousarray(second_hash),
            "doc_id": np.ascontiguousarray(doc_id),
            "variant": variant.astype(np.int32),
            "positions": pa.ListArray.from_arrays(
                offsets, records[4, order].astype(np.int32)
            ),
            "is_later": starts >= len(unresolved),
            "is_shared": is_shared[order[starts]],
        }
    )


def _filter_by_condition(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("holds", condition).filter("holds")


def _merge_spans(occurrences: DataFrame, before: int, after: int) -> DataFrame:
    """Expand positions to ``[p - before, p + after)`` and merge into per-document ``spans``."""
    sorted_positions = F.sort_array(F.flatten(F.collect_list("positions"))).alias(
        "every"
    )
    max_gap = before + after
    spans_sql = f"""zip_with(
        filter(every, (p, i) -> coalesce(p - get(every, i - 1) > {max_gap}, true)),
        filter(every, (p, i) -> coalesce(get(every, i + 1) - p > {max_gap}, true)),
        (first, last) -> struct(first - {before} AS start, last + {after} AS end)) AS spans"""
    positions_by_doc = occurrences.groupBy("doc_id", "variant").agg(sorted_positions)
    return positions_by_doc.selectExpr("doc_id", "variant", spans_sql)
