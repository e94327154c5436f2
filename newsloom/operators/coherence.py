"""Topic keyword coherence, based on normalised pointwise mutual information (NPMI)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pandas import Index
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.blocks import Batches, BlockTable, BatchReader, rebatch
from newsloom.operators.cells import run_bounds
from newsloom.operators.keywords import N_KEYWORDS, lower_case_terms
from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import checkpoint, measure

PAIR_BYTES_PER_TASK = 32 << 20

_COUNTS = pa.schema({"first": pa.string(), "second": pa.string(), "n": pa.int64()})
_LOOKUPS_PER_STEP = 1 << 16
_TERM_BYTES_PER_STEP = 512 << 10


def keyword_coherence(docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute ``n_keywords``, ``coherence`` and ``n_exclusive`` per ``topic`` in ``keywords``.

    Coherence is the mean NPMI of a topic's keyword pairs, or null if it has only one keyword. A
    pair scores from -1 (never co-occurs in an article of ``docs``) to 1 (always co-occurs). Each
    term pair is counted once, even if several topics share it.
    """
    keywords = measure(keywords.select("topic", "rank", "term"))
    topic_counts = keywords.frame.groupBy("term").agg(F.expr("count(1) AS n_topics"))
    enriched = join_lookup(
        keywords.frame, topic_counts, ["term"], ["topic"], key_size="n_topics"
    )
    enriched = checkpoint(enriched)
    # Put the term with fewer topics first, so a common keyword is the first term of few pairs.
    ranked = enriched.where(f"rank BETWEEN 1 AND {N_KEYWORDS}")
    a, b = (
        ranked.selectExpr("topic", f"struct(n_topics, term, rank) AS {side}")
        for side in "ab"
    )
    pairs = a.join(b, "topic").where("a <= b")
    pairs = pairs.selectExpr(
        "topic", "a.term AS first", "b.term AS second", "a.rank AS x", "b.rank AS y"
    )
    counts = _count_cooccurrences(docs, pairs.select("first", "second").distinct())
    pair_stats = join_lookup(pairs, counts, ["first", "second"], spread_by=["topic"])
    pair_stats = pair_stats.withColumn("share", F.col("n") / max(1, docs.count()))

    npmi = "if(p.share = 1, 1, ln(p.share / (own[p.x] * own[p.y])) / -ln(p.share))"
    scores = pair_stats.groupBy("topic").agg(
        F.expr(
            "map_from_entries(collect_list(struct(x, share)) FILTER (WHERE x = y)) AS own"
        ),
        F.expr("collect_list(struct(x, y, share)) FILTER (WHERE x != y) AS pairs"),
    )
    topics = enriched.groupBy("topic").agg(
        F.expr("int(count(1)) AS n_keywords"),
        F.expr("int(count_if(n_topics = 1)) AS n_exclusive"),
    )
    # Pairs that never co-occur score -1, so sum NPMI + 1 and subtract 1 after averaging.
    offset_sum = f"aggregate(pairs, 0D, (total, p) -> total + 1 + {npmi})"
    coherence = (
        f"try_divide(2 * {offset_sum}, n_keywords * (n_keywords - 1)) - 1 AS coherence"
    )
    return topics.join(scores, "topic").selectExpr(
        "topic", "n_keywords", coherence, "n_exclusive"
    )


def _count_cooccurrences(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the articles (``n``) containing both ``first`` and ``second``, omitting zero counts."""
    pair_table = BlockTable(pairs.hint("rebalance", "first"), PAIR_BYTES_PER_TASK)
    doc_terms = docs.select(
        "article_id", F.array_distinct(lower_case_terms()).alias("terms")
    )
    terms = F.expr("array_distinct(flatten(collect_list(terms))) AS terms")
    articles = doc_terms.groupBy("article_id").agg(terms).select("terms")
    # Limit the number of partitions, since each task emits a partial count per pair.
    articles = articles.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    counts = pair_table.meet(articles, _count_partition_cooccurrences, _COUNTS)
    return counts.groupBy("first", "second").agg(F.expr("sum(n) AS n"))


def _count_partition_cooccurrences(articles: Batches, read: BatchReader) -> Batches:
    """Count term pair co-occurrences in one partition of articles.

    For each term in an article, scan either its candidate pairs or the article's terms, whichever
    is smaller. This bounds the work per article by its length, regardless of the number of topics.
    """
    pairs = pa.concat_batches(list(read()))
    encoded_pairs = pa.concat_arrays(pairs.columns).dictionary_encode()
    vocabulary = Index(encoded_pairs.dictionary.to_numpy(zero_copy_only=False))
    pair_term_ids = encoded_pairs.indices.to_numpy().astype(np.int64).reshape(2, -1)
    order = np.argsort(pair_term_ids[0])
    first, second = pair_term_ids[:, order]
    offsets = np.searchsorted(first, np.arange(len(vocabulary) + 1))
    pair_index = Index(first << 32 | second)
    counts = np.zeros(len(pairs), np.int64)

    for batch in rebatch(articles, _TERM_BYTES_PER_STEP):
        encoded_terms = batch["terms"].flatten().dictionary_encode()
        vocab_ids = vocabulary.get_indexer(
            encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        )
        terms = vocab_ids[encoded_terms.indices.to_numpy()]
        rows = batch["terms"].value_parent_indices().to_numpy()
        rows, terms = rows[terms >= 0], terms[terms >= 0]
        term_index = Index(rows << 32 | terms)
        starts = np.searchsorted(rows, np.arange(len(batch) + 1))
        n_pairs = offsets[terms + 1] - offsets[terms]
        n_terms = np.diff(starts)[rows]
        for i, pair in _expand_ranges(
            offsets[terms], np.where(n_pairs <= n_terms, n_pairs, 0)
        ):
            np.add.at(
                counts,
                pair[term_index.get_indexer(rows[i] << 32 | second[pair]) >= 0],
                1,
            )
        for i, j in _expand_ranges(
            starts[rows], np.where(n_pairs <= n_terms, 0, n_terms)
        ):
            pair = pair_index.get_indexer(terms[i] << 32 | terms[j])
            np.add.at(counts, pair[pair >= 0], 1)
    yield pairs.take(order[counts > 0]).append_column("n", pa.array(counts[counts > 0]))


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into parallel arrays of range indices and values, in bounded-size chunks."""
    offsets = lengths.cumsum() - lengths
    for low, high in pairwise(run_bounds(offsets // _LOOKUPS_PER_STEP)):
        range_ids = np.repeat(np.arange(low, high), lengths[low:high])
        if len(range_ids):
            shifts = np.repeat(starts[low:high] - offsets[low:high], lengths[low:high])
            yield range_ids, shifts + np.arange(
                offsets[low], offsets[low] + len(range_ids)
            )
