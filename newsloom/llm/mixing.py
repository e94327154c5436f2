"""Mix sources to target weights by hash-threshold sampling, without sorting the documents.

Each document gets a sampling hash, ``draw``. A source is repeated for as many full epochs as its
target allows, and documents that hash below its threshold are included once more. The threshold
comes from a histogram of word counts by hash prefix, in which only the boundary bucket is refined.
Mixes are nested: a larger target selects a superset of the rows selected by a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.frames import attach, temp_column_name, store, store_with_metrics
from newsloom.llm.words import word_count
from newsloom.operators.skew import rank_all

BUCKET_BITS = 12

_SAMPLING_HASH_BITS = 60


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` in words and ``draw`` for each input row."""
    size = word_count().alias("size")
    sampling_hash = _sampling_hash(seed).alias("draw")
    return store(docs.select("doc_id", "source", size, sampling_hash))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    ranked = rank_all(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("rank") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` for each ``source``.

    A total of ``budget`` times the corpus word count is allocated by ``weight``. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed. Null is
    treated as a regular source, and a source without a positive weight gets no allocation. A
    source misses its target by at most half a document; rows with the same ``doc_id`` and text
    are included or excluded together.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_join_key()).agg(
        F.expr("greatest(max(weight), 0D) AS weight")
    )
    sources = (
        source_sizes.select("*", _source_join_key())
        .join(weights, "key", "left")
        .fillna({"weight": 0.0})
    )
    sources = store_with_metrics(sources, "coalesce(sum(source_size), 0) AS words")
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources.frame, max_words, budget * sources.totals["words"]
    )

    quotas = sources.frame.withColumn(
        "target", F.least(max_words, F.col("weight") * words_per_weight)
    )
    epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    quotas = quotas.withColumn("epochs", epochs)
    remainders = quotas.selectExpr(
        "key", "0L AS prefix", "target - epochs * source_size AS rest"
    )
    quotas = quotas.join(
        _compute_sampling_thresholds(doc_sizes, remainders.filter("rest > 0")),
        "key",
        "left",
    )
    return store(quotas.drop("key", "weight").fillna({"threshold": 0}))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to rows that have a ``draw``."""
    joined = attach(
        docs,
        plan.select(_source_join_key(), "*").drop("source"),
        {"key": _source_join_key()},
    )
    copies = F.expr("CAST(epochs + if(draw < threshold, 1, 0) AS int)")
    return joined.withColumn("copies", copies).drop("epochs", "threshold")


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Sample and repeat rows according to ``plan_mix``, giving each copy a zero-based ``epoch``."""
    plan = plan_mix(compute_document_sizes(docs, seed), weights, budget, max_epochs)
    hashed = docs.select(
        "doc_id",
        "source",
        _sampling_hash(seed).alias("draw"),
        F.struct("*").alias("row"),
    )
    sampled = with_copy_counts(hashed, plan).filter("copies > 0")
    epoch_col = temp_column_name(docs)
    repeated = sampled.select(
        "row.*", F.expr("explode(sequence(0, copies - 1))").alias(epoch_col)
    )
    return repeated.drop("epoch").withColumnRenamed(epoch_col, "epoch")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.struct("source").alias("key")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, word_budget: float
) -> float:
    """Find the words per unit weight to meet ``word_budget``, capping sources at ``max_words``."""
    estimate = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * estimate
        sums = F.sum(F.when(is_capped, max_words)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_estimate = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate * (1 + 1e-12):
            return estimate
        estimate = next_estimate


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Find each source's hash threshold whose sampled word count is closest to its ``rest``."""
    thresholds = []
    for prefix_bits in range(0, _SAMPLING_HASH_BITS, BUCKET_BITS):
        join_keys = {
            "key": _source_join_key(),
            "prefix": F.shiftright("draw", _SAMPLING_HASH_BITS - prefix_bits),
        }
        candidates = attach(
            doc_sizes.filter("size > 0"), unresolved, join_keys, how="inner"
        )
        bucket = F.shiftright(
            "draw", max(0, _SAMPLING_HASH_BITS - prefix_bits - BUCKET_BITS)
        )
        histogram = candidates.groupBy(
            _source_join_key(), "rest", bucket.alias("prefix")
        ).agg(
            *map(
                F.expr, ("sum(size) AS words", "min(draw) AS low", "max(draw) AS high")
            )
        )
        running_total = F.sum("words").over(Window.partitionBy("key").orderBy("prefix"))
        remainders = histogram.withColumn(
            "rest", F.col("rest") - (running_total - F.col("words"))
        )
        boundary = remainders.filter("rest >= 0 AND rest < words")
        boundary = store_with_metrics(boundary, "count_if(low < high) AS n_unsettled")
        resolved = boundary.frame.filter("low = high")
        thresholds.append(
            resolved.selectExpr("key", "low + if(2 * rest >= words, 1, 0) AS threshold")
        )
        if not boundary.totals["n_unsettled"]:
            break
        unresolved = boundary.frame.filter("low < high").select("key", "prefix", "rest")
    return reduce(DataFrame.union, thresholds)
