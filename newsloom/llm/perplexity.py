"""Score texts with a sharded Pitman-Yor language model.

Tokens are packed into blocks and shuffled to the shard that owns their bigram. Each task loads one
model shard, scores its tokens as a stream, and emits blocks of per-document partial sums. To avoid
skew, the most frequent bigrams are broadcast and their tokens are partitioned by document instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.bigrams import TAIL_FLAG, Vocabulary, most_frequent
from newsloom.llm.blocks import (
    BLOCKS,
    blocks_to_rows,
    buffer_matrices,
    unpack_batches,
    matrix_of,
    run_starts,
    partition_by_shard,
    unpack,
)
from newsloom.llm.frames import attach, limit_arrow_batch_size, split_batch, store
from newsloom.llm.pitman_yor import LanguageModel, Sampling
from newsloom.llm.words import hash_combine

HEAD_PAIRS = 1 << 14
PASSES = 3

_WORDS, _PAIRS, _SINGLES, _TOKENS, _TAIL_PAIRS = range(5)
_SUM_COLUMNS = ("n_ends", "n_tokens", "n_known", "base_score", "score")
_SUMS_SCHEMA = ", ".join(
    ["id bigint, variant bigint", *(f"{name} double" for name in _SUM_COLUMNS)]
)


def with_perplexity(
    docs: DataFrame, model: LanguageModel, passes: int = PASSES
) -> DataFrame:
    """Add the ``score`` and ``perplexity`` of each ``text``, along with a unigram baseline.

    ``score`` is the text's log10 probability, with each token's probability averaged over the
    model's samples. ``n_tokens`` includes the end token, so it is 1 for an empty text. ``n_known``
    counts the tokens seen in training. ``base_score`` is the log10 probability under a unigram
    model with add-0.5 smoothing. ``doc_id`` only distributes the work and may be null or duplicated.

    Shards are scored in ``passes`` passes, each keeping only its own shuffle data on disk.
    """
    limit_arrow_batch_size(docs.sparkSession)
    join_keys = {
        "id": F.expr("coalesce(CAST(doc_id AS bigint), 0)"),
        "variant": F.hash("text"),
    }
    texts = docs.select(
        "text", *(value.alias(name) for name, value in join_keys.items())
    )
    vocabulary = model.vocabulary
    sample_cols = (
        F.col("kept")[i].alias(f"kept_{i}") for i in range(3 * model.sampling.samples)
    )
    words = model.words.select("word", "count", *sample_cols)
    scorer = _Scorer.of(model, words)
    tokens = store(texts.mapInArrow(scorer.tokens, f"{BLOCKS}, kind int"))

    # A bigram of two tail words is sharded by context, so replicate its word's counts to that shard.
    tail_words = words.where(F.col("word") >= TAIL_FLAG)
    tail_pairs = blocks_to_rows(
        tokens.where(F.col("kind") == _TAIL_PAIRS), "context", "word"
    ).distinct()
    replicated = tail_pairs.join(tail_words, "word").select(
        "context", *tail_words.columns
    )
    replicated = replicated.union(
        tail_words.select(F.col("word").alias("context"), "*")
    )
    word_blocks = _rows_to_blocks(
        replicated, lambda r: partition_by_shard(r[1:], vocabulary.word_shards(r[0]))
    )
    pair_blocks = _rows_to_blocks(
        model.pairs, lambda r: partition_by_shard(r, vocabulary.pair_shards(r[0], r[1]))
    )
    parts = {
        _WORDS: store(word_blocks),
        _PAIRS: store(pair_blocks),
        _SINGLES: model.single_pairs,
    }
    blocks = reduce(
        DataFrame.union, (parts[k].withColumn("kind", F.lit(k)) for k in parts), tokens
    )

    def score_shards(shards: range) -> DataFrame:
        pass_blocks = blocks.where(F.col("shard").between(shards[0], shards[-1]))
        partitioned = pass_blocks.repartitionById(
            len(shards), "shard"
        ).sortWithinPartitions("shard", "kind")
        partials = partitioned.mapInArrow(
            lambda batches: scorer.score(batches, len(shards)), BLOCKS
        )
        return store(
            partials.repartitionById(len(shards), "shard").mapInArrow(
                _aggregate_partial_sums, _SUMS_SCHEMA
            )
        )

    all_shards = range(vocabulary.n_shards)
    step = math.ceil(vocabulary.n_shards / passes)
    results = [
        score_shards(all_shards[start : start + step]) for start in all_shards[::step]
    ]
    sums = (
        reduce(DataFrame.union, results)
        .groupBy(*join_keys)
        .sum(*_SUM_COLUMNS)
        .toDF(*join_keys, *_SUM_COLUMNS)
    )
    # Duplicate rows were summed together. Each has one end token, so divide by n_ends.
    scores = sums.selectExpr(
        *join_keys,
        "CAST(n_tokens / n_ends AS bigint) AS n_tokens",
        "CAST(n_known / n_ends AS bigint) AS n_known",
        "base_score / n_ends AS base_score",
        "score / n_ends AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
    return attach(docs, scores, join_keys)


def _rows_to_blocks(
    df: DataFrame, partitioner: Callable[[np.ndarray], pa.RecordBatch]
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: map(partitioner, buffer_matrices(map(matrix_of, batches))),
        BLOCKS,
    )


def _aggregate_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum blocks into ``_SUMS_SCHEMA`` rows. The last two input fields are bit-cast doubles."""
    for records in buffer_matrices(unpack_batches(batches)):
        columns = [
            *records[:2],
            *records[2:-2].astype(float),
            *records[-2:].view(float),
        ]
        by_text = pa.table(columns, ["id", "variant", *_SUM_COLUMNS]).group_by(
            ["id", "variant"], False
        )
        sums = by_text.aggregate([(name, "sum") for name in _SUM_COLUMNS])
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in _SUM_COLUMNS}
        ).to_batches()


class _Lookup:
    """Lookup table with a ``default`` for missing keys. Duplicate keys must have equal values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: np.ndarray):
        is_first = ~pd.Index(keys).duplicated()
        self.places = pd.Index(keys[is_first]).get_indexer
        self.values = np.concatenate([values[is_first], default])


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring logic and the model state shared by all tasks."""

    sampling: Sampling
    vocabulary: Vocabulary
    parent: np.ndarray
    head_words: Broadcast
    head_pairs: Broadcast

    @classmethod
    def of(cls, model: LanguageModel, words: DataFrame) -> _Scorer:
        broadcast = words.sparkSession.sparkContext.broadcast
        head_words = (
            words.where(F.col("word") < TAIL_FLAG)
            .toArrow()
            .sort_by("word")
            .drop("word")
        )
        counts = matrix_of(head_words)
        head_pairs = model.pairs.where(F.greatest("context", "word") < TAIL_FLAG)
        return cls(
            model.sampling,
            model.vocabulary,
            np.array(model.parent, float),
            broadcast(counts.astype(np.min_scalar_type(counts.max(initial=0)))),
            broadcast(matrix_of(most_frequent(head_pairs, "customers", HEAD_PAIRS))),
        )

    def tokens(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield token blocks by shard. Bigrams of two tail words are also emitted under shard -1."""
        head_pair_index = pd.Index(hash_combine(*self.head_pairs.value[:2]))
        for records in buffer_matrices(self._records(batches)):
            contexts, words, ids, _ = records
            shards = self.vocabulary.pair_shards(contexts, words)
            is_broadcast = (
                head_pair_index.get_indexer(hash_combine(contexts, words)) >= 0
            )
            shards[is_broadcast] = self.vocabulary.word_shards(ids[is_broadcast])
            tail_pairs = records[:2, (contexts >= TAIL_FLAG) & (words >= TAIL_FLAG)]
            outputs = {
                _TOKENS: (records, shards),
                _TAIL_PAIRS: (tail_pairs, np.full(tail_pairs.shape[1], -1)),
            }
            for kind, output in outputs.items():
                blocks = partition_by_shard(*output)
                yield blocks.append_column(
                    "kind", pa.array([kind] * len(blocks), pa.int32())
                )

    def score(
        self, batches: Iterator[pa.RecordBatch], n_partitions: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of partial sums, partitioned by document. Input must be sorted by shard and kind."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            words = [np.empty((len(self.head_words.value) + 1, 0), np.int64)]
            pairs = [self._masses(*self.head_pairs.value)]
            for kind, blocks in groupby(shard_rows, itemgetter("kind")):
                matrices = buffer_matrices(unpack(row["block"]) for row in blocks)
                if kind == _WORDS:
                    words.extend(matrices)
                elif kind == _TOKENS:
                    for sums in buffer_matrices(
                        self._score_shard(np.hstack(words), pairs, matrices)
                    ):
                        yield partition_by_shard(
                            sums, hash_combine(sums[0], sums[1]) % n_partitions
                        )
                else:
                    pairs.extend(self._masses(*matrix) for matrix in matrices)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for text, *key_cols in split_batch(batch.columns):
                pairs, lengths = self.vocabulary.pairs(text)
                yield np.vstack(
                    [pairs, *(col.to_numpy().repeat(lengths) for col in key_cols)]
                )

    def _masses(
        self, contexts, words, customers=1, table_sums=None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's hash key and discounted count (customers - discount * mean tables)."""
        mean_tables = (
            np.ones(len(words))
            if table_sums is None
            else table_sums / self.sampling.samples
        )
        return (
            hash_combine(contexts, words),
            customers - self.sampling.discount * mean_tables,
        )

    def _score_shard(
        self, tail: np.ndarray, pairs: list[tuple], tokens: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        discount = self.sampling.discount
        strength = self.sampling.strength
        head = self.head_words.value
        vocab_size = self.vocabulary.n_words + 1
        pair_lookup = _Lookup(*map(np.concatenate, zip(*pairs)), default=np.zeros(1))
        # Column order: head words, this shard's tail words, then the unknown word.
        column_lookup = _Lookup(
            tail[0], head.shape[1] + np.arange(tail.shape[1]), np.array([-1])
        )
        word_stats = np.hstack([head, tail[1:], np.zeros((len(head), 1))])
        counts = word_stats[0]
        samples = word_stats[1:].reshape(self.sampling.samples, 3, -1)
        log_unigram = np.log10(
            (counts + 0.5) / (self.vocabulary.n_tokens + 0.5 * vocab_size)
        )
        backoff = strength + discount * samples[:, 0]
        customers, tables = self.parent.T[:, :, None]
        base_mass = (strength + discount * tables) / vocab_size
        parent_probs = (samples[:, 1] - discount * samples[:, 2] + base_mass) / (
            strength + customers
        )

        for records in tokens:
            pair_mass = pair_lookup.values[
                pair_lookup.places(hash_combine(records[0], records[1]))
            ]
            indices = records[:2].copy()
            is_tail = records[:2] >= TAIL_FLAG
            indices[is_tail] = column_lookup.values[
                column_lookup.places(indices[is_tail])
            ]
            context, word = indices
            backoff_mass = sum(
                b[context] * p[word] for b, p in zip(backoff, parent_probs)
            ) / len(backoff)
            log_probs = np.log10(
                (pair_mass + backoff_mass) / (strength + counts[context])
            )

            starts = run_starts(records[2:])
            masks = (
                self.vocabulary.is_end(records[1]),
                np.ones(len(word), bool),
                counts[word] > 0,
            )
            token_counts = [
                np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks
            ]
            scores = [
                np.add.reduceat(terms, starts)
                for terms in (log_unigram[word], log_probs)
            ]
            yield np.vstack(
                [records[2:, starts], *token_counts, np.array(scores).view(np.int64)]
            )
