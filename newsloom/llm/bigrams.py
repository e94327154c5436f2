"""Word encoding and bigram counts for a corpus, partitioned into shards of bounded size.

The *head* is a bounded set of the most frequent words, broadcast to every task and encoded by
frequency rank. All other words form the *tail* and are encoded by hash. All hot keys are in the
head, so tail words can be joined and shuffled without skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.blocks import (
    BLOCKS,
    blocks_to_rows,
    buffer_matrices,
    unpack_batches,
    matrix_of,
    pack,
    partition_by_shard,
)
from newsloom.llm.frames import (
    limit_arrow_batch_size,
    split_batch,
    store,
    store_with_metrics,
)
from newsloom.llm.words import Words, hash_combine

HEAD_WORDS = 1 << 19
TOKENS_PER_SHARD = 1_500_000
TAIL_FLAG = 1 << 62

# Boundary token that ends every text and serves as the context of its first word.
_BOUNDARY = TAIL_FLAG


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as bigrams of word codes and assigns each bigram to a shard."""

    head: Broadcast
    n_tokens: int
    n_words: int
    n_shards: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        head_hashes, ranks, _ = self.head.value
        if not len(head_hashes):
            return hashes
        order = np.argsort(hashes)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(head_hashes[:-1], hashes[order])
        return np.where(head_hashes[indices] == hashes, ranks[indices], hashes)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (context, word) codes for every token and the token count of each text."""
        hashes, inverse, lengths = _tokenize(texts)
        words = self.codes(hashes)[inverse]
        return np.stack([np.roll(words, 1), words]), lengths

    def is_end(self, words: np.ndarray) -> np.ndarray:
        return words == self.codes(np.array([_BOUNDARY]))[0]

    def word_shards(self, words: np.ndarray) -> np.ndarray:
        return (hash_combine(words, 0) % self.n_shards).astype(np.int64)

    def pair_shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Shard each bigram by its first tail word, or else by its context salted with its word."""
        salt_buckets = self.head.value[2]
        shard_keys = np.where(contexts >= TAIL_FLAG, contexts, words)
        head = np.flatnonzero(shard_keys < TAIL_FLAG)
        shard_keys[head] = contexts[head] + len(salt_buckets) * (
            words[head] % salt_buckets[contexts[head]]
        )
        return self.word_shards(shard_keys)


def count_words(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Return the ``text`` column's vocabulary and a DataFrame of ``count`` per ``word`` code."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (text,) in split_batch(batch.columns):
                hashes, inverse, _ = _tokenize(text)
                yield pa.record_batch({"word": hashes, "count": np.bincount(inverse)})

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition, "word bigint, count bigint")
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    words = store_with_metrics(totals, "coalesce(sum(count), 0) AS n_tokens")
    n_tokens = words.totals["n_tokens"]

    head = most_frequent(words.frame.where("count > 1"), "count", HEAD_WORDS)
    hashes, counts = matrix_of(
        head.sort_by([("count", "descending"), ("word", "ascending")])
    )
    ranks = np.argsort(hashes).astype(np.int32)
    salt_buckets = (1 + 8 * counts // TOKENS_PER_SHARD).astype(np.int32)
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        (hashes[ranks], ranks, salt_buckets)
    )
    vocabulary = Vocabulary(
        head_broadcast, n_tokens, words.rows, 1 + n_tokens // TOKENS_PER_SHARD
    )

    @F.arrow_udf("bigint")
    def encode(hashes: pa.Array) -> pa.Array:
        return pa.array(vocabulary.codes(hashes.to_numpy()))

    # A word that occurs once is never in the head, so its hash is its code.
    repeated = store(words.frame.where("count > 1").withColumn("word", encode("word")))
    return vocabulary, repeated.unionByName(words.frame.where("count = 1"))


def count_pairs(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, DataFrame]:
    """Return singleton bigrams as blocks and repeated ones as ``context, word, customers`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (text for batch in batches for (text,) in split_batch(batch.columns))
        for pairs in buffer_matrices(vocabulary.pairs(text)[0] for text in chunks):
            counts = _sum_pair_counts(np.vstack([pairs, np.ones_like(pairs[0])]))
            yield partition_by_shard(
                counts, vocabulary.pair_shards(counts[0], counts[1])
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.empty((3, 0), np.int64)
        for partial_counts in buffer_matrices(unpack_batches(batches)):
            counts = _sum_pair_counts(np.hstack([counts, partial_counts]))
        # Bigrams compress better when sorted by context.
        order = np.argsort(counts[0])
        is_singleton = counts[2, order] == 1
        singletons = counts[:2].take(order[is_singleton], 1)
        repeated = counts.take(order[~is_singleton], 1)
        packed = {"once": [pack(singletons)], "often": [pack(repeated)]}
        yield pa.record_batch({"shard": pa.array(key), **packed})

    by_shard = texts.mapInArrow(count_partition, BLOCKS).groupBy("shard")
    shards = store(
        by_shard.applyInArrow(merge_counts, "shard int, once binary, often binary")
    )
    repeated = blocks_to_rows(
        shards.selectExpr("often AS block"), "context", "word", "customers"
    )
    return shards.selectExpr("shard", "once AS block"), repeated


def most_frequent(df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` highest-count rows, cutting off at a log-histogram bin boundary."""
    level = F.floor(8 * F.log2(count_col)).alias("level")
    cumulative_rows, cutoff_level = 0, -1
    for bin_level, bin_size in sorted(
        df.groupBy(level).count().collect(), reverse=True
    ):
        cumulative_rows += bin_size
        if cumulative_rows > limit:
            cutoff_level = bin_level
            break
    return df.where(level > cutoff_level).toArrow()


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    words = Words.lower_case(texts)
    inverse, hashes = pd.factorize(words.hashes(), size_hint=1 << 16)
    inverse = np.insert(inverse, words.offsets[1:], len(hashes))
    return (
        np.append((hashes >> 2).view(np.int64) | TAIL_FLAG, _BOUNDARY),
        inverse,
        words.counts + 1,
    )


def _sum_pair_counts(counts: np.ndarray) -> np.ndarray:
    """Sum the counts for each distinct bigram."""
    inverse, unique_hashes = pd.factorize(hash_combine(counts[0], counts[1]))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return np.vstack(
        [
            counts[:2].take(unique_indices, 1),
            np.bincount(inverse, counts[2]).astype(np.int64),
        ]
    )
