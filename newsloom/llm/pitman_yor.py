"""Train a hierarchical Pitman-Yor bigram language model.

In Chinese restaurant process terms, each context (the previous word) is a restaurant, the tokens
that follow it are its customers, and their word types are dishes. Each table adds one customer to a
parent restaurant shared by all contexts. The parent's base distribution is uniform over the
vocabulary plus one unknown word.

The Gibbs sampler alternates two steps. Given the table counts, it samples each context's new-table
weight (``appetite``) and each word's weight in the parent (``share``). Given those weights, the
bigrams' table counts are independent and are resampled in parallel. A bigram that occurs once
always has exactly one table.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.bigrams import TAIL_FLAG, Vocabulary, count_pairs, count_words
from newsloom.llm.frames import store, store_with_metrics
from newsloom.llm.seating import TableSampler, draw_gamma
from newsloom.llm.words import hash_combine
from newsloom.sources.files import Location, PathLike
from newsloom.sources.scratch import MeasuredFrame

_TABLES = ("words", "pairs", "single_pairs")


@dataclass(frozen=True)
class Sampling:
    """Pitman-Yor hyperparameters and the number of burn-in and retained Gibbs sweeps."""

    discount: float = 0.8
    strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength < self.discount:
            raise ValueError(
                "the discount lies between 0 and 1, and the strength is no less"
            )
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError("at least one sweep must be kept")


@dataclass(frozen=True)
class LanguageModel:
    """The retained Gibbs samples. They grow with the corpus, so they stay in DataFrames.

    ``words`` has ``word``, ``count`` and ``kept``, which holds three counts per sample: the word's
    tables as a context, and its customers and tables in the parent. ``pairs`` has ``context``,
    ``word``, ``customers`` and ``kept``, the table count summed over samples. ``single_pairs`` holds
    blocks of bigrams that occur once. ``parent`` holds the parent's (customers, tables) per sample.
    """

    sampling: Sampling
    vocabulary: Vocabulary
    words: DataFrame
    pairs: DataFrame
    single_pairs: DataFrame
    parent: list[tuple[int, int]]

    def save(self, folder: PathLike) -> None:
        """Write the model to a new folder. ``model.json`` is written last as the commit marker."""
        folder = Location(folder)
        head_buffer = io.BytesIO()
        for name in _TABLES:
            store(getattr(self, name), folder / name)
        np.savez(head_buffer, *self.vocabulary.head.value)
        (folder / "head.npz").write(head_buffer.getvalue())
        sizes = {
            name: size for name, size in vars(self.vocabulary).items() if name != "head"
        }
        metadata = {
            "sampling": vars(self.sampling),
            "sizes": sizes,
            "parent": self.parent,
        }
        (folder / "model.json").write_atomically(json.dumps(metadata).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> LanguageModel:
        folder = Location(folder)
        metadata = json.loads((folder / "model.json").read())
        head = tuple(np.load(io.BytesIO((folder / "head.npz").read())).values())
        vocabulary = Vocabulary(spark.sparkContext.broadcast(head), **metadata["sizes"])
        tables = (spark.read.parquet(str(folder / name)) for name in _TABLES)
        parent = list(map(tuple, metadata["parent"]))
        return cls(Sampling(**metadata["sampling"]), vocabulary, *tables, parent)


def train_language_model(
    docs: DataFrame, sampling: Sampling = Sampling()
) -> LanguageModel:
    """Train a model on the ``text`` of every row, including duplicates.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    With empty input, the model contains only the unknown word and gives it probability 1.
    """
    texts = docs.select("text")
    vocabulary, counts = count_words(texts)
    single_pairs, pairs = count_pairs(texts, vocabulary)
    pairs = store(pairs).withColumn("kept", F.lit(0).cast("bigint"))

    # Initialise the chain with one table per bigram.
    repeat_counts = _sums_by_word(pairs, "customers - 1")
    words = counts.filter("count > 1").join(repeat_counts, "word", "left")
    min_counts = "struct(count - nvl(as_context, 0) AS own_tables, count - nvl(as_dish, 0) AS customers)"
    words = words.selectExpr(
        "word", "count", "array_repeat(0L, 0) AS kept", f"{min_counts} AS least"
    )
    words = words.select("*", "least.*")
    state = _resample_parent(words, vocabulary, vocabulary.n_words, sampling, sweep=0)
    words, parent = state.frame, []
    for sweep in range(1, sampling.burn_in + sampling.samples + 1):
        past_burn_in = sweep > sampling.burn_in
        resampled = _resample_contexts(pairs, state, vocabulary, sampling, sweep)
        if past_burn_in:
            pairs = resampled = store(
                resampled.withColumn("kept", F.expr("kept + tables"))
            )
        parent_tables = _sum_over_vocabulary(state, vocabulary, "tables")
        state = _resample_parent(
            _update_word_counts(words, resampled),
            vocabulary,
            parent_tables,
            sampling,
            sweep,
        )
        words = state.frame
        if past_burn_in:
            words = words.withColumn(
                "kept", F.expr("kept || array(own_tables, customers, tables)")
            )
            parent.append(
                tuple(
                    _sum_over_vocabulary(state, vocabulary, n)
                    for n in ("customers", "tables")
                )
            )

    singleton_samples = F.array_repeat(F.lit(1).cast("bigint"), 3 * sampling.samples)
    singletons = counts.filter("count = 1").withColumn("kept", singleton_samples)
    words = words.select(singletons.columns).unionByName(singletons)
    return LanguageModel(
        sampling, vocabulary, words, pairs.drop("tables"), single_pairs, parent
    )


def _sum_over_vocabulary(
    state: MeasuredFrame, vocabulary: Vocabulary, metric: str
) -> float:
    """Sum ``metric`` over the vocabulary. Singleton words are not in ``state`` and add 1 each."""
    return (state.totals[metric] or 0) + vocabulary.n_words - state.rows


def _resample_parent(
    words: DataFrame,
    vocabulary: Vocabulary,
    parent_tables: int,
    sampling: Sampling,
    sweep: int,
) -> MeasuredFrame:
    """Sample each word's parent ``tables``, unnormalised ``share`` and new-table weight (``appetite``)."""
    discount = sampling.discount
    strength = sampling.strength
    rng = np.random.default_rng([sampling.seed, sweep])
    new_table_weight = (
        discount
        * rng.gamma(strength / discount + parent_tables)
        / (vocabulary.n_words + 1)
    )
    base_mass = (strength + discount * parent_tables) / (vocabulary.n_words + 1)
    salts = rng.integers(1 << 62, size=3)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = TableSampler(discount)
        for batch in batches:
            customers = batch["customers"].to_numpy()
            context_tables = batch["own_tables"].to_numpy()
            keys = [hash_combine(batch["word"].to_numpy(), salt) for salt in salts]
            tables = sampler.draw(
                customers, np.full(len(batch), new_table_weight), keys[0]
            )
            parent_weights = draw_gamma(
                customers - discount * tables + base_mass, keys[1]
            )
            context_weights = discount * draw_gamma(
                strength / discount + context_tables, keys[2]
            )
            sampled_cols = [
                tables,
                parent_weights.astype(np.float32),
                context_weights.astype(np.float32),
            ]
            yield pa.record_batch([*batch.columns, *sampled_cols], schema.names)

    schema = words.selectExpr(
        "*", "0L AS tables", "0F AS share", "0F AS appetite"
    ).schema
    metrics = (f"sum({name}) AS {name}" for name in ("customers", "tables", "share"))
    return store_with_metrics(
        words.mapInArrow(resample_partition, schema.toNullable()), *metrics
    )


def _resample_contexts(
    pairs: DataFrame,
    state: MeasuredFrame,
    vocabulary: Vocabulary,
    sampling: Sampling,
    sweep: int,
) -> DataFrame:
    """Sample each bigram's ``tables``. Weights are broadcast for head words and joined for tail words."""
    head = state.frame.filter(F.col("word") < TAIL_FLAG).select(
        "word", "appetite", "share"
    )
    head_broadcast = pairs.sparkSession.sparkContext.broadcast(
        head.toArrow().sort_by("word").drop("word")
    )
    total_share = _sum_over_vocabulary(state, vocabulary, "share")
    salt = np.random.default_rng([sampling.seed, sweep, 1]).integers(1 << 62)
    weight_cols = {"context": "appetite", "word": "share"}
    columns = ["context", "word", "customers", "kept"]

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = TableSampler(sampling.discount)
        for batch in batches:
            weights = np.full(len(batch), 1 / total_share)
            for key_col, weight_col in weight_cols.items():
                codes = batch[key_col].to_numpy()
                factors = np.array(batch[weight_col])
                factors[codes < TAIL_FLAG] = head_broadcast.value[
                    weight_col
                ].to_numpy()[codes[codes < TAIL_FLAG]]
                weights *= factors
            keys = hash_combine(
                hash_combine(batch["context"].to_numpy(), salt),
                batch["word"].to_numpy(),
            )
            tables = sampler.draw(batch["customers"].to_numpy(), weights, keys)
            yield batch.select(columns).append_column("tables", pa.array(tables))

    pairs = pairs.select(columns)
    for key_col, weight_col in weight_cols.items():
        word_weights = state.frame.select(F.col("word").alias(key_col), weight_col)
        tail_pairs = pairs.filter(F.col(key_col) >= TAIL_FLAG).join(
            word_weights, key_col
        )
        pairs = pairs.filter(F.col(key_col) < TAIL_FLAG).unionByName(
            tail_pairs, allowMissingColumns=True
        )
    return pairs.mapInArrow(
        resample_partition, ", ".join(f"{name} bigint" for name in (*columns, "tables"))
    )


def _update_word_counts(words: DataFrame, resampled_pairs: DataFrame) -> DataFrame:
    """Recompute ``own_tables`` and parent ``customers`` as their minimum (``least``) plus extra tables."""
    extra_tables = _sums_by_word(resampled_pairs.filter("tables > 1"), "tables - 1")
    return words.join(extra_tables, "word", "left").selectExpr(
        "word",
        "count",
        "kept",
        "least",
        "least.own_tables + coalesce(as_context, 0) AS own_tables",
        "least.customers + coalesce(as_dish, 0) AS customers",
    )


def _sums_by_word(pairs: DataFrame, expr: str) -> DataFrame:
    """Sum ``expr`` per word over the bigrams it starts (``as_context``) and ends (``as_dish``)."""
    stack_expr = f"stack(2, context, {expr}, 0L, word, 0L, {expr}) AS (word, as_context, as_dish)"
    stacked = pairs.selectExpr(stack_expr)
    return stacked.groupBy("word").sum("as_context", "as_dish").toDF(*stacked.columns)
