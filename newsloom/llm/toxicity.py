"""A toxicity classifier that compares compressed window sizes under two Zstandard dictionaries.

Toxic and non-toxic texts share most of their vocabulary, so dictionaries of frequent substrings
would differ mostly by chance. Instead, each dictionary is trained contrastively: it holds the
discriminative words of its class, followed by the words common to both. Words are encoded as
eight-byte hashes, so only whole words match and a short insult saves as many bytes as a long one.

A window's savings are its compressed size under the non-toxic dictionary minus its size under the
toxic one. Held-out texts calibrate the savings threshold for non-toxic windows, and the mapping
from a text's maximum rolling sum of excess savings to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.compression import (
    MAX_ROWS_PER_LABEL,
    CompressionClassifier,
    compressed_sizes,
    sample_training_data,
)
from newsloom.llm.frames import store, make_struct_udf, with_struct_fields
from newsloom.llm.words import Words

THRESHOLD = 0.5
WINDOW_WORDS = 32
STRETCH_WINDOWS = 8

_TYPICAL_WORDS = 4096
_N_COMMON_WORDS = 256
_MIN_RATE_RATIO = 8
_MIN_LOG_LIKELIHOOD = 10
_NON_TOXIC_QUANTILE = 0.98
# Prepended to every window and appended to both dictionaries. Without a match that saves a few
# bytes, Zstandard would store the window uncompressed and hide the savings from a single word.
_DICTIONARY_SUFFIX = bytes(range(1, 33))


@dataclass(frozen=True)
class ToxicityClassifier(CompressionClassifier):
    """A model with non-toxic and toxic dictionaries, a savings threshold and calibration curve."""

    ordinary_saving: int = 0
    curve: tuple[tuple[float, float], ...] = ((0.0, 0.0),)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_label: int = MAX_ROWS_PER_LABEL,
    ) -> ToxicityClassifier:
        """Train on the bounded sample from ``sample_training_data``, where label 1 means toxic.

        A word yields the same savings in any dictionary, so the final dictionaries are trained on
        the full sample. Every text scores 0 without toxic examples, and 1 without non-toxic ones.
        """
        sample = sample_training_data(docs, labels, max_rows_per_label)
        counts = _document_counts(sample)
        holdout = sample.filter("calibrates")
        initial_model = cls(_train_dictionaries(counts.filter("NOT calibrates")))
        savings = initial_model.score(holdout.filter("label = 0")).select(
            F.explode("savings")
        )
        savings_threshold = savings.agg(
            F.percentile("col", _NON_TOXIC_QUANTILE)
        ).first()[0]
        initial_model = replace(
            initial_model, ordinary_saving=int(savings_threshold or 0)
        )
        weight_sums = F.expr("sum(weight * label)"), F.sum("weight")
        outcomes = (
            initial_model.score(holdout).groupBy("excess").agg(*weight_sums).collect()
        )
        return cls(
            _train_dictionaries(counts),
            initial_model.ordinary_saving,
            _fit_isotonic_regression(sorted(outcomes)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add per-window ``savings``, the maximum rolling ``excess`` and the calibrated ``score``.

        Only ``text`` is read, and a toxic passage has the same weight regardless of text length. A
        text without words has no windows and is scored as having zero excess.
        """

        def score_batch(texts: pa.Array) -> list:
            words = Words.alphanumeric(texts)
            encoded = words.hashes().astype("<u8").tobytes()
            window_bytes = 8 * WINDOW_WORDS
            byte_offsets = (8 * words.offsets).tolist()
            windows = [
                _DICTIONARY_SUFFIX
                + encoded[start : min(start + window_bytes, text_end)]
                for text_start, text_end in zip(byte_offsets, byte_offsets[1:])
                for start in range(text_start, text_end, window_bytes)
            ]
            non_toxic_sizes, toxic_sizes = (
                compressed_sizes(windows, dictionary, level=5, min_match=6)
                for dictionary in self.dictionaries
            )
            savings = non_toxic_sizes - toxic_sizes
            n_windows = -(-words.counts // WINDOW_WORDS)
            excess = _max_rolling_sum(
                (savings - self.ordinary_saving).clip(0), n_windows
            )
            offsets = np.append(0, n_windows.cumsum()).astype(np.int32)
            savings_by_text = pa.ListArray.from_arrays(
                offsets, savings.astype(np.int32)
            )
            return [savings_by_text, excess, np.interp(excess, *zip(*self.curve))]

        schema = "savings array<int>, excess bigint, score double"
        return with_struct_fields(docs, make_struct_udf(score_batch, schema)("text"))


def _max_rolling_sum(excess: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Return each text's maximum sum over ``STRETCH_WINDOWS`` consecutive windows."""
    rows = np.repeat(np.arange(len(n_windows)), n_windows)
    ends = np.minimum(np.arange(len(rows)) + STRETCH_WINDOWS, n_windows.cumsum()[rows])
    prefix_sums = np.append(0, excess.cumsum())
    max_sums = np.zeros(len(n_windows), np.int64)
    np.maximum.at(max_sums, rows, prefix_sums[ends] - prefix_sums[:-1])
    return max_sums


def _document_counts(sample: DataFrame) -> DataFrame:
    """Count the families containing each ``word``, per label. The null word holds the totals.

    Counting texts instead would make every rare word in a heavily duplicated toxic text look toxic.
    """

    def hash_words(texts: pa.Array) -> list[pa.Array]:
        words = Words.alphanumeric(texts)
        offsets = words.offsets.astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, words.hashes().view(np.int64))]

    words = F.array_distinct(
        make_struct_udf(hash_words, "words array<bigint>")("text")["words"]
    )
    word = F.explode(F.array_append(words, F.lit(None).cast("bigint"))).alias("word")
    texts = sample.groupBy("family", "label", "calibrates").agg(
        F.min("text").alias("text")
    )
    counts = (
        F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
    )
    occurrences = texts.select("label", "calibrates", word)
    return store(occurrences.groupBy("word", "calibrates").agg(*counts))


def _train_dictionaries(counts: DataFrame) -> tuple[bytes, bytes]:
    counts = counts.groupBy("word").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    totals = counts.filter("word IS NULL").select("n0", "n1").first() or (0, 0)
    counts = counts.filter("word IS NOT NULL AND n0 + n1 > 1")

    def get_top_words(df: DataFrame, score_sql: str, limit: int) -> list[int]:
        return [
            row.word for row in df.orderBy(F.expr(score_sql).desc(), "word").take(limit)
        ]

    def get_discriminative_words(label: int, other_label: int) -> list[int]:
        if not all(totals):
            return []
        terms = (
            f"if(n{k} = 0, 0, n{k} * ln(n{k} / (n0 + n1) * {sum(totals)} / {totals[k]}))"
            for k in (0, 1)
        )
        log_likelihood = " + ".join(terms)
        rate_filter = f"n{label} / {totals[label]} >= {_MIN_RATE_RATIO} * n{other_label} / {totals[other_label]}"
        candidates = counts.filter(
            f"{rate_filter} AND {log_likelihood} >= {_MIN_LOG_LIKELIHOOD}"
        )
        return get_top_words(candidates, log_likelihood, _TYPICAL_WORDS)

    non_toxic = get_discriminative_words(0, 1)
    toxic = get_discriminative_words(1, 0)
    selected = {*non_toxic, *toxic}
    common = [
        word
        for word in get_top_words(counts, "n0 + n1", _N_COMMON_WORDS)
        if word not in selected
    ]
    return tuple(
        np.array(class_words + common, "<i8").tobytes() + _DICTIONARY_SUFFIX
        for class_words in (non_toxic, toxic)
    )


def _fit_isotonic_regression(
    outcomes: list[tuple[int, float, float]],
) -> tuple[tuple[float, float], ...]:
    """Fit a non-decreasing curve using the pool adjacent violators algorithm.

    ``outcomes`` holds sorted (excess, toxic weight, total weight) tuples.
    """
    pools = []
    for excess, toxic_weight, total_weight in outcomes:
        pool = np.array([excess * total_weight, toxic_weight, total_weight])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    return tuple(tuple((pool[:2] / pool[2]).tolist()) for pool in pools) or (
        (0.0, 0.0),
    )
