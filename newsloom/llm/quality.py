"""A text quality classifier based on zstandard dictionary compression.

One dictionary is trained on good texts and one on bad texts. Each text is compressed with both, in
short chunks, because back-references within a long text soon outweigh the dictionary. Logistic
regression, fitted on texts held out from dictionary training, converts the size difference divided
by the size sum into a probability. The compression ratio is a second feature: highly repetitive
text compresses to almost nothing with either dictionary, so its size difference carries no signal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.compression import (
    MAX_ROWS_PER_LABEL,
    CompressionClassifier,
    compressed_sizes,
    sample_training_data,
)
from newsloom.llm.frames import make_struct_udf, with_struct_fields

THRESHOLD = 0.3

_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 4 << 10
# Short segments make a dictionary capture its class's style rather than passages many texts share.
_SEGMENT_BYTES = 16
_COMPRESSION_LEVEL = 3
# Added to both sizes so that a difference of a byte or two has little effect on very short texts.
_SMOOTHING_BYTES = 32
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityClassifier(CompressionClassifier):
    """Classifier with (bad, good) dictionaries and (intercept, size difference, size ratio) weights."""

    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_label: int = MAX_ROWS_PER_LABEL,
        max_pieces_per_label: int | None = None,
    ) -> QualityClassifier:
        """Fit on a bounded sample of ``labels`` (see ``sample_training_data``), where 1 means good.

        With no labels, non-empty texts score 0.5. With a single class, all scores are biased to it.
        Each dictionary is trained on every distinct 512-byte chunk of its texts, collected to the
        driver. For very long texts, set ``max_pieces_per_label`` to cap the number of chunks.
        """
        sample = sample_training_data(docs, labels, max_rows_per_label)
        train_df = sample.filter("NOT calibrates")
        by_label = (train_df.filter(F.col("label") == label) for label in (0, 1))
        dictionaries = tuple(
            _train_dictionary(texts, max_pieces_per_label) for texts in by_label
        )
        calibration_df = cls(dictionaries).score(sample.filter("calibrates"))
        features_df = calibration_df.select(
            "label", "weight", F.lit(1), "size_difference", "size_ratio"
        )
        matrix = np.array(sorted(features_df.collect()), float).reshape(-1, 5)
        return cls(
            dictionaries,
            tuple(_fit_logistic_regression(matrix[:, 2:], matrix[:, 0], matrix[:, 1])),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``size_difference``, ``size_ratio`` and ``score``, the probability that a text is good.

        Only ``text`` is read. Empty and null texts are unusable and score 0.
        """
        return with_struct_fields(docs, self._measures())

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") >= threshold).select("row.*")

    def _measures(self) -> Column:
        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            contents = texts.fill_null("").cast(pa.binary()).to_pylist()
            lengths = np.array([len(content) for content in contents])
            chunks = [
                content[start : start + _CHUNK_BYTES]
                for content in contents
                for start in range(0, len(content), _CHUNK_BYTES)
            ]
            row_ids = np.repeat(np.arange(len(contents)), -(-lengths // _CHUNK_BYTES))
            sizes = (
                compressed_sizes(chunks, zstd_dict, level=_COMPRESSION_LEVEL)
                for zstd_dict in self.dictionaries
            )
            bad_size, good_size = (
                np.bincount(row_ids, size, len(texts)) + _SMOOTHING_BYTES
                for size in sizes
            )
            difference = (bad_size - good_size) / (bad_size + good_size)
            ratio = lengths / np.minimum(bad_size, good_size)
            logits = (
                self.weights[0] + self.weights[1] * difference + self.weights[2] * ratio
            )
            return [difference, ratio, _sigmoid(logits) * (lengths > 0)]

        schema = "size_difference double, size_ratio double, score double"
        return make_struct_udf(score_batch, schema)("text")


def _train_dictionary(texts: DataFrame, max_chunks: int | None) -> bytes:
    """Train a dictionary on all distinct chunks of ``texts``, or a hash-based sample of ``max_chunks``."""
    content = texts.filter("text != ''").selectExpr("CAST(text AS binary) AS content")
    chunks = content.selectExpr(
        f"explode(transform(sequence(1, length(content), {_CHUNK_BYTES}), "
        f"start -> substring(content, start, {_CHUNK_BYTES}))) AS piece"
    )
    sample = chunks.distinct().orderBy(F.xxhash64("piece"))
    if max_chunks is not None:
        sample = sample.limit(max_chunks)
    examples = [bytes(row.piece) for row in sample.collect()]
    if sum(map(len, examples)) <= _DICTIONARY_BYTES:
        return b"\n".join([b" " * 8, *examples])
    settings = {"k": _SEGMENT_BYTES, "d": 6, "level": _COMPRESSION_LEVEL}
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, examples, **settings
    ).as_bytes()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression using damped Newton steps and a small ridge penalty."""
    if not len(labels):
        return [0.0] * features.shape[1]
    scales = np.where(features.std(axis=0) > 1e-9, features.std(axis=0), 1)
    features = features / scales
    sample_weights = sample_weights / sample_weights.mean()
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels))
            + _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        weights -= (
            np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient)
            / 2
        )
    return (weights / scales).tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
