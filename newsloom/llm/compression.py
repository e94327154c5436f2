"""Shared utilities for compression classifiers: sampling, compression and model persistence."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    store,
    store_with_metrics,
    make_struct_udf,
    text_or_empty,
    with_struct_fields,
)
from newsloom.llm.words import Words, ngram_hashes
from newsloom.sources.files import Location, PathLike

MAX_ROWS_PER_LABEL = 4000

_CALIBRATION_MODULUS = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for labels 0 and 1. Subclasses add calibration parameters."""

    dictionaries: tuple[bytes, bytes]

    def save(self, path: PathLike) -> None:
        """Save the model as a small JSON file so that later corpora are scored consistently."""
        fields = vars(self) | {
            "dictionaries": [data.hex() for data in self.dictionaries]
        }
        Location(path).parent.make_folder()
        Location(path).write_atomically(json.dumps(fields).encode())

    @classmethod
    def load(cls, path: PathLike) -> Self:
        fields = json.loads(Location(path).read())
        dictionaries = tuple(map(bytes.fromhex, fields.pop("dictionaries")))
        return cls(
            dictionaries, **{name: _as_tuples(value) for name, value in fields.items()}
        )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows_per_label: int
) -> DataFrame:
    """Sample up to ``max_rows_per_label`` texts per ``label`` (0 or 1) by hashing ``doc_id``.

    ``weight`` is the number of labelled documents that a row represents. Duplicates and most
    near-duplicates share a ``family``, and a third of the families have ``calibrates`` set. Null
    ids and labels are ignored, and a document with both labels counts for both. Rows that share a
    ``doc_id`` are deduplicated by keeping the lexicographically smallest text.
    """
    labelled = labels.selectExpr("doc_id", "CAST(label AS int)").filter(
        "label IN (0, 1)"
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    labelled = store_with_metrics(
        labelled, "count_if(label = 0) AS `0`", "count_if(label = 1) AS `1`"
    )

    def sample_label(label: int) -> DataFrame:
        n_docs = max(1, labelled.totals[str(label)])
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_docs))
        candidates = labelled.frame.filter(
            (F.col("label") == label) & (bucket < 2 * max_rows_per_label)
        )
        weight = F.lit(max(1.0, n_docs / max_rows_per_label))
        return (
            candidates.orderBy(bucket, "doc_id")
            .limit(max_rows_per_label)
            .withColumn("weight", weight)
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = texts.join(F.broadcast(sample_label(0).union(sample_label(1))), "doc_id")
    sample = sample.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
    sample = with_struct_fields(
        sample, make_struct_udf(_min_shingle_hashes, "family bigint")("text")
    )
    return store(
        sample.withColumn("calibrates", F.col("family") % _CALIBRATION_MODULUS == 0)
    )


def compressed_sizes(
    windows: Iterable[bytes], dictionary: bytes, level: int, **settings: int
) -> np.ndarray:
    """Return each window's size when compressed independently by zstandard with ``dictionary``."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=1024,
        dict_size=len(dictionary),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
        **settings,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64)


def _min_shingle_hashes(texts: pa.Array) -> list[list[int]]:
    """Return each text's MinHash over three-word shingles, which small edits rarely change."""
    words = Words.lower_case(texts)
    shingles = (
        ngram_hashes(h, min(3, len(h)))
        for h in np.split(words.hashes(), words.offsets[1:-1])
    )
    return [[int(hashes.min()) >> 1 if len(hashes) else 0 for hashes in shingles]]


def _as_tuples(value: list | float) -> tuple | float:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value
