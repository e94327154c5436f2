"""Vectorized tokenization and hashing of text batches, on flat arrays to avoid per-word loops."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.llm.frames import text_or_empty

SEED = 42

_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def word_count(column_name: str = "text") -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(column_name), F.lit(r"\S+")).cast("bigint")


@dataclass(frozen=True)
class Words:
    """A tokenized batch. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        if is_word.all():
            return cls(tokens.values, offsets)
        return cls(
            tokens.values.filter(is_word), np.append(0, is_word.cumsum())[offsets]
        )

    @classmethod
    def lower_case(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
        lower = pc.ascii_lower(texts.fill_null(""))
        _, offsets, content = lower.buffers()
        normalized = pa.py_buffer(
            bytes(content or b"").translate(_PUNCTUATION_TO_SPACE)
        )
        buffers = [None, offsets, normalized]
        return cls.split(
            pa.Array.from_buffers(lower.type, len(lower), buffers, 0, lower.offset)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized eight-byte steps."""
        if not len(self.values):
            return np.empty(0, np.uint64)
        _, offsets, content = self.values.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(self.values) + 1, 4 * self.values.offset
        )
        starts = bounds[:-1].astype(np.int64)
        sizes = np.diff(bounds).astype(np.int64)
        uint64_view = np.ndarray(
            bounds[-1], "<u8", bytes(content) + bytes(8), strides=1
        )
        hashes = hash_combine(
            uint64_view[starts] & _BYTE_PREFIX_MASKS[sizes.clip(max=8)], sizes
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[remaining.clip(max=8)]
            )
            hashes[pending] = hash_combine(hashes[pending], chunk)
            pending = pending[remaining > 8]
        hashes[pending] = xxh64(self.values.take(pending))
        return hashes


def xxh64(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 of each UTF-8 string, bit-identical to Spark's ``xxhash64``."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), np.uint64, len(encoded)
    )


def hash_combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers, using the SplitMix64 constants."""
    mixed = left.view(np.uint64) * 0x9E3779B97F4A7C15 + np.asarray(right).view(
        np.uint64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values by repeatedly doubling shorter n-grams."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = hash_combine(hashes[:-step], hashes[step:])
        current_length += step
    return hashes
