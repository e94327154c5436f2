"""Shuffle large numbers of small integer records as compressed blocks instead of individual rows.

Matrices in this module have one row per field and one column per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BUFFER_RECORDS = 500_000
BLOCKS = "shard int, block binary"

_WIDE = (1 << 24) - 1


def matrix_of(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns]).astype(
        np.int64, copy=False
    )


def buffer_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into batches of about ``BUFFER_RECORDS`` records."""
    buffer, n_records = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_records += matrix.shape[1]
        if n_records >= BUFFER_RECORDS:
            matrix = np.hstack(buffer)
            buffer = []
            n_records = 0
            yield matrix
    if n_records:
        yield np.hstack(buffer)


def run_starts(matrix: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical records."""
    is_start = np.ones(matrix.shape[1], bool)
    is_start[1:] = (matrix[:, 1:] != matrix[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix as three byte planes, followed by any overflow values at full width."""
    values = np.ascontiguousarray(matrix).view("<u8").ravel()
    planes = np.minimum(values, _WIDE).astype("<u4").view(np.uint8).reshape(-1, 4).T[:3]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        np.array(matrix.shape, "<i8"),
        *planes.reshape(3 * len(matrix), matrix.shape[1]),
    ]
    # Flush after each plane so that it is entropy-coded separately.
    packed = [
        compressor.compress(part.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in (*parts, values[values >= _WIDE])
    ]
    return b"".join([*packed, compressor.flush()])


def unpack(block: bytes) -> np.ndarray:
    content = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    shape = np.frombuffer(content, "<i8", 2)
    planes = np.frombuffer(content, np.uint8, 3 * shape.prod(), shape.nbytes).reshape(
        3, -1
    )
    low, middle, high = planes.astype(np.uint32)
    values = (low | middle << 8 | high << 16).astype(np.int64)
    values[values == _WIDE] = np.frombuffer(
        content[shape.nbytes + planes.size :], "<i8"
    )
    return values.reshape(shape)


def partition_by_shard(matrix: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCKS`` row per shard, preserving their order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = run_starts(shards[None, order])
    packed = [
        pack(matrix.take(indices, axis=1)) for indices in np.split(order, starts)[1:]
    ]
    shard_ids = shards[order[starts]].astype(np.int32)
    return pa.record_batch({"shard": shard_ids, "block": pa.array(packed, pa.binary())})


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (unpack(block) for batch in batches for block in batch["block"].to_pylist())


def blocks_to_rows(blocks: DataFrame, *columns: str) -> DataFrame:
    """Unpack the ``block`` column into one row per record."""

    def unpack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(matrix), list(columns))
            for matrix in unpack_batches(batches)
        )

    return blocks.select("block").mapInArrow(
        unpack_all, ", ".join(f"{c} bigint" for c in columns)
    )
