"""Joins in which every row must meet a large share of another table.

A shuffle would copy a row once for each part that it meets. Here the other table is stored once,
as blocks in the scratch folder, and the rows stay in their tasks, which read block after block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.sources.files import Location
from newsloom.sources.scratch import checkpoint, new_scratch_folder

BLOCK_BYTES = 8 << 20
SHARE_BYTES = 512 << 20

Batches = Iterator[pa.RecordBatch]
BatchReader = Callable[[], Batches]


class BlockTable:
    """A stored table, in the order of its partitions. A task reads about ``share_bytes`` of it."""

    def __init__(self, table: DataFrame, share_bytes: int | None = None):
        folder = new_scratch_folder(table.sparkSession, "blocks")
        block_bytes = BLOCK_BYTES

        def write(batches: Batches) -> Batches:
            for block in rebatch(batches, block_bytes):
                file = folder.make_folder() / uuid.uuid4().hex
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_batch(block)
                file.write(sink.getvalue())
                yield pa.record_batch({"name": [file.name], "size": [block.nbytes]})

        shares, room = [], 0
        for name, size in table.mapInArrow(write, "name string, size bigint").collect():
            if room <= 0:
                shares.append([])
                room = share_bytes or SHARE_BYTES
            shares[-1].append(folder / name)
            room -= size
        self._shares = [partial(_read_batches, files, block_bytes) for files in shares]

    def meet(
        self,
        rows: DataFrame,
        work: Callable[[Batches, BatchReader], Batches],
        schema: pa.Schema,
    ) -> DataFrame:
        """What ``work(batches, read)`` gives for each partition of ``rows`` and each share.

        Every call of ``read`` goes through the blocks of the share once.
        """
        result = from_arrow_schema(schema)
        if not self._shares:
            return rows.sparkSession.createDataFrame(schema.empty_table(), result)
        if len(self._shares) > 1:
            rows = checkpoint(rows)

        def with_share(read: BatchReader) -> DataFrame:
            return rows.mapInArrow(lambda batches: work(batches, read), result)

        return reduce(DataFrame.union, map(with_share, self._shares))


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Batches:
    """The same rows in batches of about ``size`` bytes, none of them empty."""
    held, room = [], size
    for batch in filter(len, batches):
        row_bytes = max(1, batch.nbytes // len(batch))
        while len(batch):
            taken = min(len(batch), room // row_bytes + 1)
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - taken * row_bytes
            if room <= 0:
                whole = pa.concat_batches(held)
                held = []
                room = size
                yield whole
    if held:
        yield pa.concat_batches(held)


def _read_batches(files: list[Location], block_bytes: int) -> Batches:
    blocks = (pa.ipc.open_stream(file.read()).read_next_batch() for file in files)
    return rebatch(blocks, block_bytes)
