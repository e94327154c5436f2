"""A globally sorted index of web captures, built with an external k-way merge.

Each task sorts its captures into a run. The runs are materialized and range-partitioned by key
into partitions of bounded size, each of which merges its run segments with a loser tree. Keys
are unique, so a URL with a very large history can span several partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import store, store_with_metrics

PART_BYTES = 32 << 20

_BEFORE_HOST = r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
_URL = rf"^{_BEFORE_HOST}([^/?#:]*)(?::(?:80|443)\b)?([^#]*)"


def url_key(url: Column) -> Column:
    """A sort key that puts a site's pages together: ``org,example)/a?x=1``.

    It drops the scheme, user, leading ``www``, default port and fragment, and ignores case.
    """
    host, rest = (F.regexp_extract(F.lower(url), _URL, group) for group in (1, 2))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat_ws(")", reversed_host, F.regexp_replace(rest, "^(?![/:])", "/"))
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Add ``url_key``, ``timestamp``, ``part`` and ``line`` to the output of ``read_archives``.

    Sorting by ``part`` and ``line`` orders the result by URL key and then timestamp, listing each
    URL's captures oldest first. The index is stored in that order. Ties are broken by ``page_id``
    and then by a hash of the archive and offset. Nulls sort first.
    """
    timestamp = F.expr("left(regexp_replace(coalesce(date, ''), '[^0-9]', ''), 14)")
    keyed = captures.drop("part", "line").withColumns(
        {"url_key": url_key(F.col("url")), "timestamp": timestamp}
    )
    page_key = F.expr("coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), '')")
    key = F.concat_ws(
        " ", "url_key", "timestamp", page_key, F.hex(F.xxhash64("archive", "offset"))
    )
    runs = keyed.select(key.cast("binary").alias("key"), F.struct("*").alias("capture"))
    runs = runs.sortWithinPartitions("key").withColumns(
        {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    runs = store_with_metrics(runs)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        # A shuffle does not guarantee row order, so restore the sorted runs first.
        table = pa.Table.from_batches(input_batches).sort_by("place")
        run_offsets = np.flatnonzero(
            np.diff(table["run"].to_numpy(), prepend=-1, append=-1)
        ).tolist()
        order = np.fromiter(merge_runs(table["key"].to_pylist(), run_offsets), np.int64)
        partition_ids = np.full(len(order), TaskContext.get().partitionId(), np.int32)
        merged = [table["capture"].take(order), partition_ids, np.arange(len(order))]
        yield from pa.table(merged, ["capture", "part", "line"]).to_batches()

    partitioned = runs.frame.repartitionByRange(
        max(1, math.ceil(runs.bytes / PART_BYTES)), "key"
    )
    schema = runs.frame.selectExpr(
        "capture", "0 AS part", "0L AS line"
    ).schema.toNullable()
    return store(
        partitioned.mapInArrow(merge_partition, schema).select(
            "capture.*", "part", "line"
        )
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return any captures in ``index`` that match the normalized ``url``, oldest first.

    The filter is pushed down and the index is sorted by key, so the scan skips unrelated data.
    """
    return index.filter(F.col("url_key") == url_key(F.lit(url))).orderBy("part", "line")


def merge_runs(keys: Sequence[bytes], run_offsets: Sequence[int]) -> Iterator[int]:
    """Merge the sorted runs delimited by ``run_offsets``, yielding indices in ascending key order.

    Each internal node of the loser tree stores the run that lost its comparison. When the winning
    run advances, only its leaf-to-root path is replayed, with one comparison per level.
    """
    cursors = list(run_offsets[:-1])
    ends = run_offsets[1:]
    n_runs = len(cursors)
    if not n_runs:
        return

    def peek(run: int) -> tuple[bool, bytes, int]:
        is_exhausted = cursors[run] == ends[run]
        return is_exhausted, b"" if is_exhausted else keys[cursors[run]], run

    winners = [None] * n_runs + [peek(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        run = winner[2]
        yield cursors[run]
        cursors[run] += 1
        winner, node = peek(run), n_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
