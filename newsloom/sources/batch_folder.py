"""Read and write folders of named JSON batches, which jobs use to exchange articles.

A published batch is always a folder, regardless of size. Its ``manifest.json`` lists one or more
part files, each a JSON array. Replacing the manifest atomically commits a new version.
Single-file batches from external producers can also be read.

Batches are listed, read and written on the executors. A ``names`` argument accepts a list, a
DataFrame with a ``file_name`` column, or None for all complete batches.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import itemgetter, truediv

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.functions.text import escape
from newsloom.sources.batch_json import (
    ARTICLE_FIELDS,
    BATCH_PREFIX,
    BATCH_SUFFIX,
    Fields,
    decode_elements,
    is_batch_name,
    is_batch_name_column,
    filter_records,
)
from newsloom.sources.files import Location, PathLike, is_plain_name
from newsloom.sources.scratch import MeasuredFrame, checkpoint, measure

# A part is decoded entirely in memory, where its text and records take over 10x its file size.
PART_BYTES = 4 << 20
MANIFEST = "manifest.json"
OUTCOMES = "file_name string, reason string"

BatchNames = Iterable[str] | DataFrame | None

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARALLEL_REQUESTS = 32
_ROWS_PER_ARROW_BATCH = 4096
_ROWS_IN_PYTHON = 256
_SPANS = pa.list_(pa.list_(pa.int32()))
_FILES = pa.schema(
    {"file_name": "string", "part": "string", "size": "int64", "positions": _SPANS}
)
_STAGED = pa.schema([*_FILES, ("n_records", pa.int64()), ("reason", pa.string())])


class BatchFolder:
    """A landing folder or a folder of processed batches."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Location(folder)

    def latest(self, only_published: bool = False) -> str | None:
        """Return the name of the last complete batch, ignoring temporary and unrelated files."""
        children = reversed(self.folder.children())
        names = (
            child.base_name
            for child in children
            if not (only_published and child.is_file)
        )
        return next(
            (name for name in names if is_batch_name(name) and self.holds(name)), None
        )

    def holds(self, name: str) -> bool:
        """Return whether a complete batch with this name exists."""
        batch = self.folder / name
        return (batch / MANIFEST if batch.is_folder() else batch).exists()

    def files(self, names: BatchNames = None) -> DataFrame:
        """List the files of complete batches: ``file_name``, ``part``, ``size`` and ``positions``.

        ``part`` is null for a single-file batch, and ``size`` is null for a missing batch.
        ``positions`` holds the half-open ranges of a part's record positions within its batch.
        """
        folder, list_all = self.folder, names is None

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_names = (
                name for batch in batches for name in batch["file_name"].to_pylist()
            )
            if list_all and list(batch_names):
                batch_names = [
                    child.base_name
                    for child in folder.children()
                    if _may_be_batch(child)
                ]
            for rows in itertools.batched(
                _list_files_parallel(folder, batch_names), _ROWS_PER_ARROW_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows, _FILES)

        if not isinstance(names, DataFrame):
            name_array = pa.array([None] if names is None else list(names), pa.string())
            names = _drop_size_estimate(
                self.spark.createDataFrame(pa.table({"file_name": name_array}))
            )
        return names.select("file_name").mapInArrow(
            list_files, from_arrow_schema(_FILES)
        )

    def published(self) -> DataFrame:
        """Return the ``files`` listing for batches written by ``publish``."""
        return self.files().where("part IS NOT NULL")

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a stream that emits each batch's ``file_name`` once the batch is complete.

        Spark's file source skips empty files, whereas ``files`` includes them. By default, the
        source also launches one listing task per file, so this method caps the session's listing
        parallelism unless it is already configured.
        """
        if self.spark.conf.get(_LISTING_TASKS, None) is None:
            self.spark.conf.set(
                _LISTING_TASKS, max(64, self.spark.sparkContext.defaultParallelism)
            )
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", f"{{{BATCH_PREFIX}*{BATCH_SUFFIX},{MANIFEST}}}")
            .option("maxFilesPerTrigger", files_per_batch)
            # By default, a file that is moved in with an old modification time would be ignored.
            .option("maxFileAge", "36500d")
            .load(str(self.folder.make_folder()))
        )
        name_pattern = (
            f"^[^/]*(?://[^/]*)?{escape(self.folder.path)}/([^/]+)(?:/{MANIFEST})?$"
        )
        names = files.select(
            F.regexp_extract("path", name_pattern, 1).alias("file_name")
        )
        return names.where(is_batch_name_column(F.col("file_name")))

    def elements(
        self,
        files: MeasuredFrame,
        fields: Fields = ARTICLE_FIELDS,
        keep_members: bool = False,
    ) -> DataFrame:
        """Run ``decode_elements`` on a ``measure_files`` result. Missing files are ``unreadable``."""
        folder = self.folder

        def read_content(path: str | None) -> bytes | None:
            return _read_file(folder, path) if path else None

        path = F.expr("if(size > 0, concat_ws('/', file_name, part), NULL)")
        positions = F.expr(
            "flatten(transform(positions, span -> sequence(span[0], span[1] - 1)))"
        )
        repartitioned = files.frame.repartition(
            max(1, min(files.rows, self.tasks_for(files)))
        )
        files_with_paths = repartitioned.withColumns(
            {"path": path, "positions": positions}
        )
        return decode_elements(files_with_paths, fields, keep_members, read_content)

    def records(
        self, names: BatchNames = None, fields: Fields = ARTICLE_FIELDS
    ) -> DataFrame:
        """Read the named batches' records as ``file_name``, ``record_pos`` and ``fields``."""
        return filter_records(self.elements(measure_files(self.files(names)), fields))

    def tasks_for(self, files: MeasuredFrame) -> int:
        """Return the task count for ``files``: one per ``PART_BYTES``, and at least one per core."""
        n_parts = math.ceil(files.totals["total"] / PART_BYTES)
        return max(self.spark.sparkContext.defaultParallelism, n_parts)

    def publish(self, records: DataFrame, in_order: bool = False) -> DataFrame:
        """Write rows of ``file_name`` and ``json`` as batches, committing each batch atomically.

        A row with null ``json`` only ensures that its batch exists. An optional ``record_pos`` is
        stored in the manifest. A batch in which any row has a rejection ``reason`` is not
        published. Returns each ``file_name`` with its ``reason``.

        Input rows should be grouped by batch, as returned by ``records`` or ``partition_by_batch``,
        to avoid many small part files. ``in_order`` commits batches sequentially in name order and
        only suits a small number of batches. Parts of older versions are left in place, and an
        existing single-file batch with the same name is moved to ``_replaced``.
        """
        folder = self.folder
        version = uuid.uuid4().hex
        part_bytes = PART_BYTES

        def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, rows in _group_by_batch(batches):
                parts = _stage_parts(rows, folder / "_staging", part_bytes)
                yield pa.RecordBatch.from_pylist(
                    [dict(p, file_name=name) for p in parts], _STAGED
                )

        def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, parts in _group_by_batch(batches):
                reason = pa.array(
                    [_commit_version(list(parts), folder / name, version)], pa.string()
                )
                yield pa.record_batch({"file_name": [name], "reason": reason})

        # The checkpoint lists only parts from successful tasks, so a retry sees the same parts.
        staged = checkpoint(records.mapInArrow(stage, from_arrow_schema(_STAGED)))
        repartitioned = (
            staged.repartition(1) if in_order else staged.repartition("file_name")
        )
        sorted_parts = repartitioned.sortWithinPartitions(
            "file_name", "positions", "part"
        )
        return checkpoint(sorted_parts.mapInArrow(commit, OUTCOMES))

    def restore(self, batch_files: DataFrame) -> BatchFolder:
        """Write ``file_name`` and ``content`` rows as files. Null content creates an empty file."""
        folder = self.folder.make_folder()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents = batch["content"].cast(pa.binary())
                for name, content in zip(batch["file_name"].to_pylist(), contents):
                    if is_batch_name(name) or is_plain_name(name):
                        (folder / name).write_atomically(content.as_py() or b"")
                yield batch.select(["file_name"])

        written = batch_files.select("file_name", "content").mapInArrow(
            write_files, "file_name string"
        )
        written.write.format("noop").mode("append").save()
        return self


def measure_files(files: DataFrame) -> MeasuredFrame:
    """Snapshot a ``BatchFolder.files`` listing and compute its total and maximum file size."""
    return measure(
        files, "coalesce(sum(size), 0) AS total", "coalesce(max(size), 0) AS largest"
    )


def partition_by_batch(records: DataFrame) -> DataFrame:
    """Partition and sort rows by batch. The rebalance hint lets Spark split oversized batches."""
    return records.hint("rebalance", "file_name").sortWithinPartitions("file_name")


def _drop_size_estimate(names: DataFrame) -> DataFrame:
    """Return the same rows without the optimizer's size estimate.

    Spark would otherwise estimate the records' size from their file names and broadcast them.
    """
    spark = names.sparkSession
    return names.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), names.schema)
    )


def _may_be_batch(entry: FileInfo) -> bool:
    """Check if an entry may be a batch. Exported batches are named by ID and may lack the prefix."""
    name = entry.base_name
    return is_batch_name(name) if entry.is_file else name.endswith(BATCH_SUFFIX)


def _list_files_parallel(folder: Location, names: Iterable[str]) -> Iterator[dict]:
    """List batch files in parallel, with a bounded number of pending requests."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        for chunk in itertools.batched(names, _ROWS_IN_PYTHON):
            yield from itertools.chain.from_iterable(
                pool.map(_list_batch_files, (folder / n for n in chunk))
            )


def _list_batch_files(batch: Location) -> list[dict]:
    if not batch.is_folder():
        return [
            {"file_name": batch.name, "size": batch.size() if batch.exists() else None}
        ]
    if not (batch / MANIFEST).exists():
        return []
    return [
        dict(part, file_name=batch.name)
        for part in json.loads((batch / MANIFEST).read())
    ]


def _read_file(folder: Location, path: str) -> bytes:
    return reduce(truediv, path.split("/"), folder).read()


def _group_by_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    step = _ROWS_IN_PYTHON
    chunks = (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    return itertools.groupby(rows, itemgetter("file_name"))


def _stage_parts(
    rows: Iterator[dict], staging_dir: Location, part_bytes: int
) -> Iterator[dict]:
    """Write one batch's rows to randomly named part files and yield their metadata."""

    def write_part(records: list[bytes], positions: list[int | None]) -> dict:
        part = staging_dir.make_folder() / uuid.uuid4().hex
        content = b"[\n%b\n]\n" % b",\n".join(records)
        part.write(content)
        ranges = None if positions[0] is None else _to_ranges(np.array(positions))
        return dict(
            part=part.name, size=len(content), n_records=len(records), positions=ranges
        )

    records, positions, buffered_bytes = [], [], 0
    for row in rows:
        if row["json"] is None:
            yield {"reason": row.get("reason")}
            continue
        records.append(row["json"].encode())
        positions.append(row.get("record_pos"))
        buffered_bytes += len(records[-1])
        if buffered_bytes >= part_bytes:
            yield write_part(records, positions)
            records, positions, buffered_bytes = [], [], 0
    if records:
        yield write_part(records, positions)


def _to_ranges(positions: np.ndarray) -> list[list[int]]:
    runs = np.split(positions, np.flatnonzero(np.diff(positions) != 1) + 1)
    return [[int(run[0]), int(run[-1]) + 1] for run in runs]


def _commit_version(staged: list[dict], batch: Location, version: str) -> str | None:
    """Move staged parts into a new version folder, then replace the manifest. Safe to retry."""
    if reasons := [row["reason"] for row in staged if row["reason"]]:
        return max(reasons)
    staging_dir = batch.parent / "_staging"
    # An existing single-file batch stays readable until its replacement folder is complete.
    replacement_dir = staging_dir / f"{version}-{batch.name}"
    replaces_file = replacement_dir.exists() or (
        batch.exists() and not batch.is_folder()
    )
    target_dir = replacement_dir if replaces_file else batch
    version_dir = (target_dir / version).make_folder()

    manifest, moves, start = [], [], 0
    for part_index, row in enumerate(row for row in staged if row["part"]):
        name = f"part-{part_index:05d}.json"
        stop = start + row["n_records"]
        ranges = row["positions"] or [[start, stop]]
        start = stop
        manifest.append(
            {"part": f"{version}/{name}", "size": row["size"], "positions": ranges}
        )
        moves.append((staging_dir / row["part"], version_dir / name))
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        list(pool.map(lambda move: move[1].exists() or move[0].move_to(move[1]), moves))
    if not manifest:
        (version_dir / "part-00000.json").write(b"[]\n")
        manifest.append(
            {"part": f"{version}/part-00000.json", "size": 3, "positions": []}
        )
    (target_dir / MANIFEST).write_atomically(json.dumps(manifest).encode())

    if replaces_file:
        if batch.exists():
            batch.move_to(
                (batch.parent / "_replaced" / version).make_folder() / batch.name
            )
        replacement_dir.move_to(batch)
    return None
