"""Parquet tables with atomic commits.

Spark writes each commit to a new ``commit=N`` directory, and a marker file then makes it visible.
A job that stops before writing the marker leaves the table unchanged. Files are never overwritten
or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.sources.files import Location, PathLike

# Compact a keyed table when the ratio of upsert bytes to all other bytes exceeds this threshold.
# This bounds write amplification, however small the individual upserts are.
MAX_UPSERT_SHARE = 1.0


class Commit(NamedTuple):
    number: int
    kind: str
    tag: str

    @property
    def marker(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.tag}"

    @property
    def folder(self) -> str:
        return f"commit={self.number}"


class Table:
    """A Parquet table backed by a commit log.

    ``schema`` is only needed to read a table that has not been written yet, ``key`` only for
    ``upsert`` and ``partition_by`` only for ``replace_partitions``; all three are persisted in the
    commit metadata. Every write accepts a ``tag`` and is skipped if it matches the latest commit's
    tag, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: str | StructType | None = None,
        key: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(folder)
        self.schema = schema
        self._markers = self.folder / "_commits"
        self._notes: dict[Commit, dict] = {}
        metadata = next((self._note(commit) for commit in self.commits()[-1:]), {})
        self.key = key or metadata.get("key")
        self.partition_by = metadata.get("partition_by", partition_by)

    def commits(self) -> list[Commit]:
        markers = (
            name.split(".", 2) for name in self._markers.names() if name[0].isdigit()
        )
        return [Commit(int(number), kind, tag) for number, kind, tag in markers]

    def exists(self) -> bool:
        return bool(self.commits())

    def is_at(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        return [commit.tag for commit in self.commits()[-1:]] == [tag]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        active_commits = self._live()
        if not active_commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written to {self.folder}")
            return empty_frame(self.spark, self.schema)
        schema = StructType.fromJson(active_commits[max(active_commits)]["schema"])
        upserts = {
            commit: metadata
            for commit, metadata in active_commits.items()
            if commit.kind == "upsert"
        }
        df = self._scan(
            [
                metadata
                for commit, metadata in active_commits.items()
                if commit not in upserts
            ],
            schema,
        )
        if upserts:
            updates_df = self._scan(list(upserts.values()), schema)
            df = df.join(updates_df.select(self.key), self.key, "left_anti")
            if len(upserts) > 1:
                row_num = F.row_number().over(
                    Window.partitionBy(self.key).orderBy(F.desc("commit"))
                )
                updates_df = updates_df.withColumn("commit", row_num).filter(
                    "commit = 1"
                )
            df = df.unionByName(updates_df)
        return df.select(*schema.names)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        self._commit("replace", df, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows. For a keyed table, their keys must not already exist."""
        self._commit("append", df, tag)

    def replace_partitions(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.partition_by is None or self.key is not None:
            raise ValueError(
                "replace_partitions needs a partitioned table without a key"
            )
        self._commit("partitions", df, tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert or replace rows by key, writing only ``df``. Expects one row per key."""
        if self.key is None:
            raise ValueError("upsert needs a table with a key")
        self._commit("upsert", df, tag)
        sizes = {
            commit: metadata.get("bytes", 0)
            for commit, metadata in self._live().items()
        }
        upsert_bytes = sum(
            sizes[commit] for commit in sorted(sizes)[1:] if commit.kind == "upsert"
        )
        if upsert_bytes > MAX_UPSERT_SHARE * (sum(sizes.values()) - upsert_bytes):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single commit so reads no longer need to merge upserts."""
        self._write("replace", self.read(), self.commits()[-1].tag)

    def superseded(self) -> list[str]:
        """List commit directories that new readers do not need and a retention policy may expire."""
        active_commits = self._live()
        referenced = {
            commit.number
            for commit, metadata in active_commits.items()
            if metadata["folders"]
        }
        latest_number = max(active_commits).number if active_commits else 0
        stale = (
            n
            for n in self._folder_numbers()
            if n < latest_number and n not in referenced
        )
        return [str(self.folder / f"commit={number}") for number in sorted(stale)]

    def _commit(self, kind: str, df: DataFrame, tag: str | None) -> None:
        if not self.is_at(tag):
            self._write(kind, df, tag or "-")

    def _write(self, kind: str, df: DataFrame, tag: str) -> None:
        commit = Commit(max(self._folder_numbers(), default=0) + 1, kind, tag)
        target = self.folder / commit.folder
        if self.partition_by is None:
            df.write.parquet(str(target))
            folders = [commit.folder]
        else:
            # Partition paths cannot distinguish null from "", so partition by a copy of the column.
            partition_col = f"{self.partition_by}_folder"
            df.withColumn(partition_col, df[self.partition_by]).write.parquet(
                str(target), partitionBy=partition_col
            )
            folders = [
                f"{commit.folder}/{name}" for name in target.names() if "=" in name
            ]
        metadata = {
            "schema": df.schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
            "folders": folders,
            "bytes": target.total_size(),
        }
        (self._markers.make_folder() / commit.marker).write_atomically(
            json.dumps(metadata).encode()
        )

    def _note(self, commit: Commit) -> dict:
        if commit not in self._notes:
            self._notes[commit] = json.loads((self._markers / commit.marker).read())
        return dict(self._notes[commit])

    def _folder_numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return [int(number) for prefix, _, number in name_parts if prefix == "commit"]

    def _live(self) -> dict[Commit, dict]:
        """Return commit metadata from the last replace onward, excluding superseded partitions."""
        active_commits, replaced = {}, set()
        for commit in reversed(self.commits()):
            metadata = active_commits[commit] = self._note(commit)
            partitions = {
                folder.partition("/")[2]: folder for folder in metadata["folders"]
            }
            metadata["folders"] = [
                partitions[name] for name in partitions if name not in replaced
            ]
            if commit.kind == "replace":
                break
            if commit.kind == "partitions":
                replaced.update(partitions)
        return active_commits

    def _scan(self, commit_metadata: list[dict], schema: StructType) -> DataFrame:
        schema = StructType(list(schema)).add("commit", "integer")
        paths = [
            f"{self.folder}/{folder}"
            for metadata in commit_metadata
            for folder in metadata["folders"]
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(*paths).select(*schema.names)


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
