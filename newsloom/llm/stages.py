"""Run a checkpointed pipeline of corpus stages, so an interrupted run loses at most one stage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.frames import store
from newsloom.sources.files import Location, PathLike

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def hash_file_metadata(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths`` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest).first()[0]


def run_stages(
    stages: Sequence[Stage],
    docs: DataFrame,
    tables_dir: str,
    output_dir: PathLike,
    version: str,
) -> dict[str, DataFrame]:
    """Run the stages in order and return their results by name.

    ``version`` identifies the current state of ``docs`` and ``tables_dir``. Each stage writes a new
    Parquet folder under ``output_dir``, then a ``<name>.json`` marker recording that folder and the
    input version. A stage is skipped if its input version is unchanged. Stale and partial outputs
    are not cleaned up. Use a new ``output_dir`` after changing a stage's code.
    """
    spark = docs.sparkSession
    output_dir = Location(output_dir)
    results = {}
    for name, stage in stages:
        marker = output_dir / f"{name}.json"
        checkpoint = json.loads(marker.read()) if marker.exists() else {}
        if checkpoint.get("made_from") != version:
            checkpoint = {"made_from": version, "folder": f"{name}-{uuid.uuid4().hex}"}
            store(stage(spark, docs, tables_dir), output_dir / checkpoint["folder"])
            marker.write_atomically(json.dumps(checkpoint).encode())
        docs = results[name] = spark.read.parquet(
            str(output_dir / checkpoint["folder"])
        )
        version = checkpoint["folder"]
    return results
