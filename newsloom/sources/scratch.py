"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so losing an executor loses no result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from newsloom.sources.files import Location

_ROW_OVERHEAD = 32


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return Location(sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique directory path under the scratch root."""
    return get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def write_and_read(frame: DataFrame) -> DataFrame:
    """Checkpoint iterative state through Parquet so Spark gets accurate size statistics.

    A regular checkpoint retains Spark's size estimate. Each join multiplies these estimates,
    and after a few iterations they have so many digits that query planning stalls.
    """
    path = str(new_scratch_folder(frame.sparkSession, "state"))
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count, estimated memory size and observed metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    totals: dict


def measure(
    frame: DataFrame,
    *agg_exprs: str,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> MeasuredFrame:
    """Checkpoint ``frame``, computing its size and ``agg_exprs`` in the same pass."""
    size_exprs = [
        _size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    ]
    agg_exprs += (
        "count(1) AS n_rows",
        f"sum({_ROW_OVERHEAD}L + {' + '.join(size_exprs)}) AS n_bytes",
    )
    observation = Observation()
    stored_df = store(frame.observe(observation, *map(F.expr, agg_exprs)))
    metrics = observation.get
    return MeasuredFrame(stored_df, metrics["n_rows"], metrics["n_bytes"] or 0, metrics)


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_size = _size_sql("item", data_type.elementType)
        if "item" not in item_size:
            return f"8 + ({item_size}) * coalesce(bigint(array_size({expr})), 0)"
        return f"8 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    return "8"
