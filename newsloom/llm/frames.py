"""DataFrame helpers for adding columns to inputs of any schema and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from newsloom.operators.skew import join_lookup
from newsloom.sources.files import PathLike
from newsloom.sources.scratch import MeasuredFrame, measure, new_scratch_folder

CHUNK_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(frame: DataFrame, folder: PathLike | None = None) -> DataFrame:
    """Write ``frame`` as Parquet to a new ``folder`` (default: in shared scratch) and read it back.

    Shuffle files are not needed once the table is written, so Spark cleans them up immediately.
    """
    spark = frame.sparkSession
    folder = str(folder or new_scratch_folder(spark, "corpus"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(folder)


def store_with_metrics(frame: DataFrame, *metrics: str) -> MeasuredFrame:
    """Materialize ``frame``, computing its size and the aggregate ``metrics`` in the same pass."""
    return measure(frame, *metrics, store=store)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def split_batch(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks of whole rows with about ``CHUNK_BYTES`` in the first column."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
    bounds = [
        0,
        *np.flatnonzero(np.diff((sizes.cumsum() - sizes) // CHUNK_BYTES)) + 1,
        len(sizes),
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield [column[start:end] for column in columns]


def make_struct_udf(
    func: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Create a struct UDF from ``func``, which maps Arrow arrays to the values of each field."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in split_batch(columns):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(func(*chunk), fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns. It is evaluated once, even if filtered on later."""
    limit_arrow_batch_size(frame.sparkSession)
    expanded = F.inline(F.array(struct))
    return frame.select(
        *_other_columns(frame, frame.select(expanded).columns), expanded
    )


def attach(
    frame: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Mapping[str, Column],
    spread_by: str = "doc_id",
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``lookup`` onto ``frame``.

    ``keys`` maps each join key in the lookup to an expression over ``frame``. The lookup must have
    one row per key. It is broadcast only if its measured size is small; otherwise hot keys are
    salted by ``spread_by``.
    """
    if not isinstance(lookup, MeasuredFrame):
        lookup = store_with_metrics(lookup)
    wrapped = frame.select(
        F.struct("*").alias("row"), *(keys[name].alias(name) for name in keys)
    )
    joined = join_lookup(wrapped, lookup, list(keys), [f"row.{spread_by}"], how)
    new_cols = [name for name in joined.columns if name not in ("row", *keys)]
    return joined.select(
        *(f"row.{name}" for name in _other_columns(frame, new_cols)), *new_cols
    )


def temp_column_name(frame: DataFrame) -> str:
    """Return a temporary column name that cannot collide with a column of ``frame``."""
    return "_" * (1 + max(map(len, frame.columns)))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _other_columns(frame: DataFrame, excluded: Sequence[str]) -> list[str]:
    remaining_cols = (name for name in frame.columns if name.lower() not in excluded)
    return [f"`{name.replace('`', '``')}`" for name in remaining_cols]
