"""Skew-resistant joins and rankings for data in which one key holds a large share of the rows.

Each operator measures its input and uses a cheap strategy only below a fixed threshold. Above it,
a distributed strategy returns the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.sources.scratch import MeasuredFrame, checkpoint, measure

BROADCAST_BYTES = 64 << 20
BYTES_PER_TASK = 128 << 20
ROWS_PER_TASK = 500_000
MAX_SCREENED_KEYS = 2_000_000

_HOT_KEYS = 10_000
_SMALL_LIMIT = 100
_SALTS = 256
_STREAM_SALTS = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_size: str | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup`` that has few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted by the hash of ``spread_by``,
    with a salt count proportional to its row count, and only those keys' lookup rows are
    replicated. Finding the hot keys takes a pass over ``df``, unless ``key_size``, a SQL expression
    over the lookup's columns, bounds each key's row count. ``how`` is an inner or any left join.
    """
    on = list(on)
    if not isinstance(lookup, MeasuredFrame):
        lookup = measure(lookup)
    if lookup.bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup.frame), on, how)
    if df.isStreaming:
        # A stream's keys cannot be counted in advance, so every key gets a fixed number of salts.
        left = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(_STREAM_SALTS))
        )
        right = lookup.frame.selectExpr(
            "*", f"explode(sequence(0, {_STREAM_SALTS - 1})) AS _salt"
        )
        return left.join(right, [*on, "_salt"], how).drop("_salt")

    key_hash = F.xxhash64(*on).alias("_key")
    if key_size is None:
        key_counts = df.groupBy(key_hash).count()
    else:
        key_counts = lookup.frame.select(key_hash, F.expr(key_size).alias("count"))
    # A key outside the top _HOT_KEYS holds too small a share of the rows to need salting.
    top_keys = (
        key_counts.filter(f"count > {ROWS_PER_TASK}")
        .orderBy(F.desc("count"))
        .limit(_HOT_KEYS)
    )
    n_salts = F.expr(f"ceil(max(count) / {ROWS_PER_TASK}) AS _ways")
    hot_keys = F.broadcast(checkpoint(top_keys.groupBy("_key").agg(n_salts)))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = frame.select("*", key_hash).join(hot_keys, "_key", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_ways")

    left = add_salt(df, F.pmod(F.xxhash64(*spread_by), F.expr("coalesce(_ways, 1)")))
    right = add_salt(
        lookup.frame, F.expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if lookup.bytes <= n_partitions * BROADCAST_BYTES:
        # Each partition of the lookup fits in memory, so use a shuffle hash join to avoid a sort.
        right = right.hint("shuffle_hash")
    return left.join(right, ["_key", "_salt", *on], how).drop("_key", "_salt")


def estimate_lookup_size(source: MeasuredFrame, lookup: DataFrame) -> MeasuredFrame:
    """Estimate the size of a ``lookup`` derived from ``source`` with neither more nor wider rows.

    If the source is small enough to broadcast, its size is used as an upper bound and no job runs.
    """
    return (
        replace(source, frame=lookup)
        if source.bytes <= BROADCAST_BYTES
        else measure(lookup)
    )


def prefilter_by_keys(
    table: DataFrame, filter_keys: MeasuredFrame, key: str
) -> DataFrame:
    """Prefilter a large ``table`` to a superset of the rows whose ``key`` is in ``filter_keys``.

    A run touches few of the stored rows. If its key hashes are few enough to broadcast, a semi
    join drops the rest of the table at the scan, before any shuffle.
    """
    if filter_keys.rows > MAX_SCREENED_KEYS:
        return table
    hashes = F.broadcast(filter_keys.frame.selectExpr(f"xxhash64({key}) AS _wanted"))
    return table.join(hashes, F.expr(f"xxhash64({key}) = _wanted"), "left_semi")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank``. ``order_by`` must not tie.

    Spark applies the group limit in every task before the shuffle. A large limit times many tasks
    would still overload one reducer, so it is first applied to salted subgroups.
    """

    def take_top_rows(
        frame: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return frame.withColumn("rank", rank).filter(f"rank <= {limit}")

    if limit > _SMALL_LIMIT:
        df = take_top_rows(df, [*keys, F.pmod(F.hash(*df.columns), F.lit(_SALTS))])
    return take_top_rows(df, keys)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, or globally if ``keys`` is empty.

    A large input is range-partitioned and each partition is ranked independently. A group that
    spans partitions is offset by its row count in the preceding ones.
    """
    measured = measure(df)
    n_ranges = math.ceil(
        max(measured.rows / ROWS_PER_TASK, measured.bytes / BYTES_PER_TASK)
    )
    if n_ranges <= 1:
        partitioned = measured.frame if keys else measured.frame.coalesce(1)
        window = Window.partitionBy(*(keys or [F.spark_partition_id()])).orderBy(
            *order_by
        )
        return partitioned.withColumn(
            "rank", F.row_number().over(window).cast("bigint")
        )

    partitioned = measured.frame.repartitionByRange(n_ranges, *keys, *order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    subgroup = F.struct("_range", *keys).alias("_piece")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = partitioned.groupBy("_range", *keys).count()
    # Only a range's first group can start in an earlier one, so this has at most one row per range.
    offsets = counts.select(
        subgroup, F.sum("count").over(preceding).alias("_offset")
    ).dropna()
    joined = partitioned.select("*", subgroup).join(
        F.broadcast(offsets), "_piece", "left"
    )
    local_rank = F.row_number().over(Window.partitionBy("_piece").orderBy(*order_by))
    return joined.select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + local_rank).alias("rank")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first. Tasks shuffle one row per key."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
