import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.operators import components, skew
from newsloom.operators.components import connected_components
from newsloom.sources.scratch import measure
from tests.support import collect_rows, crash_at_call

# A third of the rows share the key "hot".
SKEWED_ROWS = [
    (row_id, "hot" if row_id % 3 == 0 else f"k{row_id % 40}") for row_id in range(300)
]
SKEWED_ROWS += [(300, None), (301, None)]


def test_hot_key_is_spread_across_partitions(spark, frame, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(1000).selectExpr("id", "id DIV 1000 AS key")
    lookup_df = session.range(1).selectExpr("id AS key", "1000 AS n")
    for key_size_col in (None, "n"):
        joined_df = skew.join_lookup(
            skewed_df, lookup_df, ["key"], ["id"], key_size=key_size_col
        )
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
        assert partition_sizes.total() == 1000 and max(partition_sizes.values()) < 450


def test_derived_lookup_is_measured_only_if_source_exceeds_broadcast_threshold(
    frame, monkeypatch
):
    source = measure(frame("id int, key string", SKEWED_ROWS))
    counts_df = source.frame.groupBy("key").count()
    estimated = skew.estimate_lookup_size(source, counts_df)
    assert estimated.frame is counts_df and estimated.bytes == source.bytes

    monkeypatch.setattr(skew, "BROADCAST_BYTES", source.bytes - 1)
    measured = skew.estimate_lookup_size(source, counts_df)
    assert (
        measured.rows == len({key for _, key in SKEWED_ROWS})
        and measured.bytes < source.bytes
    )
    assert collect_rows(measured.frame) == collect_rows(counts_df)


def test_array_size_estimate_depends_on_elements(frame):
    def measure_bytes(element_type, value):
        return measure(frame(f"value array<{element_type}>", [(value,)])).bytes

    assert measure_bytes("float", [0.5] * 100) - measure_bytes("float", None) == 800
    assert (
        measure_bytes("array<int>", [[1, 2], None]) - measure_bytes("array<int>", [])
        == 32
    )
    assert measure_bytes("string", ["abc", None]) - measure_bytes("string", []) == 19


@pytest.mark.parametrize("limit", [3, 150])
def test_top_per_group(spark, limit):
    df = spark.range(1000).selectExpr("id", "id < 2 AS key")
    top_df = skew.top_per_group(df, ["key"], ["id"], limit)
    assert collect_rows(top_df, "id", "rank") == [
        (0, 1),
        (1, 2),
        *((n + 2, n + 1) for n in range(limit)),
    ]


def test_long_chain_converges_in_few_contractions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 200)
    crash_at_call(monkeypatch, components, "join_both_ends", 10)
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_rows(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(20_001,)]
