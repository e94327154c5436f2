"""Start streaming queries that commit their micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources.store import Table

CommitCallback = Callable[[DataFrame, str], None]


def start_stream(
    stream_df: DataFrame,
    output: Table,
    commit_batch: CommitCallback,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``commit_batch(batch_df, tag)`` for each micro-batch.

    On restart, Spark replays the incomplete micro-batch with the same tag, and any table whose
    latest commit has that tag skips it, giving exactly-once semantics. The checkpoint is stored
    inside ``output`` so the two cannot be separated by accident. With a ``trigger_interval`` such
    as ``"1 minute"`` the query keeps running; otherwise it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: commit_batch(batch_df, f"micro-batch-{batch_id}")
        )
        .outputMode(mode)
        .option("checkpointLocation", str(output.folder / "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
