"""Streaming job that cleans batch files as they arrive in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.cleaning import TextCleaner
from newsloom.plans.cleaning import clean_elements
from newsloom.sources.batch_folder import BatchFolder, measure_files
from newsloom.sources.batch_json import IS_PROBLEM, filter_records, get_rejected_batches
from newsloom.sources.scratch import measure
from newsloom.sources.store import Table
from newsloom.streaming.crawl import ARTICLE_SCHEMA
from newsloom.streaming.runner import start_stream

FILES_PER_BATCH = 10_000
PROCESSED_SCHEMA = (
    f"file_name string, record_pos int, {ARTICLE_SCHEMA}, processed_text string"
)


def start_cleaning_stream(
    drop_folder: BatchFolder,
    processed: Table,
    quarantine: Table,
    cleaner: TextCleaner,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each completed batch's cleaned records to ``processed``, exactly once.

    Files that are not a JSON array are recorded in ``quarantine`` with the reason. Each file is
    opened once, on arrival. Spark's file source skips empty files, so they are quarantined at
    startup.
    """

    def quarantine_files(rejected_df: DataFrame) -> None:
        if quarantine.exists():
            rejected_df = rejected_df.join(quarantine.read(), "file_name", "left_anti")
        quarantine.append(rejected_df)

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        # Spark plans a task for every few files, although only their names are read here.
        file_names = batch_df.coalesce(
            drop_folder.spark.sparkContext.defaultParallelism
        )
        elements = clean_elements(
            drop_folder, measure_files(drop_folder.files(file_names)), cleaner
        )
        cleaned = measure(elements, f"count_if({IS_PROBLEM}) AS n_rejected")
        if cleaned.totals["n_rejected"]:
            quarantine_files(get_rejected_batches(cleaned.frame))
        processed.append(filter_records(cleaned.frame), tag)

    quarantine_files(
        drop_folder.files()
        .filter("size = 0")
        .selectExpr("file_name", "'unreadable' AS reason")
    )
    return start_stream(
        drop_folder.arrivals(files_per_batch), processed, commit_batch, trigger_interval
    )
