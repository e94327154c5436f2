"""Cleaning jobs that add ``processed_text`` to batches or the article table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.cleaning import TextCleaner
from newsloom.operators.entries import ENTRY_LIMIT
from newsloom.plans.crawl import crawl
from newsloom.sources.batch_folder import (
    OUTCOMES,
    BatchFolder,
    partition_by_batch,
    measure_files,
)
from newsloom.sources.batch_json import (
    ARTICLE_FIELDS,
    CLEANING_FIELDS,
    IS_PROBLEM,
    encode_record,
    filter_records,
)
from newsloom.sources.scratch import MeasuredFrame
from newsloom.sources.store import Table, empty_frame

RECORD_KEY = ["file_name", "record_pos"]

_SMALL_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 64

log = logging.getLogger(__name__)


class BatchError(Exception):
    """Raised when the batch to clean is missing or is not a JSON array."""


def clean_one_batch(
    drop_folder: BatchFolder,
    processed: BatchFolder,
    cleaner: TextCleaner,
    name: str | None = None,
) -> str:
    """Clean the named batch, by default the latest, and return its name. Reruns overwrite it."""
    name = name or drop_folder.latest()
    if name is None or not drop_folder.holds(name):
        raise BatchError(f"{drop_folder.folder} holds no {name or 'finished batch'}")
    if (
        reason := _clean_and_publish(
            drop_folder, drop_folder.files([name]), processed, cleaner
        )
        .first()
        .reason
    ):
        raise BatchError(f"{name} is not a JSON array: {reason}")
    return name


def clean_backlog(
    drop_folder: BatchFolder,
    processed: BatchFolder,
    cleaner: TextCleaner,
    quarantine: Table,
) -> DataFrame:
    """Clean every finished batch not yet in ``processed``, and return each one's ``file_name``.

    Unreadable files are recorded in ``quarantine`` with the reason. The next run retries them, in
    case they have been repaired. Every file is read and decoded once.
    """
    outcomes = _clean_and_publish(
        drop_folder,
        _filter_pending_files(drop_folder.files(), processed),
        processed,
        cleaner,
    )
    quarantine_batches(outcomes.filter("reason IS NOT NULL"), quarantine)
    return outcomes.filter("reason IS NULL").select("file_name")


def quarantine_batches(rejected: DataFrame, quarantine: Table) -> None:
    """Overwrite ``quarantine`` with the ``rejected`` batches' ``file_name`` and ``reason``."""
    quarantine.replace(rejected)
    if count := rejected.count():
        log.warning("%d batches were rejected; see %s", count, quarantine.folder)


def crawl_and_clean(
    feeds: DataFrame,
    payloads: DataFrame,
    fetches: DataFrame,
    drop_folder: BatchFolder,
    processed: BatchFolder,
    cleaner: TextCleaner,
    limit: int | None = ENTRY_LIMIT,
    tolerant: bool = False,
) -> None:
    """Crawl the new runs, then clean every crawled batch that is not processed yet.

    The stages share data only through ``drop_folder``, so a restart cleans a published batch
    without crawling it again.
    """
    crawl(feeds, payloads, fetches, drop_folder, limit, tolerant)
    _clean_and_publish(
        drop_folder,
        _filter_pending_files(drop_folder.published(), processed),
        processed,
        cleaner,
    )


def read_processed(processed: BatchFolder) -> DataFrame:
    """Read all records in a processed folder, each with its ``record_pos`` in the source batch."""
    files = measure_files(processed.published())
    return filter_records(processed.elements(files, ARTICLE_FIELDS + CLEANING_FIELDS))


def clean_table(articles: DataFrame, processed: Table, cleaner: TextCleaner) -> None:
    """Write ``articles`` with ``processed_text``, overwriting only the affected partitions.

    ``processed`` is partitioned by ``batch_id``.
    """
    processed.replace_partitions(cleaner.apply(articles).hint("rebalance", "batch_id"))


def clean_elements(
    drop_folder: BatchFolder,
    files: MeasuredFrame,
    cleaner: TextCleaner,
    keep_members: bool = False,
) -> DataFrame:
    """Return the records of ``files`` with ``processed_text``, partitioned by batch and sorted.

    Marker rows for whole files and skipped elements are retained. Each file is cleaned by the task
    that reads it, unless one file is large enough to cause a straggler. In that case the records
    are repartitioned in chunks for cleaning and then regrouped by batch.
    """
    elements = drop_folder.elements(files, keep_members=keep_members)
    n_tasks = drop_folder.tasks_for(files)
    if files.totals["largest"] > max(
        1.5 * files.totals["total"] / n_tasks, _SMALL_FILE_BYTES
    ):
        chunk_id = F.expr(f"record_pos DIV {_RECORDS_PER_CHUNK}")
        chunked = elements.repartition(n_tasks, "file_name", chunk_id)
        return partition_by_batch(
            cleaner.apply(chunked, RECORD_KEY)
        ).sortWithinPartitions(RECORD_KEY)
    return cleaner.apply(elements, RECORD_KEY).sortWithinPartitions(RECORD_KEY)


def _filter_pending_files(files: DataFrame, processed: BatchFolder) -> DataFrame:
    if not processed.folder.exists():
        return files
    return files.join(processed.published(), "file_name", "left_anti")


def _clean_and_publish(
    drop_folder: BatchFolder,
    files: DataFrame,
    processed: BatchFolder,
    cleaner: TextCleaner,
) -> DataFrame:
    """Clean and publish readable batches; return every ``file_name`` and any failure ``reason``."""
    if not (files := measure_files(files)).rows:
        return empty_frame(drop_folder.spark, OUTCOMES)
    cleaned = clean_elements(drop_folder, files, cleaner, keep_members=True)
    encoded = F.when(
        F.col("kind") == "record", encode_record(CLEANING_FIELDS, members="members")
    )
    reason = F.expr(f"if({IS_PROBLEM}, kind, NULL) AS reason")
    return processed.publish(cleaned.select(*RECORD_KEY, encoded.alias("json"), reason))
