"""Queries over the batch files in the drop folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.entries import distinct_urls
from newsloom.plans.cleaning import quarantine_batches
from newsloom.queries import inputs
from newsloom.sources.batch_folder import measure_files
from newsloom.sources.batch_json import (
    decode_table,
    get_file_status,
    is_batch_name_column,
    filter_records,
    get_rejected_batches,
)
from newsloom.sources.scratch import checkpoint, new_scratch_folder
from newsloom.sources.store import Table
from newsloom.sources.tables import Tables


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all finished batches as typed rows and quarantine unreadable batches."""
    scratch_folder = new_scratch_folder(spark, "batches")
    drop_folder = inputs.restore_drop_folder(Tables(spark, folder), scratch_folder)
    elements = checkpoint(drop_folder.elements(measure_files(drop_folder.files())))
    quarantine_batches(
        get_rejected_batches(elements), Table(spark, scratch_folder / "rejected")
    )
    return filter_records(elements)


def batch_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every file in the drop folder and flag the latest batch."""
    files = Tables(spark, folder).read("batch_files")
    names = files.select("file_name", _is_latest(files).alias("is_latest"))
    return names.join(
        get_file_status(decode_table(files, fields=())), "file_name", "left"
    ).selectExpr(
        "file_name",
        "coalesce(status, 'ignored') AS status",
        "n_records",
        "n_skipped",
        "is_latest",
    )


def seen_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawl's state after a restart: the URLs in the latest finished batch, if any."""
    files = Tables(spark, folder).read("batch_files")
    return distinct_urls(decode_table(files.filter(_is_latest(files))))


def _is_latest(files: DataFrame) -> Column:
    """Match the latest batch's file name as a literal, enabling Parquet predicate pushdown."""
    name = F.col("file_name")
    return name.eqNullSafe(
        files.filter(is_batch_name_column(name)).agg(F.max(name)).first()[0]
    )
