"""Article table maintenance: export, upsert by URL and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.pages import LACKS_BODY, get_bodies_for_urls
from newsloom.operators.skew import first_per_key, join_lookup, prefilter_by_keys
from newsloom.sources.batch_folder import BatchFolder, partition_by_batch
from newsloom.sources.batch_json import (
    ARTICLE_COLUMNS,
    BATCH_ID,
    BATCH_SUFFIX,
    encode_record,
)
from newsloom.sources.files import PathLike
from newsloom.sources.scratch import checkpoint, measure
from newsloom.sources.store import Table


def open_archive(articles: DataFrame, folder: PathLike) -> Table:
    """Open the article table in ``folder``, creating it from ``articles`` if it does not exist."""
    archive = Table(articles.sparkSession, folder, key="article_id")
    if not archive.exists():
        archive.replace(articles)
    return archive


def export_batches(articles: DataFrame, folder: BatchFolder) -> None:
    """Publish one batch per ``batch_id``, overwriting only those batches."""
    file_name = F.concat("batch_id", F.lit(BATCH_SUFFIX)).alias("file_name")
    folder.publish(
        partition_by_batch(articles.select(file_name, encode_record().alias("json")))
    )


def init_url_table(articles: DataFrame, url_table: Table) -> None:
    """Create ``url_table`` with the latest stored version of each URL, unless it already exists."""
    if not url_table.exists():
        versions = articles.filter("url IS NOT NULL")
        latest = first_per_key(versions, ["url"], [F.desc("batch_id"), "article_id"])
        lineage_columns = ("int(NULL) AS record_pos", "'kept' AS action")
        url_table.replace(
            latest.selectExpr("batch_id", *ARTICLE_COLUMNS, *lineage_columns)
        )


def upsert_records(records: DataFrame, url_table: Table, null_url_table: Table) -> None:
    """Upsert batch records into ``url_table``, keyed by URL, keeping the latest version of each.

    Later batches take precedence. Within a batch, a record overrides a stored article, and an
    earlier record overrides a later one. The upsert is therefore idempotent and independent of
    file order. ``action`` indicates whether a URL was kept, updated or inserted. Records without a
    URL are appended to ``null_url_table``.
    """
    records = checkpoint(records)
    null_url_rows = records.filter("url IS NULL")
    if null_url_table.exists():
        null_url_rows = null_url_rows.join(
            null_url_table.read(), ["file_name", "record_pos"], "left_anti"
        )
    null_url_table.append(null_url_rows)

    versions = records.filter("url IS NOT NULL").selectExpr(
        BATCH_ID, *ARTICLE_COLUMNS, "record_pos"
    )
    latest = measure(
        first_per_key(versions, ["url"], [F.desc("batch_id"), "record_pos"])
    )
    existing = url_table.read().selectExpr(
        "url", "struct(batch_id, record_pos, action) AS old"
    )
    changes = latest.frame.join(
        prefilter_by_keys(existing, latest, "url"), "url", "left"
    ).filter(
        """old IS NULL OR batch_id > old.batch_id
           OR batch_id = old.batch_id AND (old.record_pos IS NULL OR record_pos < old.record_pos)"""
    )
    action = "if(old.action IN ('kept', 'updated'), 'updated', 'inserted') AS action"
    url_table.upsert(changes.selectExpr(*versions.columns, action))


def backfill_bodies(archive: Table, fetches: DataFrame) -> DataFrame:
    """Backfill missing article bodies from pages that have since been fetched.

    ``archive`` is keyed by ``article_id``, and only the changed rows are written. Returns every
    article that was missing a body, with ``refilled`` indicating whether one was found.
    """
    missing_body = measure(archive.read().filter(LACKS_BODY))
    bodies = get_bodies_for_urls(missing_body, fetches).filter("body != ''")
    joined = join_lookup(
        missing_body.frame, bodies, ["url"], spread_by=["article_id"], how="left"
    )
    backfilled = joined.withColumns(
        {
            "text": F.coalesce("body", "text"),
            "refilled": F.isnotnull("body"),
            "is_changed": F.expr("body IS NOT NULL AND NOT body <=> text"),
        }
    )
    archive.upsert(backfilled.filter("is_changed").select(missing_body.frame.columns))
    return backfilled.select(*missing_body.frame.columns, "refilled")
