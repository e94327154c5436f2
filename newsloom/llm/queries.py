"""Predefined corpus queries, each applying one operator to a full table in an input folder.

The folder holds ``documents`` (``doc_id``, ``text``, ``source``), ``pages`` (``page_id``, ``url``,
``html``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``) as ``<name>.parquet``. Text outputs are generally returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import mixing, quality, toxicity
from newsloom.llm.capture_index import build_capture_index
from newsloom.llm.decontamination import with_benchmark_hits
from newsloom.llm.frames import text_or_empty
from newsloom.llm.perplexity import with_perplexity
from newsloom.llm.pitman_yor import train_language_model
from newsloom.llm.simhash import near_duplicate_groups
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.llm.warc import read_archives, write_archives
from newsloom.llm.wrappers import induce_wrappers, with_main_text
from newsloom.sources.scratch import new_scratch_folder

FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` labels, excluding held-out fold 0."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(0))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the rest."""
    deduped = remove_repeated_passages(_texts(spark, folder))
    kept_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " ")).alias(
        "kept"
    )
    n_kept = (
        "octet_length(kept) - octet_length(replace(kept, ' ')) + if(kept = '', 0, 1)"
    )
    return deduped.select("doc_id", "n_removed", kept_text).selectExpr(
        "doc_id",
        f"n_removed + {n_kept} AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, holding out fold 1 from training."""
    docs = _texts(spark, folder)
    model = train_language_model(docs.filter(~_is_held_out(1)))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    scored = with_perplexity(docs, model)
    return scored.select(
        "doc_id", _is_held_out(1), *count_cols, "base_score", "score", "perplexity"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, holding out fold 0 from training."""
    docs = _texts(spark, folder)
    model = quality.QualityClassifier.fit(
        docs, read_training_labels(spark, folder, "quality")
    )
    return _predictions(model.score(docs), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out fold 0 from training."""
    docs = _texts(spark, folder)
    model = toxicity.ToxicityClassifier.fit(
        docs, read_training_labels(spark, folder, "toxic")
    )
    return _predictions(model.score(docs), toxicity.THRESHOLD)


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the merged capture index."""
    archives = write_archives(
        _read_pages(spark, folder), new_scratch_folder(spark, "warc")
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    index = build_capture_index(read_archives(archives))
    return index.select(*record_cols, "url_key", "timestamp", "part", "line")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams and summarise the matched items."""
    hits = with_benchmark_hits(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return hits.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS bigint) AS n_hit",
        "CAST(size(items) AS bigint) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, folder))
    fingerprint_hex = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", fingerprint_hex, "component_id")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using the wrapper induced from its host's pages."""
    pages = _read_pages(spark, folder)
    extracted = with_main_text(pages, induce_wrappers(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5x the corpus size, capped at two epochs."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    copy_counts = mixing.with_copy_counts(
        doc_sizes, mixing.plan_mix(doc_sizes, weights, MIX_BUDGET, MAX_EPOCHS)
    )
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pages").select("page_id", "url", "html")


def _is_held_out(fold: int) -> Column:
    """Return whether a row is in ``fold``. Rows with a null ``doc_id`` belong to no fold."""
    row_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return row_fold.eqNullSafe(fold).alias("held_out")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(0), "score", predicted)
