"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes a SparkSession, the previous stage's output, and the directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input columns. Empty input
produces empty output; see the individual operators for other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import queries
from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.frames import store
from newsloom.llm.mixing import assign_cyclic_weights, mix_sources
from newsloom.llm.quality import QualityClassifier
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.llm.stages import hash_file_metadata, run_stages
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.session import build_session
from newsloom.sources.files import PathLike

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    labels = queries.read_training_labels(spark, sf_dir, "quality")
    return QualityClassifier.fit(docs, labels).keep_good(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of near duplicates."""
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars`` and drop emptied documents."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    filtered = deduped.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(
        F.when(is_unchanged, F.col("row")).otherwise(row).alias("row")
    ).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights, adding each copy's ``epoch``."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", dedup_near_copies),
    ("substring_dedup", dedup_substrings),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out: PathLike
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in ``out`` and return the outputs by stage name.

    A rerun resumes after the last completed stage, or restarts if an input file has changed.
    """
    version = hash_file_metadata(spark, [f"{sf_dir}/{name}.parquet" for name in INPUTS])
    return run_stages(
        STAGES, queries.read_table(spark, sf_dir, "documents"), sf_dir, out, version
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help=f"folder of {', '.join(INPUTS)}"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the results of the stages"
    )
    options = parser.parse_args()
    for name, docs in run_with_checkpoints(
        build_session(), options.tables, options.out
    ).items():
        print(f"{name}: {docs.count()} rows")


if __name__ == "__main__":
    main()
