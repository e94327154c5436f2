"""Apply one corpus operator to a Parquet table and write the results to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import decontamination, simhash, substrings
from newsloom.llm.capture_index import get_capture_history, build_capture_index
from newsloom.llm.compression import MAX_ROWS_PER_LABEL
from newsloom.llm.frames import store
from newsloom.llm.merkle import with_fingerprints
from newsloom.llm.mixing import mix_sources
from newsloom.llm.perplexity import with_perplexity
from newsloom.llm.pitman_yor import LanguageModel, Sampling, train_language_model
from newsloom.llm.quality import QualityClassifier
from newsloom.llm.toxicity import ToxicityClassifier
from newsloom.llm.warc import read_archives, with_payloads, write_archives
from newsloom.llm.wrappers import induce_wrappers, with_main_text
from newsloom.session import build_session

_CLASSIFIERS = {"quality": QualityClassifier, "toxicity": ToxicityClassifier}
# Each command's options come from its function signature. These options are loaded as DataFrames.
_TABLES = {
    "docs": "table of doc_id and text",
    "pages": "table of page_id, url and html",
    "index": "table that the command archive wrote",
    "labels": "table of doc_id and label; 1 is good or toxic, and 0 is not",
    "benchmark": "table of item_id and text",
    "weights": "table of source and weight",
}
_HELP = _TABLES | {
    "archives": "folder for the WARC files",
    "url": "any spelling of the address",
    "kind": "what the labels mark",
    "model": "where the model is kept",
    "max_rows_per_label": "bound of the training sample",
    "burn_in": "Gibbs sweeps that are thrown away",
    "samples": "Gibbs sweeps that are averaged",
    "shingle_words": "words per shingle",
    "max_distance": "bits in which near duplicates may differ",
    "window": "words per passage",
    "budget": "size of the mix, in corpora",
    "max_epochs": "how often a source may be repeated",
}


def archive(pages: DataFrame, archives: str) -> DataFrame:
    """Write pages to WARC files and build their sorted capture index."""
    return build_capture_index(read_archives(write_archives(pages, archives)))


def history(index: DataFrame, url: str) -> DataFrame:
    """Fetch every archived version of one page."""
    return with_payloads(get_capture_history(index, url), index)


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page as a document."""
    extracted = with_main_text(pages, induce_wrappers(pages))
    return extracted.drop("html", "doc_id").withColumnRenamed("page_id", "doc_id")


def fingerprint(docs: DataFrame) -> DataFrame:
    """Compute each document's Merkle tree and root hash, and drop its text."""
    return with_fingerprints(docs).drop("text")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    kind: str,
    model: str,
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
) -> None:
    """Train a quality or toxicity classifier on labelled documents and save the model."""
    _CLASSIFIERS[kind].fit(docs, labels, max_rows_per_label).save(model)


def classify(docs: DataFrame, kind: str, model: str) -> DataFrame:
    """Score documents with a saved classifier."""
    return _CLASSIFIERS[kind].load(model).score(docs)


def train_language(
    docs: DataFrame,
    model: str,
    burn_in: int = Sampling.burn_in,
    samples: int = Sampling.samples,
) -> None:
    """Train a language model on documents and save it to a new directory."""
    train_language_model(docs, Sampling(burn_in=burn_in, samples=samples)).save(model)


def perplexity(docs: DataFrame, model: str) -> DataFrame:
    """Score documents with a saved language model."""
    return with_perplexity(docs, LanguageModel.load(docs.sparkSession, model))


def drop_copies(
    docs: DataFrame,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words, max_distance)


def cut_repeats(docs: DataFrame, window: int = substrings.WINDOW) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return substrings.remove_repeated_passages(docs, window)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = decontamination.WINDOW
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, benchmark, window)


def mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Upsample or downsample documents to match source weights."""
    return mix_sources(docs, weights, budget, max_epochs)


COMMANDS = (
    archive,
    history,
    extract,
    fingerprint,
    train_classifier,
    classify,
    train_language,
    perplexity,
    drop_copies,
    cut_repeats,
    decontaminate,
    mix,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m newsloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        description = function.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(function=function)
        signature = inspect.signature(function, eval_str=True)
        for parameter in signature.parameters.values():
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=parameter.default,
                type=str if is_required else type(parameter.default),
                choices=_CLASSIFIERS if parameter.name == "kind" else None,
                help=_HELP[parameter.name]
                + ("" if is_required else "; default: %(default)s"),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out", required=True, help="new folder for the result"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    out = options.pop("out", None)
    spark = spark or build_session()
    tables = {
        name: spark.read.parquet(options[name]) for name in options if name in _TABLES
    }
    result = function(**options | tables)
    if out is not None:
        store(result, out)
