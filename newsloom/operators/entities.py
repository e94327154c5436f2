"""Named entity recognition on sentences with ``article_id``, ``sent`` and a ``forms`` array.

Without a model, a word is a name if it is nearly always capitalised in the corpus, including at
least once mid-sentence. This distinguishes names from ordinary words at the start of a sentence
and avoids false positives from all-caps headlines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import checkpoint

MIN_CAPITALISED_SHARE = 0.9

# Called once per task to load a model that maps tokenised sentences to one tag per token.
TaggerLoader = Callable[[], Callable[[list[list[str]]], Sequence[Sequence]]]

IS_CAPITALISED = r"form RLIKE r'^[\p{Lu}\p{Lt}][\p{L}\p{M}_]*$'"
IS_NAME = f"avg(int({IS_CAPITALISED})) >= {MIN_CAPITALISED_SHARE} AND any(pos > 0 AND {IS_CAPITALISED})"

_SENTENCE_KEY = ["article_id", "sent"]


def apply_tagger(load_tagger: TaggerLoader, tag_type: str) -> Column:
    """Tag the ``forms`` column using a caller-supplied model."""
    return_type = DataType.fromDDL(f"array<{tag_type}>")

    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = load_tagger()
        for sentences in batches:
            tags = pa.array(tagger(sentences.to_pylist()), to_arrow_type(return_type))
            if tags.value_lengths() != sentences.value_lengths():
                raise ValueError(
                    "the tagger must return one tag for each form of each sentence"
                )
            yield tags

    return F.arrow_udf(tag_batches, return_type)("forms")


def entity_type_sql(name: str, n_syllables: str) -> str:
    """Build SQL that infers entity type from case and length, using Vietnamese name heuristics."""
    return f"""CASE
        WHEN {name} = upper({name}) OR {n_syllables} > 3 THEN 'ORG'
        WHEN {n_syllables} = 3 THEN 'PER' WHEN {n_syllables} = 2 THEN 'LOC' ELSE 'MISC' END"""


def find_mentions(
    sentences: DataFrame, load_tagger: TaggerLoader | None = None
) -> DataFrame:
    """Return one row per ``mention``, with its start ``pos``, ``n_tokens`` and ``entity_type``.

    A custom tagger must emit BIO tags, such as ``B-PER``, ``I-PER`` and ``O``.
    """
    if load_tagger is None:
        tokens = checkpoint(sentences).selectExpr(
            *_SENTENCE_KEY, "posexplode(forms) AS (pos, form)"
        )
        tokens = tokens.withColumn("word", F.lower("form"))
        stats = tokens.groupBy("word").agg(
            F.expr(f"{IS_NAME} AS is_name"), F.count("*").alias("n")
        )
        capitalised = tokens.where(IS_CAPITALISED)
        names = stats.where("is_name")
        name_tokens = join_lookup(
            capitalised, names, ["word"], ["article_id"], "left_semi", key_size="n"
        )
        name_tokens = name_tokens.withColumn("tag", F.lit("I"))
    else:
        tagged = sentences.withColumn("tags", apply_tagger(load_tagger, "string"))
        name_tokens = tagged.selectExpr(
            "*", "posexplode(arrays_zip(forms, tags)) AS (pos, token)"
        )
        name_tokens = name_tokens.selectExpr(
            *_SENTENCE_KEY, "pos", "token.forms AS form", "token.tags AS tag"
        )
        name_tokens = name_tokens.where("tag != 'O'")

    window = Window.partitionBy(*_SENTENCE_KEY).orderBy("pos")
    continuation = F.lag(
        F.expr("struct(pos + 1 AS pos, 'I' || substr(tag, 2) AS tag)")
    ).over(window)
    flagged = name_tokens.withColumn("goes_on", continuation == F.struct("pos", "tag"))
    with_start = flagged.withColumn(
        "start", F.expr("max(if(goes_on, NULL, pos))").over(window)
    )
    mentions = with_start.groupBy(*_SENTENCE_KEY, "start").agg(
        F.expr("int(count(1)) AS n_tokens"),
        F.expr(
            "array_join(sort_array(collect_list(struct(pos, form))).form, ' ') AS mention"
        ),
        F.expr("min(nullif(substr(tag, 3), '')) AS kind"),
    )
    entity_type = (
        f"coalesce(kind, {entity_type_sql('mention', 'n_tokens')}) AS entity_type"
    )
    return mentions.selectExpr(
        *_SENTENCE_KEY, "start AS pos", "n_tokens", "mention", entity_type
    )


def build_name_index(mentions: DataFrame) -> DataFrame:
    """Count mentions and distinct articles per lower-cased ``name``."""
    return mentions.groupBy(F.lower("mention").alias("name")).agg(
        F.expr("count(1) AS n_mentions"),
        F.expr("count(DISTINCT article_id) AS n_articles"),
    )
