"""Part-of-speech tags, named entities and dependency heads for segmented sentences.

Annotations come from a trained tagger if the caller provides one. Otherwise they are induced from
the corpus: words are clustered by the frequent words to their left and right, which is what
distinguishes nouns, verbs and particles. Induced classes have numeric IDs, not grammatical labels.

Sentences from many articles are batched into a *pack*: a single dictionary-encoded row that stores
each distinct form once and the sentences as integer codes. Spark classifies and joins only the
distinct forms, and expands to one row per word only in the output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.blocks import Batches
from newsloom.operators.entities import (
    IS_CAPITALISED,
    MIN_CAPITALISED_SHARE,
    TaggerLoader,
    entity_type_sql,
    apply_tagger,
)
from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import MeasuredFrame, checkpoint, measure

N_CLASSES = 12
N_CONTEXT_WORDS = 48
MIN_OCCURRENCES = 10
FUNCTION_WORD_SHARE = 0.2
PACK_BYTES = 8 << 20

_N_SYLLABLES = "size(split(form, '_'))"
_SENTENCE_KEY = ["article_id", "sent"]
_TAG_TYPE = "struct<pos_tag: string, entity: string, head: int, relation: string>"


def annotate(
    sentences: DataFrame, load_tagger: TaggerLoader | None = None
) -> DataFrame:
    """Return a row per word in ``forms`` with ``pos_tag``, ``entity``, ``head`` and ``relation``.

    ``index`` is the word's 1-based position in its sentence, and the root has ``head`` 0. A tagger
    returns a tuple of the four values per form. Induced tags are ``PUNCT``, ``NUM``, ``SYM``,
    ``NAME``, or a class ID prefixed with ``F`` for function words and ``C`` for content words.
    """
    if load_tagger is not None:
        tagged = sentences.withColumn("tags", apply_tagger(load_tagger, _TAG_TYPE))
        words = tagged.selectExpr(
            *_SENTENCE_KEY, "posexplode(arrays_zip(forms, tags)) AS (pos, word)"
        )
        return words.selectExpr(
            *_SENTENCE_KEY, "pos + 1 AS index", "word.forms AS form", "word.tags.*"
        )

    sentences = measure(sentences, "count_if(sent = 0) AS n_texts")
    key_fields = [
        f"{name} {dtype}"
        for name, dtype in sentences.frame.select(_SENTENCE_KEY).dtypes
    ]
    packs = _pack_sentences(sentences)
    tags = _infer_word_tags(packs, sentences.totals["n_texts"])
    forms = packs.selectExpr("pack AS owner", "posexplode(forms) AS (code, form)")
    words = forms.withColumn("word", F.lower("form"))
    tagged = join_lookup(
        words, tags, ["word"], ["owner"], key_size="n_packs"
    ).selectExpr(
        "owner",
        "code",
        "form",
        f"if(is_name AND {IS_CAPITALISED}, 'NAME', pos_tag) AS pos_tag",
        f"if(is_name, {entity_type_sql('form', _N_SYLLABLES)}, NULL) AS kind",
    )
    grouped_packs = packs.drop("forms", "words", "capitalised").groupBy("pack")
    word_fields = "index int, form string, pos_tag string, entity string, head int, relation string"
    cogrouped = grouped_packs.cogroup(tagged.groupBy("owner"))
    return cogrouped.applyInArrow(
        lambda pack, pack_forms: _with_dependency_heads(pack, pack_forms),
        ", ".join([*key_fields, word_fields]),
    )


def _pack_sentences(sentences: MeasuredFrame) -> DataFrame:
    """Batch sentences into one row per ``pack``, keeping each article's sentences together.

    ``article_id``, ``sent`` and ``lengths`` have one element per sentence, ``codes`` one per
    word, and ``forms``, ``words`` and ``capitalised`` one per code.
    """

    def build_pack(table: pa.Table) -> pa.Table:
        forms = table["forms"].combine_chunks()
        encoded = forms.flatten().dictionary_encode()
        columns = {name: table[name].combine_chunks() for name in _SENTENCE_KEY}
        columns |= dict(
            lengths=forms.value_lengths(),
            codes=encoded.indices,
            forms=encoded.dictionary,
        )
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(c)], c)
            for name, c in columns.items()
        }
        return pa.table({"pack": table["pack"][:1], **list_columns})

    parallelism = sentences.frame.sparkSession.sparkContext.defaultParallelism
    pack_id = f"pmod(xxhash64(article_id), {parallelism + sentences.bytes // PACK_BYTES}) AS pack"
    bucketed = sentences.frame.filter("size(forms) > 0").selectExpr(
        pack_id, *_SENTENCE_KEY, "forms"
    )
    key_fields = ", ".join(
        f"{name} array<{dtype}>"
        for name, dtype in bucketed.select(_SENTENCE_KEY).dtypes
    )
    schema = f"pack bigint, {key_fields}, lengths array<int>, codes array<int>, forms array<string>"
    packs = bucketed.groupBy("pack").applyInArrow(build_pack, schema)
    capitalised_expr = f"transform(forms, form -> {IS_CAPITALISED}) AS capitalised"
    words_expr = "transform(forms, form -> lower(form)) AS words"
    return checkpoint(packs.selectExpr("*", words_expr, capitalised_expr))


def _map_packs(
    packs: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each pack's arrays and return the resulting columns as a DataFrame."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(func(_get_pack_arrays(batch, row_index)))

    return packs.drop("forms").mapInArrow(map_batches, schema)


def _get_pack_arrays(
    packs: pa.RecordBatch | pa.Table, row_index: int
) -> dict[str, pa.Array]:
    return {
        name: packs[name][row_index].values
        for name in packs.column_names
        if name != "pack"
    }


def _sentence_spans(pack: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's position in the pack and the start and stop offsets of its sentence."""
    lengths = pack["lengths"].to_numpy()
    stops = lengths.cumsum(dtype=np.int32)
    positions = np.arange(stops[-1], dtype=np.int32)
    return positions, (stops - lengths).repeat(lengths), stops.repeat(lengths)


def _count_usage(pack: dict) -> dict:
    encoded = pack["words"].dictionary_encode()
    codes = pack["codes"].to_numpy()
    word_ids, (positions, starts, _) = encoded.indices.to_numpy()[
        codes
    ], _sentence_spans(pack)
    article_indices = np.unique(np.asarray(pack["article_id"]), return_inverse=True)[1]
    article_word_keys = pc.unique(
        article_indices.repeat(pack["lengths"].to_numpy()) << 32 | word_ids
    ).to_numpy()
    is_capitalised = np.asarray(pack["capitalised"])[codes]
    count = partial(np.bincount, minlength=len(encoded.dictionary))
    return {
        "word": encoded.dictionary,
        "n": count(word_ids),
        "n_texts": count(article_word_keys & 0xFFFFFFFF),
        "n_capitalised": count(word_ids[is_capitalised]),
        "n_inside": count(word_ids[is_capitalised & (positions > starts)]),
    }


def _count_neighbours(pack: dict, frequent: list[str]) -> dict:
    # Context IDs on each side: 0 for other words, 1 for the sentence boundary, then frequent words.
    n_contexts, boundary_id = len(frequent) + 2, 1
    encoded = pack["words"].dictionary_encode()
    codes = pack["codes"].to_numpy()
    context_ids = (
        pc.index_in(pack["words"], pa.array(["", *frequent]))
        .fill_null(-1)
        .to_numpy()[codes]
        + 1
    )
    positions, starts, stops = _sentence_spans(pack)
    left = np.where(positions > starts, np.roll(context_ids, 1), boundary_id)
    right = (
        np.where(positions + 1 < stops, np.roll(context_ids, -1), boundary_id)
        + n_contexts
    )
    row_offsets = encoded.indices.to_numpy().astype(np.int64)[codes] * 2 * n_contexts
    flat_indices, counts = np.unique(
        np.append(row_offsets + left, row_offsets + right), return_counts=True
    )
    word_ids, feature_ids = np.divmod(flat_indices, 2 * n_contexts)
    return {
        "word": encoded.dictionary.take(word_ids),
        "place": feature_ids,
        "count": counts,
    }


def _infer_word_tags(packs: DataFrame, n_texts: int) -> DataFrame:
    schema = (
        "word string, n bigint, n_texts bigint, n_capitalised bigint, n_inside bigint"
    )
    partial_counts = _map_packs(packs, _count_usage, schema)
    word_stats = partial_counts.groupBy("word").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n_texts) AS n_texts"),
        F.expr("count(1) AS n_packs"),
        F.expr(
            f"sum(n_capitalised) / sum(n) >= {MIN_CAPITALISED_SHARE} AND any(n_inside > 0) AS is_name"
        ),
    )
    word_stats = checkpoint(word_stats)
    pos_tag = rf"""CASE
        WHEN word RLIKE r'^\p{{P}}+$' THEN 'PUNCT'
        WHEN word NOT RLIKE r'\p{{L}}' THEN if(word RLIKE r'\p{{N}}', 'NUM', 'SYM')
        ELSE if(n_texts >= {max(FUNCTION_WORD_SHARE * n_texts, 3)}, 'F', 'C') || prediction
    END AS pos_tag"""
    frequent = [
        row.word
        for row in word_stats.orderBy(F.desc("n"), "word").take(N_CONTEXT_WORDS)
    ]
    classes = _induce_classes(packs, frequent)
    return word_stats.join(classes, "word", "left").selectExpr(
        "word", "n_packs", "is_name", pos_tag
    )


def _induce_classes(packs: DataFrame, frequent: list[str]) -> DataFrame:
    """Cluster words into ``prediction`` by k-means on square roots of neighbour proportions."""
    n_contexts = len(frequent) + 2
    count_neighbours = partial(_count_neighbours, frequent=frequent)
    partial_counts = _map_packs(
        packs, count_neighbours, "word string, place bigint, count bigint"
    )
    with_letters = partial_counts.filter(r"word RLIKE r'\p{L}'")
    counts = with_letters.groupBy("word", "place").agg(F.expr("sum(count) AS count"))
    profiles = counts.groupBy("word").agg(
        F.expr("map_from_entries(collect_list(struct(place, count))) AS seen"),
        F.expr("sum(count) / 2 AS n"),
    )
    features_expr = f"transform(sequence(0L, {2 * n_contexts - 1}), p -> sqrt(coalesce(seen[p], 0) / n))"
    profiles = profiles.select(
        "word", "n", array_to_vector(F.expr(features_expr)).alias("features")
    )
    profiles = measure(profiles, f"count_if(n >= {MIN_OCCURRENCES}) AS n_common")
    if not profiles.totals["n_common"]:
        return profiles.frame.selectExpr("word", "0 AS prediction")
    training_df = profiles.frame.filter(f"n >= {MIN_OCCURRENCES}")
    model = KMeans(k=N_CLASSES, maxIter=10, seed=0).fit(training_df)
    return model.transform(profiles.frame).select("word", "prediction")


def _with_dependency_heads(packs: pa.Table, forms: pa.Table) -> pa.Table:
    """Assign dependency heads using heuristics for head-initial languages such as Vietnamese.

    A phrase is a run of content words headed by its first word. Phrases attach to the sentence's
    first phrase, function words to the phrase they introduce, and punctuation to the preceding one.
    """
    pack, forms = _get_pack_arrays(packs, 0), forms.sort_by("code")
    codes, (positions, starts, stops) = pack["codes"].to_numpy(), _sentence_spans(pack)

    def has_tag(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(forms["pos_tag"], pattern).to_numpy()[codes]

    def follows(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & (positions > starts)

    is_content, is_name, is_function = map(has_tag, ("^(NAME|NUM|C)", "^NAME", "^F"))
    is_phrase_start = is_content & ~follows(is_content)
    continues_name = is_name & follows(is_name)
    name_start = np.maximum.accumulate(np.where(continues_name, 0, positions))
    phrase_start = np.maximum.accumulate(np.where(is_phrase_start, positions, -1))
    next_phrase = np.minimum.accumulate(
        np.where(is_phrase_start, positions, len(positions))[::-1]
    )[::-1]
    # At this stage, a root is its own head.
    head = np.select(
        [
            continues_name,
            is_phrase_start,
            is_function & (next_phrase < stops),
            phrase_start >= starts,
            next_phrase < stops,
        ],
        [name_start, next_phrase[starts], next_phrase, phrase_start, next_phrase],
        starts,
    )
    conditions = [
        head == positions,
        continues_name,
        is_phrase_start,
        has_tag("^PUNCT"),
        is_function,
    ]
    relations = pa.array(["root", "flat", "dep", "punct", "mark", "mod"])
    entity_types = forms["kind"].take(pa.array(codes[name_start], mask=~is_name))
    entities = pc.binary_join_element_wise(
        pc.if_else(continues_name, "I", "B"), entity_types, "-"
    )
    sentence_indices = np.cumsum(positions == starts) - 1
    return pa.table(
        {
            **{key: pack[key].take(sentence_indices) for key in _SENTENCE_KEY},
            "index": positions - starts + 1,
            "form": forms["form"].take(codes),
            "pos_tag": forms["pos_tag"].take(codes),
            "entity": entities.fill_null("O"),
            "head": pa.array(
                np.where(head == positions, 0, head - starts + 1), pa.int32()
            ),
            "relation": relations.take(
                np.select(conditions, range(len(conditions)), len(conditions))
            ),
        }
    )
