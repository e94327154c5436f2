"""Word segmentation for languages with space-separated syllables, such as Vietnamese.

A dictionary sets the initial word boundaries and a tree of exception rules corrects them. Tag B
begins a word and tag I continues one. Spark splits texts into sentences and tokens, and each task
tags its own rows, so the corpus is not shuffled. A dictionary that is too large to broadcast is
joined instead, attaching the matching dictionary words to each text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import (
    Text,
    normalize_nfc,
    normalize_lowercase,
    split_sentences,
    words,
)
from newsloom.operators.rules import parse_rules
from newsloom.operators.skew import join_lookup
from newsloom.operators.tagging import INSIDE, Tagger, Tokens
from newsloom.sources.scratch import checkpoint, measure

MAX_BROADCAST_WORDS = 1_000_000

_TEXTS_PER_CALL = 512


class Segmenter:
    """Dictionary- and rule-based word segmenter.

    ``lexicon`` has a ``word`` column, and ``rule_lines`` has ``line_no`` and ``line``. If neither
    is given, every syllable is treated as a word. In all methods, ``key`` lists the columns that
    uniquely identify a row of ``docs``.
    """

    def __init__(
        self, lexicon: DataFrame | None = None, rule_lines: DataFrame | None = None
    ):
        self._rules = []
        self._words = []
        self._joined_lexicon = None
        if rule_lines is not None:
            self._rules = (
                parse_rules(rule_lines).toArrow().sort_by("line_no").to_pylist()
            )
        if lexicon is not None:
            compounds = lexicon.select("word").filter("contains(word, ' ')")
            self._words = (
                compounds.limit(MAX_BROADCAST_WORDS + 1).toArrow()["word"].to_pylist()
            )
            if len(self._words) > MAX_BROADCAST_WORDS:
                max_syllables = "max(size(split(word, ' '))) AS longest"
                self._words = []
                self._joined_lexicon = measure(compounds.distinct(), max_syllables)

    def words(self, docs: DataFrame, text: Text, key: Sequence[str]) -> DataFrame:
        """Add ``segmented_text``, in which underscores join a word's syllables, and ``n_words``."""
        df, result = self._tag(
            docs, text, key, _join_words, "segmented_text string, n_words int"
        )
        return df.withColumn("_words", result).select(*docs, "_words.*")

    def sentence_words(
        self, docs: DataFrame, text: Text, key: Sequence[str]
    ) -> DataFrame:
        """Return the word ``forms`` of each sentence (``sent``), preserving the original case."""
        df, tags = self._tag(docs, text, key, _format_final_tags, "array<string>")
        tagged = df.select(
            *key, normalize_nfc(text).alias("composed"), tags.alias("tags")
        )
        zipped = F.arrays_zip(split_sentences("composed").alias("written"), "tags")
        sentences = tagged.select(*key, F.posexplode(zipped).alias("sent", "sentence"))
        # The first token of a sentence always starts a word, regardless of its tag.
        separators = F.split(
            F.translate(F.overlay("sentence.tags", F.lit("B"), 1), "BI", " _"), ""
        )
        prefixed = F.zip_with(
            separators, words("sentence.written"), lambda sep, form: F.concat(sep, form)
        )
        return sentences.select(
            *key, "sent", words(F.array_join(prefixed, "")).alias("forms")
        )

    def dictionary_tags(
        self, docs: DataFrame, text: Text, key: Sequence[str]
    ) -> DataFrame:
        """Return the dictionary ``tags`` of each sentence (``sent``), before rules are applied."""
        df, result = self._tag(docs, text, key, _format_initial_tags, "array<string>")
        return df.select(*key, F.posexplode(result).alias("sent", "tags"))

    def corrections(self, docs: DataFrame, text: Text, key: Sequence[str]) -> DataFrame:
        """Return the tokens retagged by a rule, with the new ``tag`` and the rule's ``line_no``."""
        schema = "array<struct<sent: int, pos: int, form: string, tag: string, line_no: bigint>>"
        df, result = self._tag(docs, text, key, _list_corrections, schema)
        return df.select(*key, F.inline(result))

    def rule_usage(self, docs: DataFrame, text: Text, key: Sequence[str]) -> DataFrame:
        """Count the tokens that each rule matches, assigns the final tag to, and changes."""
        schema = "array<struct<decider: bigint, changed: boolean>>"
        df, result = self._tag(docs, text, key, _list_decisions, schema)
        counts = (
            df.select(F.inline(result))
            .groupBy("decider")
            .agg(F.expr("count(1) AS n"), F.expr("count_if(changed) AS n_changed"))
        )
        paths = docs.sparkSession.createDataFrame(self._paths()).join(
            counts, "decider", "left"
        )
        return paths.groupBy("line_no").agg(
            F.expr("coalesce(sum(n), 0) AS n_reached"),
            F.expr("coalesce(sum(n) FILTER (WHERE decider = line_no), 0) AS n_decided"),
            F.expr(
                "coalesce(sum(n_changed) FILTER (WHERE decider = line_no), 0) AS n_changed"
            ),
        )

    def _paths(self) -> pa.Table:
        """Pair each rule (``decider``) with itself and each of its ancestors (``line_no``)."""
        paths = {None: []}
        for rule in self._rules:
            paths[rule["line_no"]] = [*paths[rule["parent_line_no"]], rule["line_no"]]
        rows = [
            {"decider": end, "line_no": node}
            for end, path in paths.items()
            for node in path
        ]
        schema = pa.schema({"decider": pa.int64(), "line_no": pa.int64()})
        return pa.Table.from_pylist(rows, schema)

    def _tag(
        self,
        docs: DataFrame,
        text: Text,
        key: Sequence[str],
        build_result: Callable[[Tagger, Tokens], pa.Array],
        schema: str,
    ) -> tuple[DataFrame, Column]:
        """Return ``docs`` prepared for tagging and a UDF column that applies ``build_result``."""
        rules = self._rules
        broadcast_tagger = Tagger(self._words, self._rules)

        def tag_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
            starts = range(0, len(texts), _TEXTS_PER_CALL)
            chunks = (Tokens(texts.slice(start, _TEXTS_PER_CALL)) for start in starts)
            return pa.concat_arrays([build_result(tagger, tokens) for tokens in chunks])

        def tag_with_broadcast_lexicon(texts: pa.Array) -> pa.Array:
            return tag_texts(texts, broadcast_tagger)

        def tag_with_joined_lexicon(texts: pa.Array, matches: pa.Array) -> pa.Array:
            return tag_texts(
                texts, Tagger(matches.flatten().unique().to_pylist(), rules)
            )

        df = docs.withColumn("_sentences", split_sentences(normalize_lowercase(text)))
        if self._joined_lexicon is None:
            return df, F.arrow_udf(tag_with_broadcast_lexicon, schema)("_sentences")
        tagged = F.arrow_udf(tag_with_joined_lexicon, schema)("_sentences", "_found")
        return self._with_found_words(checkpoint(df), key), tagged

    def _with_found_words(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``_found``: the dictionary words that match each row's token n-grams."""
        max_syllables = self._joined_lexicon.totals["longest"]
        ngrams = f"""flatten(transform(sentences, tokens ->
            flatten(transform(sequence(2, {max_syllables}), n ->
                transform(tokens, (token, i) -> array_join(slice(tokens, i + 1, n), ' '))))))"""
        tokens = df.select(*key, F.transform("_sentences", words).alias("sentences"))
        candidates = tokens.selectExpr(
            *key, f"explode(array_distinct({ngrams})) AS word"
        )
        matches = join_lookup(
            candidates, self._joined_lexicon, ["word"], key, "left_semi"
        )
        matches_per_row = matches.groupBy(*key).agg(
            F.collect_list("word").alias("_found")
        )
        return df.join(matches_per_row, list(key), "left")


def tokenize_sentences(docs: DataFrame, text: Column, key: Sequence[str]) -> DataFrame:
    """Split ``text`` into sentences (``sent``) of syllable and punctuation tokens (``forms``)."""
    prepared = docs.select(*key, text.alias("prepared"))
    sentences = prepared.select(
        *key, F.posexplode(split_sentences("prepared")).alias("sent", "sentence")
    )
    return sentences.select(*key, "sent", words("sentence").alias("forms"))


def _join_words(tagger: Tagger, tokens: Tokens) -> pa.Array:
    _, final, _ = tagger.tag(tokens)
    is_word_start = np.append(final != INSIDE, True)
    is_word_start[tokens.sentence_starts] = True
    word_starts = np.flatnonzero(is_word_start)
    text_offsets = np.searchsorted(word_starts, tokens.text_starts)
    texts = _join_strings(
        text_offsets, _join_strings(word_starts, tokens.forms, "_"), " "
    )
    counts = pa.array(np.diff(text_offsets), pa.int32())
    return pa.StructArray.from_arrays([texts, counts], ["segmented_text", "n_words"])


def _format_initial_tags(tagger: Tagger, tokens: Tokens) -> pa.Array:
    tags = tagger.vocabulary.take(tagger.initial_tags(tokens, tagger.symbols(tokens)))
    return _to_list_array(
        tokens.first_sentences, _join_strings(tokens.sentence_starts, tags, "")
    )


def _format_final_tags(tagger: Tagger, tokens: Tokens) -> pa.Array:
    tags = pa.array(["B", "I"]).take((tagger.tag(tokens)[1] == INSIDE).astype(np.int8))
    return _to_list_array(
        tokens.first_sentences, _join_strings(tokens.sentence_starts, tags, "")
    )


def _list_corrections(tagger: Tagger, tokens: Tokens) -> pa.Array:
    initial, final, line_no = tagger.tag(tokens)
    changed = np.flatnonzero(initial != final)
    sentence = tokens.sentence[changed]
    text_offsets = np.searchsorted(changed, tokens.text_starts)
    first_sentence = np.repeat(tokens.first_sentences[:-1], np.diff(text_offsets))
    fields = {
        "sent": pa.array(sentence - first_sentence, pa.int32()),
        "pos": pa.array(changed - tokens.sentence_starts[sentence], pa.int32()),
        "form": tokens.forms.take(changed),
        "tag": tagger.vocabulary.take(final[changed]),
        "line_no": line_no[changed],
    }
    return _to_list_array(text_offsets, pa.record_batch(fields).to_struct_array())


def _list_decisions(tagger: Tagger, tokens: Tokens) -> pa.Array:
    initial, final, line_no = tagger.tag(tokens)
    decisions = pa.record_batch({"decider": line_no, "changed": initial != final})
    return _to_list_array(tokens.text_starts, decisions.to_struct_array())


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _join_strings(offsets: np.ndarray, parts: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(
        _to_list_array(offsets, parts), pa.scalar(separator, parts.type)
    )
