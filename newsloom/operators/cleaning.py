"""Text cleaning. Every step processes articles independently and requires no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.patterns import PATTERNS
from newsloom.functions.text import (
    Text,
    normalize_nfc,
    escape,
    split_lines,
    null_to_empty,
    string_array,
    string_literals,
    strip_punctuation,
    concat_title_and_body,
)
from newsloom.operators.segmentation import Segmenter


class TextCleaner:
    """Cleaning pipeline: footer removal, NFC, lowercasing, word segmentation, punctuation removal.

    ``tone_spellings`` are applied before segmentation. By default tone marks are not moved.
    """

    def __init__(
        self,
        footer_markers: Sequence[str] = (),
        segmenter: Segmenter | None = None,
        tone_spellings: Mapping[str, str] | None = None,
    ):
        self.footer_markers = footer_markers
        self.segmenter = segmenter or Segmenter()
        self.tone_spellings = tone_spellings

    def apply(
        self, articles: DataFrame, key: Sequence[str] = ("article_id",)
    ) -> DataFrame:
        """Add or replace ``processed_text`` from ``title`` and ``text``. ``key`` must be unique."""
        passthrough_cols = [
            f"`{column}`" for column in articles.columns if column != "processed_text"
        ]
        df = with_deduplicated_lines(
            articles, concat_title_and_body(), self.footer_markers
        )
        text = F.array_join("kept_lines", "\n")
        if self.tone_spellings:
            df = normalize_spellings(df, text, self.tone_spellings)
            text = "mapped_text"
        segmented = self.segmenter.words(df, text, key)
        return segmented.select(
            *passthrough_cols,
            strip_punctuation("segmented_text").alias("processed_text"),
        )


def with_footer_start(df: DataFrame, text: Text, markers: Sequence[str]) -> DataFrame:
    """Add ``lines`` and ``footer_start``, the first line with a marker (1-based; 0 if none)."""
    marker_array = string_array(markers)
    has_marker = F.transform(
        "lines", lambda line: F.exists(marker_array, lambda m: F.contains(line, m))
    )
    return df.withColumn("lines", split_lines(text)).withColumn(
        "footer_start", F.array_position(has_marker, True)
    )


def with_deduplicated_lines(
    df: DataFrame, text: Text, markers: Sequence[str]
) -> DataFrame:
    """Add ``kept_lines``, the first occurrence of each line before the footer, and ``was_cut``."""
    body_expr = "if(footer_start > 0, slice(lines, 1, footer_start - 1), lines)"
    new_cols = {
        "kept_lines": F.expr(f"array_distinct({body_expr})"),
        "was_cut": F.expr("footer_start > 0"),
    }
    return (
        with_footer_start(df, text, markers)
        .withColumns(new_cols)
        .drop("lines", "footer_start")
    )


def normalize_spellings(
    df: DataFrame, text: Text, spellings: Mapping[str, str]
) -> DataFrame:
    """Add ``mapped_text``, the NFC text with ``spellings`` replaced, and ``n_replaced``.

    Uses a single left-to-right, longest-match pass. Replacement text is not matched again.
    """
    normalized = df.withColumn("mapped_text", normalize_nfc(text))
    if not spellings:
        return normalized.withColumn("n_replaced", F.lit(0))
    variants = sorted(spellings, key=len, reverse=True)
    first_chars = escape("".join(sorted({variant[0] for variant in variants})))
    pattern = f"(?=[{first_chars}])(?:{'|'.join(map(escape, variants))})"
    mapping = F.map_from_arrays(
        string_array(spellings), string_array(spellings.values())
    )
    with_matches = normalized.withColumn(
        "found", F.regexp_extract_all("mapped_text", F.lit(pattern), 0)
    )
    segments = F.zip_with(
        F.split("mapped_text", pattern),
        "found",
        lambda prefix, variant: F.concat_ws(
            "", prefix, F.try_element_at(mapping, variant)
        ),
    )
    new_cols = {
        "mapped_text": F.array_join(segments, ""),
        "n_replaced": F.size("found"),
    }
    return with_matches.withColumns(new_cols).drop("found")


def drop_stop_words(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``content_text`` (``processed_text`` minus stop words), ``n_kept`` and ``n_removed``."""
    tokenized = df.withColumn(
        "words", F.expr("array_remove(split(processed_text, ' '), '')")
    )
    filtered = tokenized.withColumn(
        "kept", F.expr(f"filter(words, w -> NOT {is_in_sql('w', stop_words)})")
    )
    new_cols = {
        "content_text": F.array_join("kept", " "),
        "n_kept": F.size("kept"),
        "n_removed": F.expr("size(words) - size(kept)"),
    }
    return filtered.withColumns(new_cols).drop("words", "kept")


def is_in_sql(value: str, choices: Sequence[str]) -> str:
    """Return a SQL predicate that tests whether ``value`` is one of ``choices``."""
    return f"({value} IN ({string_literals(choices)}))" if choices else "false"


def find_patterns(df: DataFrame, key: Sequence[str], text: str = "text") -> DataFrame:
    """Return a row of ``kind``, ``match_pos`` and ``match_text`` per URL, e-mail and number."""
    kinds = string_array(pattern.kind for pattern in PATTERNS)
    matches = F.array(*(pattern.matches(F.col(text)) for pattern in PATTERNS))
    by_kind = df.select(
        *key, F.explode(F.map_from_arrays(kinds, matches)).alias("kind", "found")
    )
    return by_kind.select(
        *key, "kind", F.posexplode("found").alias("match_pos", "match_text")
    )


def with_masked_text(df: DataFrame, text: Text = "text") -> DataFrame:
    """Add ``masked_text``, with pattern matches replaced by placeholders, and a count per kind."""
    df = df.withColumn("masked_text", null_to_empty(text))
    masked = F.col("masked_text")
    for pattern in PATTERNS:
        n_matches = F.size(pattern.matches(masked))
        df = df.withColumns(
            {"masked_text": pattern.mask(masked), f"n_{pattern.kind}s": n_matches}
        )
    return df
