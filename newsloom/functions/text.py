"""Text expressions for whitespace, lines, Unicode normalization, punctuation and tokenization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# Unicode whitespace, plus the four information separators that Python treats as whitespace.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
SPACES = r"\p{Z}\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85"
# The whitespace characters that terminate a line.
LINE_BREAKS = r"\v\x1C-\x1E"
# Punctuation marks that are tokenized separately and removed during cleaning.
PUNCTUATION = ".,;:!?\"'“”‘’()[]{}-–—…/"
# Punctuation marks that end a sentence when followed by whitespace.
SENTENCE_ENDS = ".!?…"

TERM = r"[\p{L}\p{N}_]{2,}"


def escape(literal: str) -> str:
    """Escape ``literal`` for use in a regex, including inside a character class."""
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in literal
    )


_ESCAPED_PUNCTUATION = escape(PUNCTUATION)


def string_literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of SQL strings, hex-encoded to avoid escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in values)


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal with a single ``F.expr`` call, regardless of its size."""
    return F.expr(f"CAST(array({string_literals(values)}) AS array<string>)")


def null_to_empty(text: Text) -> Column:
    return F.coalesce(text, F.lit(""))


def trim(text: Text) -> Column:
    """Remove leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def concat_title_and_body(title: Text = "title", body: Text = "text") -> Column:
    """Prepend the title to the body as its first sentence, treating nulls as empty strings."""
    return F.concat(null_to_empty(title), F.lit(". "), null_to_empty(body))


def split_lines(text: Text) -> Column:
    """Split text into trimmed, non-empty lines."""
    line_pattern = f"[^{SPACES}](?:[^{LINE_BREAKS}]*[^{SPACES}])?"
    return F.regexp_extract_all(null_to_empty(text), F.lit(line_pattern), 0)


def normalize_nfc(text: Text) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library. Null becomes an empty string.

    Spark re-evaluates every occurrence of this expression, so assign it to a column to reuse it.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.java_method(
        normalizer, F.lit("compose"), null_to_empty(text), F.lit(False)
    )


def normalize_lowercase(text: Text) -> Column:
    """Normalize to NFC and lowercase, the canonical form for comparing words."""
    return F.lower(normalize_nfc(text))


def strip_punctuation(text: Text) -> Column:
    """Collapse each run of punctuation and whitespace to a single space and trim the result."""
    # Ruling out letters and single spaces before trying the large character class halves runtime.
    separator_pattern = rf"\P{{L}}(?!(?<= )\p{{L}})(?<=[{SPACES}{_ESCAPED_PUNCTUATION}])[{SPACES}{_ESCAPED_PUNCTUATION}]*+"
    return F.trim(F.regexp_replace(text, separator_pattern, " "))


def split_sentences(text: Text) -> Column:
    """Split text into trimmed sentences with whitespace-separated tokens."""
    terminators = escape(SENTENCE_ENDS)
    prefix_pattern = f"(?:[^{terminators}]*+[{terminators}](?![{SPACES}]))*+"
    sentence_pattern = (
        f"(?=[^{SPACES}]){prefix_pattern}(?:[^{terminators}]*[^{SPACES}])?"
    )
    punctuation_pattern = rf"\p{{P}}(?<=[{_ESCAPED_PUNCTUATION}])"
    sentences = F.regexp_extract_all(null_to_empty(text), F.lit(sentence_pattern), 0)
    return F.transform(
        sentences, lambda s: F.trim(F.regexp_replace(s, punctuation_pattern, " $0 "))
    )


def words(text: Text) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(null_to_empty(text), f"[{SPACES}]"), "")


def extract_terms(text: Text) -> Column:
    """Extract runs of two or more letters, numbers or underscores, preserving case."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(TERM), 0)


def truncate(text: Text, limit: int | None = 200, unit: str = "words") -> Column:
    """Keep the first ``limit`` words, chars or terms, or all of them if ``limit`` is None."""
    if unit == "chars":
        return (
            null_to_empty(text)
            if limit is None
            else F.substring(null_to_empty(text), 1, limit)
        )
    if unit not in ("words", "terms"):
        raise ValueError(f"unit must be words, chars or terms, not {unit!r}")
    tokens = words(text) if unit == "words" else extract_terms(text)
    return F.array_join(tokens if limit is None else F.slice(tokens, 1, limit), " ")
