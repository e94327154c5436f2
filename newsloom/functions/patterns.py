"""Patterns for extracting and masking URLs, email addresses and numbers in free text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import SPACES


class Pattern(NamedTuple):
    """A pattern with a substring prefilter: ``regex`` runs only on texts containing ``clue``."""

    kind: str
    regex: str
    placeholder: str
    clue: str = ""

    def matches(self, text: Column) -> Column:
        extracted = F.regexp_extract_all(text, F.lit(self.regex), 0)
        return F.when(text.contains(self.clue), extracted).otherwise(F.array())

    def mask(self, text: Column) -> Column:
        masked = F.regexp_replace(text, self.regex, self.placeholder)
        return F.when(text.contains(self.clue), masked).otherwise(text)


_NON_WHITESPACE = f"[^{SPACES}]"

# Listed in masking order. No pattern backtracks, so matching stays linear on very long words.
PATTERNS = (
    Pattern("url", f"https?://{_NON_WHITESPACE}++", "<URL>", clue="://"),
    Pattern(
        "email",
        f"(?:^|(?<=[{SPACES}])){_NON_WHITESPACE}[^@{SPACES}]*+@{_NON_WHITESPACE}++",
        "<EMAIL>",
        clue="@",
    ),
    Pattern("number", r"\p{Nd}++(?:[.,]\p{Nd}++)*+", "<NUM>"),
)
