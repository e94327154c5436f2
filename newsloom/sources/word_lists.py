"""Manually curated lists for text cleaning: footer markers, stop words and tone spellings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MAX_ENTRIES = 100_000


@dataclass(frozen=True)
class WordLists:
    footer_markers: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    tone_spellings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, word_lists: DataFrame) -> WordLists:
        """Load rows of ``kind`` (footer, stop or tone), ``entry`` and ``replacement``.

        The lists are embedded in the query plan as literals, so their size is validated here.
        """
        entries = word_lists.select("kind", "entry", "replacement")
        rows = entries.take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            rows = entries.distinct().take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(
                f"the word lists hold more than {MAX_ENTRIES} different entries"
            )
        return cls(
            footer_markers=tuple(
                sorted({row.entry for row in rows if row.kind == "footer"})
            ),
            stop_words=tuple(sorted({row.entry for row in rows if row.kind == "stop"})),
            tone_spellings={
                row.entry: row.replacement
                for row in rows
                if row.kind == "tone" and row.entry and row.replacement is not None
            },
        )
