"""Paragraph extraction from HTML pages."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from newsloom.functions.text import Text, null_to_empty, trim
from newsloom.functions.values import map_values

# HTML elements whose start or end tag closes an open paragraph.
BLOCK_ELEMENTS = """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul
""".split()

# HTML elements that have no end tag.
VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr".split()

_NAME_END = r"(?=[\s/>])"
_TAG_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_COMMENT = r"<!--(?:-?>|.*?(?:-->|\z))"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{name}{_NAME_END}.*?(?:</{name}{_NAME_END}[^>]*+>?|\z)"
    for name in ("script", "style")
)
# A page may be truncated anywhere, so the end of the input also terminates markup.
_MARKUP = (
    rf"(?=<)(?>{_COMMENT}|{_SCRIPT_OR_STYLE}|</?[a-z]{_TAG_ATTRIBUTES}>?|<[!?/][^>]*+>)"
)
_BLOCK_TAG = rf"</?(?:{'|'.join(BLOCK_ELEMENTS)}){_NAME_END}"
_CONTENT = rf"(?:[^<]++|(?!{_BLOCK_TAG})(?:{_MARKUP}|<))*+"
# Also consume markup between paragraphs, so a p tag embedded in it never starts a paragraph.
_PARAGRAPH_OR_MARKUP = rf"(?is)(<p{_NAME_END}{_TAG_ATTRIBUTES}>{_CONTENT})|{_MARKUP}"
_TEXT_OR_MARKUP = rf"(?is){_MARKUP}|((?:[^<]++|(?!{_MARKUP})<)++)"
# Detect an end tag inside a paragraph with no obvious matching start tag in that paragraph.
_PLAIN_ELEMENT = rf"<([a-z]++){_NAME_END}{_TAG_ATTRIBUTES}>[^<]*+</\1>"
_UNMATCHED_END_TAG = (
    rf"(?is)<p{_NAME_END}{_TAG_ATTRIBUTES}>(?:[^<]++|(?!</[a-z]|{_BLOCK_TAG})"
    rf"(?:{_PLAIN_ELEMENT}|{_MARKUP}|<))*+(?!{_BLOCK_TAG})</[a-z]"
)
_FRAGMENTS_TYPE = ArrayType(ArrayType(StringType()))
_FRAGMENTS_ARROW_TYPE = pa.list_(pa.list_(pa.string()))


def extract_paragraph_fragments(page: Text) -> Column:
    """Extract the raw text fragments between tags for each ``p`` element, in document order."""

    # Spark's split would recompile its pattern for every paragraph.
    def extract_matches(text: Text, pattern: str) -> Column:
        return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")

    return F.transform(
        extract_matches(page, _PARAGRAPH_OR_MARKUP),
        lambda p: extract_matches(p, _TEXT_OR_MARKUP),
    )


def decode_entities(fragments: Column) -> Column:
    """Decode HTML entities in the output of ``extract_paragraph_fragments``.

    Spark has no lookup table for HTML's two thousand named entities, so this uses a Python UDF.
    Only pages whose paragraphs contain an ampersand are sent to it.
    """
    encoded = F.when(
        F.exists(F.flatten(fragments), lambda fragment: fragment.contains("&")),
        fragments,
    )
    unescape = F.arrow_udf(_unescape_pages, _FRAGMENTS_TYPE)
    return F.coalesce(unescape(encoded), fragments)


def extract_nested_fragments(page: Text) -> Column:
    """Extract decoded paragraph fragments, also ending an unclosed ``p`` with its inline parent.

    This requires counting open elements, which a regex cannot do. A Python UDF handles the rare
    pages that might contain such a paragraph; the result is null for all other pages.
    """
    candidate_page = F.when(
        F.rlike(page, F.lit(_UNMATCHED_END_TAG)), null_to_empty(page)
    )
    return F.arrow_udf(_parse_nested_pages, _FRAGMENTS_TYPE)(candidate_page)


def join_fragments(fragments: Column, separator: str = "") -> Column:
    """Trim and join each paragraph's fragments into a single string."""
    return F.transform(
        fragments,
        lambda p: F.array_join(F.array_remove(F.transform(p, trim), ""), separator),
    )


def _parse_nested_pages(pages: pa.Array) -> pa.Array:
    def parse_page(page: str | None) -> list[list[str]] | None:
        return None if page is None else _parse_nested_fragments(page)

    return map_values(parse_page, pages, _FRAGMENTS_ARROW_TYPE)


def _parse_nested_fragments(page: str) -> list[list[str]]:
    paragraphs, fragments, parent_end = [], None, None
    outer_tags, inner_tags = Counter(), Counter()
    parts = re.split(f"(?is)({_MARKUP})".replace(r"\z", r"\Z"), page)
    # Append a sentinel block end tag to close any paragraph still open at the end of the page.
    for markup, text in zip([*parts[1::2], "</html>"], [*parts[2::2], ""]):
        is_end, name = re.match(r"<(/?)([^\s/>]*)", markup.lower()).groups()
        if fragments is not None and name in BLOCK_ELEMENTS:
            paragraphs.append(
                fragments if (is_end, name) == ("/", "p") else fragments[:parent_end]
            )
            fragments = None
            parent_end = None
            inner_tags = Counter()
        if name == "p":
            fragments = [] if markup.endswith(">") and not is_end else None
        elif not is_end:
            (outer_tags if fragments is None else inner_tags)[name] += (
                name not in VOID_ELEMENTS
            )
        elif inner_tags[name]:
            inner_tags[name] -= 1
        elif outer_tags[name]:
            outer_tags[name] -= 1
            if fragments is not None and parent_end is None:
                parent_end = len(fragments)
                inner_tags = outer_tags
        if fragments is not None and text:
            fragments.append(_unescape(text))
    return paragraphs


def _unescape_pages(pages: pa.Array) -> pa.Array:
    def decode_page(page: list[list[str]] | None) -> list[list[str]] | None:
        return page and [
            [_unescape(fragment) for fragment in paragraph] for paragraph in page
        ]

    return map_values(decode_page, pages, _FRAGMENTS_ARROW_TYPE)


def _unescape(fragment: str) -> str:
    try:
        return html.unescape(fragment)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return fragment
