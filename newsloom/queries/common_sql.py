"""DuckDB SQL snippets shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r"\p{Z}\t-\r\x1c-\x1f\x{85}"
PUNCTUATION_CHARS = r""".,;:!?"''“”‘’()\[\]{}\-–—…/"""
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def trim_sql(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def strip_punctuation_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}{PUNCTUATION_CHARS}]+', ' ', 'g'), ' ')"


def utc_day_sql(epoch_ms: str) -> str:
    return f"DATE '1970-01-01' + CAST(floor({epoch_ms} / 86400000) AS INTEGER)"
