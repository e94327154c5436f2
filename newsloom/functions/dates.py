"""Feed date parsing and batch timestamps, independent of the session time zone.

The functions take column names. Spark's subexpression elimination evaluates repeated
subexpressions only once, except inside lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import SPACES

# English month abbreviations used by RFC 2822.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# RFC 2822's North American zone names and their offsets as hhmm.
ZONE_OFFSETS = (
    "est:-0500,edt:-0400,cst:-0600,cdt:-0500,mst:-0700,mdt:-0600,pst:-0800,pdt:-0700"
)

_DAY_MS = 86_400_000
_WHITESPACE = f"[{SPACES}]"
_RFC_2822 = (
    rf"(?:[^,{SPACES}]*+,{_WHITESPACE}*+|(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*+{_WHITESPACE}++)?"
    rf"(\d\d?){_WHITESPACE}++([a-z]{{3}}){_WHITESPACE}++(\d{{4}}|\d\d){_WHITESPACE}++(\d\d?):(\d\d?)(?::(\d\d?))?"
    rf"(?:(?:{_WHITESPACE}++|(?=[+-]))([^{SPACES}]++).*)?"
)
_ISO_8601 = (
    r"(\d{4})-(\d\d)-(\d\d)t(\d\d):(\d\d):(\d\d)(?:[.,](\d{1,3}+)\d*+)?"
    r"(z|[+-]\d\d?(?::\d\d)?|[+-]\d{4})?"
)
_LOOSE_ZONE = r"r'^(?:gmt|utc)?([+-]\d\d?)(?::(\d\d))?\z'"


def rfc_2822_ms(column: str, loose_zones: bool = False) -> Column:
    """Parse an RFC 2822 date to epoch milliseconds, or null if it is malformed or invalid.

    Signed numeric offsets are parsed as hhmm, so ``+07`` is seven minutes. Unknown zones default
    to UTC. With ``loose_zones``, ``+07``, ``+07:00`` and ``GMT+7`` all mean seven hours.
    """
    return F.expr(
        _rfc_2822_epoch_ms_sql(_regex_groups_sql(column, _RFC_2822, 7), loose_zones)
    )


def rfc_2822_sql(column: str, loose_zones: bool = False) -> str:
    """Build ``rfc_2822_ms`` SQL for use in a lambda, binding the groups so the regex runs once."""
    epoch_ms = _rfc_2822_epoch_ms_sql("date_groups", loose_zones)
    return f"transform(array({_regex_groups_sql(column, _RFC_2822, 7)}), date_groups -> {epoch_ms})[0]"


def iso_8601_ms(column: str) -> Column:
    """Parse an ISO 8601 timestamp to epoch milliseconds, or null. The zone defaults to UTC."""
    *datetime_fields, fraction, zone = _array_elements_sql(
        _regex_groups_sql(column, _ISO_8601, 8), 8
    )
    return F.expr(
        f"{_utc_epoch_ms_sql(*datetime_fields)} + int(rpad({fraction}, 3, '0')) - {_zone_offset_ms_sql(zone, True)}"
    )


def utc_day(epoch_ms: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    days = f"{epoch_ms} DIV {_DAY_MS} - if({epoch_ms} % {_DAY_MS} < 0, 1, 0)"
    return F.expr(f"date_from_unix_date(try_cast({days} AS int))")


def batch_id(run_at: str = "run_at") -> Column:
    """Format a timestamp column as ``news_YYYYMMDD_HHMMSS`` in UTC."""
    utc = f"timestampadd(SECOND, unix_seconds({run_at}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(f"concat('news_', translate(CAST({utc} AS string), ' -:', '_'))")


def _regex_groups_sql(column: str, regex: str, n_groups: int) -> str:
    """Build SQL to extract capture groups from the lowercased text; all are empty on no match."""
    pattern = rf"(?s)^(?:{_WHITESPACE}*+{regex}{_WHITESPACE}*+\z|.*)"
    replacement = " ".join(f"${group + 1}" for group in range(n_groups))
    return f"split(regexp_replace(lower({column}), r'{pattern}', '{replacement}'), ' ')"


def _array_elements_sql(array: str, count: int) -> list[str]:
    return [f"get({array}, {index})" for index in range(count)]


def _rfc_2822_epoch_ms_sql(groups: str, loose_zones: bool) -> str:
    day, month, year, hour, minute, second, zone = _array_elements_sql(groups, 7)
    year = f"if(length({year}) = 2, if({year} > '68', '19', '20'), '') || {year}"
    month = f"find_in_set({month}, '{','.join(MONTHS)}')"
    return f"{_utc_epoch_ms_sql(year, month, day, hour, minute, second)} - {_zone_offset_ms_sql(zone, loose_zones)}"


def _utc_epoch_ms_sql(*fields: str) -> str:
    """Build SQL for epoch milliseconds from UTC year-to-second fields; null if invalid."""
    year, *middle, second = (f"int(concat('0', {digits}))" for digits in fields)
    # Spark would otherwise accept year 0 and roll second 60 over to the next minute.
    validated = [f"nullif({year}, 0)", *middle, f"nullif({second}, 60)"]
    return f"unix_millis(try_make_timestamp({', '.join(validated)}, 'Z'))"


def _zone_offset_ms_sql(zone: str, loose_zones: bool) -> str:
    """Build SQL for a zone's UTC offset in milliseconds; null for offsets of a day or more."""
    hours, minutes = (
        f"regexp_extract({zone}, {_LOOSE_ZONE}, {group})" for group in (1, 2)
    )
    hhmm = rf"""try_cast(CASE
        WHEN {loose_zones} AND {zone} RLIKE {_LOOSE_ZONE} THEN {hours} || rpad({minutes}, 2, '0')
        WHEN {zone} RLIKE r'^[+-]\d++\z' THEN {zone}
        ELSE coalesce(try_element_at(str_to_map('{ZONE_OFFSETS}'), {zone}), '0')
    END AS int)"""
    offset = f"({hhmm} DIV 100 * 60 + {hhmm} % 100) * 60000"
    return f"if(abs({offset}) < {_DAY_MS}, {offset}, NULL)"
