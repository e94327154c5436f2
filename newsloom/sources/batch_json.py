"""Encode and decode the batch format: a JSON array with one object per article.

Spark parses each file as a variant. Python's ``json`` is the fallback for the few files that Spark
cannot parse, such as those with duplicate keys. It is also used when a record's raw JSON must be
preserved, because Spark reformats numbers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.functions.values import map_values

BATCH_PREFIX, BATCH_SUFFIX = "news_", ".json"
BATCH_ID = f"left(file_name, length(file_name) - {len(BATCH_SUFFIX)}) AS batch_id"

# The declared record schema, as (column, JSON field, type).
ARTICLE_FIELDS = (
    ("source", "source", pa.string()),
    ("url", "url", pa.string()),
    ("title", "title", pa.string()),
    ("published_ms", "timestamp", pa.int64()),
    ("text", "text", pa.string()),
)
# Fields added by the cleaning step.
CLEANING_FIELDS = (("processed_text", "processed_text", pa.string()),)
ARTICLE_COLUMNS = [column for column, _, _ in ARTICLE_FIELDS]

Fields = tuple[tuple[str, str, pa.DataType], ...]

IS_PROBLEM = "kind IN ('not_array', 'unreadable')"

_SPACES = " \t\n\r"
_MARK = re.compile(f"[{_SPACES}]*(.?)[{_SPACES}]*")
_VARIANT_TYPES = {pa.string(): "STRING", pa.int64(): "BIGINT"}


def is_batch_name(name: str) -> bool:
    return name.startswith(BATCH_PREFIX) and name.endswith(BATCH_SUFFIX)


def is_batch_name_column(name: Column) -> Column:
    return name.startswith(BATCH_PREFIX) & name.endswith(BATCH_SUFFIX)


def decode_elements(
    files: DataFrame,
    fields: Fields = ARTICLE_FIELDS,
    keep_members: bool = False,
    read_content: Callable[[str | None], bytes | None] | None = None,
) -> DataFrame:
    """Decode each file into one row per array element, or a single row if it has no elements.

    ``files`` has ``file_name``, ``content`` and optionally ``positions``, the elements' positions
    within their batch. ``kind`` is ``record`` or ``skipped`` for an element and ``empty``,
    ``not_array`` or ``unreadable`` for a file. Missing fields and type mismatches become null.
    ``keep_members`` adds ``members``: the raw JSON of all the record's original fields.

    If ``read_content`` is given, ``files`` has a ``path`` column instead of ``content``, and the
    function is called to read each path.
    """
    column_types = {column: dtype for column, _, dtype in fields}
    column_types |= {"members": pa.string()} if keep_members else {}
    return_type = pa.list_(pa.struct({"kind": pa.string(), **column_types}))

    def decode(content: bytes | None) -> list[dict]:
        return _decode(content, fields, keep_members)

    if "positions" not in files.columns:
        files = files.withColumn("positions", F.expr("array(0)"))
    content = (
        _apply_udf(read_content, "path", pa.binary())
        if read_content
        else F.expr("binary(content)")
    )
    if keep_members and read_content:
        # Each Python step in a task uses its own worker, so read and decode in a single UDF.
        decoded = _apply_udf(
            lambda path: decode(read_content(path)), "path", return_type
        )
    elif keep_members:
        decoded = _apply_udf(decode, content, return_type)
    else:
        files = files.select("file_name", "positions", content.alias("content"))
        files = _with_spark_elements(files, fields)
        unparsed_content = F.expr("if(elements IS NULL, content, NULL)")
        decoded = F.coalesce(
            "elements", _apply_udf(decode, unparsed_content, return_type)
        )
    exploded = files.select(
        "file_name", "positions", F.posexplode(decoded).alias("index", "element")
    )
    pos_expr = "if(element.kind IN ('record', 'skipped'), nvl(get(positions, index), index), NULL)"
    return exploded.selectExpr(
        "file_name",
        "element.kind",
        f"{pos_expr} AS record_pos",
        *(f"element.{c}" for c in column_types),
    )


def decode_table(batch_files: DataFrame, fields: Fields = ARTICLE_FIELDS) -> DataFrame:
    """Run ``decode_elements`` on complete batches in a table of ``file_name`` and ``content``."""
    return decode_elements(
        batch_files.where(is_batch_name_column(batch_files["file_name"])), fields
    )


def filter_records(elements: DataFrame) -> DataFrame:
    return elements.where("kind = 'record'").drop("kind")


def get_rejected_batches(elements: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``reason`` for each batch that is not a valid JSON array."""
    return (
        elements.where(IS_PROBLEM)
        .groupBy("file_name")
        .agg(F.expr("max(kind) AS reason"))
    )


def get_file_status(elements: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok, not_array or unreadable), with element counts if ok."""
    counts = elements.groupBy("file_name").agg(
        F.expr(f"max(kind) FILTER (WHERE {IS_PROBLEM}) AS problem"),
        F.expr("count_if(kind = 'record') AS n_records"),
        F.expr("count_if(kind = 'skipped') AS n_skipped"),
    )
    return counts.selectExpr(
        "file_name",
        "coalesce(problem, 'ok') AS status",
        "if(problem IS NULL, n_records, NULL) AS n_records",
        "if(problem IS NULL, n_skipped, NULL) AS n_skipped",
    )


def encode_record(
    fields: Fields = ARTICLE_FIELDS, members: str | None = None
) -> Column:
    """Serialize ``fields`` as a JSON object, prepending any raw fields in the ``members`` column."""
    values = F.struct(*(F.col(column).alias(field) for column, field, _ in fields))
    encoded = F.to_json(values, {"ignoreNullFields": "false"})
    if members is None:
        return encoded
    encoded_tail = F.substr(encoded, F.lit(2))
    return F.concat(
        F.lit("{"), F.concat_ws(",", F.nullif(members, F.lit("")), encoded_tail)
    )


def _apply_udf(func: Callable, column: Column | str, kind: pa.DataType) -> Column:
    @F.arrow_udf(from_arrow_type(kind))
    def map_udf(values: pa.Array) -> pa.Array:
        return map_values(func, values, kind)

    return map_udf(column)


def _with_spark_elements(files: DataFrame, fields: Fields) -> DataFrame:
    """Add the decoded ``elements`` column, which is null if Spark cannot parse ``content``."""
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    parse_expr = f"""try_parse_json('[' || try_validate_utf8(string(content)) || ',"{sentinel}"]')"""
    is_fully_parsed = f"try_variant_get(pair, '$[1]', 'string') = '{sentinel}'"
    # Each operation copies the variant, so extract all fields at once. Non-objects become null.
    fields_ddl = ", ".join(f"`{field}`: variant" for _, field, _ in fields)
    record_exprs = {"kind": "if(e IS NULL, 'skipped', 'record')"}
    for column, field, dtype in fields:
        value = f"e.`{field}`"
        sql_type = _VARIANT_TYPES[dtype]
        record_exprs[column] = (
            f"if(schema_of_variant({value}) = '{sql_type}', CAST({value} AS {sql_type}), NULL)"
        )
    empty_exprs = dict.fromkeys(record_exprs, "NULL") | {
        "kind": "if(items IS NULL, 'not_array', 'empty')"
    }
    record_sql, empty_sql = (
        ", ".join(f"{exprs[name]} AS {name}" for name in exprs)
        for exprs in (record_exprs, empty_exprs)
    )
    elements_expr = f"if(size(items) > 0, transform(items, e -> struct({record_sql})), array(struct({empty_sql})))"
    return (
        files.withColumn("pair", F.expr(parse_expr))
        .withColumn(
            "items", F.try_variant_get("pair", "$[0]", f"array<struct<{fields_ddl}>>")
        )
        .selectExpr(
            *files.columns, f"if({is_fully_parsed}, {elements_expr}, NULL) AS elements"
        )
    )


def _decode(content: bytes | None, fields: Fields, keep_members: bool) -> list[dict]:
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    rows = []
    try:
        text = (content or b"").decode().strip(_SPACES)
        if not text.startswith("["):
            decoder.decode(text)
            return [{"kind": "not_array"}]
        for element, raw_json in _iter_json_values(text, decoder):
            row = {"kind": "record" if isinstance(element, dict) else "skipped"}
            if isinstance(element, dict):
                row |= {
                    column: _coerce_value(element.get(field), dtype)
                    for column, field, dtype in fields
                }
                row["members"] = keep_members and _extract_original_members(
                    element, raw_json, decoder
                )
            rows.append(row)
    except (ValueError, RecursionError):
        return [{"kind": "unreadable"}]
    return rows or [{"kind": "empty"}]


def _iter_json_values(
    text: str, decoder: json.JSONDecoder
) -> Iterator[tuple[object, str]]:
    """Yield (value, raw JSON) for an array's elements or an object's alternating keys and values."""
    separators, closing = ((",",), "]") if text[0] == "[" else ((",", ":"), "}")
    delimiter = _MARK.match(text)
    if text[delimiter.end() :] == closing:
        return
    while True:
        value, end = decoder.raw_decode(text, delimiter.end())
        yield value, text[delimiter.end() : end]
        delimiter = _MARK.match(text, end)
        if delimiter[1] == closing and delimiter.end() == len(text):
            return
        if delimiter[1] not in separators:
            raise ValueError(f"unexpected {delimiter[1]!r} at {end}")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _coerce_value(value: object, kind: pa.DataType) -> bytes | int | None:
    if type(value) is str and kind == pa.string():
        return value.encode(errors="replace")
    if type(value) is int and kind == pa.int64() and -(2**63) <= value < 2**63:
        return value
    return None


def _extract_original_members(
    record: dict, written: str, decoder: json.JSONDecoder
) -> str:
    """Return the raw JSON inside a record's braces, excluding fields from a prior cleaning run."""
    stale_fields = {field for _, field, _ in CLEANING_FIELDS}
    if stale_fields.isdisjoint(record):
        return written[1:-1].strip(_SPACES)
    tokens = _iter_json_values(written, decoder)
    members = (
        f"{key}:{value}"
        for (name, key), (_, value) in zip(tokens, tokens)
        if name not in stale_fields
    )
    return ",".join(members)
