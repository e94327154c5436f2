"""Read and write WARC 1.1 archives, using revisit records to deduplicate payloads.

Each record is a separate gzip member, so an index can address it by offset and length.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.frames import (
    attach,
    limit_arrow_batch_size,
    temp_column_name,
    store_with_metrics,
    text_or_empty,
)
from newsloom.sources.files import Location, PathLike

ARCHIVE_BYTES = 32 << 20
NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00Z"
CAPTURES = (
    "page_id bigint, url string, date string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, archive string, offset bigint, length bigint"
)

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, folder: PathLike, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row and return each ``archive`` with its ``n_records`` and ``n_bytes``.

    ``pages`` has ``page_id``, ``url``, ``html`` and optionally ``fetched_at``. Among identical
    payloads of at least ``min_revisit_bytes``, the row with the largest ``page_id`` is written as
    a response and the rest as revisits. Rows tied for the largest are all responses, and a null
    ``page_id`` sorts lowest. Null ``html`` becomes an empty payload; a missing URL or timestamp
    defaults to ``NO_URL`` or ``NO_DATE``. Spaces, control characters and non-ASCII characters in
    URLs are percent-encoded.

    Archives are written atomically and named by content hash. The returned DataFrame is the
    manifest of valid archives, since a failed task may leave orphaned files behind.
    """
    limit_arrow_batch_size(pages.sparkSession)
    timestamp_sql = (
        "CAST(fetched_at AS timestamp)" if "fetched_at" in pages.columns else "NULL"
    )
    utc_sql = f"timestampadd(SECOND, unix_seconds({timestamp_sql}), TIMESTAMP_NTZ '1970-01-01')"
    date = F.expr(
        f"coalesce(replace(CAST({utc_sql} AS string), ' ', 'T') || 'Z', '{NO_DATE}')"
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    capture = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"), "url", date.alias("date")
    )
    records = pages.select("page_id", capture.alias("capture"), payload)

    eligible = records.where(F.length("payload") >= min_revisit_bytes)
    by_digest = eligible.select(F.sha1("payload").alias("digest"), "capture").groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicated = originals.where("copies > 1").drop("copies")
    records = attach(
        records, duplicated, {"digest": F.sha1("payload")}, spread_by="page_id"
    )
    records = records.withColumn(
        "original", F.expr("if(original.page_id <=> page_id, NULL, original)")
    )
    folder, target_bytes = Location(folder).make_folder(), ARCHIVE_BYTES

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                members.append(
                    zlib.compress(_serialize_record(**row), level=1, wbits=_GZIP)
                )
                buffered_bytes += len(members[-1])
                if buffered_bytes >= target_bytes:
                    yield _publish(folder, members)
                    members, buffered_bytes = [], 0
        if members:
            yield _publish(folder, members)

    schema = "archive string, n_records bigint, n_bytes bigint"
    archives = store_with_metrics(
        records.drop("page_id").mapInArrow(write_partition, schema)
    )
    return archives.frame.repartition(max(1, archives.rows))


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read one ``CAPTURES`` row per response or revisit in each ``archive``.

    A response's size and digest are computed from its payload. A digest that does not match the
    header raises an error, as does a truncated file. A revisit reports the size and digest of the
    payload it references. ``with_payload`` adds a ``payload`` column, which is null for revisits.
    Each partition of ``archives`` is read by one task.
    """
    schema = StructType.fromDDL(CAPTURES + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for offset, length, record in _iter_gzip_members(Location(path)):
                if capture := parse_record(record):
                    captures.append(
                        dict(capture, archive=path, offset=offset, length=length)
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(captures, arrow_schema)
                    captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    return archives.select("archive").dropna().mapInArrow(read_partition, schema)


def with_payloads(captures: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``payload`` to ``captures`` using range reads instead of scanning whole archives.

    A revisit gets the payload of a response in ``index`` with the same digest, or null if there is
    none. Both DataFrames must have the ``CAPTURES`` columns.
    """
    join_keys = {"payload_digest": F.col("payload_digest")}
    location_col = temp_column_name(captures)
    digests = captures.select("payload_digest").distinct()
    responses = attach(
        index.where("record_type = 'response'"),
        digests,
        join_keys,
        "offset",
        "left_semi",
    )
    first_location = F.min(F.struct("archive", "offset", "length")).alias(location_col)
    locations = responses.groupBy("payload_digest").agg(first_location)
    joined = attach(captures.drop("payload"), locations, join_keys, spread_by="offset")

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_cached = lru_cache(maxsize=1)(_read_payload)
        for batch in batches:
            start, payloads, buffered_bytes = 0, [], 0
            for stop, location in enumerate(batch[location_col].to_pylist(), 1):
                payloads.append(location and read_cached(**location))
                buffered_bytes += len(payloads[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                    batch_slice = batch[start:stop].drop_columns(location_col)
                    yield batch_slice.append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    start, payloads, buffered_bytes = stop, [], 0

    schema = (
        joined.drop(location_col)
        .withColumn("payload", F.lit(None).cast("binary"))
        .schema
    )
    return joined.sortWithinPartitions(location_col).mapInArrow(fetch_payloads, schema)


def parse_record(record: bytes) -> dict | None:
    """Parse an uncompressed response or revisit record. Return ``None`` for other record types."""
    raw_header, _, body = record.partition(b"\r\n\r\n")
    header = _parse_header_fields(raw_header)
    if header["warc-type"] not in ("response", "revisit"):
        return None
    http_header, _, payload = body[: int(header["content-length"])].partition(
        b"\r\n\r\n"
    )
    declared_digest = header.get("warc-payload-digest", "")
    if header["warc-type"] == "response":
        size, digest = len(payload), _digest(payload)
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"the payload of record {header['warc-record-id']} is damaged"
            )
    else:
        payload = None
        size = _parse_optional_int(
            _parse_header_fields(http_header).get("content-length")
        )
        digest = declared_digest.removeprefix("sha1:")
    return {
        "page_id": _parse_optional_int(header.get("page-id")),
        "url": header["warc-target-uri"],
        "date": header["warc-date"],
        "record_type": header["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(header.get("refers-to-page-id")),
        "payload": payload,
    }


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = _digest(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _publish(folder: Location, members: list[bytes]) -> pa.RecordBatch:
    content = b"".join(members)
    file = folder / f"{hashlib.sha1(content).hexdigest()}.warc.gz"
    file.write_atomically(content)
    manifest_entry = {
        "archive": str(file),
        "n_records": len(members),
        "n_bytes": len(content),
    }
    return pa.RecordBatch.from_pylist([manifest_entry])


def _iter_gzip_members(file: Location) -> Iterator[tuple[int, int, bytes]]:
    """Stream a file, yielding each gzip member's offset, length and decompressed content."""
    with file.open() as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, bytes_read = zlib.decompressobj(_GZIP), len(buffer)
            parts = [decompressor.decompress(buffer)]
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{file} is cut off in the record at byte {offset}"
                    )
                bytes_read += len(chunk)
                parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            yield offset, bytes_read - len(buffer), b"".join(parts)
            offset += bytes_read - len(buffer)


def _read_payload(archive: str, offset: int, length: int) -> bytes:
    member = Location(archive).read_range(offset, length)
    return parse_record(zlib.decompress(member, _GZIP))["payload"]


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['page_id']} {capture['url']} {capture['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
