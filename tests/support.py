"""Shared test data builders and assertions. All articles, feeds and URLs are synthetic."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.sources.tables import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def at_hour(hours):
    return datetime(2025, 3, 9, tzinfo=UTC) + timedelta(hours=hours)


def epoch_ms(dt):
    return int(dt.timestamp() * 1000)


def make_rss(*links):
    """Build an RSS feed that lists ``links`` from newest to oldest."""
    items = "".join(
        f"<item><title>About {link}</title><link>{link}</link>"
        f"<pubDate>{format_datetime(at_hour(-i - 1))}</pubDate></item>"
        for i, link in enumerate(links)
    )
    return f"<rss><channel>{items}</channel></rss>"


def make_article(
    article_id, text, title=None, url=None, batch="news_1", source="daily", ms=None
):
    return (article_id, batch, source, url, title, ms, text)


def make_arrow_table(schema, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(folder, table_name, rows):
    """Append ``rows`` as a new Parquet file to an input table in ``folder``."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder, tables):
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def read_published_records(batch):
    """Read a published batch's records via its manifest, as an external consumer would."""
    manifest = json.loads((Path(batch) / "manifest.json").read_text())
    parts = (
        json.loads((Path(batch) / entry["part"]).read_text()) for entry in manifest
    )
    return [record for part in parts for record in part]


def collect_file_names(files):
    return sorted({name for (name,) in collect_rows(files, "file_name")})


def collect_rows(result, *columns):
    """Collect a Spark or Arrow result as tuples, sorted by their non-float values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = table.select(columns or table.column_names).to_pydict().values()
    return sorted(
        zip(*values), key=lambda row: [(v is not None, v) for v in row if _is_exact(v)]
    )


def collect_as_dict(result, key_col, value_col):
    rows = collect_rows(result, key_col, value_col)
    assert len(dict(rows)) == len(rows), f"{key_col} is not unique"
    return dict(rows)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(Path(folder) / f"{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result, expected):
    assert result.schema.names == expected.schema.names
    actual_rows = collect_rows(result)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def crash_at_call(monkeypatch, target, name, call_number):
    """Patch a function so its ``call_number``-th call raises ``SimulatedCrash`` instead of running."""
    original = getattr(target, name)
    call_counter = iter(range(1, 1_000_000))

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, crashing_wrapper)


def _is_exact(value):
    return not isinstance(value, float)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
