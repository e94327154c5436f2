"""DuckDB SQL equivalents of the drop folder queries."""

_FILES = """
SELECT *, status != 'ignored'
    AND file_name = max(file_name) FILTER (status != 'ignored') OVER () AS is_latest
FROM (
    SELECT file_name, CASE
        WHEN NOT (starts_with(file_name, 'news_') AND ends_with(file_name, '.json')) THEN 'ignored'
        WHEN json_valid(content) IS NOT TRUE THEN 'unreadable'
        WHEN json_type(content) != 'ARRAY' THEN 'not_array'
        ELSE 'ok' END AS status,
        json_extract(if(status = 'ok', content, NULL), '$[*]') AS elements
    FROM batch_files)
"""


def _json_field_sql(name: str, types: str = "'VARCHAR'") -> str:
    return (
        f"if(json_type(element, '$.{name}') IN ({types}), element ->> '$.{name}', NULL)"
    )


READ_BATCHES = f"""
SELECT file_name, CAST(place - 1 AS INTEGER) AS record_pos, {_json_field_sql("source")} AS source,
    {_json_field_sql("url")} AS url, {_json_field_sql("title")} AS title,
    TRY_CAST({_json_field_sql("timestamp", "'BIGINT', 'UBIGINT'")} AS BIGINT) AS published_ms,
    {_json_field_sql("text")} AS text
FROM (SELECT file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
      FROM ({_FILES}))
WHERE json_type(element) = 'OBJECT'
"""

BATCH_FILE_AUDIT = f"""
SELECT file_name, status,
    len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) AS n_records,
    len(elements) - n_records AS n_skipped, is_latest
FROM ({_FILES})
"""

LATEST_RECORDS = f"""
SELECT * FROM ({READ_BATCHES}) WHERE file_name IN (SELECT file_name FROM ({_FILES}) WHERE is_latest)
"""

SEEN_URLS = f"SELECT DISTINCT url FROM ({LATEST_RECORDS}) WHERE url IS NOT NULL"
