"""DuckDB SQL equivalents of the segmentation queries. ``docs_sql`` selects ``id`` and ``text``."""

from newsloom.queries.common_sql import PUNCTUATION_CHARS, WHITESPACE_CHARS

_ARTICLES = "SELECT article_id AS id, text FROM articles"

LOAD_SEGMENT_RULES = r"""
WITH lines AS (
    SELECT line_no, CAST(length(regexp_extract(line, '^\t*')) AS INTEGER) AS depth,
        regexp_extract(line, '"([^"]*)"$', 1) AS conclusion,
        regexp_extract_all(line, 'object\.(\w+) == "(.*?)" (?:and|:) ', 1) AS names,
        regexp_extract_all(line, 'object\.(\w+) == "(.*?)" (?:and|:) ', 2) AS literals
    FROM segment_rules),
tests AS (
    SELECT child.*, parent.line_no AS parent_line_no,
        unnest(range(greatest(len(child.names), 1))) AS place
    FROM lines AS child
    ASOF LEFT JOIN lines AS parent
        ON parent.depth = child.depth - 1 AND child.line_no > parent.line_no)
SELECT line_no, CAST(place AS INTEGER) AS test_pos, parent_line_no, depth,
    regexp_extract(lower(names[place + 1]), 'word|tag') AS field,
    CAST(CASE
        WHEN names[place + 1] LIKE 'prev%' THEN '-' || names[place + 1][-1]
        WHEN names[place + 1] LIKE 'next%' THEN names[place + 1][-1]
        WHEN len(names) > 0 THEN '0' END AS INTEGER) AS token_offset,
    literals[place + 1] AS literal, conclusion
FROM tests
"""


def _tokenize_sql(docs_sql: str) -> str:
    return f"""
    WITH texts AS (
        SELECT id, regexp_extract_all(
            lower(nfc_normalize(text)), '[.!?…][{WHITESPACE_CHARS}]|[{PUNCTUATION_CHARS}]|[^{PUNCTUATION_CHARS}{WHITESPACE_CHARS}]+') AS found
        FROM ({docs_sql})),
    flat AS (
        SELECT *, regexp_full_match(token, '[.!?…][{WHITESPACE_CHARS}]') AS is_last
        FROM (SELECT id, unnest(found) AS token, generate_subscripts(found, 1) AS place
            FROM texts)),
    numbered AS (
        SELECT *, count(*) FILTER (is_last) OVER (PARTITION BY id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sent
        FROM flat)
    SELECT id, CAST(sent AS INTEGER) AS sent,
        CAST(row_number() OVER (PARTITION BY id, sent ORDER BY place) - 1 AS INTEGER) AS pos,
        if(is_last, token[1], token) AS form
    FROM numbered"""


def _initial_tags_sql(docs_sql: str) -> str:
    return f"""
    WITH tokens AS MATERIALIZED ({_tokenize_sql(docs_sql)}),
    sentences AS (SELECT id, sent, list(form ORDER BY pos) AS forms FROM tokens GROUP BY ALL),
    runs AS (
        SELECT id, sent, n, unnest(range(len(forms) - n + 1)) AS pos, unnest(list_transform(
            range(len(forms) - n + 1), lambda i: array_to_string(forms[i + 1:i + n], ' '))) AS word
        FROM sentences, (SELECT DISTINCT len(string_split(word, ' ')) AS n FROM lexicon)),
    longest AS (SELECT id, sent, pos, max(n) AS n
        FROM runs SEMI JOIN lexicon USING (word) GROUP BY ALL)
    SELECT id, sent, list(form ORDER BY pos) AS forms, list_reduce(
        list('B' || repeat('I', coalesce(n, 1) - 1) ORDER BY pos),
        lambda tags, word, place: if(length(tags) = place - 1, tags || word, tags)) AS tags
    FROM tokens LEFT JOIN longest USING (id, sent, pos) GROUP BY id, sent"""


def _rule_traversal_sql(docs_sql: str) -> str:
    """Build a query with one row per token and matched rule; ``decides`` marks the final match."""
    return f"""
    WITH RECURSIVE tests AS MATERIALIZED ({LOAD_SEGMENT_RULES}),
    rules AS MATERIALIZED (
        SELECT line_no, parent_line_no, conclusion,
            list(token_offset + if(field = 'word', 3, 8) ORDER BY test_pos) AS slots,
            list(literal ORDER BY test_pos) AS literals
        FROM tests GROUP BY ALL),
    padded AS (
        SELECT id, sent, unnest(range(len(forms))) AS pos, ['', ''] || forms || ['', ''] AS forms,
            ['', ''] || string_split(tags, '') || ['', ''] AS tags
        FROM ({_initial_tags_sql(docs_sql)})),
    contexts AS MATERIALIZED (
        SELECT id, sent, pos, forms[pos + 1:pos + 5] || tags[pos + 1:pos + 5] AS context
            FROM padded),
    walk AS (
        SELECT contexts.*, line_no FROM contexts, rules WHERE parent_line_no IS NULL
        UNION ALL
        SELECT id, sent, pos, any_value(context), min(rules.line_no)
        FROM (SELECT *, unnest(context) AS value, unnest(range(1, 11)) AS slot FROM walk) AS here
        JOIN rules ON parent_line_no = here.line_no AND slots[1] = slot AND literals[1] = value
        WHERE list_select(context, slots) = literals GROUP BY id, sent, pos)
    SELECT id, sent, CAST(pos AS INTEGER) AS pos, context[3] AS form, context[8] AS initial_tag,
        if(parent_line_no IS NULL, context[8], conclusion) AS tag, line_no,
        line_no = max(line_no) OVER (PARTITION BY id, sent, pos) AS decides
    FROM walk JOIN rules USING (line_no)"""


def segment_sql(docs_sql: str) -> str:
    return f"""
    WITH docs AS MATERIALIZED ({docs_sql}),
    tokens AS (
        SELECT *, tag = 'I' AND pos > 0 AS is_inside FROM ({_rule_traversal_sql("FROM docs")}) WHERE decides)
    SELECT id,
        coalesce(string_agg(if(is_inside, '_', ' ') || form, '' ORDER BY sent, pos)[2:], '')
            AS segmented_text,
        CAST(count(*) FILTER (NOT is_inside) AS INTEGER) AS n_words
    FROM docs LEFT JOIN tokens USING (id) GROUP BY id"""


SYLLABLE_TABLE = (
    f"SELECT id AS article_id, sent, pos, form FROM ({_tokenize_sql(_ARTICLES)})"
)

DICTIONARY_TAGS = (
    f"SELECT id AS article_id, sent, tags FROM ({_initial_tags_sql(_ARTICLES)})"
)

RULE_CORRECTIONS = f"""
SELECT id AS article_id, sent, pos, form, tag, line_no
FROM ({_rule_traversal_sql(_ARTICLES)}) WHERE decides AND tag != initial_tag
"""

SEGMENT_WORDS = (
    f"SELECT id AS article_id, segmented_text, n_words FROM ({segment_sql(_ARTICLES)})"
)

RULE_USAGE = f"""
SELECT line_no, count(id) AS n_reached, count(*) FILTER (decides) AS n_decided,
    count(*) FILTER (decides AND tag != initial_tag) AS n_changed
FROM segment_rules LEFT JOIN ({_rule_traversal_sql(_ARTICLES)}) USING (line_no) GROUP BY line_no
"""

DICTIONARY_CANDIDATES = rf"""
WITH adjacent AS (
    SELECT form AS head, lead(form) OVER (PARTITION BY id, sent ORDER BY pos) AS tail
    FROM ({_tokenize_sql(_ARTICLES)})),
pairs AS (
    SELECT head || ' ' || tail AS word, count(*) AS n, count(*) * sum(count(*)) OVER () AS observed,
        sum(count(*)) OVER (PARTITION BY head) * sum(count(*)) OVER (PARTITION BY tail) AS expected
    FROM adjacent WHERE regexp_full_match(head || tail, '[\p{{L}}\p{{M}}]+') GROUP BY head, tail)
SELECT word, n, ln(observed / expected) AS pmi
FROM pairs ANTI JOIN lexicon USING (word) WHERE n >= 5 AND observed >= 10 * expected
"""
