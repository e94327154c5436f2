"""Parse the segmentation rule file into a DataFrame.

Each line is one rule. A tab-indented rule is an exception to the nearest less-indented rule above::

    True : object.conclusion = "B"
    <tab>object.tag == "B" : object.conclusion = "B"
    <tab><tab>object.prevWord1 == "hà" and object.word == "nội" : object.conclusion = "I"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.sources.files import Location, PathLike

MAX_RULES = 200_000

_RULE_PATTERN = r'(?s)^(\t*)(.*) : object\.conclusion = "([^"]*)"\s*\z'
_FIELD_NAME_PATTERN = "word|tag|(?:prev|next)(?:Word|Tag)[12]"
# A literal may be a colon or a quote, so match up to the next test or the end of the condition.
_CONDITION_PATTERN = (
    rf'(?s)object\.({_FIELD_NAME_PATTERN}) == "(.*?)"(?= and object\.|\z)'
)


def read_rule_file(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read each non-blank ``line`` of a rule file, with its 1-based ``line_no``."""
    content = spark.read.text(str(Location(path)), wholetext=True)
    lines = content.select(
        F.posexplode(F.split("value", r"\r?\n")).alias("index", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).selectExpr(
        "index + 1L AS line_no", "line"
    )


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse rules into ``line_no``, ``parent_line_no``, ``depth``, ``tests`` and ``conclusion``.

    Each test has ``field`` (word or tag), ``token_offset`` and ``literal``. Validation is lazy:
    evaluating the result raises an error with the line number if a rule is malformed or has no
    parent. It also fails beyond ``MAX_RULES`` lines, since every task must hold the rule tree.
    """
    parts = lines.limit(MAX_RULES + 1).select(
        "line_no",
        F.length(F.regexp_extract("line", _RULE_PATTERN, 1)).alias("depth"),
        F.regexp_extract("line", _RULE_PATTERN, 2).alias("condition"),
        F.regexp_extract("line", _RULE_PATTERN, 3).alias("conclusion"),
    )
    tests = {
        name: F.regexp_extract_all("condition", F.lit(_CONDITION_PATTERN), group)
        for group, name in enumerate(["written", "names", "literals"])
    }
    error_sql = f"""CASE
        WHEN position > {MAX_RULES} THEN 'is beyond the limit of {MAX_RULES} rules'
        WHEN condition = '' OR condition NOT IN ('True', array_join(written, ' and '))
            THEN 'is not a rule'
        WHEN parent_line_no IS NULL AND (depth > 0 OR position > 1) THEN 'has no parent'
    END"""
    rules = _with_parents(parts).withColumns({**tests, "problem": F.expr(error_sql)})
    validated = rules.filter(
        "if(problem IS NULL, true, raise_error(concat('line_no ', line_no, ' ', problem)))"
    )
    return validated.selectExpr(
        "line_no",
        "parent_line_no",
        "depth",
        """zip_with(names, literals, (name, literal) -> named_struct(
            'field', if(name ILIKE '%word%', 'word', 'tag'),
            'token_offset', CASE left(name, 4)
                WHEN 'prev' THEN -int(right(name, 1)) WHEN 'next' THEN int(right(name, 1)) ELSE 0
            END,
            'literal', literal
        )) AS tests""",
        "conclusion",
    )


def _with_parents(rules: DataFrame) -> DataFrame:
    """Add each rule's ``parent_line_no`` and ``position``.

    Each rule is exploded into its own level as a candidate parent and the level above as a child.
    """
    levels = rules.selectExpr("*", "explode(array(depth, depth - 1, NULL)) AS level")
    window = Window.partitionBy("level").orderBy("line_no")
    annotated = levels.withColumns(
        {
            "above": F.expr("max(if(level = depth, line_no, NULL))").over(window),
            "place": F.row_number().over(window),
        }
    )
    # The null level contains every rule, so its row numbers give each rule's position in the file.
    return annotated.groupBy(*rules.columns).agg(
        F.expr("max(above) FILTER (WHERE level < depth) AS parent_line_no"),
        F.expr("max(place) AS position"),
    )
