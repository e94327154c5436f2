"""Day-to-day trend tracking that keeps a trend's ID stable as its topic drifts.

Each crawl day is a run that clusters the articles of the last few days. A topic continues a trend
if it and a topic of the previous run are mutual best matches by number of shared articles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import string_array
from newsloom.functions.vectors import is_valid_vector
from newsloom.operators.components import connected_components
from newsloom.operators.density import RADIUS, cluster_by_radius
from newsloom.operators.keywords import IS_TOPIC
from newsloom.operators.skew import first_per_key, join_lookup, rank_all
from newsloom.sources.scratch import write_and_read
from newsloom.sources.store import Table

DAYS_PER_RUN = 3
RUNS_PER_STEP = 32
TREND_COLUMNS = [
    "run_day",
    "topic",
    "trend_id",
    "n_articles",
    "previous_topic",
    "n_shared",
]
RUNS_SCHEMA = (
    "run_day string, topic bigint, trend_id bigint, n_articles bigint, previous_topic bigint, "
    "n_shared bigint, article_id bigint"
)


def track_trends(
    articles: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    runs: Table,
    radius: float = RADIUS,
) -> None:
    """Append the clustered articles of each day after the last stored one to ``runs``.

    ``runs`` has the schema ``RUNS_SCHEMA``. A backlog of days is processed in steps, with all runs
    of a step computed together. Stored runs are immutable, so the job is idempotent.
    """
    article_days = articles.select(
        "article_id", F.substring("batch_id", 6, 8).alias("day")
    )
    days = sorted(row.day for row in article_days.select("day").distinct().collect())
    watermarks = [commit.tag.removeprefix("until-") for commit in runs.commits()[-1:]]
    n_processed = sum(day <= watermark for day in days for watermark in watermarks)
    valid_vectors = article_days.join(
        vectors.filter(is_valid_vector(dimensions)), "article_id"
    )
    for start in range(n_processed, len(days), RUNS_PER_STEP):
        run_days = days[start : start + RUNS_PER_STEP]
        lookback_days = days[max(0, start - DAYS_PER_RUN + 1) : start]
        members = write_and_read(
            _cluster_runs(valid_vectors, lookback_days, run_days, dimensions, radius)
        )
        previous_run = runs.read().filter(F.col("run_day").isin(days[:start][-1:]))
        max_trend_id = runs.read().agg(F.max("trend_id")).first()[0]
        trends = _assign_trend_ids(
            members, previous_run, -1 if max_trend_id is None else max_trend_id
        )
        rows = join_lookup(members, trends, ["run", "topic"], spread_by=["article_id"])
        rows = rows.withColumn("run_day", string_array(run_days)[F.col("run") - 1])
        runs.append(rows.select(*TREND_COLUMNS, "article_id"), f"until-{run_days[-1]}")


def _cluster_runs(
    vectors: DataFrame,
    lookback_days: Sequence[str],
    run_days: Sequence[str],
    dimensions: int,
    radius: float,
) -> DataFrame:
    """Cluster each run; return ``run`` (1-based), ``topic``, ``n_articles`` and ``article_id``."""
    first_run = F.array_position(
        string_array([*lookback_days, *run_days]), F.col("day")
    ) - len(lookback_days)
    run = F.explode(F.sequence(first_run, first_run + DAYS_PER_RUN - 1)).alias("run")
    copies = vectors.filter(F.col("day").isin(*lookback_days, *run_days)).select(
        "article_id", "vector", run
    )
    copies = copies.filter(F.col("run").between(1, len(run_days)))
    copies = write_and_read(copies.withColumn("copy", F.monotonically_increasing_id()))
    # An extra dimension separates runs by more than the radius, so one pass clusters them all.
    augmented_vector = f"array_append(vector, float(run * {2 * radius + 1})) AS vector"
    points = copies.selectExpr("copy AS article_id", augmented_vector)
    clusters = cluster_by_radius(points, dimensions + 1, radius)
    members = copies.drop("vector").join(
        clusters.filter(IS_TOPIC).toDF("copy", "cluster"), "copy"
    )
    members = write_and_read(members)

    sizes = members.groupBy("run", "cluster").agg(
        F.expr("count(1) AS n_articles"), F.expr("min(article_id) AS first_id")
    )
    ranked = rank_all(sizes, ["run"], [F.desc("n_articles"), "first_id"]).drop("run")
    assignments = join_lookup(
        members, ranked, ["cluster"], ["article_id"], key_size="n_articles"
    )
    return assignments.selectExpr(
        "run", "rank - 1 AS topic", "n_articles", "article_id"
    )


def _assign_trend_ids(
    members: DataFrame, previous_run: DataFrame, max_trend_id: int
) -> DataFrame:
    """Return ``trend_id``, ``previous_topic`` and ``n_shared`` per run and topic.

    ``previous_run`` is treated as run 0.
    """
    lagged = previous_run.selectExpr(
        "1L AS run", "topic AS previous_topic", "article_id"
    )
    lagged = lagged.union(members.selectExpr("run + 1", "topic", "article_id"))
    overlaps = members.join(lagged, ["run", "article_id"]).groupBy(
        "run", "topic", "previous_topic"
    )
    overlaps = write_and_read(overlaps.agg(F.expr("count(1) AS n_shared")))
    best_previous, best_next = (
        first_per_key(overlaps, ["run", key_col], [F.desc("n_shared"), match_col])
        for key_col, match_col in (
            ("topic", "previous_topic"),
            ("previous_topic", "topic"),
        )
    )
    topics = members.select("run", "topic").distinct()
    topics = write_and_read(
        topics.join(best_previous.intersect(best_next), ["run", "topic"], "left")
    )

    # A trend is a chain of topics, which all inherit the trend ID of the first topic.
    node_id = f"topic * {RUNS_PER_STEP + 1} + run"
    parent_id = f"previous_topic * {RUNS_PER_STEP + 1} + run - 1"
    components = connected_components(
        topics.selectExpr(f"{node_id} AS a", f"nvl({parent_id}, {node_id}) AS b")
    )
    new_trends = rank_all(topics.filter("previous_topic IS NULL"), [], ["run", "topic"])
    roots = new_trends.selectExpr("run", "topic", f"rank + {max_trend_id} AS trend_id")
    roots = roots.union(previous_run.selectExpr("0L", "topic", "trend_id").distinct())
    trend_ids = roots.join(components, F.expr(f"{node_id} = node")).select(
        "component", "trend_id"
    )
    assignments = topics.join(components, F.expr(f"{node_id} = node")).join(
        trend_ids, "component"
    )
    return assignments.drop("node", "component").fillna({"n_shared": 0})
