"""Voronoi partitioning to co-locate nearby vectors without an all-pairs comparison.

Randomly sampled *pivots* partition the space into cells. Each point is a *member* of its nearest
pivot's cell (``home``) and, as a *query*, probes the few cells that may contain its neighbours
(``visits``). Large cells are split into tiles, which limits each task to about ``TILE_ROWS``
members and as many queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.functions.vectors import (
    as_matrix,
    row_blocks,
    row_dots,
    squared_distances,
)
from newsloom.operators.blocks import Batches, BlockTable, BatchReader, rebatch
from newsloom.operators.skew import join_lookup
from newsloom.sources.scratch import MeasuredFrame, checkpoint

TILE_ROWS = 4096
MAX_PIVOT_BYTES = 64 << 20
# Max distance from a point to a pivot in the same cluster, relative to its nearest pivot.
CLUMP_MARGIN = 1.35

# Error bound for squared_distances, relative to the vectors' squared norms.
DISTANCE_ERROR = 1e-12

_TASKS_PER_CORE = 4
_VISITOR_BYTES = 32 << 20


class Points(NamedTuple):
    """The ``point`` and ``vector`` columns as NumPy arrays within a task."""

    ids: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> Points:
        return Points(self.ids[rows], self.vectors[rows])


def as_points(table: pa.Table | pa.RecordBatch, widen: bool = True) -> Points:
    return Points(table["point"].to_numpy(), as_matrix(table["vector"], widen))


def choose_pivots(
    points: MeasuredFrame, seed: int = 0, separation: float = 0.0
) -> Points:
    """Sample on the order of sqrt(n) pivots from n points, at least ``separation`` apart.

    The square root balances the cost of cell assignment against the work within each cell.
    """
    n_pivots = math.ceil(math.sqrt(points.rows) / 2)
    n_pivots = max(1, min(n_pivots, MAX_PIVOT_BYTES * points.rows // points.bytes))
    sample_key = F.expr(f"pmod(xxhash64({seed}L, point), {points.rows})")
    sample = (
        points.frame.where(sample_key < 2 * n_pivots + 64)
        .orderBy(sample_key, "point")
        .limit(n_pivots)
    )
    ids, vectors = as_points(sample.select("point", "vector").toArrow())
    keep_mask = np.ones(len(ids), bool)
    for rows in row_blocks(len(ids), len(ids)) if separation else ():
        too_close = (
            squared_distances(vectors[rows], vectors[: rows.stop]) < separation**2
        )
        keep_mask[rows] = ~np.tril(too_close, rows.start - 1).any(axis=1)
    return Points(ids[keep_mask], vectors[keep_mask])


def find_nearest_cells(
    vectors: np.ndarray,
    pivots: np.ndarray,
    n_probes: int,
    cluster_radius: float | None = None,
) -> dict[str, pa.Array]:
    """Return each vector's ``home`` cell and cells to probe (``visits``) for approximate search.

    A large cluster spans many roughly equidistant cells. In addition to its ``n_probes`` nearest,
    a vector therefore probes every pivot that is almost as close as its nearest and in the same
    cluster: within ``cluster_radius``, which defaults to half the distance to the farthest pivot.
    """
    distances = squared_distances(vectors, pivots)
    # A pivot is its own nearest, so the margin is measured from the second nearest.
    ranks = [min(k, len(pivots)) - 1 for k in (2, n_probes)]
    second_nearest, probe_limit = np.partition(distances, ranks, axis=1)[:, ranks].T
    cluster_limit = (
        distances.max(axis=1) / 4 if cluster_radius is None else cluster_radius**2
    )
    probe_mask = (
        distances
        <= np.maximum(
            probe_limit, np.minimum(CLUMP_MARGIN**2 * second_nearest, cluster_limit)
        )[:, None]
    )
    return {
        "home": pa.array(distances.argmin(axis=1), pa.int32()),
        "visits": mask_to_cell_lists(probe_mask),
    }


def mask_to_cell_lists(visits: np.ndarray) -> pa.ListArray:
    """Convert each row of a boolean cell mask to a list of cell indices."""
    offsets = np.append(0, visits.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, visits.nonzero()[1].astype(np.int32))


def find_cells_within_radius(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells to probe for an exact search.

    Two points in different cells lie on opposite sides of the plane halfway between their pivots.
    If they are within ``radius`` of each other, one of them is within ``radius / 2`` of the plane,
    and that point probes the other's cell.
    """
    distances = squared_distances(vectors, pivots)
    home = distances.argmin(axis=1)
    pivot_distances = np.sqrt(np.maximum(squared_distances(pivots[home], pivots), 0))
    tolerance = DISTANCE_ERROR * (
        row_dots(vectors, vectors)[:, None] + row_dots(pivots, pivots)
    )
    return (
        home,
        distances - distances.min(axis=1, keepdims=True)
        <= radius * pivot_distances + tolerance,
    )


def assign_cells(
    points: DataFrame,
    place: Callable[..., dict[str, pa.Array]],
    n_pivots: int,
    schema: str = "home int, visits array<int>",
    by_cell: bool = False,
) -> DataFrame:
    """Add the columns that ``place`` computes from a matrix of the vectors.

    ``by_cell`` repartitions and sorts the points by ``home``. Spark splits skewed partitions.
    """

    def assign_batch(vectors: pa.Array) -> pa.Array:
        assignments = (
            place(as_matrix(vectors[rows]))
            for rows in row_blocks(len(vectors), n_pivots)
        )
        return pa.concat_arrays(
            [pa.record_batch(chunk).to_struct_array() for chunk in assignments]
        )

    assigned = points.withColumn("placed", F.arrow_udf(assign_batch, schema)("vector"))
    assigned = assigned.select(*points.columns, "placed.*")
    if by_cell:
        assigned = assigned.hint("rebalance", "home").sortWithinPartitions("home")
    return checkpoint(assigned)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def iter_tiles(
    members: Points, span: Sequence[int], queries: Points, query_rows: np.ndarray
) -> Iterator[tuple[Points, Points]]:
    """Yield tiles that pair a ``span`` of members, sorted by id, with the ``query_rows``."""
    for start in range(*span, TILE_ROWS) if len(query_rows) else ():
        id_order = start + np.argsort(
            members.ids[start : min(start + TILE_ROWS, span[1])]
        )
        tile_members = members.take(id_order)
        for offset in range(0, len(query_rows), TILE_ROWS):
            yield tile_members, queries.take(query_rows[offset : offset + TILE_ROWS])


def compare_in_tiles(
    assigned: DataFrame, compare: Callable[[Points, Points], dict], schema: pa.Schema
) -> DataFrame:
    """Call ``compare(members, queries)`` per tile, covering every member-query pair in each cell.

    ``assigned`` has ``point``, ``vector``, ``home`` (null for no membership) and ``visits``.
    """
    point_cells = assigned.selectExpr(
        "point",
        "vector",
        "if(array_contains(visits, home), home, NULL) AS visited_home",
        "posexplode(array_prepend(visits, home)) AS (stop, cell)",
    ).where("cell IS NOT NULL")
    grid_sizes = point_cells.groupBy("cell").agg(
        F.expr(f"int(ceil(count_if(stop = 0) / {TILE_ROWS})) AS n_rows"),
        F.expr(f"int(ceil(count_if(stop > 0) / {TILE_ROWS})) AS n_columns"),
    )
    active_cells = grid_sizes.where("n_rows > 0 AND n_columns > 0")
    max_cell_size = f"{TILE_ROWS}L * (n_rows + n_columns)"
    joined = join_lookup(
        point_cells, active_cells, ["cell"], spread_by=["point"], key_size=max_cell_size
    )
    # Replicate each member across one row of its cell's tile grid, and each query down one column.
    replicated = joined.selectExpr(
        "*", "explode(sequence(0, if(stop = 0, n_columns, n_rows) - 1)) AS along"
    )
    # Where a point's row and column intersect, one copy serves as both member and query.
    is_both = "cell <=> visited_home AND along = pmod(hash(point), if(stop = 0, n_columns, n_rows))"
    tiled = replicated.where(f"stop = 0 OR NOT ({is_both})").selectExpr(
        "cell",
        "if(stop = 0, pmod(hash(point), n_rows), along) AS tile_row",
        "if(stop = 0, along, pmod(hash(point), n_columns)) AS tile_column",
        "stop = 0 AS is_member",
        f"stop > 0 OR {is_both} AS is_visitor",
        "point",
        "vector",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, vectors = as_points(tile)
        is_member = tile["is_member"].to_numpy()
        is_query = tile["is_visitor"].to_numpy()
        if not (is_member.any() and is_query.any()):
            return schema.empty_table()
        id_order = np.argsort(ids)
        member_rows = id_order[is_member[id_order]]
        query_rows = id_order[is_query[id_order]]
        sides = (Points(ids[rows], vectors[rows]) for rows in (member_rows, query_rows))
        return pa.table(compare(*sides), schema)

    tiles = tiled.groupBy("cell", "tile_row", "tile_column")
    return tiles.applyInArrow(compare_tile, from_arrow_schema(schema))


def compare_within_radius(
    assigned: DataFrame,
    radius: float,
    compare: Callable[[Points, Points], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``compare_in_tiles``, but only pairs within ``radius`` are guaranteed to be compared.

    Exact search probes more cells as the dataset grows, so queries are not replicated per cell.
    Instead, each task keeps its queries and scans blocks of members, assigned with ``by_cell``.
    """

    def iter_batch_tiles(
        batch: pa.RecordBatch, blocks: Batches
    ) -> Iterator[tuple[Points, Points]]:
        queries, probed_cells = (
            as_points(batch, widen=False),
            batch["visits"].flatten().to_numpy(),
        )
        query_rows = (
            batch["visits"]
            .value_parent_indices()
            .to_numpy()[np.argsort(probed_cells, kind="stable")]
        )
        probed_cells = np.sort(probed_cells)
        for block in blocks:
            members, cells = as_points(block, widen=False), block["home"].to_numpy()
            for span in pairwise(run_bounds(cells)):
                low, high = (
                    probed_cells.searchsorted(cells[span[0]], side)
                    for side in ("left", "right")
                )
                yield from iter_tiles(members, span, queries, query_rows[low:high])

    def compare_partition(batches: Batches, read: BatchReader) -> Batches:
        for batch in rebatch(batches, _VISITOR_BYTES):
            for tile in iter_batch_tiles(batch, read()):
                members, queries = _prune_tile(*tile, radius)
                if len(members.ids):
                    yield pa.record_batch(compare(members, queries), schema=schema)

    # Every task rereads the blocks, so keep the task count low.
    n_tasks = _TASKS_PER_CORE * assigned.sparkSession.sparkContext.defaultParallelism
    queries_df = assigned.where("size(visits) > 0").select("point", "vector", "visits")
    member_table = BlockTable(assigned.select("point", "vector", "home"))
    return member_table.meet(queries_df.coalesce(n_tasks), compare_partition, schema)


def _prune_tile(members: Points, queries: Points, radius: float) -> list[Points]:
    """Drop points that a float32 prefilter shows to have no match within ``radius`` in the tile."""
    sides = members, queries
    with np.errstate(over="ignore"):
        right, left = (
            np.asarray(side.vectors - members.vectors[0], np.float32) for side in sides
        )
        squared_norms = row_dots(right, right), row_dots(left, left)
    if max(norms.max() for norms in squared_norms) < 1e30:
        # Shrink the norms by more than the total rounding error so no distance is overestimated.
        norm_scale = 0.5 - 2 * (left.shape[1] + 4) * np.finfo(np.float32).eps
        thresholds = (
            norm_scale * squared_norms[1].astype(np.float64) - radius**2 / 2 - 1e-30
        )
        right = np.column_stack([right, -norm_scale * squared_norms[0]])
        left = np.column_stack([left, np.ones(len(left), np.float32)])
        member_mask = np.zeros(len(right), bool)
        query_mask = np.zeros(len(left), bool)
        for rows in row_blocks(len(left), len(right)):
            products = left[rows] @ right.T
            has_match = query_mask[rows] = products.max(axis=1) >= thresholds[rows]
            member_mask |= (
                products[has_match] >= thresholds[rows][has_match, None]
            ).any(axis=0)
        sides = members.take(member_mask), queries.take(query_mask)
    return [Points(ids, vectors.astype(np.float64)) for ids, vectors in sides]
