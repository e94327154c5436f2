"""Vector column expressions and in-task conversion between Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_VALUES = 1 << 21


def is_valid_vector(dimensions: int, vector: str = "vector") -> Column:
    """Check that a vector has exactly ``dimensions`` values, all finite and not all zero."""
    # array_contains returns null if there is no match and the array contains a null.
    max_abs = f"greatest(array_max({vector}), -array_min({vector}))"
    return F.expr(
        f"""(size({vector}) = {dimensions} AND NOT array_contains({vector}, float('NaN'))
             AND double({max_abs}) NOT IN (0D, double('Infinity'))) IS TRUE"""
    )


def l2_normalize(vector: str) -> Column:
    """Scale a vector column to unit L2 norm in double precision. Vectors must be nonzero."""
    norm = f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))"
    normalized = f"transform(array({norm}), n -> transform({vector}, x -> x / n))[0]"
    return F.expr(normalized).alias(vector)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, upcast: bool = True) -> np.ndarray:
    """Convert a non-empty array of equal-length, non-null lists to a matrix, one row per list.

    The result is float64, except that float32 input stays float32 when ``upcast`` is False.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return matrix.astype(np.float64) if upcast or matrix.dtype != np.float32 else matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(row_dots(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, identical rows give identical results."""
    return np.einsum("ij,ij->i", left, right)


def row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return np.sqrt(row_dots(difference, difference))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, up to floating-point error."""
    # Two extra columns let a single matrix product also add the squared norms.
    left = np.column_stack([-2 * left, row_dots(left, left), np.ones(len(left))])
    return (
        left @ np.column_stack([right, np.ones(len(right)), row_dots(right, right)]).T
    )


def argmax_dot_products(
    left: np.ndarray, right: np.ndarray, excluded: np.ndarray | None = None
) -> np.ndarray:
    """For each ``left`` row, return the index of the ``right`` row with the largest dot product.

    Products are compared at nine decimals, and ties go to the lowest index. Row norms must not
    exceed 1. ``excluded`` holds one ``right`` index to skip per ``left`` row, or -1 for none.
    Products use float32 and are recomputed in float64 where rounding could change the result.
    """

    def masked_argmax(products: np.ndarray, skip_indices: np.ndarray) -> np.ndarray:
        products[skip_indices >= 0, skip_indices[skip_indices >= 0]] = -np.inf
        return products.argmax(axis=1)

    best_indices = np.empty(len(left), int)
    excluded = np.full(len(left), -1) if excluded is None else excluded
    right_f32 = right.astype(np.float32)
    tolerance = (left.shape[1] + 4) * np.finfo(np.float32).eps
    for rows in row_blocks(len(left), len(right)):
        scores = left[rows].astype(np.float32) @ right_f32.T
        best_indices[rows] = masked_argmax(scores, excluded[rows])
        best_coords = np.arange(len(scores)), best_indices[rows]
        best_scores, scores[best_coords] = scores[best_coords], -np.inf
        near_ties = rows.start + np.flatnonzero(
            scores.max(axis=1) >= best_scores - tolerance
        )
        best_indices[near_ties] = masked_argmax(
            np.rint(1e9 * (left[near_ties] @ right.T)), excluded[near_ties]
        )
    return best_indices


def row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that a distance matrix with ``n_columns`` fits in memory."""
    block_size = max(32, _BLOCK_VALUES // max(n_columns, 1))
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )
