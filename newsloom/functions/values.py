"""Apply a Python function element-wise to an Arrow array inside a task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_CONVERSION_BATCH_SIZE = 32


def map_values(func: Callable, values: pa.Array, return_type: pa.DataType) -> pa.Array:
    """Apply ``func`` to every value, including nulls, and return an array of ``return_type``.

    Python objects use several times more memory than their Arrow equivalents, and a worker retains
    that memory across tasks. Converting values and results in small batches limits peak usage.
    """
    batch_size = _CONVERSION_BATCH_SIZE
    batches = (
        values.slice(start, batch_size) for start in range(0, len(values), batch_size)
    )
    results = [
        pa.array(list(map(func, batch.to_pylist())), return_type) for batch in batches
    ]
    return pa.chunked_array(results, return_type).combine_chunks()
