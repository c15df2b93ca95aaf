"""Arrow UDF and batch helpers for operations that have no built-in Spark function."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Spark sizes batches by row count, and processing long lists can use many times the batch's own memory.
ELEMENTS_PER_SLICE = 100_000
VALUES_PER_SLICE = 256


def map_values(column: Column, func: Callable[[Any], Any], return_type: str) -> Column:
    """Apply ``func`` to each non-null value in an Arrow UDF, converting to Python objects one slice at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_slice(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in values.to_pylist()],
            arrow_type,
        )

    def map_batch(values: pa.Array) -> pa.Array:
        starts = range(0, max(len(values), 1), VALUES_PER_SLICE)
        return pa.concat_arrays(
            [map_slice(values.slice(start, VALUES_PER_SLICE)) for start in starts]
        )

    return F.arrow_udf(map_batch, spark_type)(column)


def in_slices(func: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Wrap a row-wise function over lists or unwrapped sparse vectors to process each batch in row-aligned slices."""

    @wraps(func)
    def wrapper(values: pa.Array) -> pa.Array:
        lists = values.field("indices") if pa.types.is_struct(values.type) else values
        end_offsets = pc.list_value_length(lists).fill_null(0).to_numpy().cumsum()
        bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // ELEMENTS_PER_SLICE)) + 1).tolist(),
            len(values),
        ]
        results = pa.concat_arrays(
            [func(values[start:end]) for start, end in pairwise(bounds)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return wrapper


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into (parent row indices, elements)."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def nest(
    row_indices: np.ndarray, elements: pa.Array | np.ndarray, row_count: int
) -> pa.Array:
    """Rebuild a list array from the output of ``unnest``. Row indices must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_sparse(vectors: str) -> Column:
    """Unwrap dense or sparse MLlib vectors into a struct of ``indices`` and ``values``."""
    vector = F.unwrap_udt(vectors)
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return F.struct(indices.alias("indices"), vector["values"].alias("values"))


def sparse_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert unwrapped sparse vectors to COO format: (row indices, column indices, values)."""
    row_indices, col_indices = unnest(vectors.field("indices"))
    return (
        row_indices,
        col_indices.to_numpy(),
        vectors.field("values").flatten().to_numpy(),
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans batches. Groups must be bounded in size.

    Yields each batch with its group boundaries: the start offset of every group, then the end offset of the last.
    """
    pending = []
    for batch in filter(len, batches):
        buffered = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(buffered[key].to_numpy()) for key in keys], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if group_starts[-1]:
            yield buffered[: group_starts[-1]], group_starts
        pending = [buffered[group_starts[-1] :]]
    for buffered in pending:
        yield buffered, [0, len(buffered)]
