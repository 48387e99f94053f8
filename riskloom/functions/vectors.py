"""Vectorised conversion between array columns and NumPy arrays, with no per-row processing."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskloom.runtime import ship_package_for


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def map_vectors(
    kernel: Callable[[np.ndarray], np.ndarray | pa.Array],
    column: Column | str,
    return_type: str,
) -> Column:
    """Apply ``kernel``, which maps a matrix to one value per row, to Arrow batches of an array column."""

    def apply_kernel(vectors: pa.Array) -> pa.Array:
        return pa.array(kernel(to_matrix(vectors)))

    return arrow_udf(ship_package_for(apply_kernel), return_type)(column)
