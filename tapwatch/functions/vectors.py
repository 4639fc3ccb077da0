"""Aggregates, distances and in-task matrix conversions for fixed-length array columns."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import col


def elementwise_aggregates(column: str, *metrics: str) -> dict[str, Column]:
    """Compute element-wise aggregates such as ``min``, ``max`` and ``mean`` in a single pass."""
    summary = Summarizer.metrics(*metrics).summary(array_to_vector(col(column)))
    return {metric: vector_to_array(summary[metric]) for metric in metrics}


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list. The lists must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def distance(left: str, right: str) -> str:
    """Return SQL for the Euclidean distance between two arrays."""
    return f"sqrt(aggregate(zip_with({left}, {right}, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part))"
