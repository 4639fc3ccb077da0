"""Helpers for validating embeddings in Spark and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import ArrayType, FloatType

from tapwatch.llm.batches import ranges

_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def select_valid_vectors(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``id``, ``vector`` and ``extra_columns`` from rows with a non-null id and a finite, non-zero vector.

    Valid rows are deduplicated by id, keeping the row with the lexicographically greatest vector.
    """
    embedding_type = embeddings.select("embedding").schema[0].dataType
    is_float32 = (
        isinstance(embedding_type, ArrayType)
        and embedding_type.elementType == FloatType()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector"), *extra_columns
    )
    valid_vectors = vectors.filter(f"id IS NOT NULL AND {_IS_VALID_VECTOR}")
    return (
        valid_vectors.groupBy("id")
        .agg(F.max(struct("vector", *extra_columns)).alias("row"))
        .select("id", "row.*")
    )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    flat_indices = ranges(
        np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow for very large or very small components."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
