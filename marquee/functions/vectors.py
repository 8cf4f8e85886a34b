"""Helpers for fixed-length vectors, stored as array columns in Spark and as NumPy matrices inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    lit,
    size,
    sqrt,
    transform,
    when,
)

_VALUES_PER_CHUNK = 1 << 17


def finite_or_null(vector: Column | str, length: int) -> Column:
    """Return the vector if it consists of exactly `length` finite numbers, otherwise null."""
    # array_contains returns null if there is no match and an element is null, so those arrays are rejected too.
    has_no_missing = ~array_contains(vector, lit(float("nan")).cast("float"))
    is_finite = (array_min(vector) > float("-inf")) & (array_max(vector) < float("inf"))
    return when((size(vector) == length) & has_no_missing & is_finite, coalesce(vector))


def or_zeros(vector: Column | str, length: int) -> Column:
    """Replace null with a zero vector."""
    return coalesce(vector, array_repeat(lit(0.0), length))


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit L2 norm, or return null if its norm is zero."""

    def divide_by_norm(squared_norm: Column) -> Column:
        return when(
            squared_norm > 0, transform(vector, lambda x: x / sqrt(squared_norm))
        )

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def split_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], length: int
) -> Iterator[T]:
    """Split batches into non-empty chunks that each fit in a matrix of about 1 MB, preserving row order."""
    chunk_size = max(1, _VALUES_PER_CHUNK // max(1, length))
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert an Arrow array to a matrix with one row per vector. Null vectors become rows of zeros."""
    matrix = np.zeros((len(vectors), length))
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    matrix[valid_mask] = (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    )
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    num_rows, length = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * length, matrix.ravel()
    )


def project_vector(
    vector: Column | str, centre: np.ndarray, axes: np.ndarray
) -> Column:
    """Project `vector - centre` onto the columns of `axes`. A null vector is treated as a zero vector."""

    def project_batch(batch: pa.Array) -> pa.Array:
        matrices = (
            to_matrix(chunk, len(centre))
            for chunk in split_batches([batch], len(centre))
        )
        # Use einsum for reproducibility: rounding in a blocked matrix multiplication depends on the row's position.
        projections = [
            np.einsum("ij,jk->ik", matrix - centre, axes) for matrix in matrices
        ]
        return from_matrix(np.vstack([np.empty((0, axes.shape[1])), *projections]))

    return arrow_udf(project_batch, "array<double>")(vector)
