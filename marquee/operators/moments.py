"""Mean, covariance and principal components of a vector column."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marquee.functions.vectors import (
    from_matrix,
    split_batches,
    project_vector,
    to_matrix,
)
from marquee.operators.vector_sums import sum_vectors

# A variance below this fraction of the mean square is indistinguishable from rounding error.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def scales(self) -> np.ndarray:
        """Return the standard deviation of each dimension, or 1 for constant dimensions."""
        variances = np.diag(self.covariance)
        return np.sqrt(np.where(variances > 0, variances, 1.0))


def compute_moments(df: DataFrame, vector: Column, length: int) -> Moments:
    """Compute the moments of a vector column in one pass, treating null vectors as zeros.

    Each task computes a partial Gram matrix and Spark sums these row by row, so the driver collects only one square
    matrix of size `length + 1`.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((length + 1, length + 1))
        for batch in split_batches(batches, length):
            non_null_vectors = to_matrix(batch[0].drop_null(), length)
            augmented = np.column_stack(
                [np.ones(len(non_null_vectors)), non_null_vectors]
            )
            gram += augmented.T @ augmented
            gram[0, 0] += batch[0].null_count
        yield pa.record_batch(
            {
                "place": pa.array(range(length + 1), pa.int32()),
                "products": from_matrix(gram),
            }
        )

    partial_gram_df = df.select(vector.alias("vector")).mapInArrow(
        compute_partial_gram, "place int, products array<double>"
    )
    gram_table = (
        sum_vectors(partial_gram_df, ["place"], col("products"), length + 1)
        .toArrow()
        .sort_by("place")
    )
    gram = to_matrix(gram_table["vector_sum"].combine_chunks(), length + 1)
    count = int(gram[0, 0]) if len(gram) else 0
    if count == 0:
        return Moments(0, np.zeros(length), np.zeros((length, length)))
    mean = gram[0, 1:] / count
    mean_products = gram[1:, 1:] / count
    covariance = mean_products - np.outer(mean, mean)
    has_variance = np.diag(covariance) > _NOISE_TOLERANCE * np.diag(mean_products)
    return Moments(count, mean, covariance * np.outer(has_variance, has_variance))


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero variances (eigenvalues) in descending order, and their unit eigenvectors as columns.

    An eigenvector's sign is arbitrary, so its largest-magnitude element is made positive for reproducibility.
    """
    variances, axes = np.linalg.eigh(covariance)
    nonzero_indices = np.flatnonzero(variances > _NOISE_TOLERANCE * variances.sum())[
        ::-1
    ]
    variances = variances[nonzero_indices]
    axes = axes[:, nonzero_indices]
    return variances, axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(len(nonzero_indices))]
    )


def principal_components(
    df: DataFrame, vector: Column, length: int, components: int
) -> Column:
    """Project each centred vector onto the top principal axes of `df`, zero-padding if there are too few axes."""
    moments = compute_moments(df, vector, length)
    top_axes = principal_axes(moments.covariance)[1][:, :components]
    return project_vector(
        vector,
        moments.mean,
        np.pad(top_axes, ((0, 0), (0, components - top_axes.shape[1]))),
    )
