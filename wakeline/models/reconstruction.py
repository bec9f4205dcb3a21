"""A PCA reconstruction model of normal windows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wakeline.models.arrays import sum_statistic


@dataclass(frozen=True)
class PrincipalComponents:
    """Scores a window by its residual after projection onto ``components``."""

    centre: np.ndarray
    components: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each scaled window."""
        centred = _to_vectors(x) - self.centre
        return np.mean(
            (centred - centred @ self.components @ self.components.T) ** 2, axis=1
        )


def fit_components(
    matrices: DataFrame, n_cells: int, count: int = 10
) -> PrincipalComponents:
    """Fit PCA on the ``n_cells``-element matrices in column ``x``, aggregating a small Gram matrix in one pass."""
    gram = sum_statistic(matrices.select("x"), _gram_matrix, (n_cells + 1, n_cells + 1))
    moments = gram / max(gram[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    return PrincipalComponents(mean, eigenvectors[:, ::-1][:, :count])


def _gram_matrix(x: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the flattened windows. An extra column of ones provides the sums and row count."""
    augmented = np.column_stack([_to_vectors(x), np.ones(len(x))])
    return augmented.T @ augmented


def _to_vectors(x: np.ndarray) -> np.ndarray:
    """Flatten each window to a vector, imputing missing values with 0 (the scaled feature's training mean)."""
    return np.nan_to_num(x.reshape(len(x), -1))
