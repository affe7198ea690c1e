"""A sparse matrix supporting left and right multiplication by a vector."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in coordinate (COO) format, with ``values[n]`` at ``(rows[n], columns[n])``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def dtype(self) -> np.dtype:
        """The dtype of the stored values."""
        return self.values.dtype

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])
