"""Matrix operations on Arrow batches of unit vectors, used for nearest-neighbour search."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_pivot_codes(
    unit_vectors: np.ndarray, pivots_per_level: Sequence[int], seed: int
) -> np.ndarray:
    """Encode each row's nearest random pivot per level as a mixed-radix integer, with the first level most significant."""
    rng = np.random.default_rng(seed)
    codes = np.zeros(len(unit_vectors), dtype=np.int64)
    for num_pivots in pivots_per_level:
        pivots = rng.standard_normal((unit_vectors.shape[1], num_pivots))
        codes = codes * num_pivots + (
            unit_vectors @ (pivots / np.linalg.norm(pivots, axis=0))
        ).argmax(axis=1)
    return codes


def find_top_matches(
    unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, neighbour indices and cosine similarities for each row's `k` nearest other rows."""
    k = min(k, len(unit_vectors) - 1)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    neighbour_indices = np.argpartition(-similarities, k, axis=1)[:, :k].ravel()
    row_indices = np.repeat(np.arange(len(unit_vectors)), k)
    return (
        row_indices,
        neighbour_indices,
        np.minimum(similarities[row_indices, neighbour_indices], 1.0),
    )
