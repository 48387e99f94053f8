"""Per-task partial aggregation for a k-means iteration."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from riskloom.functions.distances import DOT_PRODUCT_ERROR

# Below this fraction of a vector's squared norm, a squared distance computed from dot products loses too much precision.
MIN_RELIABLE_FRACTION = 1e-4


def with_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return an augmented matrix with one column per vector: its components, a constant 1 and its squared norm."""
    return np.vstack(
        [vectors.T, np.ones(len(vectors)), np.einsum("ij,ij->i", vectors, vectors)]
    )


def cluster_totals(
    starts: Sequence[np.ndarray], blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the sum and count of the vectors assigned to each centroid, for each k-means restart in ``starts``.

    Ties go to the first centroid. The last column sums to the restart's inertia (sum of squared distances). A single
    matrix product computes a block's distances for all restarts. Distances that rounding error makes unreliable are
    recomputed directly.
    """
    n_features = starts[0].shape[1]
    coefficients, totals = np.zeros(
        (2, len(starts), max(map(len, starts)), n_features + 2)
    )
    coefficients[:, :, n_features] = np.finfo(float).max
    for restart_coefficients, centroids in zip(coefficients, starts):
        restart_coefficients[: len(centroids)] = np.column_stack(
            [-2 * centroids, (centroids**2).sum(axis=1), np.ones(len(centroids))]
        )
    for block in blocks:
        sq_dists = (coefficients.reshape(-1, n_features + 2) @ block).reshape(
            *coefficients.shape[:2], -1
        )
        min_sq_dists = sq_dists.min(axis=1)
        is_nearest = (
            sq_dists
            <= (min_sq_dists + DOT_PRODUCT_ERROR * (min_sq_dists + block[-1]))[:, None]
        )
        needs_recompute = min_sq_dists < MIN_RELIABLE_FRACTION * block[-1]
        if np.count_nonzero(is_nearest) != min_sq_dists.size:
            needs_recompute |= is_nearest.sum(axis=1) != 1
        for restart_idx in np.flatnonzero(needs_recompute.any(axis=1)):
            vector_idx = np.flatnonzero(needs_recompute[restart_idx])
            vectors = block[:n_features, vector_idx].T
            exact_sq_dists = np.array(
                [
                    ((vectors - centroid) ** 2).sum(axis=1)
                    for centroid in starts[restart_idx]
                ]
            )
            min_sq_dists[restart_idx, vector_idx] = exact_sq_dists.min(axis=0)
            is_nearest[restart_idx][:, vector_idx] = np.arange(coefficients.shape[1])[
                :, None
            ] == exact_sq_dists.argmin(axis=0)
        np.copyto(sq_dists, is_nearest)
        totals[:, :, :-1] += (
            sq_dists.reshape(-1, block.shape[1]) @ block[:-1].T
        ).reshape(*coefficients.shape[:2], -1)
        totals[:, 0, -1] += min_sq_dists.sum(axis=1)
    yield totals
