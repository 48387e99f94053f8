"""Euclidean distance kernels for nearest-neighbour search on a bounded amount of data per task."""

from collections.abc import Iterable, Iterator

import numpy as np

DISTANCES_PER_BATCH = 250_000
# Maximum rounding error of distances computed from dot products, relative to the squared norms involved.
DOT_PRODUCT_ERROR = 1e-12
KMEANS_ITERATIONS = 8
POINTS_PER_PIVOT = 96
POINTS_PER_SHELL = 32
SAMPLES_PER_PIVOT = 32
POINTS_PER_PART = 2048
SAMPLES_PER_PARTITION = 64
VECTORS_PER_SWEEP = 16_384
# Squared norms at or above this value could overflow in single precision.
MAX_SINGLE_PRECISION = 1e30

# Parallel arrays of query vector indices, point indices and the distances between them.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(
    vectors: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, squared distances to all points and error bounds for each batch of vectors."""
    point_sq_norms = _squared_norms(points)
    batch_size = max(1, DISTANCES_PER_BATCH // len(points))
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        sq_norms = _squared_norms(vectors[batch])[:, None]
        sq_dists = (-2 * vectors[batch]) @ points.T
        sq_dists += point_sq_norms
        sq_dists += sq_norms
        yield batch, sq_dists, DOT_PRODUCT_ERROR * (sq_norms + point_sq_norms.max())


def find_nearest_centroid(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    return np.concatenate(
        [
            sq_dists.argmin(axis=1)
            for _, sq_dists, _ in _squared_distances(vectors, centroids)
        ]
    )


def compute_knn_distances(
    points: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the unsorted distances from each vector to its ``k`` nearest points."""
    distances = []
    k = min(k, len(points))
    median = np.median(points, axis=0)
    for batch, sq_dists, _ in _squared_distances(vectors - median, points - median):
        nearest_idx = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        distances.append(
            np.sqrt(((vectors[batch, None] - points[nearest_idx]) ** 2).sum(axis=2))
        )
    return np.vstack(distances)


def estimate_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Estimate up to ``n_centroids`` centroids with a few k-means iterations, seeded by a random sample's first rows."""
    centroids = sample[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            find_nearest_centroid(centroids, sample),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.column_stack(
            [np.bincount(labels, column) / sizes for column in sample.T]
        )
    return centroids


def find_candidate_cells(
    centroids: np.ndarray, vectors: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (vector, centroid) indices where the centroid's Voronoi cell may overlap the vector's search radius.

    The distance to a cell is at least the distance to the hyperplane midway between its centroid and the vector's
    nearest centroid.
    """
    centroid_dists = np.sqrt(
        np.vstack(
            [
                sq_dists + error
                for _, sq_dists, error in _squared_distances(centroids, centroids)
            ]
        )
    )
    centroid_dists += np.finfo(float).tiny
    candidates = []
    for batch, sq_dists, error in _squared_distances(vectors, centroids):
        margin = sq_dists - sq_dists.min(axis=1, keepdims=True) - error
        vector_idx, centroid_idx = (
            margin <= 2 * radii[batch, None] * centroid_dists[sq_dists.argmin(axis=1)]
        ).nonzero()
        candidates.append((batch.start + vector_idx, centroid_idx))
    return tuple(map(np.concatenate, zip(*candidates)))


def _find_candidate_neighbours(
    vectors: np.ndarray, points: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (vector, point) indices of candidate ``k``-nearest neighbours, allowing for rounding error."""
    candidates = [(np.empty(0, int), np.empty(0, int))]
    for batch, sq_dists, error in _squared_distances(vectors, points):
        threshold = bounds[batch, None] ** 2
        if len(points) > k and np.count_nonzero(sq_dists <= threshold) > 2 * k * len(
            sq_dists
        ):
            threshold = np.minimum(
                threshold, np.partition(sq_dists, k - 1, axis=1)[:, k - 1 : k]
            )
        vector_idx, point_idx = np.divmod(
            np.flatnonzero(sq_dists <= threshold + error), len(points)
        )
        candidates.append((batch.start + vector_idx, point_idx))
    return tuple(map(np.concatenate, zip(*candidates)))


def _compute_initial_bounds(
    points: np.ndarray,
    pivots: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Tighten infinite distance bounds using the points around each vector's nearest pivot.

    Return the updated bounds and the number of points compared with each vector.
    """
    bounds, n_candidates, unbounded_idx = (
        bounds.copy(),
        POINTS_PER_PIVOT + 2 * k,
        np.flatnonzero(np.isinf(bounds)),
    )
    n_comparisons = np.zeros(len(vectors), np.int64)
    if len(unbounded_idx) and len(points) > n_candidates:
        nearest_pivot, n_comparisons[unbounded_idx] = (
            find_nearest_centroid(pivots, vectors[unbounded_idx]),
            n_candidates,
        )
        for pivot_idx in np.unique(nearest_pivot):
            candidate_idx = np.argpartition(
                _squared_norms(points - pivots[pivot_idx]), n_candidates
            )[:n_candidates]
            vector_idx = unbounded_idx[nearest_pivot == pivot_idx]
            for batch, sq_dists, error in _squared_distances(
                vectors[vector_idx], points[candidate_idx]
            ):
                bounds[vector_idx[batch]] = np.sqrt(
                    np.partition(sq_dists + error, k - 1, axis=1)[:, k - 1]
                )
    return bounds, n_comparisons


def find_nearest_neighbours(
    points: np.ndarray,
    point_ids: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find each vector's ``k`` nearest points within its distance bound, breaking ties by id.

    Return the neighbour ids, their distances, the neighbour count per vector, and the number of points and pivots
    compared with each vector.

    Points are clustered around pivots, then grouped into concentric shells by distance from their pivot. A shell is
    pruned if the pivot's cell boundary or the triangle inequality shows that it lies entirely beyond the bound.
    """
    n_pivots = -(-len(points) // POINTS_PER_PIVOT)
    pivots = estimate_centroids(
        np.random.default_rng(0).permutation(points)[: SAMPLES_PER_PIVOT * n_pivots],
        n_pivots,
    )
    nearest_pivot = find_nearest_centroid(pivots, points)
    point_radii = np.sqrt(_squared_norms(points - pivots[nearest_pivot]))
    bounds, n_comparisons = _compute_initial_bounds(points, pivots, vectors, bounds, k)
    query_idx, cell_idx = find_candidate_cells(pivots, vectors, bounds)

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for pivot_idx in np.unique(nearest_pivot):
        members = np.flatnonzero(nearest_pivot == pivot_idx)
        cell_queries = query_idx[cell_idx == pivot_idx]
        pivot_dists = np.sqrt(_squared_norms(vectors[cell_queries] - pivots[pivot_idx]))
        search_radii = bounds[cell_queries] + DOT_PRODUCT_ERROR * (
            pivot_dists + bounds[cell_queries]
        )
        for shell in np.array_split(
            members[np.argsort(point_radii[members])],
            -(-len(members) // POINTS_PER_SHELL),
        ):
            shell_queries = cell_queries[
                (pivot_dists + search_radii >= point_radii[shell[0]])
                & (pivot_dists - search_radii <= point_radii[shell[-1]])
            ]
            n_comparisons[shell_queries] += len(shell)
            vector_idx, point_idx = _find_candidate_neighbours(
                vectors[shell_queries], points[shell], bounds[shell_queries], k
            )
            vector_idx = shell_queries[vector_idx]
            point_idx = shell[point_idx]
            matches.append(
                (
                    vector_idx,
                    point_idx,
                    np.sqrt(
                        ((vectors[vector_idx] - points[point_idx]) ** 2).sum(axis=1)
                    ),
                )
            )

    vector_idx, point_idx, distances = select_top_k_matches(matches, point_ids, k)
    return (
        point_ids[point_idx],
        distances,
        np.bincount(vector_idx, minlength=len(vectors)),
        n_comparisons + len(pivots),
    )


def select_top_k_matches(
    matches: Iterable[Matches], point_ids: np.ndarray, k: int
) -> Matches:
    """Return each vector's ``k`` nearest matches, sorted by vector index, distance and point id."""
    vector_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    order = np.argsort(distances)
    order = order[
        np.argsort(
            vector_idx[order].astype(np.min_scalar_type(vector_idx.max(initial=0))),
            kind="stable",
        )
    ]
    # Sorting by all three keys is slow, so only do it for ties.
    ties_with_next = (np.diff(vector_idx[order]) == 0) & (
        distances[order[1:]] == distances[order[:-1]]
    )
    tie_positions = np.union1d(
        np.flatnonzero(ties_with_next), np.flatnonzero(ties_with_next) + 1
    )
    tied_idx = order[tie_positions]
    order[tie_positions] = tied_idx[
        np.lexsort(
            (point_ids[point_idx[tied_idx]], distances[tied_idx], vector_idx[tied_idx])
        )
    ]
    counts = np.bincount(vector_idx)
    top_k = order[
        np.arange(len(order)) - (np.cumsum(counts) - counts).repeat(counts) < k
    ]
    return vector_idx[top_k], point_idx[top_k], distances[top_k]


class _PointPartition:
    """A cluster of nearby points, searched with a single-precision prefilter followed by exact distance checks."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self._members = members
        self._points = points[members]
        self._middle = np.median(self._points, axis=0)
        self._error = 4 * (points.shape[1] + 3) * float(np.finfo(np.float32).eps)
        centred = self._points - self._middle
        self._factors = np.vstack(
            [-2 * centred.T, (1 - self._error) * _squared_norms(centred)]
        )

    def matches(
        self, vectors: np.ndarray, bounds: np.ndarray, query_idx: np.ndarray, k: int
    ) -> Iterator[Matches]:
        """Yield candidate ``k``-nearest neighbours within the distance bound of each vector in ``query_idx``."""
        centred = vectors[query_idx] - self._middle
        n_points = len(self._points)
        sq_norms = _squared_norms(centred)
        batch_size = max(1, DISTANCES_PER_BATCH // n_points)
        dtype = (
            np.float32
            if sq_norms.max(initial=self._factors[-1].max()) < MAX_SINGLE_PRECISION
            else np.float64
        )
        augmented = np.column_stack([centred, np.ones(len(centred))]).astype(dtype)
        factors = self._factors.astype(dtype)
        # Shrink both squared norms by the error bound so rounding cannot push an in-range point above the threshold.
        thresholds = (
            (1 + self._error) * bounds[query_idx] ** 2
            - (1 - self._error) * sq_norms
            + np.finfo(dtype).tiny
        )
        thresholds = thresholds.clip(max=np.finfo(dtype).max).astype(dtype)
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            partial_sq_dists = augmented[batch] @ factors
            is_candidate = partial_sq_dists <= thresholds[batch, None]
            if np.count_nonzero(is_candidate) > 2 * k * len(is_candidate):
                kth = np.partition(partial_sq_dists, k - 1, axis=1)[:, k - 1]
                kth += (
                    16 * self._error * (np.abs(kth) + sq_norms[batch])
                    + np.finfo(dtype).tiny
                )
                is_candidate &= partial_sq_dists <= kth[:, None]
            vector_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), n_points)
            vector_idx = query_idx[batch][vector_idx]
            distances = np.sqrt(
                ((vectors[vector_idx] - self._points[point_idx]) ** 2).sum(axis=1)
            )
            in_range = distances <= bounds[vector_idx]
            yield vector_idx[in_range], self._members[point_idx[in_range]], distances[
                in_range
            ]


def find_nearest_neighbours_partitioned(
    points: np.ndarray,
    point_ids: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    k: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find neighbours as in :func:`find_nearest_neighbours`, partitioning a large point set by k-means centroid.

    Each vector's own partition is searched first to tighten its distance bound, followed by the partitions whose
    boundary lies within ``reach`` times that bound. A ``reach`` of 1 gives exact results.
    """
    n_partitions = -(-len(points) // POINTS_PER_PART)
    sample_idx = np.random.default_rng(0).permutation(len(points))[
        : SAMPLES_PER_PARTITION * n_partitions
    ]
    centroids = estimate_centroids(points[sample_idx], n_partitions)
    non_empty, labels, sizes = np.unique(
        find_nearest_centroid(centroids, points),
        return_inverse=True,
        return_counts=True,
    )
    centroids, partitions = centroids[non_empty], [
        _PointPartition(points, np.flatnonzero(labels == i))
        for i in range(len(non_empty))
    ]

    def search_batch(
        start: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        queries = vectors[start : start + VECTORS_PER_SWEEP]
        query_bounds = bounds[start : start + VECTORS_PER_SWEEP].copy()

        def probe_partitions(
            query_idx: np.ndarray, partition_idx: np.ndarray
        ) -> Iterator[Matches]:
            for i in np.unique(partition_idx):
                yield from partitions[i].matches(
                    queries, query_bounds, query_idx[partition_idx == i], k
                )

        nearest_partition = find_nearest_centroid(centroids, queries)
        vector_idx, _, distances = local_matches = select_top_k_matches(
            probe_partitions(np.arange(len(queries)), nearest_partition), point_ids, k
        )
        counts = np.bincount(vector_idx, minlength=len(queries))
        query_bounds[counts == k] = distances[np.cumsum(counts)[counts == k] - 1]
        query_idx, partition_idx = find_candidate_cells(
            centroids, queries, reach * query_bounds
        )
        needs_probe = partition_idx != nearest_partition[query_idx]
        vector_idx, point_idx, distances = select_top_k_matches(
            [
                local_matches,
                *probe_partitions(query_idx[needs_probe], partition_idx[needs_probe]),
            ],
            point_ids,
            k,
        )
        n_comparisons = np.bincount(
            query_idx, sizes[partition_idx], len(queries)
        ).astype(np.int64) + len(centroids)
        return (
            point_ids[point_idx],
            distances,
            np.bincount(vector_idx, minlength=len(queries)),
            n_comparisons,
        )

    return tuple(
        map(
            np.concatenate,
            zip(*map(search_batch, range(0, len(vectors), VECTORS_PER_SWEEP))),
        )
    )
