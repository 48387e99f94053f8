"""Lloyd's k-means algorithm, run for multiple initialisations at once so they share each scan of a large table."""

import operator
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from riskloom.functions.centres import cluster_totals, with_lengths
from riskloom.functions.vectors import to_matrix
from riskloom.runtime import ship_package_for

VALUES_PER_BLOCK = 40_000
MAX_PARTS_PER_SUM = 200


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch[0])
        size = max(1, VALUES_PER_BLOCK // vectors.shape[1])
        blocks = [
            with_lengths(vectors[start : start + size]).tobytes()
            for start in range(0, len(vectors), size)
        ]
        yield pa.record_batch({"block": blocks})


def run_kmeans(
    vectors: DataFrame,
    initial_centres: Sequence[Sequence[Sequence[float]]],
    max_iterations: int,
    tolerance: float,
) -> list[tuple[float, list[list[float]]]]:
    """Run k-means on ``vectors``, a DataFrame with one array column, once for each set of ``initial_centres``.

    A run converges when no centre moves more than ``tolerance``. Empty clusters keep their previous centre. For each
    run, return the cost (sum of squared distances) of its last iteration and the centres after that iteration.
    """
    centres = [np.array(init, float) for init in initial_centres]
    costs = [0.0] * len(initial_centres)
    active_runs = list(range(len(initial_centres)))
    dim = centres[0].shape[1]
    packed = vectors.mapInArrow(ship_package_for(_as_blocks), "block binary").rdd
    blocks = packed.map(lambda row: np.frombuffer(row[0]).reshape(dim + 2, -1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    reduce_depth = 1 if blocks.getNumPartitions() <= MAX_PARTS_PER_SUM else 2
    try:
        for _ in range(max_iterations):
            partition_totals = blocks.mapPartitions(
                partial(cluster_totals, [centres[i] for i in active_runs])
            )
            for i, totals in zip(
                list(active_runs),
                partition_totals.treeReduce(operator.add, reduce_depth),
            ):
                sums, counts, squared_distances = np.split(
                    totals[: len(centres[i])], [dim, dim + 1], axis=1
                )
                means = np.where(counts > 0, sums / counts.clip(min=1), centres[i])
                if not ((means - centres[i]) ** 2).sum(axis=1).max() > tolerance**2:
                    active_runs.remove(i)
                centres[i], costs[i] = means, float(squared_distances.sum())
            if not active_runs:
                break
    finally:
        blocks.unpersist()
    return [(cost, run_centres.tolist()) for cost, run_centres in zip(costs, centres)]
