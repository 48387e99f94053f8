"""Anomaly detection by distance to the nearest k-means centre."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions.numeric import double_sql
from riskloom.models.base import FEATURES, VECTOR, Detector, Examples, Spec
from riskloom.operators.clustering import run_kmeans
from riskloom.operators.detector_scores import CUTOFF_QUANTILES
from riskloom.runtime import run_concurrently

# Below this row count, Python task startup overhead outweighs the savings from sharing passes between runs.
MIN_ROWS_FOR_SHARED_PASSES = 2_000_000


def _squared_distance(centre: Sequence[float]) -> str:
    """Build SQL for the squared distance to ``centre``, summing pairwise to keep the expression tree shallow."""
    diffs = [
        f"({FEATURES}[{i}] - {double_sql(value)})" for i, value in enumerate(centre)
    ]
    terms = [f"{diff} * {diff}" for diff in diffs]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return terms[0]


@contextmanager
def _cached_vectors(examples: Examples) -> Iterator[JavaObject]:
    """Yield the training vectors as a cached JVM RDD shared by all runs.

    MLlib's DataFrame estimator would convert and cache the rows again for each run, and add two extra scans.
    """
    vectors_df = MLUtils.convertVectorColumnsFromML(examples.laid_out().select(VECTOR))
    vectors = RowMatrix(vectors_df)._java_matrix_wrapper._java_model.rows()
    vectors.persist(
        examples.spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )
    try:
        vectors.count()
        yield vectors
    finally:
        vectors.unpersist(False)


@dataclass(frozen=True)
class KMeansDetector(Detector):
    """Scores a row by its Euclidean distance to the nearest centre and adds that centre's index as ``cluster_no``."""

    centres: Sequence[Sequence[float]]

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        array_sql = f"array({', '.join(map(_squared_distance, self.centres))})"
        # The lambda disables whole-stage codegen for this projection, which would emit a method too large to JIT.
        distances_df = df.withColumn(
            "_squares",
            expr(f"if(forall({FEATURES}, x -> x IS NOT NULL), {array_sql}, NULL)"),
        )
        cluster_no = "int(array_position(_squares, array_min(_squares))) - 1"
        distance = "sqrt(array_min(_squares))"
        return distances_df.withColumns(
            {"cluster_no": expr(cluster_no), "raw_score": expr(distance)}
        ).drop("_squares")


@dataclass(frozen=True)
class KMeansSpec(Spec):
    """Clusters all training rows regardless of label and keeps the lowest-cost run of ``starts`` initialisations."""

    clusters: int = 8
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 0.01
    quantile: float = CUTOFF_QUANTILES["kmeans"]

    def fit(self, examples: Examples) -> KMeansDetector:
        """Fit all runs concurrently. A run converges once no centre moves further than ``tolerance``.

        MLlib scans the data once per iteration of each run. For large datasets with dense features it is used only to
        initialise the centres, and the runs then perform the same iterations in shared passes.
        """
        seeds = range(examples.seed, examples.seed + self.starts)
        use_shared_passes = (
            examples.size >= MIN_ROWS_FOR_SHARED_PASSES
            and VECTOR not in examples.rows.columns
        )
        mllib_spec = replace(self, max_iterations=0) if use_shared_passes else self
        with _cached_vectors(examples) as vectors:
            runs = [
                partial(mllib_spec._start, examples.spark, vectors, seed)
                for seed in seeds
            ]
            results = run_concurrently(examples.spark, runs)
        if use_shared_passes:
            df = examples.laid_out().select(vector_to_array(col(VECTOR)))
            initial_centres = [c for _, c in results]
            results = run_kmeans(
                df, initial_centres, int(self.max_iterations), self.tolerance
            )
        cost, centres = min(results, key=lambda result: result[0])
        if not np.isfinite(cost):
            raise ValueError("k-means needs finite features")
        return KMeansDetector(centres).calibrated(examples.rows, self.quantile)

    def _start(
        self, spark: SparkSession, vectors: JavaObject, seed: int
    ) -> tuple[float, list[list[float]]]:
        """Run MLlib k-means once and return the sum of squared distances and the final centres."""
        kmeans = (
            spark._jvm.org.apache.spark.mllib.clustering.KMeans()
            .setK(int(self.clusters))
            .setSeed(seed)
        )
        model = (
            kmeans.setMaxIterations(int(self.max_iterations))
            .setEpsilon(float(self.tolerance))
            .run(vectors)
        )
        centres = [
            json.loads(centre.toDense().toJson())["values"]
            for centre in model.clusterCenters()
        ]
        return model.trainingCost(), centres
