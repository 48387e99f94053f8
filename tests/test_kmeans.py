"""Test the k-means detector against MLlib's estimator and a NumPy reference."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import udf

from riskloom.models.base import VECTOR, Examples
from riskloom.models.kmeans import KMeansDetector, KMeansSpec


def make_noisy_rows(spark, n_rows: int, width: int):
    noise_sql = ", ".join(f"hash(id, {n}) / 2e9" for n in range(width))
    return spark.range(n_rows).selectExpr(
        "id AS row_key", "0 AS label", f"array({noise_sql}) AS features"
    )


def test_fit_scans_input_once_for_all_initialisations(spark, monkeypatch):
    examples = Examples.of(make_noisy_rows(spark, 300, 3))
    rows_read = spark.sparkContext.accumulator(0)
    df = examples.laid_out()
    spec = KMeansSpec(clusters=4, starts=3)
    params = {
        "featuresCol": VECTOR,
        "k": 4,
        "maxIter": spec.max_iterations,
        "tol": spec.tolerance,
    }
    models = [KMeans(**params, seed=examples.seed + i).fit(df) for i in range(3)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    instrumented_df = df.filter(
        udf(lambda label: rows_read.add(1) is None, "boolean")("label")
    )
    monkeypatch.setattr(Examples, "laid_out", lambda self: instrumented_df)
    np.testing.assert_allclose(
        spec.fit(examples).centres, best_model.clusterCenters(), atol=1e-12
    )
    assert rows_read.value == 300


def test_distance_projection_avoids_whole_stage_codegen(spark, capsys):
    centres = np.random.default_rng(3).normal(size=(8, 12))
    scored_df = KMeansDetector(centres.tolist()).with_raw_score(
        make_noisy_rows(spark, 20, 12)
    )
    scored_df.explain()
    (projection,) = [
        line for line in capsys.readouterr().out.splitlines() if "AS _squares" in line
    ]
    assert "*(" not in projection.partition("Project")[0]
    for row in scored_df.collect():
        distances = np.linalg.norm(centres - row.features, axis=1)
        assert row.cluster_no == distances.argmin() and np.isclose(
            row.raw_score, distances.min()
        )
