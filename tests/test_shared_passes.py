"""Tests for k-means restarts that share passes over the data, against MLlib and NumPy references."""

import numpy as np

from riskloom.functions.centres import cluster_totals, with_lengths
from riskloom.models.base import Examples
from riskloom.models.kmeans import KMeansSpec


def test_large_input_matches_mllib_centres_without_mllib_iterations(spark, monkeypatch):
    noise = ", ".join(f"hash(id, {i}) / 2e9" for i in range(3))
    df = spark.range(300).selectExpr(
        "id AS row_key", "0 AS label", f"array({noise}) AS features"
    )
    # The code path depends only on the declared row count, so a small DataFrame is enough.
    examples = Examples(df, 4_000_000, 0, 3)
    spec = KMeansSpec(clusters=4, starts=3, max_iterations=6, tolerance=0.06)
    original_start = KMeansSpec._start
    requested_iterations = []
    mllib_results = []

    def spy_start(run_spec: KMeansSpec, *args):
        requested_iterations.append(run_spec.max_iterations)
        mllib_results.append(original_start(spec, *args))
        return original_start(run_spec, *args)

    monkeypatch.setattr(KMeansSpec, "_start", spy_start)
    np.testing.assert_allclose(
        spec.fit(examples).centres, min(mllib_results)[1], atol=1e-12
    )
    assert requested_iterations == [0, 0, 0]


def test_cluster_totals_are_exact_with_ties_outliers_and_varying_k():
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.integers(0, 4, (300, 3)), 1e9 + rng.normal(size=(20, 3))])
    initial_centres = [vectors[[0, 1, 2, 0, -1, -2]], vectors[3:5], np.zeros((1, 3))]
    (totals,) = cluster_totals(
        initial_centres, map(with_lengths, np.array_split(vectors, 3))
    )
    for centres, actual in zip(initial_centres, totals):
        squared_distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        membership = np.arange(6)[:, None] == squared_distances.argmin(axis=1)
        assert actual[:, 3].tolist() == membership.sum(axis=1).tolist()
        np.testing.assert_allclose(actual[:, :3], membership @ vectors, rtol=1e-12)
        np.testing.assert_allclose(
            actual[:, 4].sum(), squared_distances.min(axis=1).sum(), rtol=1e-12
        )
