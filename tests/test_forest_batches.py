"""Tests for training random forests in batches of trees."""

from dataclasses import replace

import numpy as np

from riskloom.models import classifiers
from riskloom.models.base import Examples
from riskloom.models.classifiers import ForestSpec


def test_batched_forest_matches_unbatched_with_smaller_memory_budget(
    spark, monkeypatch
):
    noise = ", ".join(f"hash(id, {n}) / 2e9" for n in range(60))
    df = spark.range(500).selectExpr(
        "id AS row_key", "pmod(hash(id), 2) AS label", f"array({noise}) AS features"
    )
    # Batching depends on the declared row count, not the actual DataFrame size.
    examples = Examples(df, 320_000, 320_000, 60)
    spec = ForestSpec(trees=50, depth=5, features="all")
    train, budgets_mb = classifiers.train, []
    monkeypatch.setattr(
        classifiers,
        "train",
        lambda *args: budgets_mb.append(args[0].getMaxMemoryInMB()) or train(*args),
    )
    batched = spec.fit(examples)
    assert budgets_mb == [2]
    assert not any(
        other.grows_in_batches(examples)
        for other in (replace(spec, depth=15), ForestSpec(depth=5))
    )
    monkeypatch.setattr(classifiers, "LEAST_ROWS_FOR_BATCHES", 10**9)
    unbatched = spec.fit(examples)
    assert budgets_mb == [2, 256] and batched.trees == unbatched.trees
    np.testing.assert_allclose(batched.gains, unbatched.gains, atol=1e-12)
