"""Tests for batched training of deep forests that use all features, whose histograms do not fit in any cache."""

from riskloom.models import classifiers
from riskloom.models.base import Examples
from riskloom.models.classifiers import ForestSpec


def test_batched_deep_forest_matches_unbatched(spark, monkeypatch):
    noise = ", ".join(f"hash(id, {n}) / 2e9" for n in range(60))
    df = spark.range(600).selectExpr(
        "id AS row_key", "pmod(hash(id), 2) AS label", f"array({noise}) AS features"
    )
    # Batching depends on the declared row count, not the actual DataFrame size.
    examples = Examples(df, 320_000, 320_000, 60)
    spec = ForestSpec(trees=16, depth=9, features="all")
    assert spec.grows_in_batches(examples) and spec.batch_megabytes(examples) == 4
    batched = spec.fit(examples)
    monkeypatch.setattr(classifiers, "LEAST_ROWS_FOR_BATCHES", 10**9)
    assert batched.trees == spec.fit(examples).trees
