"""Test node ID caching between training passes for deep random forests."""

from dataclasses import replace

import numpy as np

from riskloom.models import classifiers
from riskloom.models.base import Examples
from riskloom.models.classifiers import ForestSpec


def test_node_id_caching_produces_identical_trees(spark, monkeypatch):
    noise_sql = ", ".join(f"hash(id, {n}) / 2e9" for n in range(16))
    df = spark.range(900).selectExpr(
        "id AS row_key", "int(id % 7 = 0) AS label", f"array({noise_sql}) AS features"
    )
    # Node ID caching depends on the declared row count, not the actual DataFrame size.
    examples = Examples(df, 270_000, 45_000, 16)
    spec = ForestSpec(trees=12, min_leaf=2)
    train, cache_flags = classifiers.train, []
    monkeypatch.setattr(
        classifiers,
        "train",
        lambda *args: cache_flags.append(args[0].getCacheNodeIds()) or train(*args),
    )
    cached_model = spec.fit(examples)
    assert cache_flags == [True]
    monkeypatch.setattr(classifiers, "cache_bytes", lambda spark: 0)
    uncached_model = spec.fit(examples)
    assert cache_flags == [True, False] and cached_model.trees == uncached_model.trees
    np.testing.assert_allclose(cached_model.gains, uncached_model.gains, atol=1e-12)


def test_node_ids_are_cached_only_when_beneficial_and_within_memory_budget(spark):
    small, large, huge = (
        Examples(spark.range(0), row_count, 0, 34)
        for row_count in (1000, 200_000, 10**9)
    )
    spec = ForestSpec()
    assert [spec.tracks_nodes(examples) for examples in (small, large, huge)] == [
        False,
        True,
        False,
    ]
    assert not any(
        variant.tracks_nodes(large)
        for variant in (replace(spec, depth=5), replace(spec, features="all"))
    )
