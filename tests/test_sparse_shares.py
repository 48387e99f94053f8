"""Tests that sparse category share features match a dense column-per-category encoding at any cardinality."""

import numpy as np
import pandas as pd
import pytest
from riskloom.operators import scaling
from riskloom.operators.shares import CategoryDictionary, share_spread
from riskloom.runtime import create_local_df
from tests.support import to_pandas, roc_auc

N_CATEGORIES = 10_001


@pytest.fixture(scope="module")
def shares(spark):
    """Return synthetic shares as a map column and a dense table, with categories from all-zero to fully populated."""
    rng = np.random.default_rng(1)
    columns = {
        f"c{n}": rng.permutation(np.arange(102) < n) * rng.random(102)
        for n in range(103)
    }
    dense = pd.DataFrame(columns | {"C0 é": 0.25})
    maps = [
        {name: share for name, share in row.items() if share} | {"unseen": 0.5}
        for _, row in dense.iterrows()
    ]
    return (
        spark.createDataFrame(
            enumerate(maps), "no int, category_shares map<string, double>"
        ),
        dense,
    )


def test_scaling_includes_implicit_zeros(shares):
    df, dense = shares
    dictionary = CategoryDictionary.fit(df, list(dense))
    scaled = np.stack(
        to_pandas(df.select("no", dictionary.vector().alias("vector")))
        .sort_values("no")
        .vector
    )
    iqr = (dense.quantile(0.75) - dense.quantile(0.25)).replace(0, 1)
    np.testing.assert_allclose(scaled, (dense - dense.median()) / iqr, atol=1e-12)


def test_sparse_vector_matches_dense_array(shares):
    df, dense = shares
    scaler = scaling.Scaler(
        ["no"], [3.0], [2.0], CategoryDictionary.fit(df, list(dense))
    )
    df = df.union(df.limit(1).selectExpr("-1", "NULL"))
    for array, sparse in df.select(scaler.vector(), scaler.sparse_vector()).collect():
        assert sparse.toArray().tolist() == array and len(
            sparse.values
        ) == np.count_nonzero(array)


def test_share_spread_includes_implicit_zeros(spark, shares):
    df, dense = shares
    actual = to_pandas(
        share_spread(df, create_local_df(spark, zip(dense), "feature string"))
    ).set_index("feature")
    assert len(actual) == dense.shape[1] and sorted(actual.index[~actual.kept]) == [
        "C0 é",
        "c0",
    ]
    np.testing.assert_allclose(
        actual.loc[list(dense)].drop(columns="kept"), dense.agg(["min", "max", "std"]).T
    )
