"""Test rank tests, correlations, PCA and density estimates against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.functions.tails import kolmogorov_tail, two_sided_normal_tail
from riskloom.operators import correlation, density, describe, timeline
from riskloom.operators.discrimination import default_discrimination
from riskloom.operators.rank_tests import rank_tests
from riskloom.sources.schemas import CARD_COLUMNS, CARD_MEASURES
from tests.support import to_pandas, get_query, read


def rank_statistics(values: pd.Series, labels: pd.Series) -> tuple[float, float, float]:
    """Compute reference values for the Kolmogorov-Smirnov statistic, Mann-Whitney U of class 0 and U's p-value."""
    is_valid = np.isfinite(values) & labels.isin([0, 1])
    values, labels = values[is_valid], labels[is_valid]
    n0 = (labels == 0).sum()
    n1 = (labels == 1).sum()
    n = len(values)
    ties = values.value_counts()
    u = values.rank()[labels == 0].sum() - n0 * (n0 + 1) / 2
    variance = n0 * n1 / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
    p = (
        min(1, math.erfc((abs(u - n0 * n1 / 2) - 0.5) / math.sqrt(2 * variance)))
        if variance > 0
        else 1
    )
    cumulative_counts = [
        np.sort(values[labels == label]).searchsorted(values, side="right")
        for label in (0, 1)
    ]
    return np.abs(cumulative_counts[0] / n0 - cumulative_counts[1] / n1).max(), u, p


def test_card_rank_sum_test_matches_reference(spark, data_dir):
    cards = read(data_dir, "card_txn")
    actual = to_pandas(get_query("card_rank_sum_test")(spark, data_dir))
    assert sorted(actual.feature) == sorted(CARD_COLUMNS)
    for row in actual.itertuples():
        expected = rank_statistics(cards[row.feature], cards.fraud_label)[1:]
        np.testing.assert_allclose([row.u_normal, row.p_value], expected, rtol=1e-9)


def test_rank_tests_do_not_depend_on_slicing(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"label": rng.choice([0, 1, 2], 3000, p=[0.8, 0.15, 0.05])})
    pdf["smooth"] = np.where(
        rng.random(3000) < 0.02, np.inf, rng.normal(size=3000) - pdf.label / 3
    )
    pdf["tied"] = np.where(rng.random(3000) < 0.5, 1.0, rng.poisson(2 + pdf.label))
    pdf["constant"], pdf["one_class"] = 5.0, np.where(
        pdf.label == 0, pdf.smooth, np.nan
    )
    features = {name: name for name in pdf.columns[1:]}
    actual = to_pandas(
        rank_tests(
            spark.createDataFrame(pdf).repartition(3),
            features,
            "label",
            values_per_slice=200,
        )
    )
    actual = actual.set_index("feature")[["ks_stat", "u0", "u_p"]]
    for name in ("smooth", "tied", "constant"):
        np.testing.assert_allclose(
            actual.loc[name],
            rank_statistics(pdf[name], pdf.label),
            rtol=1e-9,
            atol=1e-300,
        )
    np.testing.assert_array_equal(actual.loc["one_class"], [np.nan, 0, 1])


def test_tail_probabilities(spark):
    df = spark.createDataFrame(
        [(x,) for x in (0.0, 0.5, 1.0, 1.36, 30.0, 40.0, None)], "x double"
    )
    actual = to_pandas(
        df.select(
            kolmogorov_tail("x").alias("ks"),
            two_sided_normal_tail(col("x")).alias("normal"),
        )
    )
    np.testing.assert_allclose(
        actual.ks,
        [1, 0.963945243665, 0.269999671677, 0.049485876755, 0, 0, np.nan],
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        actual.normal,
        [*(math.erfc(x / 2**0.5) for x in (0, 0.5, 1, 1.36, 30)), 0, 1],
        rtol=1e-10,
    )


def test_describe_corrects_bias_and_handles_constant_and_small_samples(spark):
    pdf = pd.DataFrame(
        {"x": [1.0, 2, 2, 4, 7, 20], "flat": 0.1, "few": [1.0, 3, *[np.nan] * 4]}
    )
    actual = to_pandas(
        describe.describe(spark.createDataFrame(pdf), list(pdf))
    ).set_index("feature")
    np.testing.assert_allclose(
        actual.loc["x", ["skewness", "kurtosis", "iqr"]],
        [2.010473, 4.153146, 4.25],
        atol=1e-6,
    )
    np.testing.assert_array_equal(
        actual.loc["flat", ["std", "skewness", "kurtosis"]], [0, 0, 0]
    )
    np.testing.assert_array_equal(
        actual.loc["few", ["median", "skewness", "kurtosis"]], [2, np.nan, np.nan]
    )


@pytest.mark.parametrize(
    ("good", "defaults", "reported"), [(9, 5, 0), (10, 4, 0), (10, 5, 1)]
)
def test_loan_feature_ranking_requires_minimum_class_counts(
    spark, good, defaults, reported
):
    df = spark.range(good + defaults).selectExpr(
        "double(id) AS x", f"int(id >= {good}) AS label"
    )
    empty_categories_df = spark.createDataFrame([], "feature string")
    assert (
        default_discrimination(df, ["x"], empty_categories_df, "label").count()
        == reported
    )


def test_zero_time_range_assigns_all_rows_to_first_bucket(spark):
    cards_df = spark.createDataFrame(
        [(5.0, 1), (5.0, 0)], "time_s double, fraud_label int"
    )
    assert to_pandas(timeline.time_bucket_rate(cards_df, 3)).sort_values(
        "bucket_no"
    ).n_rows.tolist() == [2, 0, 0]


def test_correlation_is_pairwise_and_numerically_stable_with_large_offsets(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"x": rng.normal(size=600), "flat": 0.1})
    pdf["shifted"] = 1e9 + pdf.x + rng.normal(size=600)
    pdf["sparse"] = pdf.x.where(pdf.index % 3 == 0) ** 2
    pdf["flat_where_sparse"] = np.where(pdf.index % 3 == 0, 0.7, rng.normal(size=600))
    actual = to_pandas(
        correlation.correlation_matrix(
            spark.createDataFrame(pdf).repartition(5), list(pdf)
        )
    )
    expected = pdf.assign(shifted=pdf.shifted - 1e9).corr()
    matrix = actual.pivot(index="feature_a", columns="feature_b", values="r").loc[
        list(pdf), list(pdf)
    ]
    np.testing.assert_allclose(matrix, expected, atol=1e-8)
    assert np.isnan(matrix.loc["sparse", "flat_where_sparse"])


def test_pca_matches_svd(spark, data_dir):
    cards = read(data_dir, "card_txn").set_index("txn_id")[list(CARD_MEASURES)]
    cards = cards[np.isfinite(cards).all(axis=1)].sort_index()
    standardised = ((cards - cards.mean()) / cards.std(ddof=0)).to_numpy()
    _, singular_values, axes = np.linalg.svd(standardised, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])

    variance = to_pandas(get_query("card_pca_variance")(spark, data_dir)).sort_values(
        "component_no"
    )
    np.testing.assert_allclose(
        variance.explained_ratio,
        singular_values**2 / (singular_values**2).sum(),
        atol=1e-10,
    )
    assert (
        variance.needed_for_95.tolist()
        == (variance.cumulative_ratio.shift(fill_value=0) < 0.95).tolist()
    )
    projection = to_pandas(
        get_query("card_pca_projection")(spark, data_dir)
    ).sort_values("txn_id")
    np.testing.assert_allclose(
        projection[["pc1", "pc2"]], standardised @ axes.T, atol=1e-8
    )


@pytest.mark.parametrize("tables", ["data_dir", "dirty_dir"])
def test_density_curves_match_exact_kde_within_one_percent_of_peak(
    spark, request, tables
):
    path = request.getfixturevalue(tables)
    cards = read(path, "card_txn")
    curves = to_pandas(get_query("card_class_density")(spark, path)).sort_values(
        "point_no"
    )
    assert len(curves) == 28 * 2 * 1000
    for (feature, label), curve in curves.groupby(["feature", "fraud_label"]):
        values = cards[feature][
            np.isfinite(cards[feature]) & (cards.fraud_label == label)
        ].to_numpy()
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        bw = len(values) ** -0.2 * values.std(ddof=1)
        expected = np.exp(-(((grid[:, None] - values) / bw) ** 2) / 2).mean(axis=1) / (
            bw * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())


@pytest.mark.parametrize("tables", ["data_dir", "dirty_dir"])
def test_density_surfaces_match_exact_kde_within_two_percent_of_peak(
    spark, request, tables
):
    path = request.getfixturevalue(tables)
    cards = read(path, "card_txn")
    surfaces = to_pandas(get_query("card_pair_density")(spark, path))
    assert len(surfaces) == 3 * 2 * 100 * 100
    for (x, y, label), surface in surfaces.groupby(
        ["feature_x", "feature_y", "fraud_label"]
    ):
        values = cards.loc[
            np.isfinite(cards[[x, y]]).all(axis=1) & (cards.fraud_label == label),
            [x, y],
        ].to_numpy()
        grid = (
            values.min(axis=0)
            + surface[["x_no", "y_no"]].to_numpy() * np.ptp(values, axis=0) / 99
        )
        whiten = np.linalg.inv(
            np.linalg.cholesky(np.cov(values.T) * len(values) ** (-1 / 3))
        )
        whitened = values @ whiten.T
        expected = np.array(
            [
                np.exp(-((whitened - point) ** 2).sum(axis=1) / 2).mean()
                for point in grid @ whiten.T
            ]
        )
        expected *= np.linalg.det(whiten) / (2 * math.pi)
        np.testing.assert_allclose(surface[["x", "y"]], grid, atol=1e-9)
        np.testing.assert_allclose(
            surface.density, expected, atol=0.02 * expected.max()
        )


def test_densities_skip_constant_and_singular_input(spark):
    df = spark.range(20).selectExpr(
        "0 AS label", "0.3D AS flat", "id / 7 AS x", "3 - id / 11 AS y"
    )
    assert density.class_density(df, ["flat"], "label").isEmpty()
    assert density.pair_density(df, [("x", "y"), ("x", "flat")], "label").isEmpty()
