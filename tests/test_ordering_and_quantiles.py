"""Tests for running totals and exact quantiles against brute force, covering ties, skew and extreme values."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from riskloom.operators import accounts
from riskloom.operators.ordering import (
    cumulative_counts,
    running_totals,
    with_row_number,
)
from riskloom.operators.quantiles import (
    OrderStatistics,
    column_quantiles,
    grouped_quantiles,
)
from riskloom.plans import sql
from riskloom.sources.schemas import CARD_COLUMNS
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas, get_query, read, run_sql

PROBABILITIES = [0, 0.25, 0.5, 0.95, 0.998, 1]


def exact_quantiles(values: pd.Series) -> list[float]:
    """Compute linearly interpolated quantiles with exact fractions, rounding only the final result."""
    ordered = sorted(map(Fraction, values))
    positions = [Fraction(str(p)) * (len(ordered) - 1) for p in PROBABILITIES]
    return [
        float(
            ordered[math.floor(pos)] * (1 - pos % 1)
            + ordered[math.ceil(pos)] * (pos % 1)
        )
        for pos in positions
    ]


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    series = [
        rng.normal(size=3000),
        np.concatenate([np.full(2000, 7.25), rng.normal(7.25, 1e-6, 1000)]),
        1.7e9 + rng.integers(0, 500, 3000),
        np.array([-1e300, -0.0, 0.0, 5e-324, 1e-200, 1e300]),
        np.array([42.0]),
    ]
    return pd.concat(
        [
            pd.DataFrame({"series": np.int32(i), "value": data})
            for i, data in enumerate(series)
        ]
    )


def test_quartiles_interpolate_and_ignore_non_finite_values(spark):
    numbers = [1.0, 2.0, 2.0, 4.0, 7.0, 20.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(x, None) for x in numbers], "x double, nothing double")
    assert column_quantiles(df, ["x", "nothing"], [0.25, 0.5, 0.75]) == {
        "x": [2, 3, 6.25],
        "nothing": [None] * 3,
    }


@pytest.mark.parametrize("parts", [2, 16, 8192])
def test_quantiles_are_exact_regardless_of_scan_count(spark, values, parts):
    actual = OrderStatistics(spark.createDataFrame(values), parts).quantiles(
        PROBABILITIES
    )
    for series, group in values.groupby("series"):
        np.testing.assert_allclose(
            actual[series], exact_quantiles(group.value), rtol=1e-12
        )


def test_grouped_quantiles_are_exact(spark, values):
    probs = {f"q{i}": p for i, p in enumerate(PROBABILITIES)}
    actual = to_pandas(
        grouped_quantiles(spark.createDataFrame(values), ["series"], "value", probs)
    ).set_index("series")
    for series, group in values.groupby("series"):
        np.testing.assert_allclose(
            actual.loc[series], exact_quantiles(group.value), rtol=1e-12
        )


@pytest.mark.parametrize("descending", [False, True])
def test_cumulative_counts_match_pandas_cumsum(spark, values, descending):
    expected = (
        values.groupby(["series", "value"])
        .size()
        .rename("n")
        .sort_index(ascending=not descending)
        .reset_index()
    )
    by_series = expected.groupby("series").n
    expected = expected.assign(
        n_so_far=by_series.cumsum(),
        n_total=by_series.transform("sum"),
        level_no=by_series.cumcount() + 1,
    )
    actual_df = cumulative_counts(
        spark.createDataFrame(values), ["series"], "value", {"n": lit(1)}, descending
    )
    assert_same_rows(to_pandas(actual_df), expected)


def test_running_totals_handle_skewed_sort_key(spark):
    rng = np.random.default_rng(2)
    times = np.where(
        rng.random(6000) < 0.5, 100.0, rng.choice([-0.0, 0.0, *range(-50, 300)], 6000)
    )
    pdf = pd.DataFrame(
        {
            "time": times,
            "id": rng.permutation(6000) + 2**60,
            "hit": rng.integers(0, 2, 6000),
        }
    )
    actual = to_pandas(
        running_totals(spark.createDataFrame(pdf), "time", "id", {"hits": col("hit")})
    )
    expected = pdf.sort_values(["time", "id"]).assign(
        hits_so_far=lambda df: df.hit.cumsum(), hits_total=pdf.hit.sum()
    )
    assert_same_rows(actual, expected)


def test_row_numbers_are_consecutive(spark):
    actual = to_pandas(
        with_row_number(spark.range(0, 9000, 3).repartition(5), "id", "position")
    )
    assert (actual.position == actual.id // 3 + 1).all()


@pytest.mark.parametrize("hot_account_rows", [0, 40])
def test_hot_account_profiles_match_sql_reference(spark, dirty_dir, hot_account_rows):
    actual_df = accounts.account_profiles(
        read_table(spark, dirty_dir, "ledger"), hot_account_rows
    )
    assert_same_rows(
        to_pandas(actual_df),
        to_pandas(run_sql(sql.statement("account_profile"), dirty_dir)),
    )


def test_sampling_detects_hot_account(spark, monkeypatch):
    ledger = spark.range(90_000).selectExpr(
        "id AS trans_id",
        "if(id % 3 = 0, -1, id % 700) AS account_id",
        "if(id % 11 = 0, double('nan'), round(100 * sin(id), 2)) AS amount",
        "if(id % 5 = 0, 0, tan(id)) AS balance",
    )
    captured_dfs = []
    original = accounts.grouped_quantiles
    monkeypatch.setattr(
        accounts,
        "grouped_quantiles",
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    actual = to_pandas(accounts.account_profiles(ledger, hot_account_rows=10_000))
    expected = (
        to_pandas(ledger)
        .groupby("account_id")[["amount", "balance"]]
        .median()
        .add_suffix("_median")
        .reset_index()
    )
    assert_same_rows(actual[expected.columns], expected)
    assert captured_dfs[0].select("account_id").distinct().collect() == [(-1,)]


def assert_within_rank_error(
    values: pd.Series, n: int, estimate: float, p: float, error: float
) -> None:
    values = values[np.isfinite(values)]
    assert n == len(values)
    if n:
        assert (values < estimate).mean() <= p + error + 1 / n and (
            values <= estimate
        ).mean() >= p - error - 1 / n
    else:
        assert np.isnan(estimate)


def test_approx_card_quantiles_are_within_error_bound(spark, data_dir):
    cards = read(data_dir, "card_txn")
    actual = to_pandas(get_query("card_quantiles_approx")(spark, data_dir))
    assert len(actual) == 5 * len(CARD_COLUMNS)
    for row in actual.itertuples():
        assert_within_rank_error(
            cards[row.feature], row.n, row.estimate, row.pct / 100, 0.001
        )


def test_approx_account_medians_are_within_error_bound(spark, data_dir):
    actual = to_pandas(get_query("account_medians_approx")(spark, data_dir)).set_index(
        "account_id"
    )
    by_account = read(data_dir, "ledger").groupby("account_id")
    assert len(actual) == by_account.ngroups
    for account_id, transactions in by_account:
        row = actual.loc[account_id]
        assert_within_rank_error(
            transactions.amount, row.n_amounts, row.amount_median, 0.5, 0.01
        )
        assert_within_rank_error(
            transactions.balance, row.n_balances, row.balance_median, 0.5, 0.01
        )
