"""Tests for band boundaries, missing columns, fitted state and validation on small hand-written tables."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array_sort, col, map_entries, to_json

from riskloom.functions.bands import CARD_RISK_LEVELS, LOAN_RISK_LEVELS, assign_band
from riskloom.operators import accounts, card_features
from riskloom.operators.importance import importance_by_family, ranked_importances
from riskloom.operators.loan_features import (
    LoanFeatureState,
    fit_loan_features,
    term_features,
)
from riskloom.operators.scaling import Scaler
from riskloom.sources.tables import read_bank_tables
from tests.support import assert_same_rows, to_pandas, make_synthetic_cards


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_time_and_amount_bands_include_upper_bound(spark):
    cases = [
        (21_600.0, 0.0),
        (21_601.0, 10.0),
        (79_200.0, 50.0),
        (86_400.0, 500.0),
        (-1.0, 500.01),
        (None, -1.0),
    ]
    features = card_features.with_extended_features(
        spark.createDataFrame(cases, "time_s double, amount double")
    )
    assert column(features, "is_night") == [1, 0, 1, 1, 1, 0]
    assert column(features, "day_no") == [0, 0, 0, 1, -1, None]
    assert column(features, "amount_category") == [0, 0, 1, 3, 4, None]
    assert "v1_v2" not in features.columns


def test_model_inputs_do_not_require_time_column(spark):
    row = card_features.with_model_inputs(
        spark.createDataFrame(make_synthetic_cards(1, 0).drop(columns="time_s"))
    ).first()
    assert (row.hour_sin, row.hour_cos, row.v14_v12) == (0, 0, row.v14 * row.v12)


def test_risk_levels_include_lower_bound(spark):
    scores = spark.createDataFrame(
        [(p,) for p in (0.29, 0.3, 0.6, 0.7, 0.8, None)], "p double"
    )
    levels = scores.select(
        assign_band("p", CARD_RISK_LEVELS).alias("card"),
        assign_band("p", LOAN_RISK_LEVELS).alias("loan"),
    )
    assert column(levels, "card") == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", None]
    assert column(levels, "loan") == ["LOW", "MEDIUM", "HIGH", "HIGH", "CRITICAL", None]


def test_robust_scaler_preserves_rare_flags_after_save_and_load(spark, tmp_path):
    df = spark.createDataFrame(
        [(float(x), int(x == 5)) for x in range(1, 6)], "x double, rare int"
    )
    Scaler.robust(df, df.columns).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    assert scaler.transform(df).collect() == [
        (-1, 0),
        (-0.5, 0),
        (0, 0),
        (0.5, 0),
        (1, 1),
    ]
    assert scaler.transform(
        spark.createDataFrame([(math.inf, 3)], df.schema)
    ).collect() == [(None, 3)]
    with pytest.raises(ValueError, match="rare"):
        scaler.transform(df.drop("rare"))
    with pytest.raises(FileExistsError):
        scaler.save(spark, str(tmp_path))


def test_tied_amounts_get_average_rank(spark):
    loans = spark.createDataFrame(
        list(enumerate([1.0, 2.0, 2.0, 4.0, 7.0, 20.0, None])),
        "loan_id int, amount double",
    )
    percentiles = (
        to_pandas(term_features(loans)).sort_values("loan_id").amount_percentile
    )
    np.testing.assert_allclose(
        percentiles, np.array([1, 2.5, 2.5, 4, 5, 6, np.nan]) / 6
    )


def test_type_diversity_requires_multiple_types(spark):
    schema = "trans_id bigint, account_id bigint, trans_type string"
    one_type = spark.createDataFrame(
        [(1, 1, "CASH"), (2, 1, ' "CASH"'), (3, None, "DEBIT")], schema
    )
    assert column(accounts.account_features(one_type), "tx_type_diversity") == [None]
    two_types = spark.createDataFrame([(1, 1, "CASH"), (2, 1, "cash")], schema)
    assert column(accounts.account_features(two_types), "tx_type_diversity") == [
        pytest.approx(math.log(2))
    ]


def test_skips_loan_features_with_missing_input_columns(spark, tiny_dir):
    loans, ledger = read_bank_tables(spark, tiny_dir)
    features, _ = fit_loan_features(
        loans.drop("payments", "status"), ledger.drop("balance", "operation")
    )
    assert {
        "amount_per_month",
        "amount_cv",
        "tx_type_diversity",
        "loan_to_transaction_history",
    } <= set(features.columns)
    assert not {
        "payment_to_amount",
        "balance_cv",
        "loan_to_balance",
        "risk_flag_count",
    } & set(features.columns)
    minimal_df, _ = fit_loan_features(
        loans.drop("amount"), ledger.select("account_id", "balance")
    )
    assert (
        minimal_df.count() == features.count() == loans.count()
        and "high_balance_volatility" in minimal_df.columns
    )


def test_saved_feature_state_reproduces_features_for_loan_subset(
    spark, dirty_dir, tmp_path
):
    loans, ledger = read_bank_tables(spark, dirty_dir)
    features, state = fit_loan_features(loans, ledger)
    state.save(spark, str(tmp_path))
    state = LoanFeatureState.load(spark, str(tmp_path))
    in_subset = col("loan_id") % 7 == 0
    shares = to_json(array_sort(map_entries("category_shares")))
    actual = state.transform(loans.where(in_subset), ledger)
    expected = features.where(in_subset)
    assert_same_rows(
        *(
            to_pandas(df.withColumn("category_shares", shares))
            for df in (actual, expected)
        )
    )

    unseen = spark.createDataFrame(
        [(1, None, -1e12), (2, None, 1e12)],
        "loan_id bigint, account_id bigint, amount double",
    )
    lowest, highest = column(
        state.transform(unseen, ledger).orderBy("loan_id"), "amount_percentile"
    )
    assert 0 < lowest < 0.01 and highest == 1


def test_feature_families_use_first_matching_rule(spark):
    names = [
        "log_amount",
        "amount_cv",
        "amount_mean",
        "loan_to_balance",
        "pct_op_CARD PAYMENT",
        "risk_flag_count",
    ]
    ranking = ranked_importances(spark, names, [0.4, 0.3, 0.2, 0.091, 0.009, 0.0])
    assert column(ranking.where("selected"), "feature") == names[:4]
    families = (
        importance_by_family(ranking)
        .orderBy("family_rank")
        .select("family", "n_features")
        .collect()
    )
    assert families == [
        ("KYC", 1),
        ("KYT", 1),
        ("KYC (base)", 1),
        ("KYT (base)", 1),
        ("Interaction", 2),
    ]


def violations(report) -> dict[str, int]:
    return {
        row.check_name: row.violations for row in report.where("NOT passed").collect()
    }
