"""Test reports on small datasets against hand-calculated expected values."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.jobs.card_scoring import backtest_cards
from riskloom.operators import accounts, describe, ensembles, evaluation, loan_features
from riskloom.runtime import create_local_df
from tests.support import make_synthetic_cards

SCORED_SCHEMA = "model_name string, true_label int, prediction int, score double"
# TP=2, FP=1, FN=1, TN=3; one positive and one negative tie at a score of 0.7.
CASES = [
    (1, 1, 0.9),
    (1, 1, 0.7),
    (0, 1, 0.7),
    (0, 0, 0.4),
    (1, 0, 0.3),
    (0, 0, 0.1),
    (0, 0, 0.1),
]


@pytest.fixture(scope="module")
def scored(spark):
    return create_local_df(spark, [("m", *case) for case in CASES], SCORED_SCHEMA)


@pytest.fixture(scope="module")
def values(spark):
    """Return labelled values where class 0 has quartiles 2, 4 and 6, giving IQR fences of -4 and 12."""
    rows = [(x, 0) for x in (-5.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 15.0)] + [
        (7.0, 1),
        (None, 1),
    ]
    return create_local_df(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        "key int, x double, label int",
    )


def assert_rows(df, columns: str, expected: list[tuple]) -> None:
    assert [tuple(row) for row in sorted(df.select(columns.split()).collect())] == list(
        map(pytest.approx, expected)
    )


def test_confusion_matrix(spark, scored):
    all_outcomes_df = create_local_df(
        spark,
        [("m", label, pred, 0.5) for label in (0, 1) for pred in (0, 1)],
        SCORED_SCHEMA,
    )
    assert_rows(
        evaluation.confusion_matrix(all_outcomes_df),
        "tn fp fn tp tp_pct",
        [(1, 1, 1, 1, 25)],
    )
    columns = "tn fp fn tp tn_pct false_positive_rate false_negative_rate specificity"
    assert_rows(
        evaluation.confusion_matrix(scored),
        columns,
        [(3, 1, 1, 2, 300 / 7, 1 / 4, 1 / 3, 3 / 4)],
    )


def test_per_class_report(scored):
    expected = [
        ("0", 3 / 4, 3 / 4, 4),
        ("1", 2 / 3, 2 / 3, 3),
        ("macro", 17 / 24, 17 / 24, 7),
    ]
    report_df = evaluation.per_class_report(scored)
    assert_rows(
        report_df,
        "row_kind precision f1 support",
        [*expected, ("weighted", 5 / 7, 5 / 7, 7)],
    )


def test_roc_and_precision_recall_curves(scored):
    roc_points = [
        (0, 0, 0),
        (1, 1 / 3, 0),
        (2, 2 / 3, 1 / 4),
        (3, 2 / 3, 1 / 2),
        (4, 1, 1 / 2),
        (5, 1, 1),
    ]
    assert_rows(evaluation.roc_points(scored), "point_no tpr fpr", roc_points)
    pr_auc = (1 + (1 + 2 / 3) / 2 + (1 / 2 + 3 / 5) / 2) / 3
    pr_points = [
        (i, precision, 3 / 7, pr_auc)
        for i, precision in enumerate([1, 1, 2 / 3, 1 / 2, 3 / 5, 3 / 7])
    ]
    assert_rows(
        evaluation.precision_recall_points(scored),
        "point_no precision base_rate trapezoid_area",
        pr_points,
    )


def test_tuning_uplift(spark):
    rows = [("a_baseline", *case) for case in CASES] + [
        ("a_tuned", 1, 1, 0.9),
        ("a_tuned", 0, 0, 0.1),
    ]
    uplift_df = evaluation.tuning_uplift(
        create_local_df(spark, [*rows, ("b_tuned", 1, 1, 0.9)], SCORED_SCHEMA)
    )
    assert_rows(
        uplift_df, "family baseline_ap tuned_ap uplift", [("a", 34 / 45, 1, 1100 / 45)]
    )


def test_hybrid_blend(spark):
    scores_df = create_local_df(
        spark, [(0.4, 1.0), (0.6, 0.1)], "supervised_score double, anomaly_score double"
    )
    assert_rows(
        ensembles.hybrid_blend(scores_df),
        "combined_score prediction",
        [(0.45, 0), (0.58, 1)],
    )


def test_box_stats_and_outliers(values):
    box_stats_df = describe.box_stats(values, ["x"], col("label"), ["0", "1"])
    expected = [("0", 2, 4, 6, 1, 12), ("1", 7, 7, 7, 7, 7)]
    assert_rows(
        box_stats_df, "group_value q1 median q3 whisker_low whisker_high", expected
    )
    outliers_df = describe.outliers(values.where("label = 0"), ["x"], "key")
    assert_rows(
        outliers_df,
        "key lower_fence upper_fence side",
        [(0, -4, 12, "low"), (8, -4, 12, "high")],
    )


def test_histograms(values):
    expected = [
        (0, 0, -5, 5, 5 / 90),
        (0, 1, 5, 4, 4 / 90),
        (1, 0, 6.5, 0, 0),
        (1, 1, 7, 1, 2),
    ]
    assert_rows(
        describe.class_histograms(values, ["x"], "label", bins=2),
        "label bin_no bin_low n density",
        expected,
    )


def test_category_shares(spark):
    rows = [
        (1, "CASH"),
        (1, ' "CASH"'),
        (1, "cash"),
        (1, None),
        (2, "cash"),
        (None, "OTHER"),
    ]
    shares_df = accounts.category_shares(
        create_local_df(spark, rows, "account_id bigint, trans_type string")
    )
    expected = {1: [0.5, 0.25, 0.25], 2: [0, 1, 0]}
    names = ["pct_type_CASH", "pct_type_cash", "pct_type_nan"]
    assert_rows(
        shares_df,
        "account_id feature share",
        [(n, *pair) for n in expected for pair in zip(names, expected[n])],
    )


def test_risk_flags(spark):
    balances = [(1, -1.0), (1, 19.0), (2, 9.0), (3, 99.0), (4, 49.0)]
    ledger_df = create_local_df(spark, balances, "account_id bigint, balance double")
    amounts = [(1, 10.0), (2, 900.0), (3, 200.0), (4, 150.0), (5, 999.0)]
    flags_df = loan_features.risk_flags(
        create_local_df(spark, amounts, "account_id bigint, amount double"), ledger_df
    )
    columns = "account_id loan_to_balance had_negative_balance high_balance_volatility risk_flag_count"
    assert_rows(
        flags_df,
        columns,
        [
            (1, 1, 1, 1, 2),
            (2, 90, 0, 0, 1),
            (3, 2, 0, 0, 0),
            (4, 3, 0, 0, 0),
            (5, 0, 0, 0, 0),
        ],
    )


def test_backtest_with_saved_tree(spark, tmp_path):
    """The tree maps v1 values 0-3 to probabilities 0.2, 0.4, 0.5 and 0.8. The last two transactions are invalid."""
    node_values = [
        1.5,
        0.5,
        2.5,
        *(math.log(p / (1 - p)) for p in (0.2, 0.4, 0.5, 0.8)),
    ]
    nodes = [
        {"node_no": i, "is_leaf": i > 3, "feature": "v1", "node_value": x}
        for i, x in enumerate(node_values, 1)
    ]
    model_key = {"model_name": "boosted_trees"}
    scaler = [{"feature": "v1", "center": 0.0, "spread": 1.0}]
    model = model_key | {"score_min": 0.0, "score_max": 1.0, "scaler": scaler}
    pd.DataFrame([model]).to_parquet(tmp_path / "saved_models.parquet")
    pd.DataFrame([model_key | {"tree_no": 0, "nodes": nodes}]).to_parquet(
        tmp_path / "saved_trees.parquet"
    )
    cards = make_synthetic_cards(10, 0).assign(
        v1=[3.0, 3, 2, 1, 1, 0, 0, 0, 3, 3],
        fraud_label=pd.array([1, 0, 1, 0, 1, 1, 0, 0, 2, 1], "int32"),
        amount=[100.0, 5, 40, 7, 25, 8, 3, 3, 50, -1],
    )
    cards.to_parquet(tmp_path / "cards.parquet")

    result_df = backtest_cards(
        spark, str(tmp_path / "cards.parquet"), str(tmp_path), str(tmp_path / "out")
    )
    expected_metrics = [
        (30, 3, 2, 1, 2, 2 / 3),
        (50, 2, 1, 2, 3, 4 / 7),
        (70, 1, 1, 3, 3, 1 / 3),
    ]
    assert_rows(result_df, "threshold_pct tp fp fn tn f1", expected_metrics)
    assert_rows(
        result_df,
        "missed_amount amount_cost flat_cost",
        [(8, 28, 120), (33, 43, 210), (73, 83, 310)],
    )
    assert_rows(
        result_df,
        "n_cases roc_auc average_precision",
        [(8, 10 / 16, (1 / 2 + 2 / 3 + 3 / 5 + 4 / 8) / 4)] * 3,
    )
