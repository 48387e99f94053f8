"""Tests for metrics, thresholds and ensembles on inputs small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, exp, randn, when

from riskloom.operators import detector_scores, ensembles, evaluation
from tests.support import assert_same_rows, to_pandas, get_query

SCORED_SCHEMA = "model_name string, true_label int, prediction int, score double"


@pytest.fixture(scope="module")
def scored(spark):
    mixed = zip(
        [0, 0, 1, 1, 1, 0, 1, 0],
        [0, 1, 1, 1, 0, 0, 1, 0],
        [0.1, 0.6, 0.8, 0.9, 0.3, 0.2, 0.7, 0.1],
    )
    edge_cases = [
        ("tied", 0, 0, 0.05),
        ("tied", 1, 0, 0.05),
        ("negatives", 0, 1, 0.9),
        ("positives", 1, 1, 0.9),
    ]
    return spark.createDataFrame(
        [*[("mixed", *row) for row in mixed], *edge_cases], SCORED_SCHEMA
    )


def test_metrics_including_undefined_cases(scored):
    metrics_df = (
        evaluation.model_comparison(scored)
        .orderBy("model_rank")
        .select("model_name", *evaluation.METRICS, "best_f1")
    )
    assert metrics_df.collect() == [
        ("positives", 1, 1, 1, None, 1, True),
        ("mixed", 0.75, 0.75, 0.75, 0.9375, pytest.approx(0.95), False),
        ("tied", 0, 0, 0, 0.5, 0.5, False),
        ("negatives", 0, 0, 0, None, None, False),
    ]


def test_score_equal_to_threshold_is_flagged(scored):
    sweep = evaluation.threshold_sweep(scored).where(
        "model_name = 'mixed' AND threshold_pct IN (30, 35)"
    )
    assert sorted(sweep.select("threshold_pct", "tp").collect()) == [(30, 4), (35, 3)]


def test_optimal_threshold_breaks_ties_by_lowest_threshold(scored):
    best = {
        row.model_name: row[2:]
        for row in evaluation.optimal_threshold(scored, ["f1"]).collect()
    }
    assert best == {
        "mixed": (0.25, 8 / 9),
        "tied": (0.5, 0),
        "negatives": (0.5, 0),
        "positives": (0.1, 1),
    }
    with pytest.raises(ValueError, match="unknown metrics"):
        evaluation.optimal_threshold(scored, ["accuracy"])


def test_approximate_ranking_metrics_are_exact_with_few_positives(spark, data_dir):
    estimated = to_pandas(get_query("ranking_metrics_approx")(spark, data_dir))
    estimated["n_cases"] = estimated.pop("n_positive") + estimated.pop("n_negative")
    assert_same_rows(
        estimated,
        to_pandas(get_query("model_comparison")(spark, data_dir))[estimated.columns],
    )


def test_approximate_ranking_metrics_are_within_tolerance_with_many_positives(spark):
    cases = spark.range(600_000).selectExpr(
        "string(id % 2) AS model_name",
        "int(rand(1) < 0.1) AS true_label",
        "0 AS prediction",
    )
    log_odds = (
        randn(2)
        + 1.5 * col("true_label")
        - when(col("model_name") == "0", 30).otherwise(0)
    )
    scored = cases.withColumn("score", 1 / (1 + exp(-log_odds)))
    estimated, exact = (
        to_pandas(
            metrics_fn(scored).select("model_name", "roc_auc", "average_precision")
        )
        for metrics_fn in (
            evaluation.approximate_ranking_metrics,
            evaluation.model_metrics,
        )
    )
    assert_same_rows(estimated, exact, tolerance=2e-4)


def test_ensemble_members_and_threshold_are_configurable(spark):
    rows = [
        (1, "a.1", 0.7, 1),
        (1, "b", 0.1, 0),
        (2, "a.1", 0.9, 1),
        (2, "b", float("nan"), None),
    ]
    scores = spark.createDataFrame(
        rows, "case_id bigint, model_name string, score double, prediction int"
    )
    averaged = ensembles.ensemble_average(scores, {"a.1": 1, "b": 1}, threshold=0.4)
    assert averaged.collect() == [(1, 0.7, 0.1, pytest.approx(0.4), 1)]
    assert ensembles.ensemble_vote(scores, {"a.1": 1, "b": 1}).collect() == [
        (1, 1, 0.5, 1)
    ]
    assert ensembles.ensemble_vote(scores, {"a.1": 1, "b": 3}).collect() == [
        (1, 1, 0.25, 0)
    ]
    for ensemble_fn in (ensembles.ensemble_average, ensembles.ensemble_vote):
        with pytest.raises(ValueError, match="at least one member"):
            ensemble_fn(scores, {})


def test_handles_detectors_with_missing_data_splits(spark):
    rows = [(1, "untrained", "test", 1, 2.0), (2, "unvalidated", "train", 0, 1.0)]
    scores = spark.createDataFrame(
        rows,
        "case_id bigint, detector string, data_split string, true_label int, raw_score double",
    )
    assert detector_scores.detector_flags(scores).collect() == [
        ("untrained", 1, 0, None, None, None)
    ]
    cutoffs = detector_scores.percentile_cutoff_search(scores)
    assert cutoffs.count() == 8 and cutoffs.where("chosen").select(
        "detector", "pct"
    ).collect() == [("unvalidated", 95)]
