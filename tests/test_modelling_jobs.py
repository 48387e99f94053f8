"""End-to-end tests for training, tuning and scoring jobs: held-out accuracy, report consistency and valid output."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.jobs import card_detection, card_scoring, card_training
from riskloom.jobs.loan_scoring import score_loans
from riskloom.models.store import load_pipelines
from riskloom.sources.schemas import CARD_FIELD_NAMES
from tests.support import (
    average_precision,
    to_pandas,
    get_query,
    read,
    read_report,
    roc_auc,
    get_latest_run_dir,
    filter_trainable_cards,
)

# A full-size hyperparameter search launches many thousands of Spark jobs, so it runs only when FULL_SEARCHES is set.
FULL_SEARCHES = bool(os.environ.get("FULL_SEARCHES"))
SMALL_TREE_COUNT_RANGE = {"low": 5, "high": 50}
SEARCH_RANGES = (
    None
    if FULL_SEARCHES
    else {
        "random_forest": {"trees": SMALL_TREE_COUNT_RANGE},
        "boosted_trees": {"rounds": SMALL_TREE_COUNT_RANGE},
    }
)


def assert_metrics_consistent(comparison: pd.DataFrame, n_rows: int) -> None:
    assert (comparison.n_test == math.ceil(n_rows / 5)).all()
    assert (comparison[["tp", "fp", "fn", "tn"]].sum(axis=1) == comparison.n_test).all()
    np.testing.assert_allclose(
        comparison.recall, comparison.tp / (comparison.tp + comparison.fn)
    )


def assert_best_trial_tracked(trials: pd.DataFrame, score_col: str) -> None:
    trials = trials.sort_values("trial_no", ignore_index=True)
    assert trials.best_so_far.tolist() == trials[score_col].cummax().tolist()
    assert trials.index[trials.is_best].tolist() == [trials[score_col].idxmax()]


@pytest.mark.parametrize("name", ["card_forest_scores", "card_boosted_scores"])
def test_card_classifiers_rank_held_out_fraud(result, data_dir, name):
    test_df = result[result.data_split == "test"]
    assert (
        sorted(result.txn_id)
        == filter_trainable_cards(read(data_dir, "card_txn")).txn_id.tolist()
    )
    assert (
        len(test_df) == math.ceil(len(result) / 5)
        and average_precision(test_df.fraud_label, test_df.probability) > 0.7
    )
    assert (result.prediction == (result.probability >= 0.5)).all()


@pytest.mark.parametrize(
    ("name", "raw", "label", "fitted_labels", "quantile", "least_auc"),
    [
        ("card_isolation_scores", "raw_score", "fraud_label", [0], 0.998, 0.75),
        ("card_kmeans_anomalies", "distance", "fraud_label", [0, 1], 0.99, 0.75),
    ],
)
def test_detectors_are_calibrated_on_training_data(
    result, name, raw, label, fitted_labels, quantile, least_auc
):
    train_scores = result[raw][
        (result.data_split == "train") & result[label].isin(fitted_labels)
    ]
    test_df = result[result.data_split == "test"]
    np.testing.assert_allclose(result.cutoff, train_scores.quantile(quantile))
    np.testing.assert_allclose(
        result.probability,
        ((result[raw] - train_scores.min()) / (np.ptp(train_scores) + 1e-8)).clip(0, 1),
        atol=1e-12,
    )
    assert (result.prediction == (result[raw] > result.cutoff)).all()
    assert roc_auc(test_df[label], test_df[raw]) > least_auc


@pytest.mark.parametrize(
    ("name", "n_models", "ranked_by"),
    [
        ("card_training_job", 4, "average_precision"),
        ("card_model_study", 5, "average_precision"),
        ("card_rebalanced_training_job", 4, "f1"),
    ],
)
def test_card_model_comparisons(result, data_dir, name, n_models, ranked_by):
    comparison = result.sort_values("model_rank")
    assert_metrics_consistent(
        comparison, len(filter_trainable_cards(read(data_dir, "card_txn")))
    )
    assert len(comparison) == n_models and comparison[ranked_by].is_monotonic_decreasing
    assert (comparison.roc_auc > 0.75).all() and (
        comparison.average_precision > 0.4
    ).all()


def test_card_feature_importance_ranks_key_components_in_top_ten(spark, data_dir):
    ranking = to_pandas(
        get_query("card_feature_importance")(spark, data_dir)
    ).sort_values("importance_rank")
    assert len(ranking) == 34 and ranking.importance.sum() == pytest.approx(1)
    assert {"v14", "pca_magnitude"} <= set(ranking.feature[:10])


@pytest.mark.parametrize("name", ["card_cross_validation"])
def test_card_cross_validation(result, name):
    folds = result
    by_model = folds.groupby("model_name")
    assert (
        len(folds) == 15 and (by_model.n_rows.transform("sum") == folds.n_usable).all()
    )
    assert np.ptp(folds.n_fraud) <= 1
    np.testing.assert_allclose(
        folds.std_roc_auc, by_model.roc_auc.transform("std", ddof=0)
    )
    assert (folds.mean_roc_auc > 0.8).all()


@pytest.mark.parametrize("name", ["card_autoencoder_search"])
def test_card_autoencoder_search(result, data_dir, name):
    trials = result.sort_values("trial_no", ignore_index=True)
    n_usable = len(filter_trainable_cards(read(data_dir, "card_txn")))
    assert (
        trials.trial_no.tolist() == list(range(20))
        and (trials.n_train == n_usable - math.ceil(n_usable / 5)).all()
    )
    widths = np.stack(trials.widths)
    assert (widths >= [16, 8, 4, 8, 16]).all() and (
        widths <= [64, 32, 16, 32, 64]
    ).all()
    assert not (widths % [8, 8, 4, 8, 8]).any() and set(trials.dropout) == {
        0.1,
        0.2,
        0.3,
        0.4,
    }
    assert (
        trials.l2.between(1e-5, 1e-3).all()
        and trials.learning_rate.between(1e-4, 1e-2).all()
    )
    assert (
        trials.baseline_loss.nunique() == 1
        and 0 < trials.loss.min() < 0.9 * trials.baseline_loss[0]
    )
    assert_best_trial_tracked(
        trials.assign(loss=-trials.loss, best_so_far=-trials.best_so_far), "loss"
    )


@pytest.mark.parametrize("name", ["card_unlabelled_detection_job"])
def test_detectors_find_fraud_without_labels(result, data_dir, name):
    assert set(result.detector) == {"isolation_forest", "kmeans"}
    for detector, quantile in (("isolation_forest", 0.998), ("kmeans", 0.99)):
        scored_df = result[result.detector == detector]
        assert (
            sorted(scored_df.txn_id)
            == filter_trainable_cards(
                read(data_dir, "card_txn").assign(fraud_label=0)
            ).txn_id.tolist()
        )
        np.testing.assert_allclose(
            scored_df.cutoff, scored_df.raw_score.quantile(quantile)
        )
        scaled_scores = (scored_df.raw_score - scored_df.raw_score.min()) / (
            np.ptp(scored_df.raw_score) + 1e-8
        )
        np.testing.assert_allclose(scored_df.probability, scaled_scores, atol=1e-12)
        assert (scored_df.prediction == (scored_df.raw_score > scored_df.cutoff)).all()
        labelled_df = scored_df.merge(
            filter_trainable_cards(read(data_dir, "card_txn"))
        )
        assert roc_auc(labelled_df.fraud_label, labelled_df.raw_score) > 0.8


@pytest.mark.parametrize("name", ["card_detector_study"])
def test_detector_study(result, data_dir, name):
    cards = filter_trainable_cards(read(data_dir, "card_txn"))
    assert_metrics_consistent(result, len(cards))
    assert (
        set(result.model_name) == {"lof", "isolation_forest", "kmeans"}
        and (result.roc_auc > 0.75).all()
    )
    assert (result.n_train + result.n_test == len(cards)).all()
    assert (
        result.n_fitted + result.fp + result.tn == (cards.fraud_label == 0).sum()
    ).all()


@pytest.mark.parametrize(
    ("separator", "encoding"), [("|", "ISO-8859-1"), ("\t", "UTF-16LE")]
)
def test_detector_trained_on_unlabelled_csv_scores_raw_transactions(
    spark, cards_path, tmp_path, separator, encoding
):
    csv_path = tmp_path / "cards.csv"
    store = str(tmp_path / "store")
    cards = (
        pd.read_parquet(cards_path)
        .drop(columns=["txn_id", "fraud_label"])
        .assign(remarqué="é")
    )
    cards.rename(columns=CARD_FIELD_NAMES).to_csv(
        csv_path, index=False, sep=separator, encoding=encoding
    )
    options = {
        "components": ["v10", "v2"],
        "csv_options": {"sep": separator, "encoding": encoding},
    }
    scored_df = to_pandas(
        card_detection.detect_unlabelled(
            spark, str(csv_path), store, ["isolation_forest"], **options
        )
    )
    rescored_df = to_pandas(
        card_scoring.score_cards(spark, cards_path, store, str(tmp_path / "out"))
    )
    assert len(scored_df) == 998
    np.testing.assert_allclose(
        *(df.sort_values("txn_id").probability for df in (scored_df, rescored_df)),
        atol=1e-6,
    )


def test_lof_is_included_in_model_comparison(spark, cards_path, tmp_path):
    cli.main(
        [
            "train-cards",
            cards_path,
            str(tmp_path),
            "--models",
            "lof",
            "isolation_forest",
            "--seed",
            "7",
        ]
    )
    comparison = read_report(
        get_latest_run_dir(spark, tmp_path), "model_comparison"
    ).set_index("model_name")
    assert len(comparison) == 2 and comparison.roc_auc["lof"] > 0.9


def test_backtest_requires_labels(spark, cards_path, tiny_dir, tmp_path):
    unlabelled_df = pd.read_parquet(cards_path).drop(columns="fraud_label")
    unlabelled_df.to_parquet(tmp_path / "cards.parquet")
    unlabelled_df.rename(columns=CARD_FIELD_NAMES).to_csv(tmp_path / "cards.csv")
    for name in ("cards.parquet", "cards.csv"):
        with pytest.raises(ValueError, match="fraud_label"):
            card_scoring.backtest_cards(
                spark, str(tmp_path / name), tiny_dir, str(tmp_path / "out")
            )


def test_models_trained_from_csv_via_cli_score_tables_and_requests(
    spark, cards_path, tiny_dir, tmp_path
):
    csv_path = tmp_path / "cards.csv"
    store = tmp_path / "store"
    output = tmp_path / "output"
    cards = pd.read_parquet(cards_path)
    cards.drop(columns="txn_id").rename(
        columns=CARD_FIELD_NAMES | {"fraud_label": "Class"}
    ).to_csv(csv_path, index=False)
    cli.main(
        [
            "train-cards",
            str(csv_path),
            str(store),
            "--models",
            "random_forest",
            "boosted_trees",
            "--test-share",
            "0.25",
        ]
    )
    comparison = read_report(get_latest_run_dir(spark, store), "model_comparison")
    assert comparison.model_rank.tolist() == [1, 2] and (comparison.n_test == 250).all()
    assert (
        len(read_report(get_latest_run_dir(spark, store), "boosted_trees_importances"))
        == 34
    )

    scored_df = to_pandas(
        card_scoring.score_cards(
            spark, cards_path, str(store), str(output), ["random_forest"], threshold=0.9
        )
    )
    assert (scored_df.is_fraud == (scored_df.probability >= 0.9)).all()
    assert scored_df.merge(cards).query("is_fraud").fraud_label.all()
    quarantine = pd.read_parquet(get_latest_run_dir(spark, output) / "quarantine")
    assert dict(zip(quarantine.txn_id, quarantine.reason)) == {
        998: "not_finite",
        999: "negative_amount",
    }
    responses_df, _ = card_scoring.score_batch_requests(
        spark, f"{tiny_dir}/score_requests.parquet", str(store), str(output)
    )
    assert not responses_df.isEmpty()


def test_cli_sets_hyperparameters_and_scaling(spark, cards_path, tmp_path):
    options = [
        "--models",
        "random_forest",
        "--scaling",
        "standard",
        "--params",
        '{"random_forest": {"trees": 3}}',
    ]
    cli.main(["train-cards", cards_path, str(tmp_path), *options])
    forest = load_pipelines(spark, str(tmp_path))["random_forest"]
    assert len(forest.model.trees) == forest.details["params"]["trees"] == 3
    train_df = to_pandas(
        card_training.build_card_dataset(spark.read.parquet(cards_path)).rows.where(
            "data_split = 'train'"
        )
    )
    np.testing.assert_allclose(
        forest.scaler.centres, train_df[forest.scaler.columns].mean()
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "output" in capsys.readouterr().out


def assert_first_best_flagged(grid: pd.DataFrame, grid_sizes: dict[str, int]) -> None:
    grid = grid.sort_values(["cv_score", "params"], ascending=[False, True])
    assert grid.model_name.value_counts().to_dict() == grid_sizes
    assert {"trees=50,depth=5,split=2", "trees=50,depth=3,rate=0.1"} < set(grid.params)
    np.testing.assert_allclose(grid.cv_score, np.stack(grid.fold_scores).mean(axis=1))
    assert (grid.is_best == ~grid.model_name.duplicated()).all() and (
        grid.cv_score[grid.is_best] >= 0.45
    ).all()


@pytest.mark.parametrize(
    "name", ["card_own_grid_search", *(["card_grid_search"] if FULL_SEARCHES else [])]
)
def test_grid_search_flags_first_best_candidate(result, name):
    grid_sizes = {"card_own_grid_search": (8, 8), "card_grid_search": (27, 18)}[name]
    assert_first_best_flagged(
        result, dict(zip(("boosted_trees", "random_forest"), grid_sizes))
    )


@pytest.mark.parametrize("name", ["card_pruned_grid_search"])
def test_pruned_grid_search_reports_all_candidates_and_scores_top_quarter(result, name):
    completed, pruned = (
        result[result.state == state] for state in ("COMPLETE", "PRUNED")
    )
    assert completed.model_name.value_counts().to_dict() == {
        "boosted_trees": 2,
        "random_forest": 2,
    }
    np.testing.assert_allclose(
        np.stack(completed.fold_scores).sum(axis=1) / 3, completed.cv_score
    )
    assert set(result.index[result.is_best]) == set(
        completed.groupby("model_name").cv_score.idxmax()
    )
    assert (completed.cv_score >= 0.45).all()
    assert (
        len(pruned) == 12
        and pruned.cv_score.isna().all()
        and pruned.reason.str.match("ranked [3-8] of 8").all()
    )
