"""Tests for custom models in riskloom ensembles and searches, and for riskloom models in Spark ML pipelines."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from riskloom import cli
from riskloom.jobs.card_ensemble import build_ensemble
from riskloom.jobs.card_scoring import score_cards
from riskloom.jobs.card_training import build_card_dataset
from riskloom.models.classifiers import ForestSpec
from riskloom.models.dataset import Dataset
from riskloom.models.stages import RiskEstimator, RiskEvaluator
from riskloom.operators.sampling import stratified_folds
from riskloom.sources.schemas import CARD_FIELD_NAMES
from tests.support import (
    assert_same_rows,
    average_precision,
    to_pandas,
    read_report,
    roc_auc,
    get_latest_run_dir,
)


def make_python_model(threshold: float | None):
    """Create a scikit-learn-style model. Its class is defined locally so that it is pickled by value."""

    class ThresholdClassifier:
        def predict_proba(self, features):
            probability = 1 / (1 + np.exp(features[:, 0] - threshold))
            return np.column_stack([1 - probability, probability])

        def predict(self, features):
            return features[:, 0] < threshold - 1

    return ThresholdClassifier()


@pytest.fixture(scope="module")
def dataset(spark, cards_path):
    return build_card_dataset(spark.read.parquet(cards_path))


@pytest.fixture(scope="module")
def own_stage(dataset) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=["v10", "v14"], outputCol="features"),
        LogisticRegression(maxIter=5),
    ]
    return Pipeline(stages=stages).fit(dataset.rows)


@pytest.mark.parametrize(
    ("choices", "message"),
    [
        ({"weights": {}}, "at least one member"),
        ({"combination": "stacking"}, "unknown combination"),
        ({"weights": {"svm": 1}}, "unknown model kind"),
        (
            {"weights": {"mine": 1}, "own": {"mine": LogisticRegression}},
            "not a fitted model",
        ),
        ({"weights": {"mine": 1}, "own": {"mine": Pipeline()}}, "not a fitted model"),
        ({"weights": {"mine": 1}, "own": {"mine": ForestSpec()}}, "not a fitted model"),
        (
            {"weights": {"mine": 1}, "own": {"mine": make_python_model(None)}},
            "not a fitted model",
        ),
    ],
)
def test_invalid_ensemble_config_fails_before_reading_input(
    spark, tmp_path, choices, message
):
    with pytest.raises(ValueError, match=message):
        build_ensemble(spark, "never read", str(tmp_path), **choices)


def test_ensemble_built_via_cli_scores_raw_payments(
    spark, cards_path, tiny_dir, own_stage, tmp_path
):
    csv_path = tmp_path / "cards.csv"
    store = tmp_path / "store"
    cards = pd.read_parquet(cards_path).drop(columns="txn_id")
    cards.rename(columns=CARD_FIELD_NAMES | {"fraud_label": "Class"}).to_csv(
        csv_path, index=False, sep="|"
    )
    own_stage.save(str(tmp_path / "mine"))
    members = [
        "--weights",
        "boosted_trees=2",
        "random_forest=1",
        "mine=1",
        "--own",
        f'{{"mine": "{tmp_path}/mine"}}',
    ]
    options = [
        "--store",
        tiny_dir,
        "--params",
        '{"random_forest": {"trees": 3}}',
        "--csv-options",
        '{"sep": "|"}',
    ]
    cli.main(
        [
            "build-card-ensemble",
            str(csv_path),
            str(store),
            *members,
            *options,
            "--threshold",
            "0.3",
        ]
    )

    scores = pd.read_parquet(get_latest_run_dir(spark, store) / "scores").sort_values(
        "txn_id"
    )
    assert (scores.boosted_trees_weight == 2).all() and (
        scores.prediction == (scores.probability >= 0.3)
    ).all()
    comparison = read_report(
        get_latest_run_dir(spark, store), "model_comparison"
    ).set_index("model_name")
    test_scores = scores[scores.data_split == "test"].rename(
        columns={"probability": "ensemble_score"}
    )
    expected = {
        name: roc_auc(test_scores.fraud_label, test_scores[f"{name}_score"])
        for name in comparison.index
    }
    assert len(expected) == 4 and comparison.roc_auc.to_dict() == pytest.approx(
        expected
    )
    rescored = to_pandas(
        score_cards(spark, cards_path, str(store), str(tmp_path / "out"))
    ).sort_values("txn_id")
    np.testing.assert_allclose(
        rescored.probability[: len(scores)], scores.probability, atol=1e-6
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [("boosted_trees", {"rounds": 3}), ("isolation_forest", {"trees": 30})],
)
def test_risk_estimator_supports_pipeline_save_and_load(
    spark, cards_path, tmp_path, kind, settings
):
    cards_df = spark.read.parquet(cards_path)
    cols = ["v3", "v14", "both"]
    estimator = RiskEstimator(
        kind=kind,
        settings=settings,
        inputCols=cols,
        labelCol="fraud_label",
        probabilityCol="p",
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, v10 + v12 AS both FROM __THIS__"),
            estimator,
        ]
    )
    pipeline.save(str(tmp_path / "unfitted"))
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(cards_df)
    scored = to_pandas(model.transform(cards_df))
    assert (
        scored.txn_id[scored.p.isna()].tolist() == [998]
        and np.isinf(scored.v3).sum() == 1
    )
    assert (
        RiskEvaluator(labelCol="fraud_label", probabilityCol="p").evaluate(
            model.transform(cards_df)
        )
        > 0.85
    )
    model.save(str(tmp_path / "fitted"))
    assert_same_rows(
        to_pandas(PipelineModel.load(str(tmp_path / "fitted")).transform(cards_df)),
        scored,
        tolerance=0,
    )


def test_evaluator_is_exact_on_mllib_predictions(dataset, own_stage):
    scored_df = own_stage.transform(dataset.rows)
    rows = scored_df.collect()
    labels = pd.Series(row.label for row in rows)
    scores = pd.Series(row.probability[1] for row in rows)
    assert RiskEvaluator().evaluate(scored_df) == pytest.approx(
        average_precision(labels, scores)
    )
    assert RiskEvaluator(metricName="roc_auc").evaluate(scored_df) == pytest.approx(
        roc_auc(labels, scores)
    )
    assert (
        RiskEvaluator().evaluate(scored_df.where("label = 0"))
        == RiskEvaluator().evaluate(scored_df.limit(0))
        == 0
    )
    with pytest.raises(ValueError, match="unknown metric"):
        RiskEvaluator(metricName="lift").evaluate(scored_df)


def test_cross_validator_tunes_risk_estimator(dataset):
    forest = RiskEstimator(inputCols=["v10", "v14"])
    grid = (
        ParamGridBuilder()
        .addGrid(forest.settings, [{"trees": 3, "depth": depth} for depth in (0, 3)])
        .build()
    )
    cv_params = {
        "evaluator": RiskEvaluator(),
        "numFolds": 2,
        "foldCol": "fold_no",
        "parallelism": 2,
    }
    folds_df = stratified_folds(dataset.rows, "row_key", "label", 2).checkpoint()
    cv_model = CrossValidator(
        estimator=forest, estimatorParamMaps=grid, **cv_params
    ).fit(folds_df)
    assert (
        cv_model.avgMetrics[0] == pytest.approx(0.1, abs=0.01)
        and cv_model.avgMetrics[1] > 0.9
    )
    assert cv_model.bestModel.pipeline.details["params"]["depth"] == 3


def test_param_grid_fits_reuse_preprocessed_data(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "sin(id) AS x", "cos(3 * id) AS y", "int(id % 9 = 0) AS label"
    )
    estimator = RiskEstimator(kind="isolation_forest", inputCols=["x", "y"])
    prepare = Dataset.prepare
    calls = []
    grid = [
        {estimator.settings: {"trees": 3, "sample_size": size}} for size in (16, 32)
    ]
    grid.append(grid[0] | {estimator.scaling: "standard"})
    baseline = estimator.fit(df, grid[1])
    monkeypatch.setattr(
        Dataset, "prepare", lambda *args: calls.append(args) or prepare(*args)
    )
    first, second, rescaled = (model.pipeline for model in estimator.fit(df, grid))
    assert len(calls) == 2
    assert (
        second == baseline.pipeline
        and first.model != second.model
        and rescaled.scaler != first.scaler
    )
