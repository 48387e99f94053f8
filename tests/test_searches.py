"""Tests for hyperparameter search: search spaces, fit order, failed and pruned trials, restarts and the final refit."""

import json
import threading
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom import cli
from riskloom.jobs import card_scoring, card_training
from riskloom.jobs.loan_scoring import score_loans
from riskloom.models.base import Examples, Model, Spec
from riskloom.models.classifiers import BoostingSpec, ForestSpec
from riskloom.sources.schemas import CARD_FIELD_NAMES
from tests.support import (
    average_precision,
    to_pandas,
    read_report,
    roc_auc,
    get_latest_run_dir,
)

FITS = []
BROKEN = set()
REFIT_STARTED = threading.Event()
GAVE_UP = threading.Event()


@dataclass(frozen=True)
class OneFeature(Spec, Model):
    """Stub estimator that uses one feature as its score. Records fit calls and can fail, block or simulate a hang."""

    feature: int
    cost: int = 1
    waits: bool = False
    endless_refit: bool = False

    @property
    def passes(self) -> int:
        return self.cost

    def shortened(self, reduction_factor: int) -> "OneFeature":
        return replace(self, cost=self.cost // reduction_factor, waits=False)

    def fit(self, examples: Examples) -> Model:
        FITS.append((self, examples.size))
        if self in BROKEN:
            raise OSError("failure made up for the test")
        if examples.size == 300:
            REFIT_STARTED.set()
            try:
                for _ in range(600 * self.endless_refit):
                    examples.rows.count()
            except Exception:
                GAVE_UP.set()
                raise
        assert not self.waits or REFIT_STARTED.wait(120)
        return self

    def transform(self, df):
        score = col("features")[self.feature]
        return df.withColumns(
            {"probability": score, "prediction": (score >= 0.5).cast("int")}
        )


@pytest.fixture
def examples(spark) -> Examples:
    """Reset the shared test state and return 300 rows whose features 0, 1 and 2 are increasingly predictive."""
    for shared_state in (FITS, BROKEN, REFIT_STARTED, GAVE_UP):
        shared_state.clear()
    features = ", ".join(
        f"pmod(hash(id, {i}), 1000) / 2000 + label * {i / 5}" for i in range(3)
    )
    columns = (
        "id AS row_key",
        "int(id % 5 = 0) AS label",
        f"array({features}) AS features",
    )
    return Examples.of(spark.range(300).selectExpr(*columns))


def test_shortened_specs_use_fewer_trees_and_scale_learning_rate_up_to_cap():
    assert [ForestSpec(trees).shortened(5).trees for trees in (4, 30, 101)] == [
        4,
        10,
        21,
    ]
    boosting_specs = [
        BoostingSpec(101, rate=rate).shortened(4) for rate in (0.01, 0.2, 0.8)
    ]
    assert boosting_specs == [BoostingSpec(26, rate=rate) for rate in (0.04, 0.5, 0.8)]


def test_select_model_cli_searches_candidates_on_csv_input(spark, cards_path, tmp_path):
    csv_path = tmp_path / "cards.csv"
    store = tmp_path / "store"
    cards = pd.read_parquet(cards_path)
    raw_cards = cards.drop(columns="txn_id").rename(
        columns=CARD_FIELD_NAMES | {"fraud_label": "Class"}
    )
    raw_cards.to_csv(csv_path, index=False, sep=";")
    forest_space = {
        "model": "random_forest",
        "settings": {"trees": 5, "depth": {"low": 1, "high": 6}},
        "trials": 2,
    }
    candidates = [
        {"model": "boosted_trees", "settings": {"rounds": [0, 2], "depth": 1}},
        forest_space,
    ]
    options = ["--folds", "2", "--metric", "roc_auc", "--csv-options", '{"sep": ";"}']
    cli.main(
        [
            "select-model",
            "cards",
            str(csv_path),
            json.dumps(candidates),
            str(store),
            *options,
        ]
    )

    trials = read_report(get_latest_run_dir(spark, store), "trials")
    assert (
        trials.state.tolist() == ["FAIL", "COMPLETE", "COMPLETE", "COMPLETE"]
        and "rounds" in trials.reason[0]
    )
    assert trials.test_score.notna().tolist() == trials.is_best.tolist()
    scored = card_scoring.score_cards(
        spark,
        str(csv_path),
        str(store),
        str(tmp_path / "out"),
        csv_options={"sep": ";"},
    )
    ingested = spark.read.parquet(
        str(get_latest_run_dir(spark, store) / "cards")
    ).withColumnRenamed("line_id", "txn_id")
    test = to_pandas(
        card_training.build_card_dataset(ingested).rows.where("data_split = 'test'")
    ).merge(to_pandas(scored))
    assert roc_auc(test.label, test.probability) == pytest.approx(
        trials.test_score.max(), abs=1e-4
    )


def test_cross_validation_supports_custom_params_and_metric(
    spark, cards_path, tmp_path
):
    options = {
        "models": ["random_forest"],
        "folds": 2,
        "metric": "f1",
        "params": {"random_forest": {"trees": 3}},
    }
    fold_metrics = to_pandas(
        card_training.cross_validate_cards(spark, cards_path, str(tmp_path), **options)
    )
    np.testing.assert_allclose(fold_metrics.mean_f1, fold_metrics.f1.mean())
