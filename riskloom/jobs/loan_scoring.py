"""Score loans using a saved model and the feature state it was trained with. Nothing is fitted here."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from riskloom.functions.bands import LOAN_RISK_LEVELS, assign_band
from riskloom.functions.numeric import to_indicator
from riskloom.jobs.ingest import load_bank
from riskloom.jobs.loan_preparation import FEATURE_STATE, rounded_for_models
from riskloom.models.pipeline import Scorer
from riskloom.models.store import load_pipelines
from riskloom.operators.loan_features import LoanFeatureState, numeric_features
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import get_latest_run, new_run


@dataclass(frozen=True)
class LoanModel:
    """A saved loan model together with the feature state that it was trained with."""

    state: LoanFeatureState
    pipeline: Scorer

    @classmethod
    def load(
        cls, spark: SparkSession, store: str, model: str = "random_forest"
    ) -> Self:
        """Load the model from a loan training job's output directory. Raises if the model is missing."""
        training_run = get_latest_run(spark, store)
        state = LoanFeatureState.load(spark, training_run.path(FEATURE_STATE))
        return cls(state, load_pipelines(spark, training_run.folder, [model])[model])

    def score(self, loans: DataFrame, ledger: DataFrame) -> DataFrame:
        """Add features, ``probability``, ``prediction`` and ``risk_level`` to loans. ``status`` is not required."""
        features_df = self.state.transform(loans, ledger).withColumn(
            "_given", struct("*")
        )
        scored = self.pipeline.score(
            rounded_for_models(features_df, numeric_features(features_df))
        )
        risk_level = assign_band("probability", LOAN_RISK_LEVELS).alias("risk_level")
        return scored.select("_given.*", "probability", "prediction", risk_level)


def score_default_risk(
    loans: DataFrame, ledger: DataFrame, store: str, model: str = "random_forest"
) -> DataFrame:
    """Add ``probability``, ``prediction`` and ``risk_level`` to loans. ``status`` is not required.

    ``store`` is the output directory of a loan training job. Raises if the model or an input column is missing.
    """
    scored = LoanModel.load(loans.sparkSession, store, model).score(loans, ledger)
    return scored.select(*loans.columns, "probability", "prediction", "risk_level")


def score_loans(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    model: str = "random_forest",
    threshold: float | None = None,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Write every loan with its probability of default, prediction and risk level.

    Uses the model's own prediction unless a probability ``threshold`` is given.
    """
    with new_run(spark, output) as run:
        scored = score_default_risk(*load_bank(run, source, csv_options), store, model)
        if threshold is not None:
            scored = scored.withColumn(
                "prediction", to_indicator(col("probability") >= threshold)
            )
        return run.write_table("scored_loans", scored)
