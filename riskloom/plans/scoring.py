"""Queries that score card transactions with the models saved in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import card_scoring
from riskloom.models.ensemble import Ensemble
from riskloom.models.store import load_pipelines
from riskloom.operators.ensembles import HYBRID_WEIGHTS
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table, table_path

REPLY_COLUMNS = (
    "request_id",
    "item_no",
    "transaction_id",
    "is_fraud",
    "probability",
    "risk_level",
    "model_used",
)


def card_table_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's probability, prediction and risk level for every valid transaction."""
    return card_scoring.score_cards(
        spark,
        table_path(data_dir, "card_txn"),
        data_dir,
        new_scratch_dir(spark, "scoring"),
    )


def card_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved models on labelled transactions: ranking metrics, errors and costs at three thresholds."""
    input_path = table_path(data_dir, "card_txn")
    output_dir = new_scratch_dir(spark, "backtest")
    return card_scoring.backtest_cards(spark, input_path, data_dir, output_dir)


def card_hybrid_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid transactions with the saved classifier and anomaly detector; return both scores and their blend."""
    ensemble = Ensemble(load_pipelines(spark, data_dir, HYBRID_WEIGHTS), HYBRID_WEIGHTS)
    return card_scoring.score_with_ensemble(
        read_table(spark, data_dir, "card_txn"), ensemble
    ).selectExpr(
        "txn_id",
        "boosted_trees_score AS supervised_score",
        "isolation_forest_score AS anomaly_score",
        "probability AS combined_score",
        "prediction",
        "risk_level",
    )


def card_ensemble_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid transactions by an equal-weight vote of all saved models, each using its own threshold."""
    pipelines = load_pipelines(spark, data_dir)
    ensemble = Ensemble(pipelines, dict.fromkeys(pipelines, 1.0), method="voting")
    return card_scoring.score_with_ensemble(
        read_table(spark, data_dir, "card_txn"), ensemble
    ).selectExpr(
        "txn_id",
        *[f"{name}_prediction" for name in pipelines],
        "probability AS vote_share",
        "prediction",
    )


def batch_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring response for each transaction in the accepted batch requests."""
    input_path = table_path(data_dir, "score_requests")
    output_dir = new_scratch_dir(spark, "replies")
    responses_df, _ = card_scoring.score_batch_requests(
        spark, input_path, data_dir, output_dir
    )
    return responses_df.select(*REPLY_COLUMNS)


def batch_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch request's outcome with its total and flagged transaction counts."""
    input_path = table_path(data_dir, "score_requests")
    output_dir = new_scratch_dir(spark, "replies")
    return card_scoring.summarise_batch_requests(
        spark, input_path, data_dir, output_dir
    )
