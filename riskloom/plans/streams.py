"""Queries that run a streaming job over all available data in a table and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.jobs.loan_training import train_loan_forest
from riskloom.plans.scoring import REPLY_COLUMNS
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import table_path
from riskloom.streaming import accounts, loans, monitoring, scoring


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery], spark: SparkSession, *input_paths: str
) -> str:
    output_dir = new_scratch_dir(spark, "stream")
    job(spark, *input_paths, output_dir, f"{output_dir}/checkpoint").awaitTermination()
    return output_dir


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring response for each transaction in the accepted requests."""
    output_dir = _run_stream_to_completion(
        scoring.score_requests, spark, table_path(data_dir, "score_requests"), data_dir
    )
    return scoring.reply_table(spark, output_dir).read().select(*REPLY_COLUMNS)


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored transactions and fraud alerts per hour and model."""
    output_dir = _run_stream_to_completion(
        scoring.track_hourly_alerts,
        spark,
        table_path(data_dir, "score_requests"),
        data_dir,
    )
    return scoring.alert_table(spark, output_dir).read()


def stream_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount and balance statistics for each account."""
    output_dir = _run_stream_to_completion(
        accounts.track_profiles, spark, table_path(data_dir, "ledger")
    )
    return accounts.profile_table(spark, output_dir).read()


def stream_overdrawn_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose account has been overdrawn."""
    ledger_path = table_path(data_dir, "ledger")
    loans_path = table_path(data_dir, "loans")
    return accounts.overdrawn_table(
        spark,
        _run_stream_to_completion(
            accounts.flag_overdrawn_loans, spark, ledger_path, loans_path
        ),
    ).read()


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest model on all stored loans, then use it to score every loan in the bank exports."""
    model_dir = new_scratch_dir(spark, "loan-forest")
    train_loan_forest(spark, data_dir, model_dir, test_share=0)
    lines_path = table_path(data_dir, "bank_csv_lines")
    ledger_path = table_path(data_dir, "ledger")
    scores_df = loans.score_table(
        spark,
        _run_stream_to_completion(
            loans.score_arriving_loans, spark, lines_path, ledger_path, model_dir
        ),
    ).read()
    return scores_df.drop("file_id", "line_no", "account_id")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's volume, hit rate and misclassifications per risk level."""
    output_dir = _run_stream_to_completion(
        monitoring.monitor_models, spark, table_path(data_dir, "model_scores")
    )
    return monitoring.monitor_table(spark, output_dir).read()
