"""Queries that parse raw CSV lines and request payloads into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs.card_scoring import decode_requests
from riskloom.jobs.ingest import LAYOUTS, ingest_bank_lines, ingest_lines
from riskloom.jobs.loan_preparation import write_feature_table
from riskloom.runtime import new_scratch_dir
from riskloom.sources import requests
from riskloom.sources.runs import new_run
from riskloom.sources.tables import read_table, spread, table_path


def _read_bank_lines(spark: SparkSession, data_dir: str, file_kind: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "bank_csv_lines").filter(
            col("file_kind") == file_kind
        )
    )


def _ingest(kind: str, lines_df: DataFrame) -> DataFrame:
    """Write the typed and quarantine tables, and return the union of accepted and rejected rows."""
    spark = lines_df.sparkSession
    with new_run(spark, new_scratch_dir(spark, f"{kind}-ingest")) as run:
        accepted_df, rejected_df = ingest_lines(run, kind, lines_df)
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select("line_id", "reject_reason", *LAYOUTS[kind].columns)


def card_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card CSV export, returning typed values or a rejection reason for each line."""
    return _ingest("cards", spread(read_table(spark, data_dir, "card_csv_lines")))


def loan_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loan CSV export, returning typed values or a rejection reason for each line."""
    return _ingest("loans", _read_bank_lines(spark, data_dir, "loan"))


def ledger_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger CSV export, returning typed values or a rejection reason for each line."""
    return _ingest("ledger", _read_bank_lines(spark, data_dir, "trans"))


def bank_files_to_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's main risk features using only the raw bank exports."""
    with new_run(spark, new_scratch_dir(spark, "bank-features")) as run:
        tables = ingest_bank_lines(
            run,
            _read_bank_lines(spark, data_dir, "loan"),
            _read_bank_lines(spark, data_dir, "trans"),
        )
        features_df = write_feature_table(run, *tables)
    return features_df.select(
        "line_id",
        "loan_id",
        "account_id",
        "is_default",
        "amount_percentile",
        "n_transactions",
        "balance_mean",
        "balance_median",
        "balance_min",
        "tx_type_diversity",
        "loan_to_balance",
        "risk_flag_count",
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the scoring requests, by request, record and field."""
    requests.allow_duplicate_json_keys(spark)
    return requests.faults(
        requests.decode(
            requests.deduplicate_requests(read_table(spark, data_dir, "score_requests"))
        )
    )


def request_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid records in the scoring requests into typed transactions."""
    return decode_requests(
        spark,
        table_path(data_dir, "score_requests"),
        new_scratch_dir(spark, "request-decoding"),
    )
