"""Data quality queries for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators import quality
from riskloom.sources.tables import read_bank_tables, read_table


def card_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the card table's validation errors and warnings, and whether it is usable for training."""
    return quality.validate_cards(read_table(spark, data_dir, "card_txn"))


def card_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid field that prevents a transaction from being scored, with its validation error."""
    return quality.card_row_faults(read_table(spark, data_dir, "card_txn"))


def bank_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, missing values and invalid values in the loans and ledger tables."""
    return quality.validate_bank(*read_bank_tables(spark, data_dir))


def loan_ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many loan accounts have at least one ledger transaction."""
    return quality.join_coverage(*read_bank_tables(spark, data_dir))


def account_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account appears in the loans table, the ledger table or both."""
    return quality.key_membership(*read_bank_tables(spark, data_dir))


def card_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the card table's size, class balance, missing values, duplicates and amount range."""
    return quality.card_summary(read_table(spark, data_dir, "card_txn"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three source tables for duplicate rows and per-column missing and infinite values."""

    def profile_table(table_name: str) -> DataFrame:
        profile_df = quality.column_quality(
            read_table(spark, data_dir, table_name), surrogate_keys=["txn_id"]
        )
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, map(profile_table, ["card_txn", "loans", "ledger"])
    )


def loan_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of loans per status."""
    return quality.status_distribution(read_table(spark, data_dir, "loans"))
