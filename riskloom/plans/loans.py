"""Queries that build and rank loan features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import loan_exploration
from riskloom.jobs.loan_preparation import (
    LoanMatrix,
    build_loan_features,
    select_loan_features,
)
from riskloom.operators import loan_features
from riskloom.operators.accounts import ACCOUNT
from riskloom.runtime import new_scratch_dir
from riskloom.sources.schemas import DEFAULT_LABEL
from riskloom.sources.tables import read_bank_tables, read_table


def loan_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's default label, payment ratios, implied interest, amount rank and term bands."""
    features_df = loan_features.term_features(read_table(spark, data_dir, "loans"))
    return features_df.select("loan_id", DEFAULT_LABEL, *loan_features.TERM_FEATURES)


def loan_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan-account interaction features and risk flags for each loan."""
    return loan_features.risk_flags(*read_bank_tables(spark, data_dir)).select(
        "loan_id",
        ACCOUNT,
        *loan_features.INTERACTION_FEATURES,
        *loan_features.RISK_FLAGS,
        "risk_flag_count"
    )


def loan_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full loan feature table: terms, account profile, behaviour, interactions and the default label."""
    features_df = build_loan_features(
        spark, data_dir, new_scratch_dir(spark, "loan-features"), validate=False
    )
    return features_df.select(
        "loan_id", ACCOUNT, DEFAULT_LABEL, *loan_features.FEATURE_COLUMNS
    )


def loan_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric loan feature's dispersion and whether it is selected for modelling."""
    return select_loan_features(
        spark, data_dir, new_scratch_dir(spark, "loan-selection")
    )


def loan_class_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean account behaviour for defaulted and non-defaulted loans, excluding loans without transactions."""
    return loan_exploration.behaviour_gap(*read_bank_tables(spark, data_dir))


def loan_class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 25-bin histograms of the loan terms for defaulted and non-defaulted loans."""
    return loan_exploration.term_histograms(read_table(spark, data_dir, "loans"))


def loan_discrimination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loan features by how well they separate defaulted from non-defaulted loans."""
    return LoanMatrix.build(*read_bank_tables(spark, data_dir)).discrimination()


def loan_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all loan exploration tables and return a summary of each feature's class separation."""
    return loan_exploration.explore_loans(
        spark, data_dir, new_scratch_dir(spark, "loan-exploration")
    )
