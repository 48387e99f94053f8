"""Account-level queries over the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs.profile_refresh import ProfileStore
from riskloom.operators import accounts
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table

LATEST_DELIVERY_START = date(2024, 12, 1)


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's transaction count and its amount and balance statistics."""
    return accounts.account_profiles(read_table(spark, data_dir, "ledger"))


def account_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's median amount and balance, with a rank error of at most 1%."""
    return accounts.approximate_medians(read_table(spark, data_dir, "ledger"))


def account_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of transactions by type and by operation."""
    return accounts.category_shares(read_table(spark, data_dir, "ledger"))


def account_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count, profile feature count and typical number of transactions per account."""
    return accounts.profile_summary(read_table(spark, data_dir, "ledger"))


def account_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's volatility, stability, overdraft and diversity features."""
    features_df = accounts.account_features(
        read_table(spark, data_dir, "ledger").drop("operation")
    )
    return features_df.select(accounts.ACCOUNT, *accounts.BEHAVIOUR_FEATURES)


def account_profile_refresh(
    spark: SparkSession, data_dir: str, cutoff_date: date = LATEST_DELIVERY_START
) -> DataFrame:
    """Store profiles of the transactions before ``cutoff_date``, then refresh them incrementally with the rest."""
    ledger_df = read_table(spark, data_dir, "ledger")
    is_historical = col("trans_date") < cutoff_date
    store = ProfileStore(spark, new_scratch_dir(spark, "profile-store"))
    store.apply(ledger_df.filter(is_historical), delivery_no=1)
    store.apply(
        ledger_df.filter(~is_historical | col("trans_date").isNull()), delivery_no=2
    )
    return store.profiles()
