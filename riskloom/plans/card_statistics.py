"""Exploratory analysis queries for card transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.jobs import card_exploration, loan_exploration
from riskloom.operators import correlation, density, describe, discrimination, timeline
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.operators.rank_tests import rank_tests
from riskloom.operators.series import melt_by_class
from riskloom.runtime import run_concurrently, new_scratch_dir
from riskloom.sources.schemas import (
    CARD_COLUMNS,
    CARD_MEASURES,
    COMPONENTS,
    FRAUD_LABEL,
)
from riskloom.sources.tables import read_table, table_path

KEY_PAIRS = (("v14", "v12"), ("v14", "v17"), ("v10", "v12"))
REPORTED_PERCENTILES = (25, 50, 75, 95, 99)


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txn")


def card_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all card exploration tables and return a summary of each column's class separation."""
    return card_exploration.explore_cards(
        spark, table_path(data_dir, "card_txn"), new_scratch_dir(spark, "exploration")
    )


def card_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, exact quartiles, skewness and kurtosis of each numeric card column."""
    return describe.describe(_read_cards(spark, data_dir), [*CARD_COLUMNS, FRAUD_LABEL])


def card_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles for each card column."""
    return approximate_quantiles(
        _read_cards(spark, data_dir), CARD_COLUMNS, REPORTED_PERCENTILES
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the main card columns by class and for the loan terms by status."""
    loans_df = read_table(spark, data_dir, "loans")
    card_stats_df, loan_stats_df = run_concurrently(
        spark,
        [
            lambda: card_exploration.fraud_box_stats(_read_cards(spark, data_dir)),
            lambda: loan_exploration.compute_box_stats_by_status(loans_df),
        ],
    )
    return card_stats_df.select(lit("card_txn").alias("table_name"), "*").union(
        loan_stats_df.select(lit("loans"), "*")
    )


def card_class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of each card column for fraudulent and normal transactions."""
    return describe.class_histograms(
        _read_cards(spark, data_dir), CARD_COLUMNS, FRAUD_LABEL
    )


def card_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves of each component for fraudulent and normal transactions."""
    return density.class_density(_read_cards(spark, data_dir), COMPONENTS, FRAUD_LABEL)


def card_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-class joint density of each component pair in :data:`KEY_PAIRS`."""
    return density.pair_density(_read_cards(spark, data_dir), KEY_PAIRS, FRAUD_LABEL)


def card_hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume and fraud rate by hour of day."""
    return timeline.hourly_fraud_rate(_read_cards(spark, data_dir))


def card_time_bucket_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume and fraud rate in 48 equal-width buckets over the observed time range."""
    return timeline.time_bucket_rate(_read_cards(spark, data_dir))


def card_cumulative_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running fraud count over transactions in time order."""
    return timeline.cumulative_frauds(_read_cards(spark, data_dir))


def card_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction values that fall outside their column's IQR outlier bounds."""
    return describe.outliers(_read_cards(spark, data_dir), CARD_MEASURES, "txn_id")


def card_outlier_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift of each column's outliers over the overall fraud rate."""
    return describe.outlier_enrichment(
        _read_cards(spark, data_dir), CARD_MEASURES, FRAUD_LABEL
    )


def card_discrimination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the card columns by effect size, with per-class statistics and the distance between class distributions."""
    report_df = discrimination.fraud_discrimination(
        _read_cards(spark, data_dir), CARD_COLUMNS, FRAUD_LABEL
    )
    return report_df.drop("u_normal", "rank_sum_p")


def card_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on each card column, comparing fraudulent and normal transactions."""
    return rank_tests(
        _read_cards(spark, data_dir), dict(zip(CARD_COLUMNS, CARD_COLUMNS)), FRAUD_LABEL
    ).selectExpr(
        "feature", "n0 AS n_normal", "n1 AS n_fraud", "u0 AS u_normal", "u_p AS p_value"
    )


def card_effect_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card columns in each effect-size band and how many differ significantly between classes."""
    return discrimination.effect_size_summary(
        card_discrimination_report(spark, data_dir)
    )


def card_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the card columns, including the label."""
    return card_exploration.correlations_with_label(_read_cards(spark, data_dir))


def card_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the card columns by their correlation with the fraud label."""
    return correlation.target_correlation(
        _read_cards(spark, data_dir), CARD_COLUMNS, FRAUD_LABEL
    )


def card_collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated pairs among the top ten columns by effect size."""
    cards_df = _read_cards(spark, data_dir)
    effects_df = discrimination.class_effects(
        melt_by_class(cards_df, CARD_COLUMNS, FRAUD_LABEL), CARD_COLUMNS
    )
    return correlation.collinear_pairs(
        cards_df, discrimination.with_effect_rank(effects_df)
    )


def card_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each principal component's explained variance and flag the components needed to reach 95%."""
    return card_exploration.explained_variance(_read_cards(spark, data_dir))


def card_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project transactions with no missing features onto the first two principal components."""
    cards_df = _read_cards(spark, data_dir)
    projected_df = correlation.PrincipalComponents.fit(cards_df, CARD_MEASURES).project(
        cards_df
    )
    return projected_df.select("txn_id", FRAUD_LABEL, "pc1", "pc2")
