"""Exploratory data analysis of loans and their accounts. ``source`` is a directory of tables or CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.text import clean_text
from riskloom.jobs.ingest import load_bank
from riskloom.jobs.loan_preparation import LoanMatrix
from riskloom.operators import describe, quality
from riskloom.operators.accounts import ACCOUNT, account_moments
from riskloom.operators.discrimination import default_mean_gap
from riskloom.operators.loan_features import LOAN_TERMS, is_default
from riskloom.runtime import (
    run_concurrently,
    prepare_lookup,
    get_broadcast_join_keys,
    prefilter_by_keys,
)
from riskloom.sources.delimited import ReaderOptions
from riskloom.sources.runs import Run, new_run
from riskloom.sources.schemas import DEFAULT_LABEL, LOAN_STATUSES

BEHAVIOUR_COMPARISON_COLUMNS = (
    "n_transactions",
    "amount_mean",
    "amount_std",
    "balance_mean",
    "balance_std",
    "balance_min",
)
HISTOGRAM_BINS = 25


def term_histograms(loans: DataFrame) -> DataFrame:
    """Compute histograms of the loan terms for good and defaulted loans."""
    labelled_loans = loans.withColumn(DEFAULT_LABEL, is_default())
    return describe.class_histograms(
        labelled_loans, LOAN_TERMS, DEFAULT_LABEL, HISTOGRAM_BINS
    )


def compute_box_stats_by_status(loans: DataFrame) -> DataFrame:
    """Compute box plot statistics of the loan terms for each status."""
    return describe.box_stats(loans, LOAN_TERMS, clean_text("status"), LOAN_STATUSES)


def behaviour_gap(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare mean account statistics between good and defaulted loans, excluding loans with no ledger entries."""
    labels = loans.select(ACCOUNT, is_default().alias(DEFAULT_LABEL))
    account_stats = account_moments(
        prefilter_by_keys(ledger, get_broadcast_join_keys(loans, ACCOUNT))
    ).select(ACCOUNT, *BEHAVIOUR_COMPARISON_COLUMNS)
    return default_mean_gap(
        labels.join(prepare_lookup(account_stats), ACCOUNT),
        BEHAVIOUR_COMPARISON_COLUMNS,
        DEFAULT_LABEL,
    )


def _describe_sources(run: Run, loans: DataFrame, ledger: DataFrame) -> None:
    run.build_tables(
        {
            "loan_quality": lambda: quality.column_quality(
                loans, surrogate_keys=["line_id"]
            ),
            "ledger_quality": lambda: quality.column_quality(ledger),
            "coverage": lambda: quality.join_coverage(loans, ledger),
            "status_counts": lambda: quality.status_distribution(loans),
            "term_histograms": lambda: term_histograms(loans),
            "box_statistics": lambda: compute_box_stats_by_status(loans),
            "behaviour_gap": lambda: behaviour_gap(loans, ledger),
        }
    )


def _describe_features(run: Run, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    matrix = LoanMatrix.build(loans, ledger)
    builders = {
        "feature_spread": matrix.spread,
        "discrimination": matrix.discrimination,
    }
    feature_stats, ranking = run.build_tables(builders).values()
    effect_sizes = ranking.select(
        "feature",
        "mean_good",
        "mean_default",
        "cohens_d",
        "effect_size",
        "ks_stat",
        "d_rank",
    )
    return run.write_table(
        "digest", feature_stats.join(effect_sizes, "feature", "left")
    )


def explore_loans(
    spark: SparkSession,
    source: str,
    output: str,
    csv_options: ReaderOptions | None = None,
) -> DataFrame:
    """Write all loan and ledger exploration tables and return a summary of how well each feature separates defaults."""
    with new_run(spark, output) as run:
        loans, ledger = load_bank(run, source, csv_options)
        feature_summary, _ = run_concurrently(
            spark,
            [
                lambda: _describe_features(run, loans, ledger),
                lambda: _describe_sources(run, loans, ledger),
            ],
        )
    return feature_summary
