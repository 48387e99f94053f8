"""Loan risk features: loan terms, account behaviour and their interactions.

Account features are computed over the entire input ledger, with no cutoff at the loan date. They are not
point-in-time features, so they can reflect a default that has already happened (target leakage).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.numeric import (
    add_derived_columns,
    to_indicator,
    is_finite,
    nullify_non_finite,
)
from riskloom.functions.text import clean_text
from riskloom.operators import accounts
from riskloom.operators.accounts import ACCOUNT, LedgerUsage
from riskloom.operators.ordering import cumulative_counts
from riskloom.operators.quantiles import column_quantiles
from riskloom.operators.series import melt, aggregate_by_feature
from riskloom.operators.shares import share_spread
from riskloom.runtime import (
    run_concurrently,
    prepare_lookup,
    materialize,
    get_broadcast_join_keys,
    prefilter_by_keys,
)
from riskloom.sources import files
from riskloom.sources.schemas import DEFAULT_LABEL, DEFAULT_STATUS, require_columns

LOAN_TERMS = ("amount", "duration", "payments")
TERM_FEATURES = {
    "payment_to_amount": "try_divide({payments}, {amount} + 1)",
    "amount_per_month": "try_divide({amount}, {duration} + 1D)",
    "total_expected_payment": "{payments} * {duration}",
    "overpayment_ratio": "try_divide({total_expected_payment}, {amount} + 1)",
    "implied_interest": "{total_expected_payment} - {amount}",
    "implied_interest_rate": "try_divide(100 * {implied_interest}, {amount} * {duration} + 1)",
    "log_amount": "log1p({amount})",
    "amount_percentile": "least({amount_rank}, {n_amounts}) / nullif({n_amounts}, 0)",
    "is_short_term": "if({duration} <= 12, 1, 0)",
    "is_medium_term": "if({duration} > 12 AND {duration} <= 36, 1, 0)",
    "is_long_term": "if({duration} > 36, 1, 0)",
    "duration_bin": """CASE WHEN {duration} > 60 THEN '60+' WHEN {duration} > 48 THEN '49-60'
                            WHEN {duration} > 36 THEN '37-48' WHEN {duration} > 24 THEN '25-36'
                            WHEN {duration} > 12 THEN '13-24' WHEN {duration} > 0 THEN '0-12' END""",
}
INTERACTION_FEATURES = {
    "loan_to_balance": "{amount} / (abs({balance_mean}) + 1)",
    "payment_to_avg_transaction": "{payments} / (abs({amount_mean}) + 1)",
    "loan_to_transaction_history": "{amount} / (abs({amount_sum}) + 1)",
    "stability_payment_ratio": "{balance_stability} * (1 - {payment_to_amount})",
}
# Maps each feature to the flag that is set when its value exceeds the upper quartile across loans.
UPPER_QUARTILE_FLAGS = {
    "balance_cv": "high_balance_volatility",
    "loan_to_balance": "high_loan_to_balance",
}
RISK_FLAGS = ("had_negative_balance", *UPPER_QUARTILE_FLAGS.values())

FEATURE_COLUMNS = (
    *LOAN_TERMS,
    *TERM_FEATURES,
    *accounts.PROFILE_COLUMNS,
    *accounts.BEHAVIOUR_FEATURES,
    *INTERACTION_FEATURES,
    *UPPER_QUARTILE_FLAGS.values(),
    "risk_flag_count",
)
NUMERIC_FEATURES = tuple(name for name in FEATURE_COLUMNS if name != "duration_bin")


def is_default() -> Column:
    """Return the loan default label: 1 for an active loan in arrears, 0 for any other ``status``."""
    return to_indicator(clean_text("status") == DEFAULT_STATUS)


def _amounts(loans: DataFrame) -> DataFrame | None:
    """Return the finite loan amounts, each with a weight ``n`` of 1, or ``None`` if there is no ``amount`` column."""
    if "amount" not in loans.columns:
        return None
    return loans.filter(is_finite("amount")).select("amount", lit(1).alias("n"))


def _amount_ranks(amounts: DataFrame | None) -> DataFrame | None:
    """Return the average rank of each distinct amount. A zero-weight amount ranks halfway between its neighbours."""
    if amounts is None:
        return None
    counts = cumulative_counts(amounts, [], "amount", {"n": col("n")})
    return prepare_lookup(
        counts.selectExpr(
            "amount", "n_so_far - (n - 1) / 2 AS amount_rank", "n_total AS n_amounts"
        )
    )


def _with_terms(loans: DataFrame, ranks: DataFrame | None) -> DataFrame:
    loans = nullify_non_finite(loans, ("amount", "payments"))
    if "status" in loans.columns:
        loans = loans.withColumn(DEFAULT_LABEL, is_default())
    if ranks is not None:
        loans = loans.join(ranks, "amount", "left")
    return add_derived_columns(loans, TERM_FEATURES).drop("amount_rank", "n_amounts")


def term_features(loans: DataFrame) -> DataFrame:
    """Add the loan default label and the features derived from loan terms alone."""
    return _with_terms(loans, _amount_ranks(_amounts(loans)))


def _fit_cutoffs(joined: DataFrame) -> dict[str, float | None]:
    available_cols = [name for name in UPPER_QUARTILE_FLAGS if name in joined.columns]
    return {
        name: quantiles[0]
        for name, quantiles in column_quantiles(joined, available_cols, [0.75]).items()
    }


def _with_flags(joined: DataFrame, cutoffs: Mapping[str, float | None]) -> DataFrame:
    """Add the risk flags and their count. Flags are evaluated before null features are filled with 0."""
    indicators = {
        name: to_indicator(col(name) > lit(cutoff))
        for name, cutoff in cutoffs.items()
        if name in joined.columns
    }
    df = joined.withColumns(
        {UPPER_QUARTILE_FLAGS[name]: column for name, column in indicators.items()}
    )
    df = df.fillna(0, [name for name in NUMERIC_FEATURES if name in df.columns])
    flag_cols = [name for name in RISK_FLAGS if name in df.columns]
    return (
        df.withColumn("risk_flag_count", expr(" + ".join(flag_cols)))
        if flag_cols
        else df
    )


def risk_flags(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the loan-to-account ratios and risk flags using a single pre-aggregated pass over the ledger."""
    transactions = prefilter_by_keys(ledger, get_broadcast_join_keys(loans, ACCOUNT))
    behaviour = add_derived_columns(
        accounts.account_moments(transactions), accounts.BEHAVIOUR_FEATURES
    )
    joined = _with_terms(loans, None).join(prepare_lookup(behaviour), ACCOUNT, "left")
    joined = materialize(add_derived_columns(joined, INTERACTION_FEATURES))
    return _with_flags(joined, _fit_cutoffs(joined))


def _join_features(
    loans: DataFrame,
    ledger: DataFrame,
    amounts: DataFrame | None,
    categories: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the loans with all features except the flags, along with the categories (fitted if not provided)."""

    def build_account_features() -> tuple[DataFrame, DataFrame]:
        usage = LedgerUsage.of(ledger, get_broadcast_join_keys(loans, ACCOUNT))
        fitted = usage.categories() if categories is None else categories
        return prepare_lookup(usage.features(fitted)), fitted

    (behaviour, fitted), ranks = run_concurrently(
        loans.sparkSession, [build_account_features, lambda: _amount_ranks(amounts)]
    )
    return (
        add_derived_columns(
            _with_terms(loans, ranks).join(behaviour, ACCOUNT, "left"),
            INTERACTION_FEATURES,
        ),
        fitted,
    )


def _reorder_columns(df: DataFrame) -> DataFrame:
    feature_cols = [
        name for name in (*FEATURE_COLUMNS, "category_shares") if name in df.columns
    ]
    return df.select(
        *[name for name in df.columns if name not in feature_cols], *feature_cols
    )


@dataclass(frozen=True)
class LoanFeatureState:
    """Fitted state of the feature table, reused to compute consistent features for new loans."""

    categories: DataFrame
    cutoffs: dict[str, float | None]
    amounts: DataFrame | None

    def transform(self, loans: DataFrame, ledger: DataFrame) -> DataFrame:
        """Build the feature table for new loans. Each loan's features are independent of other loans in the batch."""
        require_columns(loans, [ACCOUNT])
        category_cols = [
            name
            for name, count in accounts.count_categories(self.categories).items()
            if count
        ]
        require_columns(ledger, [ACCOUNT, *category_cols])
        amounts = _amounts(loans) if self.amounts is not None else None
        if amounts is not None:
            amounts = self.amounts.unionByName(amounts.withColumn("n", lit(0)))
        joined, _ = _join_features(loans, ledger, amounts, self.categories)
        return _reorder_columns(_with_flags(joined, self.cutoffs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state under ``path``: categories and amount counts as Parquet, and cutoffs as JSON."""
        self.categories.write.parquet(f"{path}/categories")
        if self.amounts is not None:
            self.amounts.groupBy("amount").agg(F.sum("n").alias("n")).write.parquet(
                f"{path}/amounts"
            )
        files.write_json(spark, f"{path}/state.json", {"cutoffs": self.cutoffs})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the state written by :meth:`save`."""
        amounts = (
            spark.read.parquet(f"{path}/amounts")
            if files.exists(spark, f"{path}/amounts")
            else None
        )
        cutoffs = files.read_json(spark, f"{path}/state.json")["cutoffs"]
        return cls(spark.read.parquet(f"{path}/categories"), cutoffs, amounts)


def fit_loan_features(
    loans: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, LoanFeatureState]:
    """Build the feature table, one row per input loan row, and return it with the fitted state.

    Features whose input columns are missing are skipped. The joined rows are checkpointed so that the flags are
    evaluated on exactly the same values that their cutoffs were fitted on.
    """
    for df in (loans, ledger):
        require_columns(df, [ACCOUNT])
    amounts = _amounts(loans)
    joined, categories = _join_features(loans, ledger, amounts)
    joined = materialize(joined)
    state = LoanFeatureState(categories, _fit_cutoffs(joined), amounts)
    return _reorder_columns(_with_flags(joined, state.cutoffs)), state


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric feature columns present in ``df``, in :data:`NUMERIC_FEATURES` order."""
    return [name for name in NUMERIC_FEATURES if name in df.columns]


def feature_spread(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Return min, max and standard deviation per numeric feature and category share.

    ``kept`` marks the non-constant features.
    """
    return aggregate_by_feature(
        melt(df, numeric_features(df)),
        numeric_features(df),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        expr("if(max(value) = min(value), 0D, stddev_samp(value))").alias("std"),
        expr("(max(value) > min(value)) <=> true").alias("kept"),
    ).unionByName(share_spread(df, categories))
