"""Aggregate ledger transactions to one row per account.

Duplicate transactions are counted, NaN and infinite values are ignored, and rows with a null account ID are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.numeric import add_derived_columns, nullify_non_finite
from riskloom.functions.text import clean_text
from riskloom.operators.quantiles import column_quantiles, grouped_quantiles
from riskloom.operators.series import melt
from riskloom.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    prefilter_by_keys,
)
from riskloom.sources.schemas import require_columns

ACCOUNT = "account_id"
MEASURES = ("amount", "balance")
CATEGORY_PREFIXES = {"trans_type": "pct_type_", "operation": "pct_op_"}
HOT_ACCOUNT_ROWS = 100_000
# At this sample size, the probability of missing an account with twice the hot-key threshold is below 1e-26.
SAMPLED_PER_HOT_ACCOUNT = 200

MOMENTS = {
    "trans_id": {"n_transactions": "count(trans_id)"},
    "amount": {
        "amount_mean": "avg(amount)",
        "amount_std": "coalesce(stddev_samp(amount), 0)",
        "amount_min": "min(amount)",
        "amount_max": "max(amount)",
        "amount_sum": "coalesce(sum(amount), 0)",
    },
    "balance": {
        "balance_mean": "avg(balance)",
        "balance_std": "coalesce(stddev_samp(balance), 0)",
        "balance_min": "min(balance)",
        "balance_max": "max(balance)",
    },
}
PROFILE_COLUMNS = (
    "n_transactions",
    *MOMENTS["amount"],
    "amount_median",
    *MOMENTS["balance"],
    "balance_median",
)

BEHAVIOUR_FEATURES = {
    "tx_frequency": "{n_transactions}",
    "amount_cv": "{amount_std} / (abs({amount_mean}) + 1)",
    "amount_max_ratio": "{amount_max} / (abs({amount_mean}) + 1)",
    "amount_min_ratio": "{amount_min} / (abs({amount_mean}) + 1)",
    "avg_transaction_size": "{amount_sum} / ({n_transactions} + 1)",
    "balance_stability": "abs({balance_mean}) / ({balance_std} + 1)",
    "balance_cv": "{balance_std} / (abs({balance_mean}) + 1)",
    "balance_range": "{balance_max} - {balance_min}",
    "balance_range_ratio": "{balance_range} / (abs({balance_mean}) + 1)",
    "had_negative_balance": "if({balance_min} < 0, 1, 0)",
    "negative_balance_depth": "if({balance_min} >= 0, 0D, -{balance_min})",
    "balance_skew_indicator": "({balance_mean} - {balance_median}) / ({balance_std} + 1)",
    "tx_type_diversity": "{type_entropy}",
}


def _bookings(ledger: DataFrame) -> DataFrame:
    require_columns(ledger, [ACCOUNT])
    return nullify_non_finite(ledger.filter(col(ACCOUNT).isNotNull()), MEASURES)


def _moment_aggregates(ledger: DataFrame) -> list[Column]:
    available = [
        formulas for column, formulas in MOMENTS.items() if column in ledger.columns
    ]
    return [
        expr(formula).alias(name)
        for formulas in available
        for name, formula in formulas.items()
    ]


def account_moments(ledger: DataFrame) -> DataFrame:
    """Compute account profiles without medians. State per account is constant, so this also supports streaming."""
    return _bookings(ledger).groupBy(ACCOUNT).agg(*_moment_aggregates(ledger))


def account_profiles(
    ledger: DataFrame, hot_account_rows: int = HOT_ACCOUNT_ROWS
) -> DataFrame:
    """Compute each account's transaction count and amount and balance statistics, including exact medians.

    An exact median needs all of an account's values. Accounts with up to roughly ``hot_account_rows`` rows are
    aggregated in a single task; larger ones are ranked across tasks to handle skew.
    """
    txns = _bookings(ledger)
    return _profiles(txns, _hot_accounts(txns, hot_account_rows))


def _profiles(txns: DataFrame, hot_keys: DataFrame) -> DataFrame:
    measures = [name for name in MEASURES if name in txns.columns]
    if not measures or hot_keys.isEmpty():
        profiles = _non_hot_profiles(txns, measures)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        non_hot = _non_hot_profiles(txns.join(hot_keys, ACCOUNT, "left_anti"), measures)
        projected = txns.select(
            ACCOUNT, *[name for name in MOMENTS if name in txns.columns]
        )
        profiles = non_hot.unionByName(
            _hot_profiles(
                materialize(projected.join(hot_keys, ACCOUNT, "left_semi")), measures
            )
        )
    return profiles.select(
        ACCOUNT, *[name for name in PROFILE_COLUMNS if name in profiles.columns]
    )


def _hot_accounts(txns: DataFrame, hot_account_rows: int) -> DataFrame:
    """Detect hot accounts from a sample to avoid a full shuffle. This affects the query plan, not the results."""
    fraction = SAMPLED_PER_HOT_ACCOUNT / max(hot_account_rows, SAMPLED_PER_HOT_ACCOUNT)
    sample_counts = (
        txns.select(ACCOUNT).sample(fraction, seed=0).groupBy(ACCOUNT).count()
    )
    return materialize(
        sample_counts.filter(col("count") > fraction * hot_account_rows).select(ACCOUNT)
    )


def _non_hot_profiles(txns: DataFrame, measures: Sequence[str]) -> DataFrame:
    # Repartition first: every value is shuffled anyway, and raw values are smaller than their partial aggregates.
    by_account = txns.repartition(ACCOUNT).groupBy(ACCOUNT)
    profiles = by_account.agg(
        *_moment_aggregates(txns),
        *[sort_array(collect_list(m)).alias(m) for m in measures],
    )
    median_sql = (
        "(get({0}, int((size({0}) - 1) DIV 2)) + get({0}, int(size({0}) DIV 2))) / 2"
    )
    return profiles.withColumns(
        {f"{m}_median": expr(median_sql.format(m)) for m in measures}
    ).drop(*measures)


def _hot_profiles(txns: DataFrame, measures: Sequence[str]) -> DataFrame:
    quantiles = grouped_quantiles(
        melt(txns, measures, ACCOUNT), [ACCOUNT, "series"], "value", {"middle": 0.5}
    )
    medians = [
        expr(f"max(if(series = {i}, middle, NULL))").alias(f"{m}_median")
        for i, m in enumerate(measures)
    ]
    return account_moments(txns).join(
        quantiles.groupBy(ACCOUNT).agg(*medians), ACCOUNT, "left"
    )


def approximate_medians(ledger: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Estimate each account's median amount and balance using mergeable sketches of bounded size."""
    accuracy = round(2 / rank_error)
    return (
        _bookings(ledger)
        .groupBy(ACCOUNT)
        .agg(
            *[count(name).alias(f"n_{name}s") for name in MEASURES],
            *[
                percentile_approx(name, 0.5, accuracy).alias(f"{name}_median")
                for name in MEASURES
            ],
        )
    )


def _category_features(ledger: DataFrame) -> dict[str, Column]:
    prefixes = {
        column: prefix
        for column, prefix in CATEGORY_PREFIXES.items()
        if column in ledger.columns
    }
    return {
        column: concat(lit(prefix), clean_text(column))
        for column, prefix in prefixes.items()
    }


def _explode_category_features(rows: DataFrame) -> Column:
    return explode(
        array(*_category_features(rows).values()).cast("array<string>")
    ).alias("feature")


def _distinct_categories(df: DataFrame) -> DataFrame:
    return (
        df.select(*_category_features(df))
        .distinct()
        .select(_explode_category_features(df))
        .distinct()
    )


def count_categories(categories: DataFrame) -> dict[str, int]:
    """Count the fitted categories for each source column in the ledger."""
    counts = [
        count_if(col("feature").startswith(prefix)).alias(name)
        for name, prefix in CATEGORY_PREFIXES.items()
    ]
    return categories.agg(*counts).first().asDict()


@dataclass(frozen=True)
class LedgerUsage:
    """Materialized transaction counts by account, type and operation.

    Categories, per-account category shares and hot accounts are derived from these without rescanning the ledger.
    """

    bookings: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame, account_ids: DataFrame | None = None) -> Self:
        """Aggregate a ledger. Accounts not in the broadcast ``account_ids`` get a null key to keep their categories."""
        keyed_df = txns = _bookings(ledger)
        if account_ids is not None:
            flagged_df = txns.join(
                account_ids.withColumn("_wanted", lit(True)), ACCOUNT, "left"
            )
            keyed_df = flagged_df.withColumn(
                ACCOUNT, when(col("_wanted"), col(ACCOUNT))
            )
        counts = keyed_df.groupBy(ACCOUNT, *_category_features(ledger)).count()
        return cls(prefilter_by_keys(txns, account_ids), materialize(counts))

    def categories(self) -> DataFrame:
        """Return the share feature names for the whole ledger: one ``feature`` per cleaned type and operation."""
        return materialize(_distinct_categories(self.counts))

    def mix(self) -> DataFrame:
        """Compute each account's ``category_shares`` map (used categories only) and transaction type ``entropy``."""
        is_type = f"startswith(feature, '{CATEGORY_PREFIXES['trans_type']}')"
        n_columns = len(_category_features(self.counts))
        return (
            self.counts.dropna(subset=ACCOUNT)
            .repartition(ACCOUNT)
            .select(ACCOUNT, "count", _explode_category_features(self.counts))
            .groupBy(ACCOUNT, "feature")
            .agg(F.sum("count").alias("n"))
            .withColumn(
                "share", expr(f"{n_columns} * n / sum(n) OVER (PARTITION BY {ACCOUNT})")
            )
            .groupBy(ACCOUNT)
            .agg(
                map_from_entries(collect_list(struct("feature", "share"))).alias(
                    "category_shares"
                ),
                # Sum in fixed point (multiples of 1e-16) so the result is bit-identical regardless of row order.
                expr(
                    f"sum(if({is_type}, bigint(-1e16 * share * ln(share + 1e-10)), NULL)) / 1e16"
                ).alias("entropy"),
            )
        )

    def features(self, categories: DataFrame) -> DataFrame:
        """Return account profiles with behaviour features and ``category_shares``.

        Shares are stored as a map rather than columns because categories can have high cardinality and may differ
        only by case. Type diversity is null if the fitted ``categories`` contain only one transaction type.
        """
        txn_counts = (
            self.counts.dropna(subset=ACCOUNT)
            .groupBy(ACCOUNT)
            .agg(F.sum("count").alias("n"))
        )
        hot_keys, n_categories = run_concurrently(
            self.counts.sparkSession,
            [
                lambda: materialize(
                    txn_counts.filter(col("n") > HOT_ACCOUNT_ROWS).select(ACCOUNT)
                ),
                lambda: count_categories(categories),
            ],
        )
        accounts = _profiles(self.bookings, hot_keys)
        if _category_features(self.counts):
            accounts = accounts.join(self.mix(), ACCOUNT)
        if "trans_type" in self.counts.columns:
            has_multiple_types = lit(n_categories["trans_type"] > 1)
            accounts = accounts.withColumn(
                "type_entropy", when(has_multiple_types, col("entropy"))
            )
        return add_derived_columns(accounts, BEHAVIOUR_FEATURES).drop(
            "entropy", "type_entropy"
        )


def category_shares(ledger: DataFrame) -> DataFrame:
    """Return one row per account and category ``feature`` in the ledger, with its ``share`` (0 if unused)."""
    usage = LedgerUsage.of(ledger)
    categories = usage.categories()
    # Hash each category to a slot and replicate accounts to all slots, making the cross join a splittable equi-join.
    n_slots = max(categories.count(), 1)
    category_slots = broadcast_if_small(
        categories.withColumn("slot", pmod(xxhash64("feature"), lit(n_slots)))
    )
    account_slots = usage.counts.dropna(subset=ACCOUNT).select(ACCOUNT).distinct()
    account_slots = account_slots.withColumn(
        "slot", explode(sequence(lit(0), lit(n_slots - 1)))
    )
    observed_shares = usage.mix().select(
        ACCOUNT, explode("category_shares").alias("feature", "share")
    )
    shares = account_slots.join(category_slots, "slot").join(
        observed_shares, [ACCOUNT, "feature"], "left"
    )
    return shares.select(ACCOUNT, "feature", coalesce("share", lit(0.0)).alias("share"))


def account_features(ledger: DataFrame) -> DataFrame:
    """Return the profile and behaviour features of every account."""
    usage = LedgerUsage.of(ledger)
    return usage.features(usage.categories()).drop("category_shares")


def profile_summary(ledger: DataFrame) -> DataFrame:
    """Return one row with the account count, feature count, and mean and median transactions per account."""
    txn_counts = materialize(_bookings(ledger).groupBy(ACCOUNT).count())
    categories = _distinct_categories(_bookings(ledger))
    quantiles, n_categories = run_concurrently(
        ledger.sparkSession,
        [lambda: column_quantiles(txn_counts, ["count"], [0.5]), categories.count],
    )
    return txn_counts.agg(
        count("*").alias("n_accounts"),
        lit(len(PROFILE_COLUMNS) + n_categories).cast("bigint").alias("n_features"),
        avg("count").alias("mean_transactions"),
        lit(quantiles["count"][0]).cast("double").alias("median_transactions"),
    )


def overdrafts(ledger: DataFrame) -> DataFrame:
    """Return the account, date and balance of transactions that leave an account overdrawn."""
    return (
        _bookings(ledger).filter("balance < 0").select(ACCOUNT, "trans_date", "balance")
    )
