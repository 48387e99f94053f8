"""Card payment features. Model inputs depend only on the current row, which prevents training-serving skew."""

from collections.abc import Sequence
from string import Template

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, stddev_samp

from riskloom.functions.numeric import (
    add_derived_columns,
    double_sql,
    finite_or_null,
    finite_sql,
    is_finite,
    nullify_non_finite,
)
from riskloom.operators.quantiles import column_quantiles
from riskloom.operators.series import filter_labelled
from riskloom.sources.schemas import (
    CARD_COLUMNS,
    CARD_MEASURES,
    COMPONENTS,
    FRAUD_LABEL,
    require_columns,
)

# The PCA components that best discriminate fraud, strongest first.
KEY_COMPONENTS = ("v14", "v12", "v10", "v17", "v16", "v3", "v7", "v11")
HIGH_AMOUNT_QUANTILE = 0.95


def magnitude_of(components: Sequence[str]) -> str:
    """Build the formula for the Euclidean norm of a subset of ``v1`` to ``v28``, treating nulls as 0."""
    if not components or not set(components) <= set(COMPONENTS):
        raise ValueError(
            f"choose one or more components from v1 to v28, not {list(components)}"
        )
    return (
        "sqrt("
        + " + ".join(f"coalesce({{{name}}} * {{{name}}}, 0)" for name in components)
        + ")"
    )


DERIVED_INPUTS = {
    "hour_sin": "coalesce(sin(2 * pi() * pmod({time_s} / 3600, 24) / 24), 0)",
    "hour_cos": "coalesce(cos(2 * pi() * pmod({time_s} / 3600, 24) / 24), 0)",
    "amount_log": "log1p({amount})",
    "pca_magnitude": magnitude_of(KEY_COMPONENTS),
    "v14_v12": "{v14} * {v12}",
}
MODEL_INPUTS = (*CARD_MEASURES, *DERIVED_INPUTS)

EXTENDED_FEATURES = {
    "hour_of_day": "pmod({time_s} / 3600, 24)",
    "day_no": "floor({time_s} / 86400)",
    "is_night": "if({hour_of_day} >= 22 OR {hour_of_day} <= 6, 1, 0)",
    "amount_category": """CASE WHEN {amount} > 500 THEN 4 WHEN {amount} > 100 THEN 3 WHEN {amount} > 50 THEN 2
                               WHEN {amount} > 10 THEN 1 WHEN {amount} >= 0 THEN 0 END""",
    "is_high_amount": "if({amount} > $high_amount, 1, 0)",
    "amount_zscore": "try_divide({amount} - $amount_mean, $amount_std)",
    "v1_v2": "{v1} * {v2}",
    "v3_v4": "{v3} * {v4}",
    "v14_squared": "{v14} * {v14}",
    "magnitude_first_ten": magnitude_of(COMPONENTS[:10]),
}


def is_scorable() -> Column:
    """Return a predicate for payments with finite components and a finite, non-negative amount."""
    return is_finite(*CARD_MEASURES) & (col("amount") >= 0)


def unscorable_reason() -> Column:
    """Return the reason a payment cannot be scored (missing, not_finite or negative_amount), or null if it can."""
    measures_sql = f"array({', '.join(CARD_MEASURES)})"
    return expr(f"""CASE WHEN exists({measures_sql}, x -> x IS NULL) THEN 'missing'
                 WHEN NOT forall({measures_sql}, x -> {finite_sql("x")}) THEN 'not_finite'
                 WHEN amount < 0 THEN 'negative_amount' END""")


def filter_valid_payments(cards: DataFrame) -> DataFrame:
    """Keep the payments that are valid for training: scorable and labelled 0 or 1."""
    require_columns(cards, [*CARD_MEASURES, FRAUD_LABEL])
    return filter_labelled(cards, FRAUD_LABEL).filter(is_scorable())


def with_model_inputs(cards: DataFrame, all_scorable: bool = False) -> DataFrame:
    """Add the derived columns in :data:`MODEL_INPUTS`. Both hour features are 0 when the time is missing.

    ``all_scorable`` skips revalidating the measures, which would make the stage too large for the JIT compiler.
    """
    if "time_s" not in cards.columns:
        cards = cards.withColumn("time_s", lit(None).cast("double"))
    return add_derived_columns(
        nullify_non_finite(cards, ["time_s"] if all_scorable else CARD_COLUMNS),
        DERIVED_INPUTS,
    )


def fit_extended_features(cards: DataFrame) -> dict[str, str]:
    """Compute amount statistics and substitute them into the :data:`EXTENDED_FEATURES` formulas."""
    amounts = cards.select(finite_or_null("amount").alias("amount"))
    mean, std = amounts.agg(avg("amount"), stddev_samp("amount")).first()
    (threshold,) = column_quantiles(amounts, ["amount"], [HIGH_AMOUNT_QUANTILE])[
        "amount"
    ]
    stats = {
        "amount_mean": double_sql(mean),
        "amount_std": double_sql(std),
        "high_amount": double_sql(threshold),
    }
    return {
        name: Template(formula).substitute(stats)
        for name, formula in EXTENDED_FEATURES.items()
    }


def with_extended_features(
    cards: DataFrame, fit_df: DataFrame | None = None
) -> DataFrame:
    """Add :data:`EXTENDED_FEATURES` using amount statistics from ``fit_df``, which defaults to ``cards``."""
    return add_derived_columns(
        nullify_non_finite(cards, CARD_COLUMNS),
        fit_extended_features(cards if fit_df is None else fit_df),
    )
