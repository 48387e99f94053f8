"""Per-feature measures of separation between two classes. Column suffixes 0 and 1 refer to the class label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, struct, when

from riskloom.functions.bands import EFFECT_SIZES, assign_band
from riskloom.functions.numeric import EPSILON, quoted
from riskloom.operators.rank_tests import rank_tests
from riskloom.operators.series import melt_by_class, aggregate_by_feature
from riskloom.operators.shares import share_separation
from riskloom.runtime import create_local_df

SIGNIFICANCE = 0.001
MIN_GOOD_LOANS = 10
MIN_DEFAULTS = 5

CLASS_MOMENTS = {
    f"{name}{label}": f"{agg_func}(if(label = {label}, value, NULL))"
    for name, agg_func in {
        "n": "count",
        "mean": "avg",
        "var": "var_samp",
        "population_var": "var_pop",
    }.items()
    for label in (0, 1)
}


def class_effects(
    long_df: DataFrame, columns: Sequence[str], sample_variance: bool = True
) -> DataFrame:
    """Compute class counts, means, variances, Cohen's d and its band per feature of :func:`melt_by_class` output."""
    stats_df = aggregate_by_feature(
        long_df,
        columns,
        *[expr(sql).alias(name) for name, sql in CLASS_MOMENTS.items()],
    )
    return _with_effect_size(stats_df, "var" if sample_variance else "population_var")


def _with_effect_size(stats_df: DataFrame, variance_prefix: str) -> DataFrame:
    cohens_d = expr(
        f"abs(mean1 - mean0) / (sqrt(({variance_prefix}0 + {variance_prefix}1) / 2) + {EPSILON})"
    )
    return stats_df.withColumn("cohens_d", cohens_d).withColumn(
        "effect_size", assign_band("cohens_d", EFFECT_SIZES)
    )


def with_effect_rank(df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``d_rank``, ordered by descending Cohen's d and then by feature name.

    Rounding to ``decimals`` lets features tie when they differ only by floating-point error.
    """
    cohens_d = col("cohens_d") if decimals is None else F.round("cohens_d", decimals)
    return df.withColumn(
        "d_rank",
        row_number().over(Window.orderBy(cohens_d.desc_nulls_last(), "feature")),
    )


def fraud_discrimination(
    cards: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute class statistics, effect size and its rank, and KS and Mann-Whitney U tests for each card feature."""
    tests_df = rank_tests(cards, dict(zip(columns, columns)), label).drop("n0", "n1")
    report_df = class_effects(melt_by_class(cards, columns, label), columns).join(
        tests_df, "feature"
    )
    return with_effect_rank(report_df).selectExpr(
        "feature",
        "n0 AS n_normal",
        "n1 AS n_fraud",
        "mean0 AS mean_normal",
        "mean1 AS mean_fraud",
        "sqrt(var0) AS std_normal",
        "sqrt(var1) AS std_fraud",
        f"abs(mean1 - mean0) / (sqrt(var0) + {EPSILON}) AS mean_diff_ratio",
        "cohens_d",
        "effect_size",
        "ks_stat",
        "ks_p",
        "d_rank",
        "u0 AS u_normal",
        "u_p AS rank_sum_p",
    )


def effect_size_summary(report_df: DataFrame) -> DataFrame:
    """Return a discrimination report's feature counts and top feature per effect-size band, including empty bands."""
    bands_df = create_local_df(
        report_df.sparkSession, [(name,) for name in EFFECT_SIZES], "effect_size string"
    )
    sort_key = when(col("feature").isNotNull(), struct(-col("cohens_d"), "feature"))
    return (
        report_df.filter(col("effect_size").isNotNull())
        .unionByName(bands_df, allowMissingColumns=True)
        .groupBy("effect_size")
        .agg(
            count("feature").alias("n_features"),
            count_if(col("ks_p") < SIGNIFICANCE).alias("n_significant"),
            F.min(sort_key)["feature"].alias("top_feature"),
        )
    )


def default_discrimination(
    df: DataFrame,
    columns: Sequence[str],
    categories_df: DataFrame,
    label: str,
    top_n: int = 15,
    min_cohens_d: float = 0.2,
) -> DataFrame:
    """Rank loan ``columns`` and category shares by Cohen's d and flag the top features.

    Returns no rows if either class is too small. Derived ratios carry floating-point error, so the distributions are
    compared at six decimal places.
    """
    scaled_df = df.withColumns(
        {column: expr(f"rint({quoted(column)} * 1e6)") for column in columns}
    )
    ks_df = rank_tests(scaled_df, dict(zip(columns, columns)), label).select(
        "feature", "ks_stat", "ks_p"
    )
    report_df = class_effects(
        melt_by_class(df, columns, label), columns, sample_variance=False
    ).join(ks_df, "feature")
    share_effects_df = _with_effect_size(
        share_separation(df, categories_df, label), "population_var"
    )
    report_df = report_df.unionByName(share_effects_df, allowMissingColumns=True)
    return with_effect_rank(
        report_df.filter(f"n0 >= {MIN_GOOD_LOANS} AND n1 >= {MIN_DEFAULTS}"), decimals=9
    ).selectExpr(
        "feature",
        "mean0 AS mean_good",
        "mean1 AS mean_default",
        "mean1 - mean0 AS diff",
        f"try_divide(100 * (mean1 - mean0), mean0 + {EPSILON}) AS diff_pct",
        "cohens_d",
        "effect_size",
        "ks_stat",
        "ks_p",
        "d_rank",
        f"d_rank <= {top_n} AND cohens_d >= {min_cohens_d} AS is_top",
    )


def default_mean_gap(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each column's means for good and defaulted loans, and their percentage difference to one decimal."""
    return class_effects(melt_by_class(df, columns, label), columns).selectExpr(
        "feature",
        "mean0 AS mean_good",
        "mean1 AS mean_default",
        "bround(try_divide(100 * (mean1 - mean0), mean0), 1) AS diff_pct",
    )
