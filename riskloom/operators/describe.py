"""Descriptive statistics, box-plot statistics, histograms and outliers, each computed for all columns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    kurtosis,
    lit,
    map_from_entries,
    sequence,
    skewness,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from riskloom.functions.numeric import double_array_literal, percent
from riskloom.operators.quantiles import QUARTILES, OrderStatistics
from riskloom.operators.series import (
    melt,
    melt_by_class,
    aggregate_by_feature,
    series_name,
)

FENCE_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


class _QuartileLookup:
    """Exact quartiles and IQR outlier fences, as column expressions indexed by ``series``."""

    def __init__(
        self, values: DataFrame, n_series: int, multiplier: float = FENCE_MULTIPLIER
    ):
        quartiles_by_series = OrderStatistics(values).quantiles(QUARTILES)
        stats_by_series = {
            series: (
                q1,
                median,
                q3,
                q1 - multiplier * (q3 - q1),
                q3 + multiplier * (q3 - q1),
            )
            for series, (q1, median, q3) in quartiles_by_series.items()
        }
        self.q1, self.median, self.q3, self.lower_fence, self.upper_fence = (
            get(double_array_literal(stat_values), "series")
            for stat_values in zip(
                *[stats_by_series.get(series, [None] * 5) for series in range(n_series)]
            )
        )
        self.is_low = col("value") < self.lower_fence - FENCE_TOLERANCE
        self.is_high = col("value") > self.upper_fence + FENCE_TOLERANCE

    def summary(self) -> list[Column]:
        """Return aggregate expressions for the count, mean, sample standard deviation and five-number summary."""
        return [
            F.count("value").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            self.q1.alias("q1"),
            self.median.alias("median"),
            self.q3.alias("q3"),
            F.max("value").alias("max_value"),
        ]


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's moments, exact quartiles, and bias-corrected skewness and excess kurtosis."""
    long_df = melt(rows, columns)
    shape_aggs = skewness("value").alias("g1"), kurtosis("value").alias("g2")
    stats_df = aggregate_by_feature(
        long_df, columns, *_QuartileLookup(long_df, len(columns)).summary(), *shape_aggs
    )
    correction_sql = (
        "CASE WHEN n < {} THEN NULL WHEN min_value = max_value THEN 0D ELSE {} END"
    )
    return stats_df.withColumns(
        {
            "iqr": col("q3") - col("q1"),
            "skewness": expr(
                correction_sql.format(3, "g1 * sqrt(n * (n - 1D)) / (n - 2)")
            ),
            "kurtosis": expr(
                correction_sql.format(
                    4, "((n + 1) * g2 + 6) * (n - 1) / ((n - 2D) * (n - 3))"
                )
            ),
        }
    ).drop("g1", "g2")


def box_stats(
    rows: DataFrame,
    columns: Sequence[str],
    group_col: Column,
    group_values: Sequence[str],
) -> DataFrame:
    """Compute box-plot statistics per column and listed group; whiskers are the min and max within the fences."""
    group_index = (
        array_position(lit(list(group_values)), group_col.cast("string")).cast("int")
        - 1
    )
    indexed_df = rows.withColumn("group_no", group_index).filter("group_no >= 0")
    long_df = melt(indexed_df, columns, "group_no").withColumn(
        "series", col("series") * len(group_values) + col("group_no")
    )
    quartiles = _QuartileLookup(long_df, len(columns) * len(group_values))
    stats_df = long_df.groupBy("series").agg(
        series_name([name for name in columns for _ in group_values]).alias("feature"),
        series_name([value for _ in columns for value in group_values]).alias(
            "group_value"
        ),
        *quartiles.summary(),
        F.min(when(~quartiles.is_low, col("value"))).alias("whisker_low"),
        F.max(when(~quartiles.is_high, col("value"))).alias("whisker_high"),
    )
    return stats_df.drop("series")


def outliers(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return every finite value outside its column's IQR fences, with the row's ``key`` and a low or high ``side``."""
    long_df = melt(rows, columns, key)
    quartiles = _QuartileLookup(long_df, len(columns), multiplier)
    return long_df.filter(quartiles.is_low | quartiles.is_high).select(
        key,
        series_name(columns).alias("feature"),
        col("value").alias("feature_value"),
        quartiles.lower_fence.alias("lower_fence"),
        quartiles.upper_fence.alias("upper_fence"),
        when(quartiles.is_low, "low").otherwise("high").alias("side"),
    )


def outlier_enrichment(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Count each column's outliers and compare their fraud rate with the overall fraud rate."""
    is_fraud = col(label) == 1
    n_rows, n_fraud = (
        lit(count) for count in rows.agg(F.count("*"), count_if(is_fraud)).first()
    )
    long_df = melt(rows, columns, label)
    quartiles = _QuartileLookup(long_df, len(columns), multiplier)
    n_outliers = F.count("value")
    n_fraud_outliers = count_if(is_fraud)
    outlier_fraud_pct = coalesce(percent(n_fraud_outliers, n_outliers), lit(0.0))
    return aggregate_by_feature(
        long_df.filter(quartiles.is_low | quartiles.is_high),
        columns,
        n_outliers.alias("n_outliers"),
        percent(n_outliers, n_rows).alias("outlier_pct"),
        n_fraud_outliers.alias("fraud_outliers"),
        outlier_fraud_pct.alias("outlier_fraud_pct"),
        percent(n_fraud, n_rows).alias("overall_fraud_pct"),
        try_divide(outlier_fraud_pct, percent(n_fraud, n_rows)).alias("enrichment"),
    )


def class_histograms(
    rows: DataFrame, columns: Sequence[str], label: str, bins: int = 50
) -> DataFrame:
    """Compute counts and densities per column in equal-width bins over each class's range, including empty bins."""
    long_df = melt_by_class(rows, columns, label)
    padding = expr("if(min(value) = max(value), 0.5D, 0D)")
    ranges_df = long_df.groupBy("series", "label").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    bin_index = expr(
        f"int(least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1}))"
    )
    # The broadcast has only two rows per column, and collect_list holds at most one entry per bin.
    histograms_df = (
        long_df.join(broadcast(ranges_df), ["series", "label"])
        .groupBy("series", "label", "low", "high", bin_index.alias("bin_no"))
        .count()
        .groupBy("series", "label", "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
            F.sum("count").alias("n"),
        )
    )
    bin_width = (col("high") - col("low")) / bins
    bin_count = coalesce(try_element_at("counts", "bin_no"), lit(0))
    return histograms_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        series_name(columns).alias("feature"),
        col("label").alias(label),
        "bin_no",
        (col("low") + col("bin_no") * bin_width).alias("bin_low"),
        (col("low") + (col("bin_no") + 1) * bin_width).alias("bin_high"),
        bin_count.alias("n"),
        try_divide(bin_count, bin_width * col("n")).alias("density"),
    )
