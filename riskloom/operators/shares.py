"""Category shares as sparse features.

Category cardinality in a ledger is unbounded, but each account uses only a few categories. Each loan therefore stores
its non-zero shares in the ``category_shares`` map, and categories are never pivoted into columns. Statistics are
computed from the map entries and adjusted for the number of implicit zeros.
"""

import json
import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    create_map,
    desc,
    explode,
    expr,
    from_json,
    lit,
    map_values,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from riskloom.functions.tails import kolmogorov_tail
from riskloom.operators.quantiles import QUARTILES, OrderStatistics
from riskloom.runtime import create_local_df

SHARES = "category_shares"
CATEGORIES_PER_BUCKET = 4


def _explode_shares(df: DataFrame, *id_columns: Column) -> DataFrame:
    shares = (
        col(SHARES) if SHARES in df.columns else lit(None).cast("map<string, double>")
    )
    return df.select(*id_columns, explode(shares).alias("feature", "value"))


def _shares_or_empty() -> Column:
    return coalesce(SHARES, create_map().cast("map<string, double>"))


def _json_literal(value: dict | list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _aggregate_by_category(
    entries_df: DataFrame, categories_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per fitted category, including those without entries. The aggregates must ignore null rows."""
    padded_df = entries_df.unionByName(
        categories_df.withColumn("is_fitted", lit(True)), allowMissingColumns=True
    )
    aggregated_df = padded_df.groupBy("feature").agg(
        *aggregates, F.max("is_fitted").alias("is_fitted")
    )
    return aggregated_df.filter("is_fitted").drop("is_fitted")


def _mean_and_variance(value_sql: str, n_rows: int) -> tuple[Column, Column]:
    """Return the mean and population variance over ``n_rows`` rows, treating missing entries as 0."""
    density = expr(f"try_divide(count({value_sql}), {n_rows})")
    mean = expr(f"coalesce(avg({value_sql}), 0)")
    return density * mean, density * (
        expr(f"coalesce(var_pop({value_sql}), 0)") + (1 - density) * mean * mean
    )


def share_spread(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Compute min, max and standard deviation per ``feature`` in ``categories_df``; ``kept`` flags those that vary."""
    n_rows = df.count()
    zero = lit(0.0 if n_rows else None)
    variance = _mean_and_variance("value", n_rows)[1]
    min_value = when(count("value") == n_rows, F.min("value")).otherwise(zero)
    max_value = coalesce(F.max("value"), zero)
    std = when(max_value == min_value, 0.0).otherwise(
        sqrt(variance * n_rows / max(n_rows - 1, 1))
    )
    stats = {
        "min_value": min_value,
        "max_value": max_value,
        "std": std,
        "kept": (max_value > min_value).eqNullSafe(True),
    }
    return _aggregate_by_category(
        _explode_shares(df),
        categories_df,
        *[column.alias(name) for name, column in stats.items()],
    )


def share_separation(df: DataFrame, categories_df: DataFrame, label: str) -> DataFrame:
    """Compute per-class counts and moments and the Kolmogorov-Smirnov test for each ``feature`` in ``categories_df``.

    The test rounds shares to six decimal places, so a feature has at most a million distinct values to sort.
    """
    class_sizes = df.agg(
        *[count_if(col(label) == class_id) for class_id in (0, 1)]
    ).first()
    entries_df = _explode_shares(df, col(label).alias("label"))
    moments = []
    counts = []
    for class_id, size in enumerate(class_sizes):
        mean, variance = _mean_and_variance(
            f"if(label = {class_id}, value, NULL)", size
        )
        class_stats = {"n": lit(size), "mean": mean, "population_var": variance}
        moments += [
            column.alias(f"{name}{class_id}") for name, column in class_stats.items()
        ]
        counts.append(count_if(col("label") == class_id).alias(f"c{class_id}"))

    desc_window = Window.partitionBy("feature").orderBy(desc("level"))
    tail_probs = [
        try_divide(F.sum(f"c{class_id}").over(desc_window), lit(size))
        for class_id, size in enumerate(class_sizes)
    ]
    counts_df = (
        entries_df.groupBy("feature", expr("rint(value * 1e6)").alias("level"))
        .agg(*counts)
        .filter("level > 0")
    )
    cdf_diffs_df = counts_df.select(
        "feature", F.abs(tail_probs[0] - tail_probs[1]).alias("gap")
    )
    ks_stat = coalesce(F.max("gap"), lit(0.0)).alias("ks_stat")
    report_df = _aggregate_by_category(
        entries_df.unionByName(cdf_diffs_df, allowMissingColumns=True),
        categories_df,
        *moments,
        ks_stat,
    )
    effective_size = math.prod(class_sizes) / (sum(class_sizes) or 1)
    scaled_df = report_df.withColumn("ks_p", col("ks_stat") * math.sqrt(effective_size))
    return scaled_df.withColumn("ks_p", kolmogorov_tail("ks_p"))


@dataclass(frozen=True)
class CategoryDictionary:
    """A model's category vocabulary in feature order, with each category's centre and spread."""

    scales: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> Self:
        """Fit each category's median and interquartile range (IQR). An IQR of 0 is replaced with 1.

        A category present in fewer than a quarter of the rows gets centre 0 and spread 1, which preserves sparsity.
        """
        index_df = broadcast(
            create_local_df(
                df.sparkSession, enumerate(categories), "series int, feature string"
            )
        )
        order_stats = OrderStatistics(_explode_shares(df).join(index_df, "feature"))
        n_rows = df.count()
        positions = [quartile * (n_rows - 1) for quartile in QUARTILES]
        ranks = {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
        # Implicit zeros sort first, so subtract their count from an overall rank to get the rank among stored entries.
        zero_counts = {
            index: n_rows - order_stats.counts.get(index, 0)
            for index in range(len(categories))
        }
        values = order_stats.at(
            (index, rank - zero_counts[index])
            for index in order_stats.counts
            for rank in ranks
            if rank >= zero_counts[index]
        )

        def interpolate(index: int, position: float) -> float:
            lower, upper = (
                values.get((index, round_fn(position) - zero_counts[index]), 0.0)
                for round_fn in (math.floor, math.ceil)
            )
            return lower + (upper - lower) * (position % 1)

        quartiles = {
            name: [interpolate(index, position) for position in positions]
            for index, name in enumerate(categories)
        }
        return cls(
            {
                name: [median, (q3 - q1) or 1.0]
                for name, (q1, median, q3) in quartiles.items()
            }
        )

    def vector(self) -> Column:
        """Return a row's scaled shares as a dense array, ignoring out-of-vocabulary categories."""
        scales = _json_literal(self.scales, "map<string, array<double>>")
        shares = _shares_or_empty()
        scaled = map_zip_with(
            scales,
            shares,
            lambda _, scale, share: (coalesce(share, lit(0.0)) - scale[0]) / scale[1],
        )
        return F.slice(map_values(scaled), 1, len(self.scales))

    def entries(self, start_index: int = 0) -> Column:
        """Return the potentially non-zero elements of :meth:`vector` as ``(slot, value)`` structs, sorted by index.

        Only the row's categories and those with a non-zero centre are included, so the per-row cost does not grow with
        the vocabulary. Spark map lookups are linear scans, so the vocabulary is split into small hash buckets.
        """
        buckets = [{} for _ in range(1 + len(self.scales) // CATEGORIES_PER_BUCKET)]
        for index, (name, scale) in enumerate(self.scales.items(), start_index):
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = [*scale, index]
        hash_table = _json_literal(buckets, "array<map<string, array<double>>>")
        default_shares = _json_literal(
            {name: 0 for name, (centre, _) in self.scales.items() if centre},
            "map<string, double>",
        )

        def look_up_scale(name: Column, share: Column, default: Column) -> Column:
            bucket = hash_table[(crc32(name.cast("binary")) % len(buckets)).cast("int")]
            return struct(
                coalesce(share, default).alias("share"),
                try_element_at(bucket, name).alias("by"),
            )

        def scale_entry(entry: Column) -> Column:
            return struct(
                entry.by[2].cast("int").alias("slot"),
                ((entry.share - entry.by[0]) / entry.by[1]).alias("value"),
            )

        unscaled_entries = map_values(
            map_zip_with(_shares_or_empty(), default_shares, look_up_scale)
        )
        return sort_array(
            transform(
                F.filter(unscaled_entries, lambda entry: entry.by.isNotNull()),
                scale_entry,
            )
        )
