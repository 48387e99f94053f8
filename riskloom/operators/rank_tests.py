"""Exact Kolmogorov-Smirnov and Mann-Whitney statistics for many columns, using a single shuffle.

Each column is range-partitioned into slices of roughly equal size. Tasks count their distinct values by class and
shuffle the counts, packed into arrays, by slice. Each slice is ranked independently and reduced to six statistics,
which are combined using a window over the slices. Equal values are aggregated map-side, so ties add no cost.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from riskloom.functions.numeric import double_array_literal, quoted
from riskloom.functions.tails import kolmogorov_tail, two_sided_normal_tail
from riskloom.functions.vectors import to_list_array
from riskloom.operators.series import filter_labelled, melt, aggregate_by_feature
from riskloom.runtime import ship_package_for, get_shuffle_partitions

VALUES_PER_SLICE = 250_000
MAX_SLICES = 50_000
SAMPLED_PER_SLICE = 200
BATCHES_PER_SORT = 50

COUNTS_SCHEMA = (
    "series int, slice_no bigint, levels array<double>, c0 array<int>, c1 array<int>"
)
SUMMARY_SCHEMA = "series int, slice_no bigint, c0 bigint, c1 bigint, u double, ties double, low double, high double"


def _count_levels(
    values: np.ndarray, c0: np.ndarray, c1: np.ndarray
) -> tuple[np.ndarray, ...]:
    levels, level_idx = np.unique(values, return_inverse=True)
    return levels, np.bincount(level_idx, c0), np.bincount(level_idx, c1)


def _count_by_slice(
    bounds: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_SORT):
        labels, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        for series, values in enumerate(columns):
            is_finite = np.isfinite(values)
            levels, c0, c1 = _count_levels(
                values[is_finite], 1 - labels[is_finite], labels[is_finite]
            )
            slice_no, sizes = np.unique(
                np.searchsorted(bounds.get(series, []), levels), return_counts=True
            )
            list_arrays = [
                to_list_array(array, sizes)
                for array in (levels, c0.astype(np.int32), c1.astype(np.int32))
            ]
            keys = np.full(len(sizes), series, np.int32), slice_no
            yield pa.record_batch(
                [*keys, *list_arrays], ["series", "slice_no", "levels", "c0", "c1"]
            )


def _summarise_slice(
    class_sizes: Mapping[int, tuple[int, int]], partial_counts: pa.Table
) -> pa.Table:
    """Compute a slice's class counts, local U statistic, tie term, and min and max local ECDF difference."""
    keys = {name: partial_counts[name][0].as_py() for name in ("series", "slice_no")}
    _, c0, c1 = _count_levels(
        *[
            pc.list_flatten(partial_counts[name]).to_numpy()
            for name in ("levels", "c0", "c1")
        ]
    )
    n0, n1 = class_sizes[keys["series"]]
    ecdf_diff = c0.cumsum() / max(n0, 1) - c1.cumsum() / max(n1, 1)
    n_tied = c0 + c1
    summary = {
        "c0": int(c0.sum()),
        "c1": int(c1.sum()),
        "u": c0 @ (c1.cumsum() - c1 / 2),
        "ties": n_tied @ (n_tied**2 - 1),
    }
    row = pa.Table.from_pylist(
        [{**keys, **summary, "low": ecdf_diff.min(), "high": ecdf_diff.max()}]
    )
    return row.set_column(0, "series", row["series"].cast(pa.int32()))


def _slice_bounds(
    df: DataFrame, n_rows: int, values_per_slice: int
) -> dict[int, np.ndarray]:
    """Estimate slice bounds per series from a sample. They affect only load balancing, not the result."""
    n_slices = min(MAX_SLICES, math.ceil(n_rows / values_per_slice))
    if n_slices < 2:
        return {}
    sample = melt(
        df.sample(min(1.0, SAMPLED_PER_SLICE * n_slices / n_rows), seed=0),
        df.columns[1:],
    )
    probabilities = double_array_literal(i / n_slices for i in range(1, n_slices))
    quantiles = (
        sample.groupBy("series")
        .agg(percentile_approx("value", probabilities, 4 * n_slices))
        .collect()
    )
    return {series: np.array(bounds) for series, bounds in quantiles}


def rank_tests(
    df: DataFrame,
    features: Mapping[str, str],
    label: str,
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Run both tests on the finite values of rows labelled 0 or 1. ``features`` maps feature names to columns.

    ``n0`` and ``n1`` count those values per class. The statistics ``ks_stat`` and ``u0`` are exact. The two-sided
    p-values ``ks_p`` and ``u_p`` are asymptotic, and ``u_p`` includes tie and continuity corrections.
    """
    columns = [
        f"double({quoted(column)}) AS x{series}"
        for series, column in enumerate(features.values())
    ]
    labelled = filter_labelled(df, label).selectExpr(
        f"int({quoted(label)}) AS label", *columns
    )
    counts = (
        melt(labelled, labelled.columns[1:], "label")
        .groupBy("series")
        .agg(count("*"), F.sum("label"))
        .collect()
    )
    class_sizes = {series: (n - n1, n1) for series, n, n1 in counts}
    bounds = _slice_bounds(
        labelled, max(map(sum, class_sizes.values()), default=0), values_per_slice
    )

    preceding_sum = "sum({0}) OVER (PARTITION BY series ORDER BY slice_no) - {0}"
    preceding_fraction = (
        f"try_divide({preceding_sum}, sum({{0}}) OVER (PARTITION BY series))"
    )
    slice_summaries = (
        labelled.mapInArrow(
            partial(ship_package_for(_count_by_slice), bounds), COUNTS_SCHEMA
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "series", "slice_no")
        .groupBy("series", "slice_no")
        .applyInArrow(
            lambda partial_counts: _summarise_slice(class_sizes, partial_counts),
            SUMMARY_SCHEMA,
        )
        .selectExpr(
            "*",
            f"{preceding_sum.format('c1')} AS c1_before",
            f"{preceding_fraction.format('c0')} - {preceding_fraction.format('c1')} AS gap_before",
        )
    )
    feature_stats = aggregate_by_feature(
        slice_summaries,
        list(features),
        expr("coalesce(sum(c0), 0) AS n0"),
        expr("coalesce(sum(c1), 0) AS n1"),
        expr("max(greatest(abs(gap_before + low), abs(gap_before + high))) AS ks_stat"),
        expr("coalesce(sum(u + double(c0) * c1_before), 0) AS u0"),
        expr("sum(ties) AS ties"),
    )
    n_pairs = "(double(n0) * n1)"
    n = "double(n0 + n1)"
    variance = f"{n_pairs} / 12 * ({n} + 1 - try_divide(ties, {n} * ({n} - 1)))"
    return feature_stats.selectExpr(
        "*",
        f"ks_stat * sqrt(try_divide({n_pairs}, {n})) AS ks_scaled",
        f"if({variance} > 0, (abs(u0 - {n_pairs} / 2) - 0.5) / sqrt({variance}), NULL) AS z",
    ).select(
        "feature",
        "n0",
        "n1",
        "ks_stat",
        kolmogorov_tail("ks_scaled").alias("ks_p"),
        "u0",
        two_sided_normal_tail(col("z")).alias("u_p"),
    )
