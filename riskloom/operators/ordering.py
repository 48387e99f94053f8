"""Exact running totals without moving a whole group into a single task.

A plain ``sum(...).over(orderBy(...))`` sorts each group in a single task. This module range-partitions the rows into
slices at sampled bounds, runs a window over each slice in its own task, and adds the totals of the preceding slices.
The bounds are literals, so they are stable after executor loss. They affect only load balancing, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    lit,
    percentile_approx,
    pmod,
    when,
)

from riskloom.functions.numeric import double_array_literal
from riskloom.runtime import get_shuffle_partitions

BOUNDS_SAMPLE_FRACTION = 0.02
MIN_ROWS_PER_SLICE = 1000


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its 1-based rank in ``level_no``.

    For each named weight, ``name`` is its sum at that value, ``name_so_far`` is its inclusive running total,
    and ``name_total`` is its sum over the group. Keys and values must not be null.
    """
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    levels = df.groupBy(*keys, value_col).agg(*sums, lit(1).alias("level"))
    bounds = _slice_bounds(df, value_col)
    sliced = _with_slice(levels, value_col, bounds, "_slice")
    totals = _accumulate(
        sliced, len(bounds) + 1, keys, [value_col], [*weights, "level"], descending
    )
    return totals.withColumnRenamed("level_so_far", "level_no").drop(
        "level", "level_total"
    )


def running_totals(
    df: DataFrame, order_by: str, tie_breaker: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Add ``name_so_far`` and ``name_total`` per weight, ordered by a numeric column and a unique numeric tie-breaker.

    Any value frequent enough to overfill a slice will be sampled as a bound. To handle this skew, rows equal to a
    bound sort first in their slice and are partitioned further by the tie-breaker.
    """
    bounds = _slice_bounds(df, order_by)
    tie_bounds = _slice_bounds(df, tie_breaker)
    n_tasks = max(len(bounds), len(tie_bounds)) + 1
    sliced = _with_slice(
        _with_slice(df, order_by, bounds, "_slice"),
        tie_breaker,
        tie_bounds,
        "_tie_slice",
    )
    is_on_bound = get(double_array_literal(bounds), col("_slice") - 1) == col(order_by)
    # A stride of n_tasks + 1 leaves room for the tie slices and still maps consecutive slices to consecutive tasks.
    subslice_no = col("_slice") * (n_tasks + 1) + when(
        is_on_bound, col("_tie_slice")
    ).otherwise(n_tasks)
    sliced = sliced.withColumns({"_slice": subslice_no, **weights}).drop("_tie_slice")
    return _accumulate(
        sliced, n_tasks, [], [order_by, tie_breaker], list(weights)
    ).drop(*weights)


def with_row_number(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a 1-based row number, ordered by a unique numeric ``key``."""
    bounds = _slice_bounds(df, key)
    sliced = _with_slice(df, key, bounds, "_slice").withColumn("_row", lit(1))
    numbered = _accumulate(sliced, len(bounds) + 1, [], [key], ["_row"])
    return numbered.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )


def with_slice_no(df: DataFrame, column: str, n_slices: int) -> DataFrame:
    """Add ``slice_no``, which buckets rows into ascending, roughly equal-sized ranges of the numeric ``column``."""
    return _with_slice(df, column, _slice_bounds(df, column, n_slices), "slice_no")


def _sort_key(column: str) -> Column:
    # Adding zero normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    return col(column).cast("double") + 0.0


def _slice_bounds(df: DataFrame, column: str, n_slices: int = 2) -> list[float]:
    """Estimate quantile bounds for ``n_slices`` or the shuffle partition count, if larger. Small tables get fewer."""
    max_slices = max(n_slices, get_shuffle_partitions(df.sparkSession))
    sample = df.select(_sort_key(column).alias("key")).sample(
        BOUNDS_SAMPLE_FRACTION, seed=0
    )
    sketch = percentile_approx(
        "key",
        double_array_literal(i / max_slices for i in range(max_slices)),
        10 * max_slices,
    )
    n_sampled, quantiles = sample.agg(count("*"), sketch).first()
    n_slices = min(
        max_slices, int(n_sampled / BOUNDS_SAMPLE_FRACTION) // MIN_ROWS_PER_SLICE
    )
    return sorted(
        {quantiles[i * max_slices // n_slices] for i in range(1, n_slices)}
    ) or [0.0]


def _with_slice(
    df: DataFrame, column: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[float("-inf"), *bounds, float("inf")],
        inputCol="_key",
        outputCol=output_col,
    )
    sliced = bucketizer.transform(df.withColumn("_key", _sort_key(column)))
    return sliced.withColumn(
        output_col, coalesce(col(output_col).cast("bigint"), lit(0))
    ).drop("_key")


def _accumulate(
    df: DataFrame,
    n_tasks: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals. To avoid a join, each slice starts with an offset row summing the preceding slices."""
    direction = desc if descending else asc
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(direction("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        df.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            *keys,
            "_slice",
            lit(True).alias("_leads"),
            *[F.sum(name).over(preceding_window).alias(name) for name in weights],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weights
            ],
        )
    )
    running_window = (
        Window.partitionBy("_task", *keys, "_slice")
        .orderBy(desc_nulls_last("_leads"), *map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in weights
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window) for name in weights
    }
    # Assign slices round-robin, because hash partitioning would give some tasks several and others none.
    return (
        df.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumn("_task", pmod("_slice", n_tasks).cast("int"))
        .repartitionById(n_tasks, "_task")
        .withColumns(running_sums | totals)
        .filter(col("_leads").isNull())
        .drop("_slice", "_task", "_leads")
    )
