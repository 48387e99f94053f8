"""Exact, linearly interpolated quantiles with bounded memory.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, and ``percentile_approx`` is inexact
and does not interpolate. Use :func:`column_quantiles`, which shuffles only histograms, for a known list of
columns, and :func:`grouped_quantiles` when the groups come from the data.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    from_json,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from riskloom.operators.ordering import with_slice_no
from riskloom.operators.series import melt, series_name
from riskloom.runtime import prepare_lookup, create_local_df

QUARTILES = (0.25, 0.5, 0.75)
BINS_PER_E_FOLD = 64
BINS_PER_RANGE = 1024
# Ranges with at most this many values per bin are split by distinct value instead of into equal-width bins.
FEW_VALUES_PER_PART = 64
VALUE_SLICES = 128


class _Range(NamedTuple):
    """A histogram bin with ``size`` values in ``[low, high]``. ``before`` counts the smaller values in the series."""

    series: int
    low: float
    high: float
    size: int
    before: int


class OrderStatistics:
    """Finds the values at given ranks in a small number of series by iterative histogram refinement.

    ``values`` has an integer ``series`` and a finite ``value``. The first scan uses logarithmic bins. Each later scan
    splits only the bins containing a target rank into ``n_bins``, so a trillion values take about four scans.
    Only the initial histogram and then one row per target rank are collected to the driver.
    """

    def __init__(self, values: DataFrame, n_bins: int = BINS_PER_RANGE):
        self._values = values.select("series", "value")
        self._parts = n_bins
        log_bin = expr(
            f"int(signum(value) * ln(1 + abs(double(value))) * {BINS_PER_E_FOLD})"
        )
        self._bins: dict[int, list[_Range]] = {}
        self.counts: dict[int, int] = {}
        histogram = _histogram(self._values, "series", log_bin).toArrow().to_pydict()
        for series, low, high, size in sorted(zip(*histogram.values())):
            n_before = self.counts.get(series, 0)
            self._bins.setdefault(series, []).append(
                _Range(series, low, high, size, n_before)
            )
            self.counts[series] = n_before + size

    def at(self, targets: Iterable[tuple[int, int]]) -> dict[tuple[int, int], float]:
        """Return the value for each ``(series, rank)``. Ranks are 0-based, in ascending order."""
        spans = {
            (series, rank): _find_range_for_rank(self._bins[series], rank)
            for series, rank in targets
        }
        while unresolved := {
            target: span for target, span in spans.items() if span.low < span.high
        }:
            refined = self._split(unresolved)
            spans |= {
                (series, rank): _find_range_for_rank(refined[span], rank)
                for (series, rank), span in unresolved.items()
            }
        return {target: span.low for target, span in spans.items()}

    def quantiles(self, probabilities: Sequence[float]) -> dict[int, list[float]]:
        """Return the quantiles of each non-empty series, interpolated at position ``p * (n - 1)``."""
        positions = {
            s: [Fraction(str(p)) * (n - 1) for p in probabilities]
            for s, n in self.counts.items()
        }
        value_by_rank = self.at(
            (s, round_fn(pos))
            for s in positions
            for pos in positions[s]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(series: int, position: Fraction) -> float:
            lower = value_by_rank[series, math.floor(position)]
            upper = value_by_rank[series, math.ceil(position)]
            return lower + (upper - lower) * float(position % 1)

        return {
            series: [interpolate(series, pos) for pos in positions[series]]
            for series in positions
        }

    def _split(
        self, unresolved: Mapping[tuple[int, int], _Range]
    ) -> dict[_Range, list[_Range]]:
        """Split each range and return the subranges that contain a target rank, in ascending order."""
        spans = sorted(set(unresolved.values()))
        span_index = {span: i for i, span in enumerate(spans)}
        dtype = self._values.schema["value"].dataType.simpleString()
        small_range_limit = FEW_VALUES_PER_PART * self._parts
        ranges = create_local_df(
            self._values.sparkSession,
            [
                (i, span.series, span.low, span.high, span.size <= small_range_limit)
                for span, i in span_index.items()
            ],
            f"range_no int, series int, low {dtype}, high {dtype}, has_few boolean",
        )
        offsets = [[] for _ in spans]
        for (_, rank), span in unresolved.items():
            offsets[span_index[span]].append(rank - span.before)

        in_range = self._values.join(broadcast(ranges), "series").filter(
            "value BETWEEN low AND high"
        )
        bin_expr = expr(
            f"if(has_few, value, floor((value - low) / (high - low) * {self._parts}))"
        )
        target_bins = (
            _histogram(in_range, "range_no", bin_expr)
            .withColumn(
                "skipped",
                expr("sum(size) OVER (PARTITION BY range_no ORDER BY low) - size"),
            )
            .withColumn(
                "offsets", from_json(lit(json.dumps(offsets)), "array<array<bigint>>")
            )
            .filter(
                "exists(offsets[range_no], offset -> offset >= skipped AND offset < skipped + size)"
            )
        )
        refined = {span: [] for span in spans}
        for i, low, high, size, skipped in sorted(
            target_bins.drop("offsets").collect()
        ):
            refined[spans[i]].append(
                _Range(spans[i].series, low, high, size, spans[i].before + skipped)
            )
        return refined


def _histogram(values: DataFrame, key: str, bin_expr: Column) -> DataFrame:
    bin_stats = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    return values.groupBy(key, bin_expr.alias("bin")).agg(*bin_stats).drop("bin")


def _find_range_for_rank(ranges: Sequence[_Range], rank: int) -> _Range:
    return ranges[bisect_right(ranges, rank, key=lambda span: span.before) - 1]


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each column's finite values. Quantiles are ``None`` if a column has none."""
    quantiles = (
        OrderStatistics(melt(rows, columns)).quantiles(probabilities) if columns else {}
    )
    return {
        name: quantiles.get(series, [None] * len(probabilities))
        for series, name in enumerate(columns)
    }


def grouped_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a quantile column per named probability. Supports any number and size of groups.

    The first scan counts each group's values per slice of the value range. The second shuffles and sorts only the
    slices that contain a target rank. Keys and values must not be null.
    """
    sliced = with_slice_no(rows.select(*keys, value), value, VALUE_SLICES)
    count = F.count("*").alias("n")
    group_window = Window.partitionBy(*keys)
    # True if a target position falls within or next to the n values ending at rank n_so_far.
    predicates = [
        f"{p!r}D * (n_total - 1) BETWEEN n_so_far - n - 2 AND n_so_far + 1"
        for p in probabilities.values()
    ]
    is_near_target = expr(" OR ".join(predicates))
    slices = (
        sliced.groupBy(*keys, "slice_no")
        .agg(count)
        .withColumns(
            {
                "n_so_far": F.sum("n").over(group_window.orderBy("slice_no")),
                "n_total": F.sum("n").over(group_window),
            }
        )
        .filter(is_near_target)
        .select(*keys, "slice_no", expr("n_so_far - n").alias("n_before"), "n_total")
    )
    slice_window = Window.partitionBy(*keys, "slice_no").orderBy(value)
    levels = (
        sliced.join(prepare_lookup(slices), [*keys, "slice_no"])
        .groupBy(*slices.columns, value)
        .agg(count)
        .withColumn("n_so_far", col("n_before") + F.sum("n").over(slice_window))
        .filter(is_near_target)
    )

    def interpolate(probability: float) -> Column:
        position = expr(f"{probability!r}BD * (n_total - 1)")
        lower = F.min(when(col("n_so_far") > floor(position), col(value)))
        upper = F.min(when(col("n_so_far") > ceil(position), col(value)))
        return lower + (upper - lower) * F.max((position % 1).cast("double"))

    return levels.groupBy(*keys).agg(
        *[interpolate(p).alias(name) for name, p in probabilities.items()]
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate all columns' quantiles in one scan, returning ``feature``, ``pct``, exact count ``n`` and ``estimate``."""
    sketch = percentile_approx(
        "value", [pct / 100 for pct in percentiles], math.ceil(2 / rank_error)
    )
    summaries = (
        melt(rows, columns)
        .groupBy("series")
        .agg(F.count("*").alias("n"), sketch.alias("estimates"))
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return summaries.select(
        series_name(columns).alias("feature"), "n", estimates
    ).select("feature", "pct", "n", "estimate")
