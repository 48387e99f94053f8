"""Gaussian kernel density estimation (KDE) per class, using Scott's rule for the bandwidth.

Values are first binned into cells a fraction of a bandwidth wide, each represented by its mean and count.
A cell contributes only to the grid points within the kernel's truncation radius. After the two scans, the cost
therefore scales with the number of non-empty cells rather than rows, and the error stays well under 1% of the peak.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
)

from riskloom.functions.numeric import is_finite, quoted
from riskloom.operators.series import filter_labelled, melt_by_class, series_name
from riskloom.runtime import materialize, get_shuffle_partitions

CURVE_CELLS_PER_BANDWIDTH = 12
CURVE_REACH = 7
SURFACE_CELLS_PER_BANDWIDTH = 8
SURFACE_REACH = 6
MIN_UNEXPLAINED_VARIANCE = 1e-12


def _points_within_reach(axis: str, centre: str, radius: str, n_points: int) -> Column:
    """Explode into the indices of the grid points along ``axis`` that lie within ``radius`` of ``centre``."""
    first = f"greatest(0, ceil(({centre} - {radius} - {axis}_start) / {axis}_step))"
    last = f"least({n_points - 1}, floor(({centre} + {radius} - {axis}_start) / {axis}_step))"
    return explode(
        expr(f"if({first} <= {last}, sequence(int({first}), int({last})), NULL)")
    )


def _all_points(n_points: int) -> Column:
    return explode(sequence(lit(0), lit(n_points - 1)))


def class_density(
    df: DataFrame, columns: Sequence[str], label: str, n_points: int = 1000
) -> DataFrame:
    """Compute a 1D KDE per column and class, on a grid padded by half the value range at each end."""
    long_df = melt_by_class(df, columns, label)
    keys = ["series", "label"]
    # Two rows per column, so safe to broadcast.
    kde_params_df = materialize(
        long_df.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            expr("pow(count(*), -1 / 5) * stddev_samp(value)").alias("bandwidth"),
            expr("min(value) - (max(value) - min(value)) / 2").alias("x_start"),
            expr(f"2 * (max(value) - min(value)) / {n_points - 1}").alias("x_step"),
        )
        .filter("x_step > 0 AND bandwidth > 0")
    )
    cell_index = expr(
        f"floor((value - x_start) / bandwidth * {CURVE_CELLS_PER_BANDWIDTH})"
    ).alias("cell")
    kernel_sql = "exp(-pow((x_start + point_no * x_step - centre) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    density_df = (
        long_df.join(broadcast(kde_params_df), keys)
        .groupBy(*keys, cell_index)
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .join(broadcast(kde_params_df), keys)
        .withColumn(
            "point_no",
            _points_within_reach("x", "centre", f"{CURVE_REACH} * bandwidth", n_points),
        )
        .groupBy(*keys, "point_no")
        .agg(expr(f"sum(weight / n * {kernel_sql})").alias("density"))
    )
    return (
        kde_params_df.withColumn("point_no", _all_points(n_points))
        .join(density_df, [*keys, "point_no"], "left")
        .select(
            series_name(columns).alias("feature"),
            col("label").alias(label),
            "point_no",
            expr("x_start + point_no * x_step").alias("x"),
            coalesce("density", lit(0.0)).alias("density"),
        )
    )


def pair_density(
    df: DataFrame, pairs: Sequence[tuple[str, str]], label: str, n_points: int = 100
) -> DataFrame:
    """Compute a 2D KDE per column pair and class over the value range, skipping pairs with singular covariance.

    The kernel is the product of a Gaussian in x and a Gaussian in the residual of y regressed on x.
    """
    keys = ["series", "label"]
    structs = [
        f"struct({i} AS series, {quoted(x)} AS x, {quoted(y)} AS y)"
        for i, (x, y) in enumerate(pairs)
    ]
    long_df = filter_labelled(df, label).select(
        col(label).alias("label"), inline(array(*map(expr, structs)))
    )
    finite_df = long_df.filter(is_finite("x", "y"))
    kde_params_df = materialize(_surface_shapes(finite_df, keys, n_points))
    cell_indices = [
        expr(f"floor((x - x_start) / x_bandwidth * {SURFACE_CELLS_PER_BANDWIDTH})"),
        expr(
            f"floor((y - y_start - slope * (x - x_start)) / y_bandwidth * {SURFACE_CELLS_PER_BANDWIDTH})"
        ),
    ]
    sq_distance_sql = "pow(x_offset / x_bandwidth, 2) + pow((y_start + y_no * y_step - ridge) / y_bandwidth, 2)"
    kernel_sql = (
        f"exp(-({sq_distance_sql}) / 2) / (2 * pi() * x_bandwidth * y_bandwidth)"
    )
    # The KDE parameters have two rows per pair, so they are safe to broadcast.
    density_df = (
        finite_df.join(broadcast(kde_params_df), keys)
        .groupBy(*keys, *cell_indices)
        .agg(count("*").alias("weight"), avg("x").alias("x"), avg("y").alias("y"))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .join(broadcast(kde_params_df), keys)
        .withColumn(
            "x_no",
            _points_within_reach("x", "x", f"{SURFACE_REACH} * x_bandwidth", n_points),
        )
        .withColumn("x_offset", expr("x_start + x_no * x_step - x"))
        .withColumn("ridge", expr("y + slope * x_offset"))
        .withColumn(
            "y_no",
            _points_within_reach(
                "y", "ridge", f"{SURFACE_REACH} * y_bandwidth", n_points
            ),
        )
        .groupBy(*keys, "x_no", "y_no")
        .agg(expr(f"sum(weight / n * {kernel_sql})").alias("density"))
    )
    return (
        kde_params_df.withColumn("x_no", _all_points(n_points))
        .withColumn("y_no", _all_points(n_points))
        .join(density_df, [*keys, "x_no", "y_no"], "left")
        .select(
            series_name([x for x, _ in pairs]).alias("feature_x"),
            series_name([y for _, y in pairs]).alias("feature_y"),
            col("label").alias(label),
            "x_no",
            "y_no",
            expr("x_start + x_no * x_step").alias("x"),
            expr("y_start + y_no * y_step").alias("y"),
            coalesce("density", lit(0.0)).alias("density"),
        )
    )


def _surface_shapes(df: DataFrame, keys: Sequence[str], n_points: int) -> DataFrame:
    scott_factor_sql = "pow(count(*), -1 / 6)"
    unexplained_ratio_sql = (
        "1 - try_divide(pow(covar_samp(x, y), 2), var_samp(x) * var_samp(y))"
    )
    agg_exprs = {
        "n": "count(*)",
        "x_start": "min(x)",
        "y_start": "min(y)",
        "x_step": f"(max(x) - min(x)) / {n_points - 1}",
        "y_step": f"(max(y) - min(y)) / {n_points - 1}",
        "slope": "try_divide(covar_samp(x, y), var_samp(x))",
        "unexplained": unexplained_ratio_sql,
        "x_bandwidth": f"{scott_factor_sql} * stddev_samp(x)",
        "y_bandwidth": f"{scott_factor_sql} * stddev_samp(y) * sqrt({unexplained_ratio_sql})",
    }
    kde_params_df = df.groupBy(*keys).agg(
        *[expr(sql).alias(name) for name, sql in agg_exprs.items()]
    )
    return kde_params_df.filter(col("unexplained") > MIN_UNEXPLAINED_VARIANCE)
