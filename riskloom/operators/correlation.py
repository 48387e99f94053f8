"""Pearson correlations and principal components."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number, when

from riskloom.functions.numeric import double_sql, is_finite, quoted
from riskloom.operators.series import melt_by_class, aggregate_by_feature, series_name
from riskloom.runtime import ship_package_for, create_local_df

# Relative tolerance: a difference this small compared with its operands is treated as floating-point error.
ROUNDING_NOISE = 1e-13


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments for every column pair, using the rows where both values are finite."""
    shift, sums = None, 0.0
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = np.isfinite(values)
        if shift is None:
            # Shift by the first batch's median to keep the sums of squares numerically stable.
            shift = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
        mask = is_valid.astype(float)
        x = np.where(is_valid, values - shift, 0.0)
        sums = sums + np.stack([mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x])
    if shift is None:
        return
    n, sum_x, sum_squares, sum_products = sums
    shifted_mean = sum_x / np.maximum(n, 1)
    sum_sq_dev = sum_squares - sum_x * shifted_mean
    sum_sq_dev[sum_sq_dev <= ROUNDING_NOISE * sum_squares] = 0.0
    mean = shifted_mean + shift[:, None]
    a, b = np.indices(n.shape, dtype=np.int32)
    moments = {
        "a": a,
        "b": b,
        "n": n.astype(np.int64),
        "mean_a": mean,
        "mean_b": mean.T,
    }
    moments |= {
        "aa": sum_sq_dev,
        "bb": sum_sq_dev.T,
        "ab": sum_products - sum_x * shifted_mean.T,
    }
    yield pa.record_batch({name: matrix.ravel() for name, matrix in moments.items()})


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, the mean and variance of ``a``, and ``r`` for each ordered pair of column indices ``(a, b)``.

    Uses a single scan: each partition computes partial moments with matrix products, and Spark merges them around
    the pooled means.
    """
    n_columns = len(columns)
    partial_moments_df = df.selectExpr(
        *[f"double({quoted(name)})" for name in columns]
    ).mapInArrow(
        ship_package_for(_partition_moments),
        "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double",
    )
    placeholder_df = df.sparkSession.range(0, n_columns * n_columns, 1, 1).selectExpr(
        f"int(id DIV {n_columns}) AS a", f"int(id % {n_columns}) AS b", "0L AS n"
    )
    pooled_mean_sql = "try_divide(sum(n * mean_{0}) OVER (PARTITION BY a, b), sum(n) OVER (PARTITION BY a, b))"
    mean_diff_sql = "if(abs(mean_{0} - pooled_{0}) <= {1} * abs(pooled_{0}), 0D, mean_{0} - pooled_{0})"
    moments_df = (
        partial_moments_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns(
            {f"pooled_{side}": expr(pooled_mean_sql.format(side)) for side in "ab"}
        )
        .withColumns(
            {
                f"gap_{side}": expr(mean_diff_sql.format(side, ROUNDING_NOISE))
                for side in "ab"
            }
        )
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            F.max("pooled_a").alias("mean"),
            *[
                expr(f"sum({x}{y} + n * gap_{x} * gap_{y})").alias(x + y)
                for x, y in ("aa", "bb", "ab")
            ],
        )
    )
    corr_sql = "if(aa > 0 AND bb > 0, if(a = b, 1D, greatest(-1, least(1, ab / (sqrt(aa) * sqrt(bb))))), NULL)"
    return moments_df.selectExpr(
        "a", "b", "n", "mean", "try_divide(aa, n) AS variance", f"{corr_sql} AS r"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for every ordered pair of columns, using the rows where both values are finite."""
    return pair_moments(df, columns).select(
        series_name(columns, "a").alias("feature_a"),
        series_name(columns, "b").alias("feature_b"),
        "n",
        "r",
    )


def target_correlation(
    df: DataFrame, columns: Sequence[str], label: str, top_n: int = 5
) -> DataFrame:
    """Rank columns by absolute correlation with the label and flag the ``top_n`` of each sign."""
    # Spark's corr raises on a constant column under ANSI mode.
    corr = expr(
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    rank_window = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    is_positive = col("r") > 0
    is_negative = col("r") < 0
    top_n_sign = when(
        is_positive & (count_if(is_positive).over(rank_window) <= top_n), "positive"
    ).when(is_negative & (count_if(is_negative).over(rank_window) <= top_n), "negative")
    return aggregate_by_feature(
        melt_by_class(df, columns, label), columns, corr.alias("r")
    ).withColumns({"abs_rank": row_number().over(rank_window), "top_five": top_n_sign})


def collinear_pairs(
    df: DataFrame, ranking_df: DataFrame, top_n: int = 10, min_abs_r: float = 0.5
) -> DataFrame:
    """Return the strongly correlated pairs among the ``top_n`` features by ``d_rank``."""
    top_features = [
        row.feature
        for row in ranking_df.orderBy("d_rank").select("feature").limit(top_n).collect()
    ]
    return (
        pair_moments(df, top_features)
        .where((col("a") < col("b")) & (F.abs("r") > min_abs_r))
        .select(
            series_name(top_features, "a").alias("feature_a"),
            series_name(top_features, "b").alias("feature_b"),
            (col("a") + 1).alias("rank_a"),
            (col("b") + 1).alias("rank_b"),
            "r",
        )
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model of standardised columns.

    Axes are sorted by descending variance and oriented so that their largest-magnitude loading is positive.
    """

    columns: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the model on the rows where all ``columns`` are finite.

        A single scan is enough because the covariance matrix of standardised data is the correlation matrix.
        """
        n_columns = len(columns)
        moments_pdf = (
            pair_moments(df.where(is_finite(*columns)), columns).toArrow().to_pandas()
        )
        mean, variance, corr = (
            moments_pdf.sort_values(["a", "b"])[name]
            .fillna(0.0)
            .to_numpy()
            .reshape(n_columns, n_columns)
            for name in ("mean", "variance", "r")
        )
        eigenvalues, eigenvectors = np.linalg.eigh(corr)
        axes = eigenvectors.T[::-1]
        signs = np.sign(axes[np.arange(n_columns), np.abs(axes).argmax(axis=1)])
        stddevs = np.where(variance.diagonal() > 0, np.sqrt(variance.diagonal()), 1.0)
        return cls(
            columns,
            mean.diagonal(),
            stddevs,
            eigenvalues[::-1].clip(min=0.0),
            axes * signs[:, None],
        )

    def explained_variance(
        self, spark: SparkSession, target: float = 0.95
    ) -> DataFrame:
        """Return each component's explained variance ratio and whether it is needed to reach ``target``."""
        ratios = (
            self.variances / self.variances.sum()
            if self.variances.any()
            else np.empty(0)
        )
        cumulative = ratios.cumsum()
        is_needed = np.arange(len(ratios)) <= cumulative.searchsorted(target)
        return create_local_df(
            spark,
            zip(
                range(1, len(ratios) + 1),
                ratios.tolist(),
                cumulative.tolist(),
                is_needed.tolist(),
            ),
            "component_no int, explained_ratio double, cumulative_ratio double, needed_for_95 boolean",
        )

    def project(self, df: DataFrame, n_components: int = 2) -> DataFrame:
        """Keep the rows where all fitted columns are finite and add the projections ``pc1``, ``pc2`` and so on."""

        def build_projection_sql(axis: np.ndarray) -> str:
            terms = zip(self.columns, self.means, axis / self.deviations)
            return " + ".join(
                f"({quoted(name)} - {double_sql(mean)}) * {double_sql(w)}"
                for name, mean, w in terms
            )

        pcs = {
            f"pc{i}": expr(build_projection_sql(axis))
            for i, axis in enumerate(self.axes[:n_components], start=1)
        }
        return df.where(is_finite(*self.columns)).withColumns(pcs)
