"""Unpivot wide tables to long format, so that a single aggregation covers any number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from riskloom.functions.numeric import is_finite, quoted


def melt(df: DataFrame, columns: Sequence[str], *id_columns: str | Column) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_columns``, ``series`` (the index in ``columns``) and ``value``."""
    values = expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")
    return df.select(*id_columns, posexplode(values).alias("series", "value")).filter(
        is_finite("value")
    )


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(col(label).isin(0, 1))


def melt_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Apply :func:`melt` to the labelled rows, keeping their class in a ``label`` column."""
    return melt(filter_labelled(df, label), columns, col(label).alias("label"))


def series_name(names: Sequence[str], index_column: str = "series") -> Column:
    """Look up the name for a series index."""
    return get(lit(list(names)), col(index_column))


def aggregate_by_feature(
    long_df: DataFrame, feature_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``series`` into one row per ``feature``, including the features that have no values.

    Each series is padded with one placeholder row of nulls, which the aggregates must ignore.
    """
    placeholder_df = long_df.sparkSession.range(0, len(feature_names), 1, 1).select(
        col("id").cast("int").alias("series")
    )
    aggregated_df = (
        long_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("series")
        .agg(*aggregates)
    )
    return aggregated_df.select(series_name(feature_names).alias("feature"), "*").drop(
        "series"
    )
