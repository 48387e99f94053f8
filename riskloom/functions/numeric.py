"""Arithmetic that treats NaN and infinities as missing and never raises under ANSI mode."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_multiply, when

EPSILON = 1e-8


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a number or null as a SQL double expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles in a single JVM call, regardless of its length."""
    return expr(f"array({', '.join(map(double_sql, values))})")


def finite_sql(name: str) -> str:
    """Return a SQL predicate that checks a column is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs(double({quoted(name)})) < double('inf')"


def is_finite(*columns: str) -> Column:
    """Return true where all the columns are finite, and false or null otherwise."""
    return expr(" AND ".join(map(finite_sql, columns)))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return expr(f"if({finite_sql(name)}, {quoted(name)}, NULL)")


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`finite_or_null` to the given columns, skipping any that are missing from ``df``."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {name: finite_or_null(name) for name in columns if name in existing_columns}
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 for null inputs or a zero denominator."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null where ``total`` is 0."""
    return try_divide(try_multiply(lit(100.0), part), total)


def min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    """Scale ``value`` from [``low``, ``high``] to [0, 1] with clipping. Return null if any input is null."""
    scaled = (value - low) / (high - low + EPSILON)
    return when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)


def add_derived_columns(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add one column per SQL formula in a single projection.

    A formula references its inputs in braces and may use earlier formulas. It is skipped if any input is missing.
    """
    sql_by_name = {name: quoted(name) for name in df.columns}
    derived_columns = {}
    for name, formula in formulas.items():
        try:
            sql_by_name[name] = f"({formula.format_map(sql_by_name)})"
        except KeyError:
            continue
        derived_columns[name] = expr(sql_by_name[name])
    return df.withColumns(derived_columns)
