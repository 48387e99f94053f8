"""Tail probabilities for the significance tests, evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, java_method, lit, when

from riskloom.functions.numeric import quoted

MIN_PROBABILITY = 1e-300


def _flush_to_zero(probability: Column) -> Column:
    return when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def kolmogorov_tail(column: str) -> Column:
    """Evaluate the survival function of the limiting Kolmogorov distribution at the column's value.

    Two series expansions are used: one converges within six terms for x >= 1, the other for x < 1.
    """
    x = quoted(column)
    large_x_tail = f"2 * aggregate(sequence(1, 6), 0D, (s, k) -> s + pow(-1, k - 1) * exp(-2 * pow(k * {x}, 2)))"
    theta = f"aggregate(sequence(1, 11, 2), 0D, (s, k) -> s + exp(-pow(k * pi() / {x}, 2) / 8))"
    small_x_tail = f"1 - sqrt(2 * pi()) / {x} * {theta}"
    return _flush_to_zero(
        expr(
            f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 1 THEN {small_x_tail} ELSE {large_x_tail} END"
        )
    )


def two_sided_normal_tail(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1. A null ``z`` returns 1.

    Spark SQL has no error function, so this calls the Commons Math ``erfc`` bundled for MLlib, which stays accurate
    far into the tail.
    """
    scaled_z = greatest(z, lit(0.0)) / 2**0.5
    tail = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), scaled_z
    )
    return _flush_to_zero(tail.cast("double"))
