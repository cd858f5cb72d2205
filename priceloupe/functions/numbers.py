"""Arithmetic helpers missing from Spark that avoid the rounding errors of ``/`` and logarithms."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return ``dividend / divisor`` rounded down. The dividend must be non-negative."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return ``dividend / divisor`` rounded up. The dividend must be non-negative."""
    return floor_div(dividend + (divisor - 1), divisor)


def clamp(value: Column, bound: float) -> Column:
    """Clamp a non-null value to the range ``[-bound, bound]``."""
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))


def doubling_band(value: Column) -> Column:
    """Return the lower bound of the value's power-of-two bucket (1, 2, 4, ...), or 0 if below 1."""
    # floor(log2) can be off by one near a power of two, so correct it with exact comparisons.
    estimate = F.pow(2.0, F.least(F.floor(F.log2(value)), F.lit(1023)))
    return (
        F.when(value < 1, 0.0)
        .when(value < estimate, estimate / 2)
        .when(value / 2 >= estimate, estimate * 2)
        .otherwise(estimate)
    )
