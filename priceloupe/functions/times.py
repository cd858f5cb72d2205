"""Arithmetic on ``timestamp_ntz`` columns, independent of any time zone setting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
