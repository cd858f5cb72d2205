"""Prevent predicate pushdown from re-evaluating expensive column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns without changing the data.

    Spark pushes a filter below a projection by inlining the projected expressions. This evaluates
    them again, and across chained transformations the copies multiply until planning hangs.
    Filters on a generator's output are not pushed down, so each column is wrapped in a
    single-element array and exploded.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df
