"""Approximate statistics from mergeable sketches, which stay small regardless of row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.text import null_if_missing
from priceloupe.schema import PRICE
from priceloupe.session import get_job_settings, overridden
from priceloupe.storage import materialize_compactly

# KLL sketches (Karnin, Lang and Liberty, 2016) are exact up to this many prices. Beyond that, rank
# error is about 0.005% and they take at most 1.6 MB; they are randomised, so runs may differ.
_KLL_K = 65_535

# Daily per-key sketches can be less precise, with a rank error of about 0.02%.
_DAILY_KLL_K = 16_384

# Distinct counts use 2^14 registers, for a standard error of 0.8%.
_HLL_LG_K = 14

TASK_GROUP = "_task_group"
_TASKS_PER_GROUP = 32
_TASK_GROUPS = 1024


def quantile_sketch(price: Column) -> Column:
    """Aggregate prices into a KLL sketch."""
    return F.kll_sketch_agg_double(price, _KLL_K)


def merge_sketches(sketch: Column) -> Column:
    """Merge a group's KLL sketches into a single sketch."""
    return F.kll_merge_agg_double(sketch, _KLL_K)


def sketch_quantile(
    sketch: Column, count: Column, probability: float | list[float]
) -> Column:
    """Return quantiles from a sketch without interpolation, or null if ``count`` is zero."""
    return F.when(
        count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(probability))
    )


def with_task_group(df: DataFrame) -> DataFrame:
    """Add a grouping column for merging sketches in two stages.

    Every task emits a sketch per key. Grouping by this column first keeps one task from having to
    merge all sketches of a key, however many files and splits there are.
    """
    task_group = F.expr(f"spark_partition_id() div {_TASKS_PER_GROUP} % {_TASK_GROUPS}")
    return df.withColumn(TASK_GROUP, task_group)


def evaluated(df: DataFrame) -> DataFrame:
    """Eagerly materialize a quantile sketch query, limiting the sketches buffered per task.

    By default a Spark task holds 128 at once, which can exhaust a small heap. The config override
    is scoped to this call, so the query has to run here.
    """
    with overridden(df.sparkSession, get_job_settings(df.sparkSession)):
        return materialize_compactly(df)


def approximate_quantiles(
    priced_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``priced_count`` and the named quantiles from a single sketch per key."""
    count = F.zeroifnull(F.sum("count"))
    values = sketch_quantile(
        merge_sketches(F.col("sketch")), count, list(probabilities.values())
    )
    aggregated_df = (
        with_task_group(priced_df)
        .groupBy(*keys, TASK_GROUP)
        .agg(
            F.count(PRICE).alias("count"), quantile_sketch(F.col(PRICE)).alias("sketch")
        )
        .groupBy(*keys)
        .agg(count.alias("priced_count"), values.alias("quantiles"))
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return evaluated(aggregated_df.select(*keys, "priced_count", *quantiles))


def trailing_median(
    df: DataFrame, keys: Sequence[str], date_col: str, days: int = 7
) -> DataFrame:
    """Compute a rolling count and approximate median over ``days`` days for each date with prices.

    Each price is added to one daily sketch. Only the sketches are replicated across windows, so a
    longer window does not mean more work per row.
    """
    daily_sketches = (
        with_task_group(df)
        .groupBy(*keys, date_col, TASK_GROUP)
        .agg(
            F.count(PRICE).alias("day_count"),
            F.kll_sketch_agg_double(PRICE, _DAILY_KLL_K).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _DAILY_KLL_K)
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(*keys, F.date_add(date_col, F.col("age")).alias(date_col))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("day_count").alias("priced_count"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias(
                "median_price"
            ),
        )
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def distinct_estimates(
    listings: DataFrame, keys: Sequence[str] = ("brand",)
) -> DataFrame:
    """Return the row count and approximate distinct listing and reference counts per key."""

    def estimate_distinct(values: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, _HLL_LG_K))

    return listings.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        estimate_distinct(F.col("id")).alias("listing_estimate"),
        estimate_distinct(null_if_missing(F.col("ref"))).alias("ref_estimate"),
    )
