"""Price summaries: partial aggregates that can be merged without the source rows.

A summary stores squared deviations from its own mean instead of a sum of squares, which would lose
precision for large prices with low variance. Summaries are merged with the parallel variance
formula of Chan, Golub and LeVeque (1979).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.prices import nonzero_price
from priceloupe.operators.rules import EXACT_STATISTICS, REPORT_RULES, AggregationRules
from priceloupe.operators.sketches import (
    TASK_GROUP,
    merge_sketches,
    quantile_sketch,
    sketch_quantile,
    with_task_group,
)
from priceloupe.schema import PRICE

_MIN_MAX_AGGS = (
    f"max({PRICE}) AS max_price",
    f"min({PRICE}) FILTER (WHERE {PRICE} != 0) AS min_price",
    f"min({PRICE}) AS min_with_zeros",
)

_LISTING_AGGS = (
    "count(*) AS row_count",
    f"count({PRICE}) AS price_count",
    f"count_if({PRICE} != 0) AS priced_count",
    f"sum({PRICE}) AS price_sum",
    *_MIN_MAX_AGGS,
    f"var_pop({PRICE}) * count({PRICE}) AS squared_deviations",
)


def _weighted_squared_deviations_sql(x: str, w: str) -> str:
    """Build SQL for the sum of w * (x - m)^2 over the n non-null x, where m is the weighted mean.

    Spark has no weighted variance. The sum equals n * (cov(w * x, x) - m * cov(w, x)), and Spark's
    covariances are numerically stable.
    """
    mean = f"try_divide(sum({w} * {x}), sum(if({x} IS NULL, 0, {w})))"
    return f"count({x}) * greatest(0, covar_pop({w} * {x}, {x}) - {mean} * covar_pop({w}, {x}))"


_HISTOGRAM_AGGS = (
    "sum(weight) AS row_count",
    f"sum(if({PRICE} IS NULL, 0, weight)) AS price_count",
    f"sum(if({PRICE} != 0, weight, 0)) AS priced_count",
    f"sum(weight * {PRICE}) AS price_sum",
    *_MIN_MAX_AGGS,
    f"{_weighted_squared_deviations_sql(PRICE, 'weight')} AS squared_deviations",
)

_PARTIAL_MEAN = "try_divide(price_sum, price_count)"
_SUMMARY_MERGE_AGGS = {
    "row_count": "sum(row_count)",
    "price_count": "sum(price_count)",
    "priced_count": "sum(priced_count)",
    "price_sum": "sum(price_sum)",
    "max_price": "max(max_price)",
    "min_price": "min(min_price)",
    "min_with_zeros": "min(min_with_zeros)",
}

# Center the partial means on `pivot`, a nearby value, to keep their squares small.
_RUNNING_DEVIATION_AGGS = {
    "within_parts": "sum(squared_deviations)",
    "offsets": f"sum(price_count * ({_PARTIAL_MEAN} - pivot))",
    "squared_offsets": f"sum(price_count * pow({_PARTIAL_MEAN} - pivot, 2))",
}
_BETWEEN_GROUP_SUM_OF_SQUARES = (
    "greatest(squared_offsets - try_divide(pow(offsets, 2), price_count), 0)"
)


def summarize(listings: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Aggregate cleaned listings into one summary per key, with any additional aggregates."""
    return listings.groupBy(*keys).agg(*map(F.expr, _LISTING_AGGS), *more)


def summarize_with_sketch(
    listings: DataFrame, keys: Sequence[str], rules: AggregationRules = REPORT_RULES
) -> DataFrame:
    """Build summaries with a ``sketch`` of the prices that ``rules`` includes in the median."""
    values = F.col(PRICE) if rules.zeros_in_averages else nonzero_price(F.col(PRICE))
    sketch = quantile_sketch(values).alias("sketch")
    return merge_summaries(
        summarize(with_task_group(listings), [*keys, TASK_GROUP], sketch), keys
    )


def summarize_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a price histogram into one summary per key."""
    return histogram.groupBy(*keys).agg(*map(F.expr, _HISTOGRAM_AGGS))


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one per key, including their sketches if present."""
    deviations = f"sum(squared_deviations) + {_weighted_squared_deviations_sql(_PARTIAL_MEAN, 'price_count')}"
    merge_exprs = _SUMMARY_MERGE_AGGS | {"squared_deviations": deviations}
    aggregates = [F.expr(expr).alias(name) for name, expr in merge_exprs.items()]
    if "sketch" in summaries.columns:
        aggregates.append(merge_sketches(F.col("sketch")).alias("sketch"))
    count_cols = ["row_count", "price_count", "priced_count"]
    return summaries.groupBy(*keys).agg(*aggregates).fillna(0, count_cols)


def accumulate_summaries(
    summaries: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Compute cumulative summaries per key, ordered by a period such as the day."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    first_mean = F.first(
        F.try_divide("price_sum", "price_count"), ignorenulls=True
    ).over(window)
    running_exprs = _SUMMARY_MERGE_AGGS | _RUNNING_DEVIATION_AGGS
    aggregates = (
        F.expr(expr).over(window).alias(name) for name, expr in running_exprs.items()
    )
    return (
        summaries.withColumn("pivot", first_mean)
        .select(*keys, period_col, *aggregates)
        .withColumn(
            "squared_deviations",
            F.expr(f"within_parts + {_BETWEEN_GROUP_SUM_OF_SQUARES}"),
        )
        .drop(*_RUNNING_DEVIATION_AGGS)
    )


def summary_statistics(
    summaries: DataFrame,
    keys: Sequence[str],
    rules: AggregationRules = REPORT_RULES,
    names: Sequence[str] = ("row_count", *EXACT_STATISTICS),
) -> DataFrame:
    """Derive the named measures of the source rows from summaries. The median requires a sketch."""
    count_col = "price_count" if rules.zeros_in_averages else "priced_count"
    stddev = F.expr("""CASE
            WHEN price_count < 2 THEN NULL
            WHEN max_price = min_with_zeros THEN 0
            ELSE sqrt(squared_deviations / (price_count - 1))
        END""")
    derived_cols = {
        "mean_price": F.try_divide("price_sum", count_col),
        "stddev_price": F.coalesce(stddev, F.lit(rules.lone_deviation)),
    }
    if "median_price" in names:
        derived_cols["median_price"] = sketch_quantile(
            F.col("sketch"), F.col(count_col), 0.5
        )
    return summaries.withColumns(derived_cols).select(*keys, *names)
