"""Per-key price statistics for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.prices import nonzero_price
from priceloupe.operators.rules import (
    EXACT_STATISTICS,
    PRICE_STATISTICS,
    REPORT_RULES,
    AggregationRules,
)
from priceloupe.operators.sketches import evaluated, quantile_sketch, sketch_quantile
from priceloupe.operators.summaries import summarize_with_sketch, summary_statistics
from priceloupe.schema import PRICE


def build_aggregates(
    names: Sequence[str], rules: AggregationRules = REPORT_RULES
) -> list[Column]:
    """Build aggregates by name: any of the five statistics, ``row_count`` and ``priced_count``."""
    price = F.col(PRICE)
    values = price if rules.zeros_in_averages else nonzero_price(price)
    builders = {
        "row_count": lambda: F.count("*"),
        "priced_count": lambda: F.count(nonzero_price(price)),
        "mean_price": lambda: F.avg(values),
        "median_price": lambda: sketch_quantile(
            quantile_sketch(values), F.count(values), 0.5
        ),
        "stddev_price": lambda: F.coalesce(
            F.stddev_samp(price), F.lit(rules.lone_deviation)
        ),
        "max_price": lambda: F.max(price),
        "min_price": lambda: F.min(nonzero_price(price)),
    }
    unknown = [name for name in names if name not in builders]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {list(builders)}")
    return [builders[name]().alias(name) for name in names]


def price_statistics(
    listings: DataFrame,
    keys: Sequence[str] = ("brand",),
    names: Sequence[str] = ("row_count", *PRICE_STATISTICS),
    rules: AggregationRules = REPORT_RULES,
) -> DataFrame:
    """Compute the named measures of cleaned listings per key, or globally if there are no keys.

    Each task partially aggregates before the shuffle, so a dominant brand causes no skew. The
    median is approximate; ``distribution.build_price_guide`` gives the exact one.
    """
    aggregates = build_aggregates(names, rules)
    # Streaming queries allow only one aggregation, and a micro-batch has few tasks anyway.
    if "median_price" in names and not listings.isStreaming:
        summaries = summarize_with_sketch(listings, keys, rules)
        return evaluated(summary_statistics(summaries, keys, rules, names))
    return listings.groupBy(*keys).agg(*aggregates)


def model_rollup(listings: DataFrame) -> DataFrame:
    """Compute statistics of nonzero prices per model, with brand subtotals and a grand total."""
    price = nonzero_price(F.col(PRICE))
    level = (
        F.when(F.grouping("brand") == 1, "all")
        .when(F.grouping("model") == 1, "brand")
        .otherwise("model")
    )
    totals = listings.rollup("brand", "model").agg(
        level.alias("level"),
        F.count("*").alias("listing_count"),
        F.stddev_samp(price).alias("stddev_price"),
        F.max(price).alias("max_price"),
        *build_aggregates(["priced_count", "mean_price", "min_price"]),
    )
    return totals.select(
        "level", "brand", "model", "listing_count", "priced_count", *EXACT_STATISTICS
    )
