"""Exact price distribution statistics by brand, reference and attribute.

All operators expect cleaned listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.numbers import doubling_band
from priceloupe.operators.cleaning import filter_positive_prices, filter_priced
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    cumulative_counts,
    exact_quantiles,
    exact_statistics,
    price_histogram,
    regroup_histogram,
)
from priceloupe.schema import PRICE
from priceloupe.storage import materialize

ATTRIBUTES = ("mvmt", "casem", "bracem", "cond", "sex", "condition")


def build_price_guide(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and summary statistics of non-zero prices per key, with an exact median."""
    return exact_statistics(filter_priced(listings), keys)


def price_quartiles(listings: DataFrame, keys: Sequence[str] = ("brand",)) -> DataFrame:
    """Return the count and exact quartiles of non-zero prices per key."""
    histogram_df = price_histogram(filter_priced(listings), keys)
    return exact_quantiles(histogram_df, keys, QUARTILES).drop("mean_price")


def compare_zero_policies(listings: DataFrame) -> DataFrame:
    """Compare brand means and medians excluding (``batch_``) and including (``stream_``) zeros."""
    price = F.col(PRICE)
    policies = F.when(price != 0, F.lit(["batch", "stream"])).when(
        price == 0, F.lit(["stream"])
    )
    # Neither policy counts null prices, but keep them so brands with only nulls still get a row.
    by_policy_df = (
        price_histogram(listings, ["brand"])
        .withColumn("policy", F.explode_outer(policies))
        .fillna({PRICE: 0.0})
    )

    def get_metric(policy: str, metric: str) -> Column:
        return F.max(F.when(F.col("policy") == policy, F.col(metric)))

    priced_count = F.zeroifnull(get_metric("batch", "priced_count"))
    return (
        exact_quantiles(by_policy_df, ["brand", "policy"], MEDIAN)
        .groupBy("brand")
        .agg(
            priced_count.alias("priced_count"),
            (F.zeroifnull(get_metric("stream", "priced_count")) - priced_count).alias(
                "zero_count"
            ),
            get_metric("batch", "mean_price").alias("batch_mean"),
            get_metric("stream", "mean_price").alias("stream_mean"),
            get_metric("batch", "median_price").alias("batch_median"),
            get_metric("stream", "median_price").alias("stream_median"),
        )
    )


def compare_attributes(
    listings: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the mean and median non-zero price per brand and attribute value.

    ``brand_ratio`` divides that median by the overall brand median, which is computed in the same
    pass by adding a constant attribute to every listing.
    """
    keys = ["brand", "attribute", "attribute_value"]
    unpivoted_df = (
        filter_priced(listings)
        .withColumn("whole_brand", F.lit(""))
        .unpivot(
            ["brand", PRICE],
            [*attributes, "whole_brand"],
            "attribute",
            "attribute_value",
        )
    )
    full_stats_df = exact_statistics(unpivoted_df, keys)
    stats_df = materialize(
        full_stats_df.select(*keys, "priced_count", "mean_price", "median_price")
    )
    is_brand_level = F.col("attribute") == "whole_brand"
    brand_medians_df = stats_df.filter(is_brand_level).select(
        "brand", F.col("median_price").alias("brand_median")
    )
    brand_ratio = (F.col("median_price") / F.col("brand_median")).alias("brand_ratio")
    return (
        stats_df.filter(~is_brand_level)
        .join(brand_medians_df, "brand")
        .select(*stats_df.columns, brand_ratio)
    )


def compute_percentile_ranks(listings: DataFrame) -> DataFrame:
    """Compute the fraction of brand and market prices at or below each priced listing's price."""
    priced_df = filter_priced(listings).select("id", "brand", PRICE)
    # Rank the market in the same pass using a null brand as a sentinel. Cleaned listings never
    # have a null brand.
    brand_and_market = F.explode(F.array("brand", F.lit(None)))
    histogram_df = price_histogram(priced_df, ["brand"]).withColumn(
        "brand", brand_and_market
    )
    percentile = F.col("at_or_below") / F.col("total")
    market_percentile = F.max(F.when(F.col("brand").isNull(), percentile)).over(
        Window.partitionBy(PRICE)
    )
    percentiles_df = cumulative_counts(
        regroup_histogram(histogram_df, ["brand"]), ["brand"]
    ).select(
        "brand",
        PRICE,
        percentile.alias("brand_percentile"),
        market_percentile.alias("market_percentile"),
    )
    percentile_lookup = Lookup(percentiles_df.dropna(subset="brand"), ["brand", PRICE])
    return percentile_lookup.join(priced_df).select("id", *percentiles_df.columns)


def band_histogram(listings: DataFrame) -> DataFrame:
    """Count each brand's positive prices in bands that double in width."""
    banded_df = filter_positive_prices(listings).withColumn(
        "band_from", doubling_band(F.col(PRICE))
    )
    return brand_shares(banded_df, "band_from")


def brand_shares(listings: DataFrame, category_column: str) -> DataFrame:
    """Compute ``listing_count`` and ``brand_share`` per brand and category.

    ``category_column`` must have low cardinality.
    """
    counts_df = listings.groupBy("brand", category_column).agg(
        F.count("*").alias("listing_count")
    )
    brand_total = F.sum("listing_count").over(Window.partitionBy("brand"))
    return counts_df.withColumn("brand_share", F.col("listing_count") / brand_total)
