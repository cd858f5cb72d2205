"""Estimate and validate prices using comparable listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.prices import nonzero_price
from priceloupe.functions.text import null_if_missing
from priceloupe.operators.cleaning import (
    filter_on_price,
    filter_positive_prices,
    filter_priced,
)
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.quantiles import exact_statistics
from priceloupe.schema import PRICE

# Levels at which comparable listings are matched, from most to least specific.
_MATCH_LEVELS = ("ref", "model", "brand", "all")
_GROUP_KEYS = ("distance", "group_brand", "group_detail")


def estimate_from_comparables(listings: DataFrame) -> DataFrame:
    """Estimate each unpriced listing's price as the exact median of its closest comparables.

    Matches on brand and reference, falling back to brand and model, then brand, then all
    listings. Medians are computed once per group rather than per listing.
    """
    comparables_df = _explode_comparable_groups(filter_priced(listings), PRICE)
    stats_df = exact_statistics(comparables_df, _GROUP_KEYS)
    median_lookup = Lookup(
        stats_df.select(*_GROUP_KEYS, "priced_count", "median_price"), _GROUP_KEYS
    )
    unpriced_df = filter_on_price(listings, nonzero_price(F.col(PRICE)).isNull())
    candidates_df = median_lookup.join(
        _explode_comparable_groups(unpriced_df, "id"), "left"
    )
    match_distance = F.when(F.col("priced_count").isNotNull(), F.col("distance"))
    closest_distance = F.coalesce(F.min(match_distance), F.max("distance"))
    return candidates_df.groupBy("id").agg(
        F.lit(list(_MATCH_LEVELS))[closest_distance].alias("basis"),
        F.zeroifnull(F.min_by("priced_count", match_distance)).alias(
            "comparable_count"
        ),
        F.min_by("median_price", match_distance).alias("estimated_price"),
    )


def find_suspected_typos(
    listings: DataFrame, factor: float = 30, min_comparables: int = 5
) -> DataFrame:
    """Return listings priced at least ``factor`` times above or below their model's exact median.

    A gap this large suggests a data entry error, such as an extra digit or a decimal comma. The
    median is used because, unlike the mean, it is robust to these errors. ``suggested_price`` is
    the price scaled by the power of ten that brings it closest to the median.
    """
    keys = ["brand", "model"]
    priced_df = filter_positive_prices(_nullify_unknown(listings, keys)).select(
        "id", *keys, "price", PRICE
    )
    model_stats_df = (
        exact_statistics(priced_df, keys)
        .filter(F.col("priced_count") >= min_comparables)
        .selectExpr(
            *keys, "priced_count AS comparable_count", "median_price AS model_median"
        )
    )
    price = F.col(PRICE)
    median = F.col("model_median")
    magnitude_diff = F.round(F.log10(price) - F.log10(median))
    return (
        Lookup(model_stats_df, keys)
        .join(priced_df)
        .filter((price >= median * factor) | (price * factor <= median))
        .select(*priced_df.columns, "comparable_count", "model_median")
        .withColumn("suggested_price", F.try_divide(price, F.pow(10.0, magnitude_diff)))
    )


def build_reference_ranges(catalog: DataFrame) -> Lookup:
    """Build a lookup of the min and max non-zero catalog price per known brand and reference."""
    keys = ["brand", "ref"]
    ranges_df = (
        filter_priced(_nullify_unknown(catalog, keys))
        .groupBy(*keys)
        .agg(F.min(PRICE).alias("catalog_min"), F.max(PRICE).alias("catalog_max"))
    )
    return Lookup(ranges_df, keys)


def find_out_of_range(listings: DataFrame, range_lookup: Lookup) -> DataFrame:
    """Return listings priced outside their reference's range, with its bounds and an ``alert``."""
    price = F.col(PRICE)
    alert = F.when(price < F.col("catalog_min"), "below").when(
        price > F.col("catalog_max"), "above"
    )
    return (
        range_lookup.join(filter_priced(_nullify_unknown(listings, range_lookup.keys)))
        .select(*listings.columns, "catalog_min", "catalog_max", alert.alias("alert"))
        .filter(F.col("alert").isNotNull())
    )


def _nullify_unknown(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    for name in columns:
        listings = listings.filter(null_if_missing(F.col(name)).isNotNull())
    return listings


def _explode_comparable_groups(listings: DataFrame, column: str) -> DataFrame:
    """Return ``column`` and the group keys per listing and match level, skipping missing keys."""
    brand = null_if_missing(F.col("brand"))
    wildcard = F.lit("")
    keys_by_level = {
        "ref": (brand, null_if_missing(F.col("ref"))),
        "model": (brand, null_if_missing(F.col("model"))),
        "brand": (brand, wildcard),
        "all": (wildcard, wildcard),
    }
    key_exprs = [
        expr
        for rank, level in enumerate(_MATCH_LEVELS)
        for expr in (F.lit(rank), *keys_by_level[level])
    ]
    stacked_keys = F.stack(F.lit(len(_MATCH_LEVELS)), *key_exprs).alias(*_GROUP_KEYS)
    return listings.select(column, stacked_keys).dropna(subset=_GROUP_KEYS)
