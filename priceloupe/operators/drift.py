"""Why a brand's running figures move away from the catalog's.

Either the same watches are asking other prices, which the index shows, or other watches are
arriving, which shows as drift while the index stays flat. Both take cleaned listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.numbers import doubling_band
from priceloupe.operators.cleaning import filter_positive_prices
from priceloupe.operators.history import with_seen_day
from priceloupe.operators.latest import SIGHTING_ORDER, get_latest_per_key
from priceloupe.schema import PRICE

# Added to the count of every band, so that one which is empty on one side has a logarithm.
_PSEUDO_COUNT = 0.5


def matched_price_index(
    catalog: DataFrame, feed: DataFrame, max_factor: float = 3.0
) -> DataFrame:
    """Per brand and day, what listings seen that day ask, against their own catalog price of 100.

    ``price_index`` is the geometric mean of those ratios. A listing counts once a day, by its last
    positive price and under its catalog brand. A price that moved by more than ``max_factor`` is
    taken for a typing error, and counts in ``implausible_count`` instead of the index.
    """
    sightings = with_seen_day(filter_positive_prices(feed.dropna(subset="id")))
    daily = get_latest_per_key(
        sightings.select(
            "id", "seen_day", *SIGHTING_ORDER, F.col(PRICE).alias("asked")
        ),
        ["id", "seen_day"],
        SIGHTING_ORDER,
    )
    asked, listed = F.col("asked"), F.col(PRICE)
    plausible = (asked <= listed * max_factor) & (listed <= asked * max_factor)
    return (
        daily.join(filter_positive_prices(catalog), "id")
        .groupBy("brand", "seen_day")
        .agg(
            F.count_if(plausible).alias("matched_count"),
            F.count_if(~plausible).alias("implausible_count"),
            (100 * F.exp(F.avg(F.when(plausible, F.log(asked / listed))))).alias(
                "price_index"
            ),
        )
    )


def price_drift(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Per brand, the population stability index of the feed's prices against the catalog's.

    Positive prices are counted in bands that double in width. By convention a ``stability_index``
    above 0.25 is a real shift, provided that both counts are in the hundreds. It is null for a
    brand that only one side has.
    """

    def banded(listings: DataFrame, is_feed: bool) -> DataFrame:
        band = doubling_band(F.col(PRICE)).alias("band")
        return filter_positive_prices(listings).select(
            "brand", band, F.lit(is_feed).alias("is_feed")
        )

    def share(count: str) -> Column:
        smoothed = F.col(count) + _PSEUDO_COUNT
        return smoothed / F.sum(smoothed).over(Window.partitionBy("brand"))

    listed = share("listed")
    arrived = share("arrived")
    on_both_sides = (F.sum("listed") > 0) & (F.sum("arrived") > 0)
    return (
        banded(catalog, False)
        .union(banded(feed, True))
        .groupBy("brand", "band")
        .agg(
            F.count_if(~F.col("is_feed")).alias("listed"),
            F.count_if("is_feed").alias("arrived"),
        )
        .withColumn("shift", (arrived - listed) * F.log(arrived / listed))
        .groupBy("brand")
        .agg(
            F.sum("listed").alias("catalog_count"),
            F.sum("arrived").alias("feed_count"),
            F.when(on_both_sides, F.sum("shift")).alias("stability_index"),
        )
    )
