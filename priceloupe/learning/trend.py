"""Per-brand price trends by production year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.attributes import production_year
from priceloupe.operators.cleaning import filter_positive_prices
from priceloupe.schema import PRICE


def yearly_price_factor(listings: DataFrame) -> DataFrame:
    """Estimate each brand's price multiplier per production year by least squares on log price.

    Only listings with a year and a positive price are used. Brands need at least two distinct
    years and two distinct prices.
    """
    year = F.col("year")
    price_with_year = F.when(year.isNotNull(), F.col(PRICE))
    has_variance = (F.min(year) < F.max(year)) & (
        F.min(price_with_year) < F.max(price_with_year)
    )
    return (
        filter_positive_prices(listings)
        .withColumn("year", production_year(F.col("yop")))
        .groupBy("brand")
        .agg(
            F.count(year).alias("listing_count"),
            F.exp(F.regr_slope(F.log(PRICE), year)).alias("yearly_factor"),
            has_variance.alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
