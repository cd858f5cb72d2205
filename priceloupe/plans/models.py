"""Queries that train ML models on the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from priceloupe.learning.brand_model import evaluate_brands, predict_brands
from priceloupe.learning.price_model import estimate_prices, evaluate_prices
from priceloupe.learning.segments import profile_segments, segment_market
from priceloupe.learning.tiers import find_price_tiers
from priceloupe.learning.trend import yearly_price_factor
from priceloupe.operators.cleaning import clean_listings
from priceloupe.sources.dataset import read_listings, repartition_for_parallelism

logger = logging.getLogger(__name__)


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five market-wide price tiers, from entry level to high end."""
    return find_price_tiers(clean_listings(read_listings(spark, data_dir)))


def price_trend_by_production_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price multiplier for a one-year increase in production year."""
    return yearly_price_factor(clean_listings(read_listings(spark, data_dir)))


def learn_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every listing and log error metrics on the holdout set."""
    estimates = estimate_prices(_catalog(spark, data_dir))
    logger.info("Price model: %s", evaluate_prices(estimates).first().asDict())
    return estimates.select("id", "role", "predicted_price")


def learn_missing_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brand for every listing and log accuracy on the holdout set."""
    predictions = predict_brands(_catalog(spark, data_dir))
    logger.info("Brand model: %s", evaluate_brands(predictions).first().asDict())
    return predictions.select("id", "role", "predicted_brand")


def learn_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into market segments by price, size, age, movement and materials."""
    return segment_market(_catalog(spark, data_dir))


def market_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and typical listing of each market segment."""
    return profile_segments(segment_market(_catalog(spark, data_dir)))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_listings(spark, data_dir), "id")
