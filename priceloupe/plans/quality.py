"""Data quality audits for missing values, invalid values, late data and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from priceloupe.operators.arrivals import audit_drops, profile_lateness
from priceloupe.operators.cleaning import clean_listings, fill_blank_text
from priceloupe.operators.comparables import find_suspected_typos
from priceloupe.operators.duplicates import (
    build_canonical_brand_map,
    compute_chunk_overlap,
    cluster_reposts,
    drop_reposts,
    find_exact_duplicates,
    normalize_brands,
)
from priceloupe.operators.profiling import audit_prices, profile_text
from priceloupe.operators.rules import EXACT_STATISTICS
from priceloupe.operators.statistics import price_statistics
from priceloupe.schema import PRICE
from priceloupe.sources.dataset import (
    read_feed,
    read_file_drops,
    read_listings,
    read_raw_files,
)


def audit_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, on-request, missing and unparseable prices per brand."""
    return audit_prices(read_listings(spark, data_dir))


def suspected_price_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced 30x above or below their model's median and suggest a correction."""
    return find_suspected_typos(clean_listings(read_listings(spark, data_dir)))


def profile_listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column: missing values, distinct count, maximum length and mode."""
    return profile_text(read_listings(spark, data_dir))


def audit_chunk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered rows in each feed chunk."""
    return compute_chunk_overlap(read_feed(spark, data_dir))


def audit_file_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify raw files the watched folder skips due to path reuse or ingests more than once."""
    return audit_drops(
        read_file_drops(spark, data_dir), read_raw_files(spark, data_dir)
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness, which determines how long daily aggregates keep changing."""
    return profile_lateness(read_feed(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings duplicated in the catalog under different ids."""
    return find_exact_duplicates(read_listings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that were reposted with a different title or price."""
    return cluster_reposts(read_listings(spark, data_dir))


def merge_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case, whitespace and Unicode variants of a brand to one canonical name."""
    return build_canonical_brand_map(fill_blank_text(read_listings(spark, data_dir)))


def brand_statistics_without_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand statistics after deduplicating reposts and normalizing brand names."""
    listings = read_listings(spark, data_dir)
    deduped_df = clean_listings(drop_reposts(listings)).select("id", "brand", PRICE)
    normalized_df = normalize_brands(
        deduped_df, build_canonical_brand_map(fill_blank_text(listings))
    )
    stats_df = price_statistics(
        normalized_df, names=["row_count", "priced_count", *EXACT_STATISTICS]
    )
    return stats_df.withColumnRenamed("row_count", "watch_count")
