"""Price analyses beyond the five core statistics: distributions, outliers and history."""

from pyspark.sql import DataFrame, SparkSession

from priceloupe.operators.cleaning import clean_listings, filter_priced
from priceloupe.operators.comparables import estimate_from_comparables
from priceloupe.operators.distribution import (
    band_histogram,
    compare_attributes,
    compare_zero_policies,
    build_price_guide,
    compute_percentile_ranks,
    price_quartiles,
)
from priceloupe.operators.drift import matched_price_index, price_drift
from priceloupe.operators.history import (
    price_changes,
    price_periods,
    statistics_by_arrival_day,
    with_seen_day,
)
from priceloupe.operators.outliers import (
    clipped_statistics,
    find_extreme_listings,
    flag_outliers,
)
from priceloupe.operators.sketches import approximate_quantiles, trailing_median
from priceloupe.operators.statistics import model_rollup
from priceloupe.sources.dataset import read_feed, read_listings

_PRICE_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def exact_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of each brand's stated prices."""
    return price_quartiles(_catalog(spark, data_dir))


def approx_price_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per model, from the 5th to the 95th."""
    priced_df = filter_priced(_catalog(spark, data_dir))
    return approximate_quantiles(priced_df, ["brand", "model"], _PRICE_PERCENTILES)


def zero_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median with zero prices excluded (reports) and included (streaming)."""
    return compare_zero_policies(_catalog(spark, data_dir))


def brand_model_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price statistics per model, with brand subtotals and a grand total."""
    return model_rollup(_catalog(spark, data_dir))


def reference_price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five price statistics, with an exact median, per brand and reference."""
    return build_price_guide(_catalog(spark, data_dir), ["brand", "ref"])


def price_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices within each brand by movement, materials, condition and gender."""
    return compare_attributes(_catalog(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price histogram per brand, with bins that double in width."""
    return band_histogram(_catalog(spark, data_dir))


def listing_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced listing's percentile rank within its brand and across the market."""
    return compute_percentile_ranks(_catalog(spark, data_dir))


def extreme_listings_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced and ten lowest-priced listings per brand."""
    return find_extreme_listings(read_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings more than three standard deviations from their brand's mean price."""
    return flag_outliers(_catalog(spark, data_dir))


def clipped_brand_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's mean and standard deviation after iterative outlier removal."""
    return clipped_statistics(_catalog(spark, data_dir))


def estimate_unpriced_from_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each missing price as the median price of the closest comparable listings."""
    return estimate_from_comparables(_catalog(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant price for each listing in the feed."""
    return price_periods(_read_clean_feed(spark, data_dir))


def price_changes_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of price increases and decreases per brand."""
    return price_changes(_read_clean_feed(spark, data_dir))


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per brand, relative to each listing's own catalog price."""
    return matched_price_index(
        _catalog(spark, data_dir), _read_clean_feed(spark, data_dir)
    )


def price_drift_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each brand's price distribution drift between the catalog and the feed."""
    return price_drift(_catalog(spark, data_dir), _read_clean_feed(spark, data_dir))


def running_statistics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day snapshots of the running brand statistics."""
    return statistics_by_arrival_day(_read_clean_feed(spark, data_dir))


def approx_trailing_week_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's approximate median price over a trailing seven-day window."""
    priced_df = with_seen_day(filter_priced(_read_clean_feed(spark, data_dir)))
    return trailing_median(priced_df, ["brand"], "seen_day")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_listings(spark, data_dir))


def _read_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_feed(spark, data_dir))
