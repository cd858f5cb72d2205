"""Market-wide price tiers using k-means on log price."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.operators.cleaning import filter_positive_prices
from priceloupe.operators.quantiles import exact_quantiles, price_histogram
from priceloupe.schema import PRICE
from priceloupe.storage import materialize_compactly

# Distances within this tolerance are treated as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-13

_MEAN_LOG_PRICE = "sum(log_price * weight) / sum(weight)"
_TIER_AGGREGATES = (
    "sum(weight) AS listing_count",
    f"min({PRICE}) AS min_price",
    f"max({PRICE}) AS max_price",
    # Clamp the mean so rounding error cannot shift the centroid of a single-price tier.
    f"least(greatest({_MEAN_LOG_PRICE}, min(log_price)), max(log_price)) AS centre",
)


def find_price_tiers(
    listings: DataFrame, tiers: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Return the listing count, price range and geometric mean price of each non-empty tier.

    Centroids are initialized at evenly spaced exact quantiles, so the result is deterministic;
    Spark ML's k-means does not accept initial centroids. The listings are scanned once. Each
    iteration aggregates the histogram of distinct prices and collects one row per tier.
    """
    price_counts_df = price_histogram(filter_positive_prices(listings), [])
    histogram_df = materialize_compactly(
        price_counts_df.withColumn("log_price", F.log(PRICE))
    )
    probabilities = {f"start_{n}": Fraction(2 * n + 1, 2 * tiers) for n in range(tiers)}
    initial_centroids = (
        exact_quantiles(histogram_df, [], probabilities)
        .select(*map(F.log, probabilities))
        .first()
    )
    centroids = [centroid or 0.0 for centroid in initial_centroids]

    previous_ranges = None
    for _ in range(max_iterations - 1):
        tier_stats = _assign_tiers(histogram_df, centroids).collect()
        ranges = {row.tier: (row.min_price, row.max_price) for row in tier_stats}
        if ranges == previous_ranges:
            break
        previous_ranges = ranges
        for row in tier_stats:
            centroids[row.tier - 1] = row.centre
    return (
        _assign_tiers(histogram_df, centroids)
        .withColumn("centre_price", F.exp("centre"))
        .drop("centre")
    )


def _assign_tiers(histogram_df: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Assign prices to the nearest centroid and aggregate per tier. Ties go to the lower tier."""
    distances = ", ".join(
        f"abs(log_price - ({centroid!r}D)) + {n * _TIE_TOLERANCE!r}D"
        for n, centroid in enumerate(centroids)
    )
    return (
        histogram_df.withColumn("distances", F.expr(f"array({distances})"))
        .groupBy(F.expr("int(array_position(distances, array_min(distances))) AS tier"))
        .agg(*map(F.expr, _TIER_AGGREGATES))
    )
