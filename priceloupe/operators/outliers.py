"""Detect price outliers and compute robust statistics per brand."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.operators.cleaning import fill_blank_text, filter_priced, with_price
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.quantiles import price_histogram
from priceloupe.operators.summaries import summarize_histogram, summary_statistics
from priceloupe.schema import PRICE
from priceloupe.storage import WorkFolder, materialize, materialize_compactly

# Floating-point tolerance, so a price exactly on the threshold is not treated as an outlier.
_TOLERANCE_FACTOR = 1 + 1e-10


def find_extreme_listings(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each brand's ``top_n`` highest- and lowest-priced raw listings.

    Titles are left unchanged and ties are broken by lowest id. For ``top_n`` up to 1,000, Spark
    also applies the limit within each task, so only a few rows per task and brand are shuffled.
    """
    price = F.col(PRICE)
    signed_price = F.when(F.col("side") == "highest", -price).otherwise(price)
    rank_window = Window.partitionBy("brand", "side").orderBy(signed_price, "id")
    return (
        filter_priced(with_price(fill_blank_text(listings, ["brand"])))
        .withColumn("side", F.explode(F.lit(["highest", "lowest"])))
        .select(
            "brand",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "id",
            "name",
            PRICE,
        )
        .filter(F.col("place") <= top_n)
    )


def flag_outliers(listings: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return priced listings whose absolute z-score within their brand exceeds ``z_threshold``."""
    priced_df = filter_priced(listings).select("id", "brand", PRICE)
    brand_stats_df = priced_df.groupBy("brand").agg(
        F.avg(PRICE).alias("brand_mean"),
        F.when(F.min(PRICE) < F.max(PRICE), F.stddev_samp(PRICE)).alias("brand_stddev"),
    )
    z_score = F.try_divide(F.col(PRICE) - F.col("brand_mean"), F.col("brand_stddev"))
    return (
        Lookup(brand_stats_df, ["brand"])
        .join(priced_df)
        .select(
            "id", "brand", PRICE, "brand_mean", "brand_stddev", z_score.alias("z_score")
        )
        .filter(F.abs("z_score") > z_threshold * _TOLERANCE_FACTOR)
    )


def clipped_statistics(
    listings: DataFrame, z_threshold: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each brand's non-zero prices.

    Each pass removes prices more than ``z_threshold`` standard deviations from the mean of the
    remaining prices, and ``rounds`` counts the passes that removed any. The listings are scanned
    once. The remaining prices always form an interval, so a pass needs only the price histogram
    and one row per brand. A brand is excluded from later passes once it has no outliers.
    """
    max_deviation = z_threshold * _TOLERANCE_FACTOR * F.col("stddev_price")
    price, mean, min_price, max_price = (
        F.col(c) for c in (PRICE, "mean_price", "min_price", "max_price")
    )
    has_outliers = (min_price < max_price) & (
        F.greatest(max_price - mean, mean - min_price) > max_deviation
    )
    is_inlier = price.between(min_price, max_price) & (
        F.abs(price - mean) <= max_deviation
    )

    with WorkFolder(listings.sparkSession, "clipping") as work_dir:
        histogram_df = materialize_compactly(
            price_histogram(filter_priced(listings), ["brand"]), work_dir
        )

        def compute_stats(inliers_df: DataFrame) -> Lookup:
            stats_df = summary_statistics(
                summarize_histogram(inliers_df, ["brand"]), ["brand"]
            )
            return Lookup(stats_df, ["brand"], work_dir)

        pass_stats = [compute_stats(histogram_df)]
        while (
            len(pass_stats) <= max_passes
            and not pass_stats[-1].table.filter(has_outliers).isEmpty()
        ):
            inliers_df = (
                pass_stats[-1].join(histogram_df).filter(has_outliers & is_inlier)
            )
            pass_stats.append(compute_stats(inliers_df.select(*histogram_df.columns)))
        return materialize(_select_last_pass([lookup.table for lookup in pass_stats]))


def _select_last_pass(pass_stats: list[DataFrame]) -> DataFrame:
    """Return each brand's statistics from its final clipping pass."""
    numbered_dfs = (
        stats_df.withColumn("pass", F.lit(n)) for n, stats_df in enumerate(pass_stats)
    )
    all_passes_df = reduce(lambda acc, df: acc.union(df), numbered_dfs)
    return all_passes_df.groupBy("brand").agg(
        F.max("pass").alias("rounds"),
        F.min("row_count").alias("kept_count"),
        (F.max("row_count") - F.min("row_count")).alias("removed_count"),
        F.max_by("mean_price", "pass").alias("mean_price"),
        F.max_by("stddev_price", "pass").alias("stddev_price"),
    )
