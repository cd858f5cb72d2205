"""Derive price history and cumulative statistics from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.times import epoch_seconds
from priceloupe.operators.cleaning import filter_on_price, filter_positive_prices
from priceloupe.operators.latest import (
    SIGHTING_ORDER,
    get_latest_per_key,
    get_latest_sightings,
)
from priceloupe.operators.rules import RUNNING_RULES
from priceloupe.operators.summaries import (
    accumulate_summaries,
    summarize,
    summary_statistics,
)
from priceloupe.schema import PRICE

# Each listing's sightings are sorted within ten-minute slices (about 53,000 slices per year).
_SLICE_SECONDS = 600

_PERIOD_COLUMNS = (
    "id",
    "valid_from",
    "valid_to",
    PRICE,
    "previous_price",
    "sighting_count",
)


def with_seen_day(feed: DataFrame) -> DataFrame:
    """Add ``seen_day``, the date of ``seen_at``, falling back to ``arrived_at`` when null."""
    return feed.withColumn("seen_day", F.to_date(F.coalesce("seen_at", "arrived_at")))


def statistics_by_arrival_day(feed: DataFrame) -> DataFrame:
    """Compute a cleaned feed's running brand statistics as of the end of each arrival day.

    Rows are pre-aggregated by brand and day, so only the daily summaries are accumulated.
    """
    keys = ["brand", "arrival_day"]
    daily_df = summarize(feed.withColumn("arrival_day", F.to_date("arrived_at")), keys)
    cumulative_df = accumulate_summaries(daily_df, ["brand"], "arrival_day")
    return summary_statistics(cumulative_df, keys, rules=RUNNING_RULES)


def price_periods(feed: DataFrame, slice_seconds: int = _SLICE_SECONDS) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a listing's sightings at the same price.

    Rows with the same id and timestamp are deduplicated, keeping the last by chunk and line. Each
    period ends when the next one starts, and the latest has a null ``valid_to``.

    A promoted listing can dominate the feed, so sorting all its sightings in one task would cause
    skew. Runs are detected within time slices instead. Only each slice's first and last runs,
    which may continue in an adjacent slice, are then merged per listing.
    """
    timestamped_df = feed.filter(F.col("id").isNotNull() & F.col("seen_at").isNotNull())
    valid_df = filter_on_price(timestamped_df, F.col(PRICE).isNotNull())
    sightings_df = get_latest_per_key(
        valid_df.select("id", "seen_at", PRICE, "chunk_id", "line_no"),
        ["id", "seen_at"],
        ["chunk_id", "line_no"],
    )
    runs_df = _runs_within_slices(sightings_df, slice_seconds)
    is_interior = F.col("previous_price").isNotNull() & F.col("valid_to").isNotNull()
    return runs_df.filter(is_interior).union(
        _merge_runs_across_slices(runs_df.filter(~is_interior))
    )


def price_changes(feed: DataFrame) -> DataFrame:
    """Compute the count and average relative size of price cuts and increases per brand.

    Only positive prices are compared, so "on request" periods are ignored. Averages are geometric
    means, and each listing is attributed to the brand of its latest sighting. Changes are
    pre-aggregated per listing so that both sides of the join have one row per id.
    """
    log_ratio = F.log(F.col(PRICE) / F.col("previous_price"))
    listing_changes_df = (
        price_periods(filter_positive_prices(feed))
        .groupBy("id")
        .agg(
            F.count_if(log_ratio < 0).alias("cuts"),
            F.count_if(log_ratio > 0).alias("raises"),
            F.sum(F.when(log_ratio < 0, log_ratio)).alias("down"),
            F.sum(F.when(log_ratio > 0, log_ratio)).alias("up"),
        )
    )
    latest_brands_df = get_latest_sightings(feed.select("id", *SIGHTING_ORDER, "brand"))
    return (
        listing_changes_df.join(latest_brands_df, "id")
        .groupBy("brand")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if(F.col("cuts") + F.col("raises") > 0).alias("repriced_count"),
            F.sum("cuts").alias("cut_count"),
            F.sum("raises").alias("raise_count"),
            (-F.expm1(F.try_divide(F.sum("down"), F.sum("cuts")))).alias("mean_cut"),
            F.expm1(F.try_divide(F.sum("up"), F.sum("raises"))).alias("mean_raise"),
        )
    )


def _runs_within_slices(sightings_df: DataFrame, slice_seconds: int) -> DataFrame:
    """Find constant-price runs per listing and time slice.

    A slice's first run has a null ``previous_price`` and its last has a null ``valid_to``.
    """
    time_slice = F.floor(epoch_seconds(F.col("seen_at")) / slice_seconds)
    slice_window = Window.partitionBy("id", "slice")
    ordered_window = slice_window.orderBy("seen_at")
    numbered_df = sightings_df.withColumn("slice", time_slice).select(
        "id",
        "slice",
        "seen_at",
        PRICE,
        F.lag(PRICE).over(ordered_window).alias("previous_price"),
        F.row_number().over(ordered_window).alias("position"),
        F.count("*").over(slice_window).alias("slice_size"),
    )
    run_starts_df = numbered_df.filter(
        ~F.col(PRICE).eqNullSafe(F.col("previous_price"))
    )
    next_start = F.coalesce(
        F.lead("position").over(ordered_window), F.col("slice_size") + 1
    )
    return run_starts_df.withColumns(
        {
            "valid_from": F.col("seen_at"),
            "valid_to": F.lead("seen_at").over(ordered_window),
            "sighting_count": next_start - F.col("position"),
        }
    ).select(*_PERIOD_COLUMNS)


def _merge_runs_across_slices(boundary_runs_df: DataFrame) -> DataFrame:
    """Fill ``previous_price`` and ``valid_to`` across slices and merge adjacent same-price runs."""
    ordered_window = Window.partitionBy("id").orderBy("valid_from")
    filled_df = boundary_runs_df.withColumns(
        {
            "previous_price": F.coalesce(
                "previous_price", F.lag(PRICE).over(ordered_window)
            ),
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(ordered_window)
            ),
        }
    )
    is_period_start = ~F.col(PRICE).eqNullSafe(F.col("previous_price"))
    return (
        filled_df.withColumn("period", F.count_if(is_period_start).over(ordered_window))
        .groupBy("id", "period", PRICE)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by("previous_price", "valid_from").alias("previous_price"),
            F.sum("sighting_count").alias("sighting_count"),
        )
        .select(*_PERIOD_COLUMNS)
    )
