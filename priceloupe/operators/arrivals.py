"""Filter and audit feed rows and file drops by arrival time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.csv_text import split_records
from priceloupe.functions.numbers import doubling_band
from priceloupe.functions.times import seconds_between
from priceloupe.operators.cleaning import with_price
from priceloupe.schema import PRICE

_SECONDS_PER_HOUR = 3600


def arrived_before(cutoff: date) -> Column:
    """Build an ``arrived_at < cutoff`` predicate that supports pushdown and ignores time zones."""
    return F.col("arrived_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def filter_latest_arrival_day(feed_df: DataFrame) -> DataFrame:
    """Return the rows from the latest arrival day, which may still be incomplete."""
    latest_day = feed_df.agg(F.to_date(F.max("arrived_at"))).first()[0]
    return (
        feed_df if latest_day is None else feed_df.filter(~arrived_before(latest_day))
    )


def compute_control_totals(archive_df: DataFrame) -> DataFrame:
    """Count chunks, rows and listings and sum prices per ``arrival_day`` for source reconciliation."""
    return (
        with_price(archive_df)
        .groupBy("arrival_day")
        .agg(
            F.count_distinct("chunk_id").alias("chunk_count"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("listing_count"),
            F.sum(PRICE).alias("price_sum"),
        )
    )


def profile_lateness(feed_df: DataFrame) -> DataFrame:
    """Count rows by hours from ``seen_at`` to ``arrived_at``, in buckets that double in width.

    ``share_this_late`` covers the bucket and all later ones: it is the fraction of rows a report
    would miss if it waited only ``hours_from`` hours for late data. Rows with a null ``seen_at``
    are excluded, and negative delays count as on time. The timestamp range allows at most 30
    buckets, so the unpartitioned window is cheap.
    """
    delay_hours = (
        seconds_between(F.col("seen_at"), F.col("arrived_at")) / _SECONDS_PER_HOUR
    )
    histogram_df = (
        feed_df.dropna(subset="seen_at")
        .groupBy(doubling_band(delay_hours).alias("hours_from"))
        .agg(F.count("*").alias("row_count"))
    )
    cumulative_count = F.sum("row_count").over(Window.orderBy(F.desc("hours_from")))
    total_count = F.sum("row_count").over(Window.partitionBy())
    return histogram_df.withColumn("share_this_late", cumulative_count / total_count)


def get_earliest_drops(
    drops_df: DataFrame, keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Return the earliest file drop per key, breaking ties by lowest ``file_id``.

    With the default key, ``path``, this is the drop that a file stream reads.
    """
    first_dropped_at = F.min("dropped_at").alias("dropped_at")
    first_file_id = F.min_by("file_id", F.struct("dropped_at", "file_id"))
    return drops_df.groupBy(*keys).agg(first_file_id.alias("file_id"), first_dropped_at)


def audit_drops(drops_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Report each raw file's record count, distinct path count, stream read count and outcome.

    A file stream tracks paths, not contents. A file is ``read_once`` if it arrived first on one
    path, ``read_repeatedly`` if it did on several, and ``lost`` if all its paths were already used.
    Files with no drops are ``never_dropped``.
    """
    path_counts_df = drops_df.groupBy("file_id").agg(
        F.count_distinct("path").alias("path_count")
    )
    read_counts_df = (
        get_earliest_drops(drops_df)
        .groupBy("file_id")
        .agg(F.count("*").alias("times_read"))
    )
    data_record_count = F.greatest(
        F.size(split_records(F.col("content"))) - 1, F.lit(0)
    )
    outcome = (
        F.when(F.col("path_count") == 0, "never_dropped")
        .when(F.col("times_read") == 0, "lost")
        .when(F.col("times_read") == 1, "read_once")
        .otherwise("read_repeatedly")
    )
    return (
        files_df.select("file_id", data_record_count.cast("long").alias("record_count"))
        .join(path_counts_df, "file_id", "left")
        .join(read_counts_df, "file_id", "left")
        .fillna(0, ["path_count", "times_read"])
        .withColumn("outcome", outcome)
    )
