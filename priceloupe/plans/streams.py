"""Streaming queries that replay the full feed and return their final results."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.jobs.monitor import split_and_stream, start_monitor
from priceloupe.jobs.reports import read_report, start_reports
from priceloupe.operators.arrivals import arrived_before, get_earliest_drops
from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.reports import (
    DEVIATION_REPORT,
    LABELS,
    MEAN_REPORT,
    MEDIAN_REPORT,
    RANGE_REPORT,
)
from priceloupe.operators.rules import EXACT_STATISTICS
from priceloupe.plans.exports import catalog_export
from priceloupe.plans.tables import FEED_CUTOVER
from priceloupe.schema import CLEAN_LISTING_SCHEMA, OFFER_COLUMNS
from priceloupe.sources.dataset import (
    read_feed,
    read_file_drops,
    read_listings,
    read_raw_files,
)
from priceloupe.sources.watched_folder import watch_feed, watch_listing_csv
from priceloupe.storage import materialize, create_session_folder
from priceloupe.streaming.alerts import PriceAlerts
from priceloupe.streaming.appraisals import Appraisals, train_appraiser
from priceloupe.streaming.current import CurrentPrices, LatestListings
from priceloupe.streaming.intake import FileDropCatalog
from priceloupe.streaming.repeats import SightingStatistics
from priceloupe.streaming.replay import Replay, replayed_name
from priceloupe.streaming.runner import start_query
from priceloupe.streaming.running import brand_board, read_board, running_statistics
from priceloupe.streaming.sinks import (
    parquet_sink,
    latest_batch_sink,
    read_batches,
    read_latest_batch,
)
from priceloupe.streaming.spells import TimeOnMarket
from priceloupe.streaming.views import (
    DailyPrices,
    DistinctListings,
    FeedView,
    ReferencePrices,
)

logger = logging.getLogger(__name__)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming listing and add its numeric price."""
    output_path = _create_output_path(spark)
    with Replay(spark) as replay:
        replay.record_csv(read_feed(spark, data_dir))
        clean_df = clean_listings(watch_listing_csv(spark, replay.inbox))
        replay.play(
            start_query(
                clean_df,
                "listings",
                "append",
                parquet_sink(output_path),
                replay.settings,
            )
        )
    return read_batches(spark, output_path, clean_df.schema)


def stream_mean_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean price per brand, treating on-request prices as zero."""
    return _stream_statistic(spark, data_dir, "mean_price", "mean_text")


def stream_median_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running approximate median per brand, treating on-request prices as zero."""
    return _stream_statistic(spark, data_dir, "median_price", "median_text")


def stream_deviation_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running standard deviation of prices per brand."""
    return _stream_statistic(spark, data_dir, "stddev_price", "stddev_text")


def stream_max_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum price per brand."""
    return _stream_statistic(spark, data_dir, "max_price", "max_text")


def stream_min_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running minimum stated price per brand, omitting brands without one."""
    return _stream_statistic(spark, data_dir, "min_price", "min_text", priced_only=True)


def stream_price_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor: clean listings and compute the five running statistics per brand."""
    stats_path = _create_output_path(spark)
    with Replay(spark) as replay:
        replay.record_csv(read_feed(spark, data_dir))
        sinks = parquet_sink(_create_output_path(spark)), latest_batch_sink(stats_path)
        replay.play(
            *start_monitor(
                spark, replay.inbox, *sinks, replay.settings, keep_numbers=True
            )
        )
    return _read_board_metrics(spark, stats_path)


def split_then_stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog into chunk files and stream them to compute the five brand statistics."""
    stats_path = _create_output_path(spark)
    chunks_path = _create_output_path(spark)
    with catalog_export(spark, data_dir) as export_path:
        split_and_stream(
            spark,
            export_path,
            chunks_path,
            latest_batch_sink(stats_path),
            keep_numbers=True,
        )
    return _read_board_metrics(spark, stats_path)


def stream_watched_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand statistics over raw files in a watched folder, reading each path once."""
    output_path = _create_output_path(spark)
    sink = latest_batch_sink(output_path)
    with Replay(spark) as replay:
        stats_df = running_statistics(_offers(spark, replay)).drop("stddev_price")
        replay.play_drops(
            read_file_drops(spark, data_dir),
            read_raw_files(spark, data_dir),
            lambda settings: start_query(stats_df, "board", "complete", sink, settings),
        )
    return read_latest_batch(spark, output_path, stats_df.schema)


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, cutover: datetime = FEED_CUTOVER
) -> DataFrame:
    """Stop and resume at the cutover; return final brand statistics and row counts at the stop."""
    output_path = _create_output_path(spark)
    sink = latest_batch_sink(output_path)
    feed = read_feed(spark, data_dir)
    with Replay(spark, waves=2) as replay:

        def run_stream(input_df: DataFrame) -> DataFrame:
            replay.record_csv(input_df)
            stats_df = running_statistics(_offers(spark, replay))
            replay.play(
                start_query(stats_df, "board", "complete", sink, replay.settings)
            )
            return read_latest_batch(spark, output_path, stats_df.schema)

        initial_df = run_stream(feed.filter(arrived_before(cutover)))
        cutover_counts = materialize(
            initial_df.select("brand", F.col("row_count").alias("rows_at_stop"))
        )
        final_df = run_stream(feed.filter(~arrived_before(cutover)))
    joined_df = final_df.join(cutover_counts, "brand", "left").fillna(
        {"rows_at_stop": 0}
    )
    return joined_df.select("brand", "rows_at_stop", "row_count", *EXACT_STATISTICS)


def stream_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four CSV reports from the stream and read back their final versions."""
    output_path = _create_output_path(spark)
    with Replay(spark) as replay:
        replay.record_csv(read_feed(spark, data_dir))
        replay.play(start_reports(spark, replay.inbox, output_path, replay.settings))
    means = read_report(spark, output_path, MEAN_REPORT).toDF("brand", "mean_text")
    medians = read_report(spark, output_path, MEDIAN_REPORT).toDF(
        "brand", "median_text"
    )
    stddevs = read_report(spark, output_path, DEVIATION_REPORT).toDF(
        "brand", "stddev_text"
    )
    ranges = read_report(spark, output_path, RANGE_REPORT).toDF(
        "brand", *RANGE_REPORT.headers
    )
    formatted_df = means.join(medians, "brand").join(stddevs, "brand", "right")
    return formatted_df.join(ranges, "brand", "left")


def stream_statistics_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running brand statistics, deduplicating redelivered observations."""
    return _backfill(
        spark, data_dir, SightingStatistics(spark, _create_output_path(spark))
    )


def stream_upsert_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest cleaned version of each listing from the stream into a table."""
    latest_df = _backfill(
        spark, data_dir, LatestListings(spark, _create_output_path(spark))
    )
    return latest_df.select(*CLEAN_LISTING_SCHEMA.names, "seen_at")


def stream_current_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running brand statistics from only the latest observation of each listing."""
    return _backfill(spark, data_dir, CurrentPrices(spark, _create_output_path(spark)))


def stream_daily_brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per brand and event date, updating them as late data arrives."""
    return _backfill(spark, data_dir, DailyPrices(spark, _create_output_path(spark)))


def stream_reference_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics per brand and reference, emitting only updated keys per batch."""
    return _backfill(
        spark, data_dir, ReferencePrices(spark, _create_output_path(spark))
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming listings priced outside the catalog's range for their reference."""
    alerts = PriceAlerts(
        spark, _create_output_path(spark), read_listings(spark, data_dir)
    )
    return _backfill(spark, data_dir, alerts)


def stream_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's periods on the market and its status: active, gone or relisted."""
    return _backfill(spark, data_dir, TimeOnMarket(spark, _create_output_path(spark)))


def stream_appraise_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price model on the catalog, score the feed and log error metrics."""
    model_path = _create_output_path(spark)
    train_appraiser(read_listings(spark, data_dir), model_path)
    appraisals = Appraisals(spark, _create_output_path(spark), model_path)
    scored_df = _backfill(spark, data_dir, appraisals)
    logger.info("Appraisals of new listings: %s", appraisals.errors().first().asDict())
    return scored_df.drop("baseline_price")


def stream_drops_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid records from all file drops into the catalog, with source file lineage."""
    catalog = FileDropCatalog(spark, _create_output_path(spark))
    quarantine_path = _create_output_path(spark)
    catalog.start_from(read_listings(spark, data_dir))
    file_drops = read_file_drops(spark, data_dir)
    drop_lookup = Lookup(
        get_earliest_drops(file_drops).select("*", replayed_name()), ["name"]
    )
    with Replay(spark) as replay:
        replay.play_drops(
            file_drops,
            read_raw_files(spark, data_dir),
            lambda settings: catalog.watch(
                replay.inbox, quarantine_path, settings, drop_lookup
            ),
        )
    return catalog.read().drop("path")


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running approximate distinct counts of listings and references per brand."""
    return _backfill(
        spark, data_dir, DistinctListings(spark, _create_output_path(spark))
    )


def _create_output_path(spark: SparkSession) -> str:
    return create_session_folder(spark, "stream-output").path


def _backfill(spark: SparkSession, data_dir: str, view: FeedView) -> DataFrame:
    with Replay(spark) as replay:
        replay.record_parquet(read_feed(spark, data_dir), view.columns)
        replay.play(view.follow(watch_feed(spark, replay.inbox), replay.settings))
    return view.read()


def _stream_statistic(
    spark: SparkSession, data_dir: str, name: str, text: str, priced_only: bool = False
) -> DataFrame:
    output_path = _create_output_path(spark)
    with Replay(spark) as replay:
        replay.record_csv(read_feed(spark, data_dir))
        stats_df = brand_board(_offers(spark, replay), [name], keep_numbers=True)
        stats_df = stats_df.dropna(subset=name) if priced_only else stats_df
        replay.play(
            start_query(
                stats_df,
                "board",
                "complete",
                latest_batch_sink(output_path),
                replay.settings,
            )
        )
    return read_latest_batch(spark, output_path, stats_df.schema).withColumnRenamed(
        LABELS[name], text
    )


def _read_board_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_board(spark, folder).drop(*LABELS.values())


def _offers(spark: SparkSession, replay: Replay) -> DataFrame:
    return watch_listing_csv(spark, replay.inbox, columns=OFFER_COLUMNS)
