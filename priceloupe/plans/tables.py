"""Publishing, archiving and updating stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from priceloupe.jobs.intake import publish_catalog
from priceloupe.operators.arrivals import (
    arrived_before,
    compute_control_totals,
    filter_latest_arrival_day,
)
from priceloupe.operators.cleaning import clean_listings
from priceloupe.plans.exports import catalog_export
from priceloupe.sources.dataset import read_feed, read_listings
from priceloupe.storage import create_session_folder
from priceloupe.tables.archive import read_daily_archive, write_daily_archive
from priceloupe.tables.catalog import StoredCatalog, read_clean_catalog
from priceloupe.tables.summary import SummaryTable

# Default arrival timestamp at which the feed is split into two loads or two runs.
FEED_CUTOVER = datetime(2024, 3, 18)


def publish_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV export of the catalog as a cleaned table and read it back."""
    table_path = create_session_folder(spark, "published") / "catalog"
    with catalog_export(spark, data_dir) as export_path:
        publish_catalog(spark, export_path, table_path)
    return read_clean_catalog(spark, table_path)


def compact_feed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by arrival day, rewrite the latest partition and return control totals."""
    archive_path = create_session_folder(spark, "archive").path
    feed = read_feed(spark, data_dir)
    write_daily_archive(feed, archive_path)
    write_daily_archive(filter_latest_arrival_day(feed), archive_path)
    return compute_control_totals(read_daily_archive(spark, archive_path))


def merge_feed_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, upsert each listing's latest observation and report the changes."""
    catalog = StoredCatalog(spark, create_session_folder(spark, "catalog").path)
    catalog.load(read_listings(spark, data_dir), "listings")
    catalog.merge(read_feed(spark, data_dir), "feed")
    return catalog.read()


def refresh_statistics_incrementally(
    spark: SparkSession, data_dir: str, cutover: datetime = FEED_CUTOVER
) -> DataFrame:
    """Incrementally update stored brand statistics from the catalog and two feed loads."""
    feed = read_feed(spark, data_dir)
    loads = {
        "listings": read_listings(spark, data_dir),
        "feed before cutover": feed.filter(arrived_before(cutover)),
        "feed from cutover": feed.filter(~arrived_before(cutover)),
    }
    summary = SummaryTable(spark, create_session_folder(spark, "summary").path)
    for label, load_df in loads.items():
        summary.add(clean_listings(load_df), label)
    return summary.statistics()
