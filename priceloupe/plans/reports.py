"""Price statistics per brand and the CSV reports generated from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from priceloupe.jobs.reports import read_report, run_reports
from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.reports import (
    DEVIATION_REPORT,
    MEAN_REPORT,
    MEDIAN_REPORT,
    RANGE_REPORT,
    Report,
)
from priceloupe.operators.statistics import price_statistics
from priceloupe.plans.exports import catalog_export, raw_file_folder
from priceloupe.sources.dataset import read_listings
from priceloupe.storage import create_session_folder

logger = logging.getLogger(__name__)


def brand_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and all five price statistics per brand in a single scan."""
    return price_statistics(clean_listings(read_listings(spark, data_dir)))


def overall_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of all stated prices."""
    listings = clean_listings(read_listings(spark, data_dir))
    return price_statistics(listings, keys=[], names=["priced_count", "mean_price"])


def overall_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and approximate median of all stated prices."""
    listings = clean_listings(read_listings(spark, data_dir))
    return price_statistics(listings, keys=[], names=["priced_count", "median_price"])


def max_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price per brand: 0 if all are on request, null if none is parseable."""
    return price_statistics(
        clean_listings(read_listings(spark, data_dir)), names=["max_price"]
    )


def min_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum stated price per brand, omitting brands without one."""
    listings = clean_listings(read_listings(spark, data_dir))
    return price_statistics(listings, names=["min_price"]).dropna(subset="min_price")


def mean_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean prices per brand from a CSV export; return numeric and formatted values."""
    return _run_report_with_saved_text(spark, data_dir, MEAN_REPORT, "mean_text")


def median_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write median prices per brand from a CSV export; return numeric and formatted values."""
    return _run_report_with_saved_text(spark, data_dir, MEDIAN_REPORT, "median_text")


def price_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price stddev per brand from a CSV export; return numeric and formatted values."""
    return _run_report_with_saved_text(spark, data_dir, DEVIATION_REPORT, "stddev_text")


def price_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the maximum and minimum price per brand from a CSV export and read them back."""
    _, saved_df = _run_report(spark, data_dir, RANGE_REPORT)
    return saved_df.toDF("brand", *RANGE_REPORT.headers)


def raw_files_to_brand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports from raw files, log overall statistics and return per-brand ones."""
    with raw_file_folder(spark, data_dir) as input_path:
        run = run_reports(
            spark, input_path, create_session_folder(spark, "reports").path
        )
    logger.info("All brands: %s", run.describe())
    return run.by_brand.drop("priced_count")


def _run_report(
    spark: SparkSession, data_dir: str, report: Report
) -> tuple[DataFrame, DataFrame]:
    """Run one report on the catalog and return its unrounded statistics and saved output."""
    output_path = create_session_folder(spark, "reports").path
    with catalog_export(spark, data_dir) as export_path:
        run = run_reports(spark, export_path, output_path, [report])
    return run.by_brand.select("brand", *report.headers), read_report(
        spark, output_path, report
    )


def _run_report_with_saved_text(
    spark: SparkSession, data_dir: str, report: Report, text: str
) -> DataFrame:
    stats_df, saved_df = _run_report(spark, data_dir, report)
    return stats_df.join(saved_df.toDF("brand", text), "brand")
