"""Batch and streaming jobs for the brand reports: mean, median, standard deviation and range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.reports import ALL_REPORTS, Report, label_statistics
from priceloupe.operators.sketches import evaluated
from priceloupe.operators.statistics import price_statistics
from priceloupe.operators.summaries import (
    merge_summaries,
    summarize,
    summarize_with_sketch,
    summary_statistics,
)
from priceloupe.schema import OFFER_COLUMNS
from priceloupe.sources.csv_files import read_csv, read_saved_csv, save_unless_empty
from priceloupe.sources.watched_folder import watch_listing_csv
from priceloupe.storage import WorkFolder, materialize_compactly
from priceloupe.streaming.runner import StreamSettings, start_query


@dataclass(frozen=True)
class ReportRun:
    """The unrounded statistics used to build the saved reports.

    Attributes:
        by_brand: One row per brand.
        overall: The same measures over all brands, in one row unless the input was empty.
    """

    by_brand: DataFrame
    overall: DataFrame

    def describe(self) -> str:
        """Format the overall statistics as one line for log or console output."""
        overall_row = label_statistics(self.overall).first()
        if overall_row is None:
            return "no listings"
        return "; ".join(
            f"{name}: {value}" for name, value in overall_row.asDict().items()
        )


def run_reports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    reports: Sequence[Report] = ALL_REPORTS,
) -> ReportRun:
    """Read listing CSV files, including malformed records, and write each report to its subfolder.

    The input is parsed and aggregated once. Overall statistics are rolled up from brand summaries.
    """
    listings_df = clean_listings(read_csv(spark, input_path, OFFER_COLUMNS))
    measures = _required_measures(reports)
    summarizer = summarize_with_sketch if "median_price" in measures else summarize
    brand_summary_df = evaluated(summarizer(listings_df, ["brand"]))
    overall_summary_df = merge_summaries(brand_summary_df, []).filter("row_count > 0")
    report_run = ReportRun(
        by_brand=summary_statistics(brand_summary_df, ["brand"], names=measures),
        overall=summary_statistics(overall_summary_df, [], names=measures),
    )
    save_reports(report_run.by_brand, output_folder, reports)
    return report_run


def start_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: StreamSettings,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream CSV files from a folder and overwrite the four reports after each micro-batch."""
    offers_df = watch_listing_csv(spark, input_folder, files_per_batch, OFFER_COLUMNS)
    brand_stats_df = price_statistics(
        clean_listings(offers_df), names=_required_measures(ALL_REPORTS)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with WorkFolder(spark, "figures") as work_folder:
            save_reports(materialize_compactly(batch_df, work_folder), output_folder)

    return start_query(brand_stats_df, "reports", "complete", write_batch, settings)


def save_reports(
    brand_stats_df: DataFrame,
    output_folder: str,
    reports: Sequence[Report] = ALL_REPORTS,
) -> None:
    """Overwrite the reports from already materialized brand statistics, skipping empty reports."""
    for report in reports:
        save_unless_empty(
            report.lay_out(brand_stats_df), f"{output_folder}/{report.folder}"
        )


def read_report(spark: SparkSession, output_folder: str, report: Report) -> DataFrame:
    """Read a saved report with its schema. Return an empty DataFrame if it was never written."""
    return read_saved_csv(spark, f"{output_folder}/{report.folder}", report.schema)


def _required_measures(reports: Sequence[Report]) -> list[str]:
    return [
        "row_count",
        "priced_count",
        *(name for report in reports for name in report.headers),
    ]
