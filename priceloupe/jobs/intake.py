"""Ingest CSV files into tables, with cleaning, quarantine or repair of invalid records."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.repair import repair_files
from priceloupe.operators.validation import (
    get_invalid_records,
    inspect_records,
    get_valid_listings,
)
from priceloupe.sources.csv_files import read_csv
from priceloupe.storage import replace_table
from priceloupe.tables.catalog import write_clean_catalog


def publish_catalog(spark: SparkSession, input_path: str, table_path: str) -> None:
    """Overwrite the table with a cleaned, typed CSV export, optimized for reads by brand."""
    write_clean_catalog(clean_listings(read_csv(spark, input_path)), table_path)


def load_with_quarantine(
    files_df: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Overwrite two Parquet tables with the valid and invalid records of whole CSV files.

    Every non-header record is written to exactly one table. The files are parsed once.
    """
    records_df = (
        inspect_records(files_df).drop("record").persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        replace_table(get_valid_listings(records_df), table_path)
        replace_table(
            get_invalid_records(records_df).hint("rebalance"), quarantine_path
        )
    finally:
        records_df.unpersist()


def load_with_repairs(files_df: DataFrame, table_path: str) -> None:
    """Overwrite a Parquet table with all records of whole CSV files, realigning shifted columns."""
    replace_table(repair_files(files_df), table_path)
