"""Queries that read raw files and clean listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.functions.attributes import production_year, size_mm
from priceloupe.jobs.intake import load_with_quarantine
from priceloupe.operators.cleaning import (
    clean_listings,
    fill_null_text,
    filter_priced,
    with_price,
)
from priceloupe.operators.repair import repair_files, repair_records
from priceloupe.operators.titles import recover_from_titles
from priceloupe.operators.validation import inspect_records
from priceloupe.schema import LISTING_COLUMNS, PRICE
from priceloupe.sources.dataset import (
    read_feed,
    read_listings,
    read_misquoted_files,
    read_raw_files,
    repartition_for_parallelism,
)
from priceloupe.sources.raw_files import read_unpacked, unpack_files
from priceloupe.storage import create_session_folder


def scan_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files with the fixed schema, including malformed records."""
    raw_dir = create_session_folder(spark, "raw").path
    unpack_files(_load_raw_files(spark, data_dir), raw_dir)
    return read_unpacked(spark, raw_dir)


def quarantine_bad_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the raw files and return the quarantined ones."""
    output = create_session_folder(spark, "intake")
    load_with_quarantine(
        _load_raw_files(spark, data_dir), output / "sound", output / "quarantine"
    )
    return spark.read.parquet(output / "quarantine").drop("fields")


def salvage_broken_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with shifted columns realigned and the applied repairs listed."""
    return repair_records(inspect_records(_load_raw_files(spark, data_dir)))


def salvage_misquoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and repair the misquoted files, detecting each file's quote escape style."""
    return repair_files(
        repartition_for_parallelism(read_misquoted_files(spark, data_dir), "file_id")
    )


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null text values in the feed's listings with ``N/A``."""
    feed = read_feed(spark, data_dir)
    return fill_null_text(feed.select("chunk_id", "line_no", *LISTING_COLUMNS))


def parse_price_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw and parsed price, treating a missing price as zero."""
    return with_price(read_listings(spark, data_dir), missing=0).select(
        "id", "price", PRICE
    )


def keep_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings that have a price."""
    return filter_priced(clean_listings(read_listings(spark, data_dir)))


def parse_year_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's production year and case size into numeric columns."""
    return read_listings(spark, data_dir).select(
        "id",
        production_year(F.col("yop")).alias("production_year"),
        size_mm(F.col("size")).alias("size_mm"),
    )


def recover_model_and_ref_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's model and reference, filling missing values from its title."""
    return recover_from_titles(read_listings(spark, data_dir))


def _load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_raw_files(spark, data_dir), "file_id")
