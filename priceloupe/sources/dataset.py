"""Readers for the dataset's five Parquet tables, each stored as ``<folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from priceloupe.schema import (
    FEED_SCHEMA,
    FILE_DROP_SCHEMA,
    LISTING_SCHEMA,
    RAW_FILE_SCHEMA,
)
from priceloupe.session import get_parallelism


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog: one row per listing, with a unique id."""
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{data_dir}/listings.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of subsequent listing observations, keyed by source chunk and line number."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/listing_feed.parquet")


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV files, one per row."""
    return spark.read.schema(RAW_FILE_SCHEMA).parquet(
        f"{data_dir}/listing_files.parquet"
    )


def read_misquoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV exports that may have missing or backslash-escaped quotes."""
    return spark.read.schema(RAW_FILE_SCHEMA).parquet(
        f"{data_dir}/misquoted_files.parquet"
    )


def read_file_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of raw files copied to the watched folder, with their paths and timestamps."""
    return spark.read.schema(FILE_DROP_SCHEMA).parquet(f"{data_dir}/file_drops.parquet")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the DataFrame has too few partitions to use the available cores.

    Use before expensive per-row work. Large tables already have enough splits and are not shuffled.
    """
    parallelism = get_parallelism(df.sparkSession)
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )
