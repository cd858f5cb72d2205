"""Queries that shuffle, sample and split the catalog."""

from pyspark.sql import DataFrame, SparkSession

from priceloupe.jobs.split import read_chunks, rebalance_files, split_catalog
from priceloupe.operators.chunking import (
    assign_chunks,
    count_chunks,
    assign_round_robin_groups,
    sample_exactly,
)
from priceloupe.plans.exports import catalog_export, raw_file_folder
from priceloupe.schema import LISTING_COLUMNS
from priceloupe.sources.dataset import read_listings
from priceloupe.sources.raw_files import with_file_id
from priceloupe.storage import create_session_folder


def count_rows_and_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and the 5,000-row chunks needed to hold them."""
    return count_chunks(read_listings(spark, data_dir))


def shuffle_and_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the catalog and assign rows round-robin to evenly sized groups of at most 5,000."""
    groups = assign_round_robin_groups(read_listings(spark, data_dir))
    return groups.select("shuffle_rank", "group_no", *LISTING_COLUMNS)


def reshuffle_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the uneven raw files into evenly sized ones and return each record's assignment."""
    with raw_file_folder(spark, data_dir) as raw_dir:
        rebalanced_df = rebalance_files(
            spark, raw_dir, create_session_folder(spark, "rebalanced") / "groups"
        )
    return with_file_id(rebalanced_df).select(
        "shuffle_rank", "group_no", "file_id", *LISTING_COLUMNS
    )


def repeatable_chunk_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a position and chunk that are deterministic across clusters."""
    return assign_chunks(read_listings(spark, data_dir).select("id"))


def random_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform random sample of exactly 5,000 listings."""
    return sample_exactly(read_listings(spark, data_dir))


def split_catalog_into_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a CSV export of the catalog into chunk files, and read those back."""
    chunks_dir = create_session_folder(spark, "split") / "chunks"
    with catalog_export(spark, data_dir) as export_dir:
        split_catalog(spark, export_dir, chunks_dir)
    return read_chunks(spark, chunks_dir)
