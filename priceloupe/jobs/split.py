"""Randomly split a catalog export into CSV files for use as price monitor input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from priceloupe.operators.chunking import (
    ROWS_PER_CHUNK,
    chunk_number,
    assign_round_robin_groups,
)
from priceloupe.operators.shuffling import DEFAULT_SEED, rank_by_permutation
from priceloupe.schema import LISTING_COLUMNS, LISTING_SCHEMA
from priceloupe.sources.csv_files import (
    csv_writer,
    parse_listing_blocks,
    read_csv,
    read_saved_csv,
)
from priceloupe.sources.large_files import list_file_blocks
from priceloupe.storage import WorkFolder, require_replaceable

_CHUNK_SCHEMA = StructType([*LISTING_SCHEMA, StructField("chunk_no", LongType())])


def split_catalog(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    seed: int = DEFAULT_SEED,
) -> int:
    """Overwrite ``output_folder`` with one CSV file per chunk and return the number of chunks.

    Every record goes to exactly one chunk, written with a header under ``chunk_no=<n>/``. The CSV
    is parsed once and shuffled once. Ids may be missing or duplicated, so records are identified
    by their position in a materialized copy, which is stable across task retries.
    """
    chunk_no = chunk_number(rows_per_chunk)
    require_replaceable(spark, output_folder, "chunk_no=*")
    with WorkFolder(spark, "split") as work_folder:
        ranked_df, row_count = rank_by_permutation(
            read_csv(spark, input_path), seed, work_folder
        )
        _write_partitioned_csv(
            ranked_df.select("*", chunk_no), "chunk_no", output_folder, rows_per_chunk
        )
    return -(-row_count // rows_per_chunk)


def rebalance_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    max_rows_per_file: int = ROWS_PER_CHUNK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly redistribute records into CSV files whose row counts differ by at most one.

    Overwrites ``output_folder`` with one file per ``group_no=<n>/`` partition. Returns the records
    with their source ``file``, ``shuffle_rank`` and ``group_no``.
    """
    require_replaceable(spark, output_folder, "group_no=*")
    rebalanced_df = assign_round_robin_groups(
        parse_listing_blocks(list_file_blocks(spark, input_path)),
        max_rows_per_file,
        seed,
    )
    _write_partitioned_csv(rebalanced_df, "group_no", output_folder, max_rows_per_file)
    return rebalanced_df


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read listings from the chunk files, including the ``chunk_no`` partition column."""
    return read_saved_csv(spark, folder, _CHUNK_SCHEMA).select(
        "chunk_no", *LISTING_COLUMNS
    )


def _write_partitioned_csv(
    listings_df: DataFrame, partition_col: str, folder: str, max_rows_per_file: int
) -> None:
    (
        csv_writer(
            listings_df.select(*LISTING_COLUMNS, partition_col).repartition(
                partition_col
            )
        )
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_rows_per_file)
        .save(folder, mode="overwrite", partitionBy=partition_col)
    )
