"""Conversion between a folder of CSV files and a table with one whole file per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloupe.schema import LISTING_COLUMNS
from priceloupe.sources.csv_files import parse_listing_blocks
from priceloupe.sources.large_files import list_file_blocks
from priceloupe.sources.task_files import make_file_writer


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_id`` (its URI) and ``content``.

    Each file must fit in a single value, so shard any that are not well below 2 GB.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", "value").toDF("file_id", "content")


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``<file_id>.csv``."""
    write_files(files.withColumn("name", F.concat("file_id", F.lit(".csv"))), folder)


def read_unpacked(spark: SparkSession, folder: str) -> DataFrame:
    """Read listings and their ``file_id`` from the files written by :func:`unpack_files`."""
    return with_file_id(parse_listing_blocks(list_file_blocks(spark, folder))).select(
        "file_id", *LISTING_COLUMNS
    )


def with_file_id(records: DataFrame) -> DataFrame:
    """Replace the ``file`` column with the ``file_id`` parsed from the unpacked file's name."""
    file_id = F.substring_index(F.substring_index("file", "/", -1), ".", 1).cast("long")
    return records.withColumn("file_id", file_id).drop("file")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to the file ``name`` in a folder; return the number of files."""
    write_file = make_file_writer(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                write_file(name, [content.as_buffer()])
            yield batch.select(["name"])

    return (
        files.select("name", "content")
        .mapInArrow(write_partition, "name string")
        .count()
    )
