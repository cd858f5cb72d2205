"""Streaming file sources. Each path is read only once, even if it is later overwritten.

Producers must write each file under a name starting with ``_`` or ``.``, or outside the folder, and
rename it when complete. Spark's own writers do this, so their output can be watched directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from priceloupe.schema import FEED_SCHEMA, LISTING_COLUMNS
from priceloupe.sources.csv_files import parse_listing_blocks
from priceloupe.sources.large_files import list_files, whole_file_blocks

# By default, Spark expires seen paths after a week and skips files a week older than the newest.
_MAX_FILE_AGE = "36500d"

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def watch_listing_csv(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Stream the selected listing columns from the CSV files in a folder and its subfolders."""
    files = watch_files(spark, folder, files_per_batch)
    return parse_listing_blocks(whole_file_blocks(files), columns).drop("file")


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row of metadata per non-empty file."""
    reader = _create_stream_reader(spark, files_per_batch).schema(_FILE_COLUMNS)
    return list_files(reader.load(folder, "binaryFile"))


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed rows, including chunk IDs and timestamps, from the Parquet files in a folder."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(folder)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
