"""Listing CSV I/O, with one dialect shared by batch reads, streaming reads and writes.

Files are comma-delimited with a header. Quoted fields may span lines and escape quotes by doubling
them. Backslashes are literal. Written data round-trips unchanged, except that empty strings are
read back as null.

External files are read by :mod:`priceloupe.sources.large_files`. Spark's built-in reader loses
records with mixed LF and CRLF line endings, fails on very wide records, and reads each file in a
single task, so it is used only for the library's own output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloupe.functions.csv_text import parse_id
from priceloupe.schema import LISTING_COLUMNS
from priceloupe.session import get_job_settings, overridden
from priceloupe.sources.large_files import list_file_blocks, read_blocks
from priceloupe.storage import Folder, empty_dataframe, require_replaceable

DIALECT = {"header": True, "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads each file in a single task, so cap output files at about 100 MB of listings.
_ROWS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Read the selected listing columns from a CSV file or folder, mapping them by position.

    Records may end in LF or CRLF, and large files are split across tasks. Malformed records are
    kept: missing fields and unparseable ids become null, and extra fields are dropped.
    """
    return parse_listing_blocks(list_file_blocks(spark, path), columns).drop("file")


def parse_listing_blocks(
    blocks: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Parse a batch or stream of file blocks into ``file`` and the selected listing columns."""
    positions = [LISTING_COLUMNS.index(name) for name in columns]
    listings = read_blocks(blocks, positions).toDF("file", *columns)
    return (
        listings.withColumn("id", parse_id(F.col("id")))
        if "id" in columns
        else listings
    )


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header; a blank name becomes ``_c<n>``."""
    columns = spark.read.options(**DIALECT).csv(path).columns
    if not columns:
        return empty_dataframe(spark, StructType())
    return (
        read_blocks(list_file_blocks(spark, path), range(len(columns)))
        .drop("file")
        .toDF(*columns)
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV with headers, readable by :func:`read_csv` and the watched folder."""
    writer = df.write.format("csv").options(**DIALECT, **_PRESERVE_WHITESPACE_OPTIONS)
    return writer.option("maxRecordsPerFile", _ROWS_PER_FILE)


def save_unless_empty(df: DataFrame, folder: str) -> bool:
    """Overwrite the folder with ``df`` as CSV and return whether anything was written.

    An empty DataFrame leaves the folder untouched, so empty input cannot erase an existing report.
    ``df`` is evaluated twice, so it should be materialized or cached.
    """
    if df.isEmpty():
        return False
    require_replaceable(df.sparkSession, folder, "part-*.csv")
    csv_writer(df).mode("overwrite").save(folder)
    return True


def read_saved_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`csv_writer`, or return an empty DataFrame if there is none."""
    if not Folder(spark, folder).names():
        return empty_dataframe(spark, schema)
    # Use a smaller buffer: the default allocates 2 MB for every file, regardless of its size.
    reader = spark.read.options(**DIALECT, multiLine=True, inputBufferSize=32_768)
    with overridden(spark, get_job_settings(spark)):
        return reader.csv(folder, schema=schema)
