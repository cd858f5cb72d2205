"""Export a dataset's tables as CSV input for the file-based jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from priceloupe.sources.csv_files import csv_writer
from priceloupe.sources.dataset import (
    read_listings,
    read_raw_files,
    repartition_for_parallelism,
)
from priceloupe.sources.raw_files import unpack_files
from priceloupe.storage import WorkFolder


@contextmanager
def catalog_export(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the path of a temporary CSV export of the catalog, valid until the context exits."""
    with WorkFolder(spark, "export") as work_folder:
        csv_writer(
            repartition_for_parallelism(read_listings(spark, data_dir), "id")
        ).save(work_folder / "catalog")
        yield work_folder / "catalog"


@contextmanager
def raw_file_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the path of a temporary folder with the raw files, valid until the context exits."""
    with WorkFolder(spark, "export") as work_folder:
        unpack_files(
            repartition_for_parallelism(read_raw_files(spark, data_dir), "file_id"),
            work_folder.path,
        )
        yield work_folder.path
