"""Feed archive that compacts many small chunks into a few large files per arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from priceloupe.schema import FEED_SCHEMA

_ARCHIVE_SCHEMA = StructType([*FEED_SCHEMA, StructField("arrival_day", DateType())])


def write_daily_archive(feed: DataFrame, path: str) -> None:
    """Archive feed rows by arrival day, overwriting only the partitions present in ``feed``.

    Rebalancing coalesces a small partition into one file and splits a large one into files of
    similar size.
    """
    (
        feed.withColumn("arrival_day", F.to_date("arrived_at"))
        .hint("rebalance", "arrival_day")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy="arrival_day")
    )


def read_daily_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived feed rows. Filter on ``arrival_day`` for partition pruning."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)
