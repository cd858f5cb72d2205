"""Spark config helpers. The caller owns the session, so all overrides are temporary."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Estimated cost of opening a file, as the number of bytes parsed in the same time.
FILE_OPEN_COST_BYTES = 64 * 1024

_SKETCHES_PER_TASK = 16


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_job_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for listing data, omitting any already set on the session."""
    settings = {
        # By default, parallel file listing launches one task per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            2 * get_parallelism(spark), 16
        ),
        # The default open cost of 4 MB limits each task to 32 files.
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        # Each quantile sketch preallocates 0.5 MB, and Spark holds 128 per task by default.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _SKETCHES_PER_TASK,
    }
    return {
        key: str(value)
        for key, value in settings.items()
        if not spark.conf.get(key, None)
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
