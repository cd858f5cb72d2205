"""Micro-batch sinks. Those that store data are idempotent, so batches can be safely replayed."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from priceloupe.storage import Folder, empty_dataframe
from priceloupe.streaming.runner import Sink
from priceloupe.tables.versioned import KeyedTable, VersionedTable

# Prevents concurrent queries from interleaving their headers and tables.
_PRINT_LOCK = Lock()


def console_sink(max_rows: int | None = None) -> Sink:
    """Return a sink that prints each batch in full, or only its first ``max_rows`` rows."""

    def show_batch(batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            row_count = batch_df.count()
            with _PRINT_LOCK:
                print(f"Batch {label}: {row_count} rows", flush=True)
                batch_df.show(row_count if max_rows is None else max_rows, truncate=60)
        finally:
            batch_df.unpersist()

    return show_batch


def latest_batch_sink(path: str) -> Sink:
    """Return a sink that stores the latest batch of a query in complete output mode.

    Writes are atomic: readers see either the entire new batch or the previous one.
    """
    table = None

    def write_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal table
        table = table or VersionedTable(batch_df.sparkSession, path, batch_df.schema)
        if not table.replace(batch_df, label):
            discard_batch(batch_df)

    return write_batch


def read_latest_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the last batch written by :func:`latest_batch_sink`; empty if there is none yet."""
    return VersionedTable(spark, path, schema).read()


def parquet_sink(path: str) -> Sink:
    """Return a sink that writes one Parquet subdirectory per batch, overwriting it on replay."""
    return lambda batch_df, label: batch_df.write.mode("overwrite").parquet(
        f"{path}/{label}"
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches written to ``path`` by :func:`parquet_sink`."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def upsert_sink(table: KeyedTable) -> Sink:
    """Return a sink that upserts each batch into ``table``, for queries in update output mode."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not table.upsert(batch_df, label):
            discard_batch(batch_df)

    return upsert_batch


def discard_batch(batch_df: DataFrame) -> None:
    """Run a no-op write, since a query only commits its state if the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()
