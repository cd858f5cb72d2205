"""End-to-end ingestion: validate dropped CSV files and upsert valid records into a catalog."""

import logging
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from priceloupe.functions.csv_text import split_fields
from priceloupe.operators.latest import get_latest_per_key
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.validation import (
    listing_columns,
    schema_error,
    parse_valid_id,
)
from priceloupe.schema import LISTING_SCHEMA
from priceloupe.sources.large_files import (
    split_into_blocks,
    rebalance_files,
    read_records,
)
from priceloupe.sources.watched_folder import watch_files
from priceloupe.storage import WorkFolder, materialize
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.streaming.sinks import parquet_sink
from priceloupe.tables.versioned import KeyedTable

logger = logging.getLogger(__name__)

# Provenance columns, in the sort order used to determine the latest record.
_PROVENANCE_SCHEMA = (
    "dropped_at timestamp_ntz, file_id long, path string, position long"
)


class BatchReport(NamedTuple):
    """File and record counts for a micro-batch. Excludes zero-byte files, which Spark skips."""

    label: str
    files: int
    sound_records: int
    unsound_records: int


class FileDropCatalog:
    """A persistent catalog that tracks the source file of each listing.

    Each ID keeps the last record of its latest file drop, regardless of which batch reads it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._origin = StructType.fromDDL(_PROVENANCE_SCHEMA)
        self._schema = StructType([*LISTING_SCHEMA, *self._origin])
        self._table = KeyedTable(spark, path, self._schema, ["id"], self._origin.names)
        # Spark lists the whole folder just to define a stream, so cache the stream for restarts.
        self._files_in = cache(partial(watch_files, spark))

    def start_from(self, listings: DataFrame) -> bool:
        """Seed the catalog, or return False if it was already seeded.

        The listings must have unique IDs. Records from any file drop take precedence over them.
        """
        return self._table.upsert(listings.to(self._schema), "start")

    def read(self) -> DataFrame:
        """Return all listings, with ``file_id``, ``dropped_at`` and ``path`` for ingested ones."""
        return self._table.read().select(
            *LISTING_SCHEMA.names, "file_id", "dropped_at", "path"
        )

    def watch(
        self,
        folder: str,
        quarantine: str,
        settings: StreamSettings,
        drop_log: Lookup | None = None,
        files_per_batch: int | None = None,
        report: Callable[[BatchReport], None] = logger.info,
    ) -> StreamingQuery:
        """Start ingesting each path in a folder once, writing invalid records to ``quarantine``.

        ``drop_log`` maps each file ``name`` to its ``path``, ``file_id`` and ``dropped_at``.
        Without it, ``file_id`` is null and ``dropped_at`` is the file's modification time.
        """
        quarantine_sink = parquet_sink(quarantine)

        def ingest_batch(batch: DataFrame, label: str) -> None:
            with WorkFolder(self._spark, "intake") as work_dir:
                files = rebalance_files(batch, work_dir)
                provenance = Lookup(
                    _resolve_provenance(files, drop_log, work_dir), ["file"], work_dir
                )
                records = provenance.join(read_records(split_into_blocks(files))).drop(
                    "file"
                )
                # Raw records are cheaper to store and sort than parsed fields.
                records = materialize(
                    records.withColumn("id", parse_valid_id(F.col("record"))), work_dir
                )

                invalid_df = self._with_fields(records.filter(F.col("id").isNull()))
                reason = schema_error(F.col("fields")).alias("reason")
                quarantine_sink(
                    invalid_df.select(*self._origin.names, reason, "fields"), label
                )
                latest_df = get_latest_per_key(
                    records.dropna(subset="id"), ["id"], self._origin.names
                )
                columns = *listing_columns(F.col("fields")), *self._origin.names
                self._table.upsert(self._with_fields(latest_df).select(*columns), label)
                total, num_valid = records.agg(F.count("*"), F.count("id")).first()
                report(
                    BatchReport(
                        label, provenance.table.count(), num_valid, total - num_valid
                    )
                )

        files = self._files_in(folder, files_per_batch)
        return start_query(files, "intake", "append", ingest_batch, settings)

    def _with_fields(self, records: DataFrame) -> DataFrame:
        return records.select(
            *self._origin.names, split_fields(F.col("record")).alias("fields")
        )


def _resolve_provenance(
    files: DataFrame, drop_log: Lookup | None, work_dir: WorkFolder
) -> DataFrame:
    modified_at = F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(modified)"
    )
    metadata_df = files.selectExpr(
        "file", "path AS address", "modificationTime AS modified"
    )
    if drop_log is None:
        fallback_df = metadata_df.select(
            "file", "address", F.lit(None).cast("long"), modified_at
        )
        return fallback_df.toDF("file", "path", "file_id", "dropped_at")
    named_files = metadata_df.withColumn("name", F.substring_index("address", "/", -1))
    joined_df = drop_log.narrowed_to(named_files, work_dir).join(named_files, "left")
    dropped_at = F.coalesce("dropped_at", modified_at).alias("dropped_at")
    return joined_df.select(
        "file", F.coalesce("path", "address").alias("path"), "file_id", dropped_at
    )
