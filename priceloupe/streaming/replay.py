"""Replay of historical data into a watched folder, to backfill the streaming queries.

Executors stage the data as files in waves, which are groups with roughly equal chunk counts. Each
wave is then renamed into the watched folder, so queries see only complete files, in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceloupe.functions.numbers import doubling_band
from priceloupe.operators.arrivals import get_earliest_drops
from priceloupe.operators.lookup import Lookup, salted_join
from priceloupe.schema import FEED_COLUMNS, LISTING_COLUMNS
from priceloupe.session import get_job_settings, overridden
from priceloupe.sources.csv_files import csv_writer
from priceloupe.sources.raw_files import write_files
from priceloupe.storage import Folder, WorkFolder, materialize
from priceloupe.streaming.runner import StreamSettings, await_all, stopping

DEFAULT_WAVES = 3
CHUNKS_PER_WAVE = 100_000


def replayed_name() -> Column:
    """Return the replay file ``name``, derived from a hash of the logged ``path``."""
    return F.concat(F.sha2("path", 256), F.lit(".csv")).alias("name")


class Replay:
    """Context manager for a watched folder and checkpoint on shared storage, both deleted on exit.

    The input is split into at least ``waves`` waves if it has enough chunks, and more if a wave
    would otherwise exceed ``chunks_per_wave``.

    Attributes:
        inbox: The folder for queries to watch.
        settings: The stream settings to start the queries with.
    """

    def __init__(
        self,
        spark: SparkSession,
        waves: int = DEFAULT_WAVES,
        chunks_per_wave: int = CHUNKS_PER_WAVE,
    ):
        self._spark = spark
        self._waves = waves
        self._chunks_per_wave = chunks_per_wave
        self._work = WorkFolder(spark, "replay")
        self._recordings = count(1)
        self._unplayed: list[str] = []
        self.inbox = Folder(spark, self._work / "inbox").create().path
        self.settings = StreamSettings(self._work / "checkpoint")

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *error: object) -> None:
        self._work.remove()

    def record_csv(self, feed: DataFrame) -> None:
        """Stage a feed's listings as CSV files for :meth:`play`."""
        df = self._with_wave(feed, "arrived_at", "chunk_id").select(
            "wave", *LISTING_COLUMNS
        )
        self._unplayed += self._write_waves(csv_writer(df))

    def record_parquet(
        self, feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS
    ) -> None:
        """Stage the selected feed columns as Parquet files for :meth:`play`."""
        df = self._with_wave(feed, "arrived_at", "chunk_id").select("wave", *columns)
        self._unplayed += self._write_waves(df.write.format("parquet"))

    def play(self, *queries: StreamingQuery) -> None:
        """Replay each staged wave to the running queries as one micro-batch, then stop them."""
        with stopping(queries):
            while self._unplayed:
                wave = self._unplayed.pop(0)
                self._work.move(wave, f"inbox/{wave.replace('/', '-')}")
                for query in queries:
                    query.processAllAvailable()

    def play_drops(
        self,
        drops: DataFrame,
        files: DataFrame,
        start_query: Callable[[StreamSettings], StreamingQuery],
    ) -> None:
        """Replay a log of file drops, overwriting a path whenever it reappears in a later wave.

        Within a wave, each path keeps its earliest drop, the one a live query would have read.
        Files are named by a hash of their logged path, which may contain any text. Since they
        appear one at a time, ``start_query`` is called to catch up once a whole wave is written.

        Every query start lists all files dropped so far. After the first ``waves`` waves, each wave
        is therefore as large as all previous ones combined, which keeps the total file listing cost
        linear in the size of the log.
        """
        drops_with_wave = self._with_wave(drops, "dropped_at", "path", doubling=True)
        earliest_drops = get_earliest_drops(drops_with_wave, ["wave", "path"])
        manifest = materialize(
            earliest_drops.select("wave", replayed_name(), "file_id"), self._work
        )
        contents = salted_join(manifest, files, ["file_id"], "left").fillna(
            {"content": ""}
        )
        for wave in self._write_waves(contents.write.format("parquet")):
            write_files(self._spark.read.parquet(self._work / wave), self.inbox)
            with overridden(self._spark, get_job_settings(self._spark)):
                await_all([start_query(replace(self.settings, catch_up=True))])

    def _with_wave(
        self, df: DataFrame, *order_by: str, doubling: bool = False
    ) -> DataFrame:
        """Add a sortable, zero-padded ``wave`` ID by range partitioning on ``order_by``."""
        keyed_df = df.withColumn("delivery", F.struct(*order_by))
        deliveries = keyed_df.select("delivery").distinct()
        num_waves = max(self._waves, -(-deliveries.count() // self._chunks_per_wave))
        wave_id = F.col("wave")
        if doubling:
            bucket = (doubling_band(wave_id / self._waves) * self._waves).cast("int")
            wave_id = F.when(wave_id < self._waves, wave_id).otherwise(bucket)
        wave_assignments = (
            deliveries.repartitionByRange(num_waves, "delivery")
            .withColumn("wave", F.spark_partition_id())
            .withColumn(
                "wave", F.lpad(wave_id.cast("string"), len(str(num_waves)), "0")
            )
        )
        return Lookup(wave_assignments, ["delivery"], self._work).join(keyed_df)

    def _write_waves(self, writer: DataFrameWriter) -> list[str]:
        """Write one folder per wave and return their sorted paths, relative to the work folder."""
        staging_dir = f"recording-{next(self._recordings)}"
        # With one open writer per wave, tasks do not need to sort their rows by wave first.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(self._waves + 1)}
        with overridden(self._spark, writer_conf):
            writer.partitionBy("wave").save(self._work / staging_dir)
        waves = Folder(self._spark, self._work / staging_dir).names()
        return [f"{staging_dir}/{wave}" for wave in waves]
