"""Track how long listings stay on the market, and which are delisted or relisted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from priceloupe.operators.cleaning import fill_blank_text
from priceloupe.operators.lookup import Lookup
from priceloupe.storage import WorkFolder, materialize
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.tables.versioned import KeyedTable, VersionedTable

_SPELL_FIELDS = ("first_seen", "last_seen", "sighting_count", "brand")
_LISTING_SPELLS_SCHEMA = """id long, spells array<struct<
    first_seen timestamp_ntz, last_seen timestamp_ntz, sighting_count long, brand string>>"""


class TimeOnMarket:
    """Sessionizes each listing's sightings into *spells*, split by inactivity of at least ``gap``.

    Sightings are deduplicated using streaming state. Each batch is pre-aggregated by listing and
    day to avoid skew from promoted listings, then merged into the stored spells of the same
    listings. A late-arriving sighting can therefore extend a spell or merge two.
    """

    columns = ("chunk_id", "line_no", "arrived_at", "seen_at", "id", "brand")

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(weeks=1)
    ):
        if gap < timedelta(days=1):
            raise ValueError("the gap must be at least a day")
        self._gap = F.lit(gap)
        schema, clock_schema = map(
            StructType.fromDDL, [_LISTING_SPELLS_SCHEMA, "now timestamp_ntz"]
        )
        self._spells = KeyedTable(spark, f"{path}/spells", schema, ["id"])
        self._clock = VersionedTable(spark, f"{path}/clock", clock_schema)

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the spells with each micro-batch of the feed."""
        sightings = _deduplicate_sightings(feed.select(*self.columns))
        return start_query(
            sightings, "spells", "update", self._apply, settings, large_state=True
        )

    def read(self) -> DataFrame:
        """Return one row per spell, with the brand of its last sighting and a ``status``.

        The status is ``relisted`` if a later spell exists, ``gone`` if the latest feed arrival is
        at least ``gap`` after the last sighting, and ``active`` otherwise.
        """
        latest_arrival = self._clock.read().select(F.max("now")).scalar()
        status = (
            F.when(
                F.col("last_seen") < F.element_at("spells", -1)["last_seen"], "relisted"
            )
            .when(latest_arrival - F.col("last_seen") >= self._gap, "gone")
            .otherwise("active")
        )
        spells = self._spells.read().select("*", F.inline("spells"))
        return spells.select("id", *_SPELL_FIELDS, status.alias("status"))

    def _apply(self, sightings: DataFrame, label: str) -> None:
        with WorkFolder(sightings.sparkSession, "spells") as work_dir:
            daily = materialize(_aggregate_by_day(sightings), work_dir)
            valid = daily.dropna(subset=["id", "last_seen"])
            stored = self._spells.read_keys(
                Lookup(valid.select("id").distinct(), ["id"], work_dir)
            )
            stored_spells = stored.select(
                "id", F.inline("spells"), F.lit(False).alias("in_batch")
            )
            intervals = stored_spells.union(
                valid.select("id", *_SPELL_FIELDS, F.lit(True))
            )
            self._spells.upsert(self._merged(intervals), label)
            arrival_times = self._clock.read().union(daily.select("arrived_at"))
            self._clock.replace(arrival_times.select(F.max("now").alias("now")), label)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("first_seen", "in_batch")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_gap", F.col("first_seen") - previous_end >= self._gap
            )
            .withColumn("spell", F.count_if("after_gap").over(window))
            .groupBy("id", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("sighting_count").alias("sighting_count"),
                F.max_by("brand", F.struct("last_seen", "in_batch")).alias("brand"),
            )
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct(*_SPELL_FIELDS))).alias("spells"))
        )


def _deduplicate_sightings(feed: DataFrame) -> DataFrame:
    """Deduplicate by id and event time, keeping the last brand and flagging new sightings."""
    return (
        fill_blank_text(feed)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("id", "seen_at")
        .agg(
            F.max_by("brand", F.struct("chunk_id", "line_no")).alias("brand"),
            F.max("arrived_at").alias("arrived_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def _aggregate_by_day(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("id", F.col("seen_at").cast("date").alias("day")).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count_if("is_new").alias("sighting_count"),
        F.max_by("brand", "seen_at").alias("brand"),
        F.max("arrived_at").alias("arrived_at"),
    )
