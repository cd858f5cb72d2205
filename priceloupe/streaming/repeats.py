"""Running statistics over sightings, deduplicated across chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.duplicates import sighting_fingerprint
from priceloupe.operators.rules import RUNNING_RULES
from priceloupe.schema import LISTING_COLUMNS, PRICE
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.streaming.sinks import discard_batch
from priceloupe.tables.summary import SummaryTable


class SightingStatistics:
    """Maintains brand statistics, adding only sightings not seen in an earlier micro-batch."""

    columns = ("seen_at", *LISTING_COLUMNS)

    def __init__(self, spark: SparkSession, path: str):
        self._summary = SummaryTable(spark, path)

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that aggregates the new sightings in a stream of feed rows."""
        deduplicated_df = _deduplicate_sightings(feed.select(*self.columns))
        return start_query(
            deduplicated_df,
            "sightings",
            "update",
            self._add_new,
            settings,
            large_state=True,
        )

    def read(self) -> DataFrame:
        """Return each brand's ``sighting_count`` and price mean, standard deviation and range."""
        statistics = self._summary.statistics(RUNNING_RULES)
        return statistics.withColumnRenamed("row_count", "sighting_count")

    def _add_new(self, batch: DataFrame, label: str) -> None:
        if not self._summary.add(batch.filter("is_new"), label):
            discard_batch(batch)


def _deduplicate_sightings(feed: DataFrame) -> DataFrame:
    """Return the distinct sightings in each micro-batch, with an ``is_new`` flag.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an
    aggregation combines duplicates before the shuffle. This therefore aggregates the first and
    last batch timestamps of each sighting, which is new if the two are equal. Duplicates can arrive
    arbitrarily late, so the state store keeps one small entry per sighting on disk indefinitely.
    """
    sightings = feed.select(sighting_fingerprint().alias("sighting"), "brand", "price")
    return (
        clean_listings(sightings)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("sighting", "brand", PRICE)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
