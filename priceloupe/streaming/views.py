"""Materialized views that are updated incrementally from the feed stream.

Each view is stored in its own directory and outlives the query that maintains it. Any reader can
open that directory to get the result as of the last completed batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloupe.operators.cleaning import fill_blank_text
from priceloupe.operators.sketches import distinct_estimates
from priceloupe.schema import FEED_SCHEMA
from priceloupe.storage import empty_dataframe
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.streaming.running import daily_brand_prices, running_statistics
from priceloupe.streaming.sinks import upsert_sink
from priceloupe.tables.versioned import KeyedTable


class FeedView(Protocol):
    """Interface for materialized views over the feed.

    Attributes:
        columns: Feed columns that the view reads. A backfill only needs to copy these.
    """

    columns: Sequence[str]

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the view from a stream of raw feed rows."""

    def read(self) -> DataFrame:
        """Return the result over all batches applied so far."""


class AggregateView(ABC):
    """A streaming aggregation that emits and upserts only the keys updated in each batch.

    Attributes:
        name: Name of the query's checkpoint subdirectory.
        keys: Grouping columns.
        large_state: Whether the number of keys grows with the number of listings.
    """

    name: str
    columns: Sequence[str]
    keys: Sequence[str]
    large_state = False

    def __init__(self, spark: SparkSession, path: str):
        schema = self.aggregate(empty_dataframe(spark, FEED_SCHEMA)).schema
        self._table = KeyedTable(spark, path, schema, self.keys)

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Aggregate raw feed rows by key."""

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that upserts the aggregates changed by each batch of the feed."""
        aggregates = self.aggregate(feed.select(*self.columns))
        sink = upsert_sink(self._table)
        return start_query(
            aggregates, self.name, "update", sink, settings, self.large_state
        )

    def read(self) -> DataFrame:
        """Return the latest aggregates for each key."""
        return self._table.read()


class DailyPrices(AggregateView):
    """Price statistics by brand and event date, updated when late data arrives."""

    name = "daily-prices"
    columns = ("arrived_at", "seen_at", "brand", "price")
    keys = ("brand", "seen_day")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return daily_brand_prices(feed)


class ReferencePrices(AggregateView):
    """Running statistics by brand and reference, with too many keys for complete output mode."""

    name = "reference-prices"
    columns = ("brand", "ref", "price")
    keys = ("brand", "ref")
    large_state = True

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return running_statistics(feed, self.keys)


class DistinctListings(AggregateView):
    """Row count and approximate distinct counts of listings and references for each brand."""

    name = "distinct-listings"
    columns = ("id", "brand", "ref")
    keys = ("brand",)

    def aggregate(self, feed: DataFrame) -> DataFrame:
        return distinct_estimates(fill_blank_text(feed), self.keys)
