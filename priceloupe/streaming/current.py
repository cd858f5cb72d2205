"""Incrementally maintained views based on the latest sighting of each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from priceloupe.functions.prices import nonzero_price
from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.latest import SIGHTING_ORDER, get_latest_sightings
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.quantiles import regroup_histogram
from priceloupe.schema import FEED_COLUMNS, FEED_SCHEMA, PRICE
from priceloupe.storage import WorkFolder, empty_dataframe
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.tables.versioned import CountTable, KeyedTable, VersionedTable

_CLEAN_FEED_SCHEMA = StructType([*FEED_SCHEMA, StructField(PRICE, DoubleType())])
_OFFER_SCHEMA = StructType(
    [_CLEAN_FEED_SCHEMA[c] for c in ("id", *SIGHTING_ORDER, "brand", PRICE)]
)
_HISTOGRAM_SCHEMA = StructType(
    [
        StructField("brand", StringType()),
        StructField(PRICE, DoubleType()),
        StructField("weight", LongType()),
    ]
)


class LatestListings:
    """Maintains the latest cleaned sighting of each listing.

    Rows keep their timestamp, chunk ID and line number, so a late-arriving older sighting never
    overwrites a newer one.
    """

    columns = FEED_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _CLEAN_FEED_SCHEMA, ["id"], SIGHTING_ORDER
        )

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that upserts each micro-batch of feed rows."""
        return start_query(feed, "latest-listings", "append", self.apply, settings)

    def read(self) -> DataFrame:
        """Return the latest cleaned feed row for each listing."""
        return self._table.read()

    def apply(self, batch: DataFrame, label: str) -> None:
        """Upsert a batch of raw feed rows, unless a batch with this label was already applied."""
        self._table.upsert(clean_listings(get_latest_sightings(batch)), label)


class CurrentPrices:
    """Maintains brand statistics that count each listing once, at its latest price and brand.

    A maximum cannot be retracted from an aggregate, so two narrow tables are stored instead: each
    listing's current offer, and a histogram of listing counts by brand and price. Each batch looks
    up the offers it replaces and adjusts their counts. Other listings and counts are neither
    shuffled nor rewritten, and the statistics are recomputed from the histogram alone.
    """

    columns = ("id", *SIGHTING_ORDER, "brand", "price")

    def __init__(self, spark: SparkSession, path: str):
        stats_schema = _statistics(empty_dataframe(spark, _HISTOGRAM_SCHEMA)).schema
        self._offers = KeyedTable(
            spark, f"{path}/offers", _OFFER_SCHEMA, ["id"], SIGHTING_ORDER
        )
        self._counts = CountTable(
            spark, f"{path}/histogram", _HISTOGRAM_SCHEMA, ["brand", PRICE]
        )
        self._statistics = VersionedTable(spark, f"{path}/statistics", stats_schema)

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the statistics after each micro-batch of feed rows."""
        projected_df = feed.select(*self.columns)
        return start_query(
            projected_df, "current-prices", "append", self.apply, settings
        )

    def read(self) -> DataFrame:
        """Return each brand's current listing counts and the mean and range of nonzero prices."""
        return self._statistics.read()

    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply a batch of raw feed rows. Idempotent, so safe to retry after any failure."""
        latest_df = get_latest_sightings(
            clean_listings(batch).select(*_OFFER_SCHEMA.names)
        )
        with WorkFolder(batch.sparkSession, "sightings") as work_dir:
            updates = Lookup(latest_df, ["id"], work_dir)
            # Update the counts first: the deltas depend on the offers from before this batch.
            deltas = _compute_histogram_deltas(
                self._offers.read_keys(updates), updates.table
            )
            self._counts.upsert(
                regroup_histogram(deltas, ["brand"]).filter("weight != 0"), label
            )
            self._offers.upsert(updates.table, label)
            self._statistics.replace(_statistics(self._counts.read(work_dir)), label)


def _statistics(histogram: DataFrame) -> DataFrame:
    price = nonzero_price(F.col(PRICE))
    weight = F.col("weight")
    priced_count = F.sum(F.when(price.isNotNull(), weight).otherwise(0))
    return histogram.groupBy("brand").agg(
        F.sum(weight).alias("listing_count"),
        priced_count.alias("priced_count"),
        F.try_divide(F.sum(price * weight), priced_count).alias("mean_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
    )


def _compute_histogram_deltas(
    stored_offers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Emit weight +1 for each update newer than the stored offer, and -1 for the replaced offer."""
    offer = F.struct(F.struct(*SIGHTING_ORDER).alias("order"), "brand", PRICE)
    new, old = F.col("new"), F.col("old")
    increment = F.struct(new["brand"], new[PRICE], F.lit(1))
    decrement = F.struct(
        old["brand"], old[PRICE], F.when(old.isNull(), 0).otherwise(-1)
    )
    deltas = F.array(
        increment.cast(_HISTOGRAM_SCHEMA), decrement.cast(_HISTOGRAM_SCHEMA)
    )
    return (
        updates.select("id", offer.alias("new"))
        .join(stored_offers.select("id", offer.alias("old")), "id", "left")
        .filter(old.isNull() | (new["order"] > old["order"]))
        .select(F.inline(deltas))
    )
