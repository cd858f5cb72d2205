"""Alerts for incoming listings priced outside the catalog's price range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from priceloupe.operators.cleaning import with_price
from priceloupe.operators.comparables import find_out_of_range, build_reference_ranges
from priceloupe.schema import FEED_SCHEMA, PRICE
from priceloupe.storage import WorkFolder
from priceloupe.streaming.runner import StreamSettings, start_query
from priceloupe.streaming.sinks import parquet_sink, read_batches

_ALERT_FEED_COLUMNS = ("chunk_id", "line_no", "id", "brand", "ref")
_ALERT_SCHEMA = StructType(
    [
        *(FEED_SCHEMA[name] for name in _ALERT_FEED_COLUMNS),
        *(
            StructField(name, DoubleType())
            for name in (PRICE, "catalog_min", "catalog_max")
        ),
        StructField("alert", StringType()),
    ]
)


class PriceAlerts:
    """Flags feed rows priced ``below`` or ``above`` the catalog's range for their reference.

    Each micro-batch writes its alerts to a separate Parquet folder. The ranges are computed from
    the raw ``catalog`` once, when the query starts.
    """

    columns = (*_ALERT_FEED_COLUMNS, "price")

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        self._spark = spark
        self._path = path
        self._catalog = catalog

    def follow(self, feed: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that emits each alert once, in the micro-batch containing its row.

        The join runs inside each micro-batch. If the ranges are too large to broadcast, they are
        first filtered to the batch's references; a stream-static join would shuffle them all.
        """
        ranges = build_reference_ranges(with_price(self._catalog))
        sink = parquet_sink(self._path)

        def write_alerts(batch: DataFrame, label: str) -> None:
            with WorkFolder(self._spark, "ranges") as work_dir:
                sink(
                    find_out_of_range(batch, ranges.narrowed_to(batch, work_dir)), label
                )

        candidates = with_price(feed.select(*self.columns)).drop("price")
        return start_query(candidates, "alerts", "append", write_alerts, settings)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return read_batches(self._spark, self._path, _ALERT_SCHEMA)
