"""Select the latest version of each listing and compare it with the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloupe.schema import TEXT_COLUMNS

# Orders a listing's sightings from oldest to newest, regardless of arrival order.
SIGHTING_ORDER = ("seen_at", "chunk_id", "line_no")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, treating nulls as oldest.

    Partial aggregation shuffles only one row per key and task, however many versions a key has.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_latest_sightings(feed: DataFrame) -> DataFrame:
    """Return the latest feed row for each listing, excluding rows with a null id."""
    return get_latest_per_key(
        feed.filter(F.col("id").isNotNull()), ["id"], SIGHTING_ORDER
    )


def classify_upserts(catalog: DataFrame, sightings_df: DataFrame) -> DataFrame:
    """Label each sighting with the ``outcome`` of upserting it into the catalog.

    The outcome is ``inserted`` for a new id, ``unchanged`` if all text columns match, and
    ``updated`` otherwise. Both sides have one row per id, so the join cannot be skewed.
    """
    text_struct = F.struct(*TEXT_COLUMNS)
    existing = F.col("stored")
    incoming = F.col("sighted")
    outcome = F.when(existing.isNull(), "inserted").when(
        existing == incoming, "unchanged"
    )
    return (
        sightings_df.select("id", text_struct.alias("sighted"))
        .join(catalog.select("id", text_struct.alias("stored")), "id", "left")
        .select("id", "sighted.*", outcome.otherwise("updated").alias("outcome"))
    )
