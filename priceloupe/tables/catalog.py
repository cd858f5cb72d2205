"""Catalog storage: a cleaned table for reports and a raw table updated from the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from priceloupe.operators.latest import classify_upserts, get_latest_sightings
from priceloupe.operators.lookup import Lookup
from priceloupe.schema import CLEAN_LISTING_SCHEMA, LISTING_SCHEMA
from priceloupe.storage import WorkFolder, require_replaceable
from priceloupe.tables.versioned import KeyedTable

# Part of the storage layout: existing catalogs must be rewritten if this changes.
_BRAND_BUCKETS = 32

_SPLITS_PER_BUCKET = 4

_CLEAN_SCHEMA = StructType(
    [*CLEAN_LISTING_SCHEMA, StructField("brand_bucket", IntegerType())]
)
_RAW_SCHEMA = (
    StructType(list(LISTING_SCHEMA)).add("outcome", "string").add("label", "string")
)


def write_clean_catalog(listings: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with cleaned listings, clustered by brand.

    The table is partitioned by a hash of the brand, since brands that differ only in case or
    Unicode normalization, or look like numbers, do not round-trip as directory names. Rows are
    sorted by brand within files to allow row group skipping. Each bucket is salted into a few
    splits, and rebalancing divides those of a large brand further.
    """
    require_replaceable(listings.sparkSession, path, "brand_bucket=*")
    (
        listings.withColumn("brand_bucket", _brand_bucket(F.col("brand")))
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(_SPLITS_PER_BUCKET)))
        .hint("rebalance", "brand_bucket", "slice")
        .drop("slice")
        .sortWithinPartitions("brand_bucket", "brand")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="brand_bucket")
    )


def read_clean_catalog(
    spark: SparkSession, path: str, brand: str | None = None
) -> DataFrame:
    """Read the cleaned catalog. Filtering by ``brand`` scans only one partition."""
    catalog = spark.read.schema(_CLEAN_SCHEMA).parquet(path)
    if brand is not None:
        partition_filter = F.col("brand_bucket") == _brand_bucket(F.lit(brand))
        catalog = catalog.filter(partition_filter & (F.col("brand") == brand))
    return catalog.drop("brand_bucket")


class StoredCatalog:
    """The raw catalog table, with atomic updates.

    A merge scans the catalog once and writes only the listings that appear in the feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _RAW_SCHEMA, ["id"])

    def read(self) -> DataFrame:
        """Return each listing with its ``outcome`` in the last commit, or ``kept`` if not in it."""
        outcome = F.when(F.col("label") == self._table.last_label, F.col("outcome"))
        return (
            self._table.read()
            .withColumn("outcome", outcome.otherwise("kept"))
            .drop("label")
        )

    def load(self, listings: DataFrame, label: str) -> bool:
        """Overwrite the catalog with ``listings``, which must have unique ids.

        Returns False if ``label`` was already applied.
        """
        audit_columns = {"outcome": F.lit("inserted"), "label": F.lit(label)}
        return self._table.replace(listings.withColumns(audit_columns), label)

    def merge(self, feed: DataFrame, label: str) -> bool:
        """Upsert each listing's latest sighting. Return False if ``label`` was already applied."""
        with WorkFolder(feed.sparkSession, "merge") as work_dir:
            stored = self._table.read_keys(
                Lookup(feed.select("id").distinct(), ["id"], work_dir)
            )
            changes = classify_upserts(stored, get_latest_sightings(feed))
            return self._table.upsert(changes.withColumn("label", F.lit(label)), label)

    def obsolete_folders(self) -> list[str]:
        """Return the paths of old versions that are no longer needed."""
        return self._table.obsolete_folders()


def _brand_bucket(brand: Column) -> Column:
    return F.pmod(F.xxhash64(brand), F.lit(_BRAND_BUCKETS)).cast("int")
