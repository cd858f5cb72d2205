"""Column names, schemas and sentinel values for the listing data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Catalog export columns in file order, excluding the leading row index.
TEXT_COLUMNS = (
    "name",
    "price",
    "brand",
    "model",
    "ref",
    "mvmt",
    "casem",
    "bracem",
    "yop",
    "cond",
    "sex",
    "size",
    "condition",
)
LISTING_COLUMNS = ("id", *TEXT_COLUMNS)

# The only columns required for per-brand statistics.
OFFER_COLUMNS = ("price", "brand")

# Numeric price column added during cleaning.
PRICE = "price_double"

# Placeholder for missing strings, and the text sellers enter instead of a price.
MISSING_TEXT = "N/A"
PRICE_ON_REQUEST = "Price on request"

LISTING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *(StructField(name, StringType()) for name in TEXT_COLUMNS),
    ]
)

CLEAN_LISTING_SCHEMA = StructType([*LISTING_SCHEMA, StructField(PRICE, DoubleType())])

# A feed row is a listing plus its source chunk metadata and event time.
FEED_SCHEMA = StructType(
    [
        StructField("chunk_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("seen_at", TimestampNTZType()),
        *LISTING_SCHEMA,
    ]
)
FEED_COLUMNS = tuple(FEED_SCHEMA.names)

RAW_FILE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("content", StringType())]
)

FILE_DROP_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("dropped_at", TimestampNTZType()),
    ]
)
