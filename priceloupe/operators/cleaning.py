"""Row-level cleaning transformations. All are shuffle-free and support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.prices import parse_price
from priceloupe.operators.fence import with_pushdown_barrier
from priceloupe.schema import MISSING_TEXT, PRICE

# Spark's name for a first CSV column whose header is blank.
_UNNAMED_FIRST_COLUMN = "_c0"


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the unnamed leading index column of a CSV export, if present."""
    return df.drop(_UNNAMED_FIRST_COLUMN)


def fill_null_text(df: DataFrame) -> DataFrame:
    """Replace nulls with ``N/A`` in all string columns, leaving empty strings unchanged."""
    return df.fillna(MISSING_TEXT)


def fill_blank_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls and empty strings with ``N/A``, since CSV cannot distinguish them."""
    return df.replace("", MISSING_TEXT, columns).fillna(MISSING_TEXT, columns)


def with_price(listings: DataFrame, missing: float | None = None) -> DataFrame:
    """Parse ``price`` into ``price_double``, using ``missing`` where the raw price is null."""
    raw_price = F.col("price")
    price = parse_price(raw_price)
    if missing is not None:
        price = F.when(raw_price.isNull(), float(missing)).otherwise(price)
    return listings.withColumn(PRICE, price)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Fill missing text and add the numeric price (0 if on request, null if unparseable)."""
    return fill_blank_text(with_price(listings))


def filter_on_price(listings: DataFrame, condition: Column) -> DataFrame:
    """Filter on ``price_double`` while parsing each price only once."""
    return with_pushdown_barrier(listings, PRICE).filter(condition)


def filter_priced(listings: DataFrame) -> DataFrame:
    """Keep listings with a non-null, non-zero price, including negative prices."""
    return filter_on_price(listings, F.col(PRICE) != 0)


def filter_positive_prices(listings: DataFrame) -> DataFrame:
    """Keep listings with a positive price, as required for log transforms."""
    return filter_on_price(listings, F.col(PRICE) > 0)
