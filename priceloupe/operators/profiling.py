"""Profile missing and invalid values in raw listings before cleaning masks them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.functions.prices import classify_price
from priceloupe.operators.cleaning import fill_blank_text, with_price
from priceloupe.operators.distribution import brand_shares
from priceloupe.schema import MISSING_TEXT, PRICE, TEXT_COLUMNS


def audit_prices(listings: DataFrame) -> DataFrame:
    """Count valid, zero, on-request, missing and unparseable raw prices per brand."""
    price_kind = classify_price(F.col("price"), F.col(PRICE))
    classified_df = with_price(listings).select("brand", price_kind.alias("kind"))
    return brand_shares(fill_blank_text(classified_df), "kind")


def profile_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return missing value counts, exact distinct count, max length and mode per text column.

    All metrics are derived from value counts computed in a single scan.
    """
    value, count = F.col("value"), F.col("count")
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    # Add a zero-count row per column so that every column appears even when the input is empty.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    value_counts_df = (
        unpivoted_df.groupBy("column_name", "value").count().union(zero_counts_df)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value, count))
    )
    return value_counts_df.groupBy("column_name").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(value == "").alias("empty_count"),
        count_where(value == MISSING_TEXT).alias("placeholder_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )
