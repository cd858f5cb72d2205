"""Exact ranks and quantiles, without sorting or buffering a whole group in a single task.

Prices are bucketed into narrow bands. Cumulative counts over a key's bands give each band's
starting rank, and prices are sorted only within their band. A skewed key with a third of all rows
is thus ranked by as many tasks as it has bands.

Two strategies build on this. :func:`cumulative_counts` ranks every distinct price from a single
scan, which suits low-cardinality keys such as the brand, whose prices repeat often. With
high-cardinality keys that would shuffle nearly every row, so :func:`exact_statistics` scans twice
and sorts only the band that contains the median.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloupe.functions.numbers import ceil_div
from priceloupe.operators.lookup import Lookup
from priceloupe.operators.rules import EXACT_STATISTICS
from priceloupe.schema import PRICE
from priceloupe.storage import materialize

MEDIAN = {"median_price": Fraction(1, 2)}
QUARTILES = {"q1_price": Fraction(1, 4), **MEDIAN, "q3_price": Fraction(3, 4)}

# Integer band index, non-decreasing in price. There are 16 bands per power of two, and doubles
# lie between 2^-1075 and 2^1024 on either side of zero, so a key has at most 68,000 bands.
_BAND = (
    f"bigint(signum({PRICE}) * floor(16 * (1075 + coalesce(log2(abs({PRICE})), 0))))"
)

# Upper bounds of the window frame when summing over a key's bands.
_LOWER_BANDS = -1
_ALL_BANDS = Window.unboundedFollowing


def price_histogram(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count listings per key and distinct price, returning the count as ``weight``."""
    return listings.groupBy(*keys, PRICE).agg(F.count("*").alias("weight"))


def regroup_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a price histogram by different grouping keys."""
    return histogram.groupBy(*keys, PRICE).agg(F.sum("weight").alias("weight"))


def cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the per-key cumulative count ``at_or_below`` and ``total`` count to a histogram.

    Prices must be non-null. The counts are propagated to each band through a sentinel row that
    sorts before its prices and carries the combined weight of all lower bands.
    """
    banded_df = histogram.select(*keys, PRICE, "weight", F.expr(_BAND).alias("band"))
    band_weights = banded_df.groupBy(*keys, "band").agg(
        F.sum("weight").alias("band_weight")
    )
    sentinel_rows = band_weights.select(
        *keys,
        "band",
        _sum_over_bands("band_weight", keys, _LOWER_BANDS).alias("weight"),
        _sum_over_bands("band_weight", keys, _ALL_BANDS).alias("total"),
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(F.asc_nulls_first(PRICE))
    return (
        banded_df.unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            *keys,
            PRICE,
            "weight",
            F.sum("weight").over(band_window).alias("at_or_below"),
            F.first("total").over(band_window).alias("total"),
        )
        .dropna(subset=PRICE)
    )


def exact_quantiles(
    histogram: DataFrame, keys: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute ``priced_count``, the named quantiles and the mean per key of a histogram.

    Prices must be non-null. The q-quantile of n prices is the price at rank ceil(q * n), with no
    interpolation.
    """
    return (
        cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(weight), 0) AS priced_count"),
            *(
                _quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
            F.expr(f"sum({PRICE} * weight) / sum(weight) AS mean_price"),
        )
    )


def exact_statistics(priced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``priced_count``, exact median, mean, standard deviation, max and min per key.

    Prices must be non-null. The standard deviation of a single price is 0.
    """
    banded_df = priced_df.select(*keys, PRICE, F.expr(_BAND).alias("band"))
    stats = materialize(_locate_medians(banded_df, keys))
    unresolved_df = stats.filter(F.col("median_price").isNull()).drop("median_price")

    # Structs compare equal even with null fields, which makes this join key null-safe.
    join_key = F.struct(*keys, "band").alias("cell")
    join_key_hash = F.xxhash64(*keys, "band").alias("cell_hash")
    histogram = price_histogram(banded_df, [*keys, "band"]).select("*", join_key_hash)
    last_rank = F.sum("weight").over(Window.partitionBy("cell").orderBy("median_price"))
    resolved_df = (
        Lookup(unresolved_df.select(join_key_hash), ["cell_hash"])
        .join(histogram, "left_semi")
        .select(join_key, F.col(PRICE).alias("median_price"), "weight")
        .withColumn("last_rank", last_rank)
        .join(unresolved_df.select("*", join_key), "cell")
        .filter("rank > last_rank - weight AND rank <= last_rank")
    )
    columns = [*keys, "priced_count", "median_price", *EXACT_STATISTICS]
    return (
        stats.dropna(subset="median_price")
        .select(columns)
        .union(resolved_df.select(columns))
    )


def _locate_medians(banded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each key's median ``band`` and ``rank`` within it, and compute the other statistics.

    The median is filled in if it is its band's lowest or highest price, as in most small groups.
    """
    band_stats = banded_df.groupBy(*keys, "band").agg(
        F.expr("count(*) AS weight"),
        F.expr(f"sum({PRICE}) AS band_sum"),
        F.expr(f"var_pop({PRICE}) AS variance"),
        F.expr(f"min({PRICE}) AS lowest"),
        F.expr(f"max({PRICE}) AS highest"),
    )
    total = _sum_over_bands("weight", keys, _ALL_BANDS)
    rank = ceil_div(total, 2) - _sum_over_bands("weight", keys, _LOWER_BANDS)
    mean = _sum_over_bands("band_sum", keys, _ALL_BANDS) / total

    in_median_band = "FILTER (WHERE rank BETWEEN 1 AND weight)"
    bound = "CASE WHEN rank = 1 OR lowest = highest THEN lowest WHEN rank = weight THEN highest END"
    squared_deviations = "sum(weight * (variance + pow(band_sum / weight - mean, 2)))"
    stddev = f"sqrt({squared_deviations} / (sum(weight) - 1))"
    return (
        band_stats.withColumns({"rank": rank, "mean": mean})
        .groupBy(*keys)
        .agg(
            F.expr(f"max(band) {in_median_band} AS band"),
            F.expr(f"max(rank) {in_median_band} AS rank"),
            F.expr(f"max({bound}) {in_median_band} AS median_price"),
            F.expr("sum(weight) AS priced_count"),
            F.expr("max(mean) AS mean_price"),
            F.expr(f"if(min(lowest) < max(highest), {stddev}, 0) AS stddev_price"),
            F.expr("max(highest) AS max_price"),
            F.expr("min(lowest) AS min_price"),
        )
    )


def _sum_over_bands(column: str, keys: Sequence[str], end: int) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _quantile(probability: Fraction) -> Column:
    """Return the lowest price whose cumulative share reaches ``probability``, by integer math."""
    condition = (
        f"at_or_below * {probability.denominator} >= total * {probability.numerator}"
    )
    return F.expr(f"min({PRICE}) FILTER (WHERE {condition})")
