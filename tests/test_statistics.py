"""Tests for the five price statistics from rows, summaries and histograms under both rule sets."""

import math
import random
from fractions import Fraction
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from priceloupe.operators.cleaning import clean_listings, fill_null_text
from priceloupe.operators.outliers import clipped_statistics, flag_outliers
from priceloupe.operators.quantiles import (
    exact_quantiles,
    exact_statistics,
    price_histogram,
)
from priceloupe.operators.rules import REPORT_RULES, RUNNING_RULES
from priceloupe.operators.statistics import price_statistics
from priceloupe.operators.summaries import (
    accumulate_summaries,
    merge_summaries,
    summarize,
    summarize_histogram,
    summary_statistics,
)
from tests.brute_force import assert_rows_equal, compute_median
from tests.datasets import make_edge_case_listings, create_dataframe, make_listing


@pytest.fixture
def cleaned(spark):
    return clean_listings(create_dataframe(spark, make_edge_case_listings()))


def test_unknown_statistic_raises_value_error(cleaned):
    with pytest.raises(ValueError, match="mode_price"):
        price_statistics(cleaned, names=["mode_price"])


def test_fill_null_text_only_fills_null_strings_and_is_idempotent(spark):
    filled = fill_null_text(
        create_dataframe(spark, [make_listing(None, name="", brand=" ")])
    )
    assert filled.select("id", "name", "price", "brand").first() == (
        None,
        "",
        "N/A",
        " ",
    )
    assert_rows_equal(fill_null_text(filled), filled.collect())


@pytest.mark.parametrize("rules", [REPORT_RULES, RUNNING_RULES])
def test_merged_summaries_match_direct_aggregation(cleaned, rules):
    expected = price_statistics(cleaned, rules=rules).drop("median_price").collect()
    partials = summarize(cleaned.withColumn("part", F.col("id") % 3), ["brand", "part"])
    histogram = price_histogram(cleaned, ["brand"])
    for summaries in (
        merge_summaries(partials, ["brand"]),
        summarize_histogram(histogram, ["brand"]),
    ):
        assert_rows_equal(summary_statistics(summaries, ["brand"], rules), expected)


def test_merged_stddev_is_numerically_stable_for_large_prices(spark):
    prices = [1e10 + n % 7 for n in range(90)]
    rows = [("a", n // 30, price) for n, price in enumerate(prices)]
    df = spark.createDataFrame(rows, "brand string, day int, price_double double")
    daily = summarize(df, ["brand", "day"])
    last_day = accumulate_summaries(daily, ["brand"], "day").filter("day = 2")
    for statistics in (
        summary_statistics(merge_summaries(daily, ["brand"]), ["brand"]),
        summary_statistics(last_day, ["brand"]),
        exact_statistics(df, ["brand"]),
    ):
        assert statistics.first().stddev_price == pytest.approx(stdev(prices), rel=1e-6)


def test_exact_quantiles_handle_extreme_magnitudes_ties_and_null_key(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-320, 100) for _ in range(500)
        ],
        "narrow": [5000 + rng.randrange(300) / 100 for _ in range(1000)],
        "even": [1.0, 2.0, 3.0, 4.0],
        None: [7.0, 7.0, 9.0],
    }
    probabilities = {
        f"q{percent}": Fraction(percent, 100) for percent in (1, 25, 50, 95, 100)
    }
    expected_quantiles, expected_stats = [], []
    for key, prices in groups.items():
        ranks = [
            math.ceil(probability * len(prices))
            for probability in probabilities.values()
        ]
        quantile_values = [sorted(prices)[rank - 1] for rank in ranks]
        expected_quantiles.append((key, len(prices), *quantile_values, fmean(prices)))
        summary_stats = fmean(prices), stdev(prices), max(prices), min(prices)
        expected_stats.append(
            (key, len(prices), compute_median(prices), *summary_stats)
        )
    rows = [(key, price) for key, prices in groups.items() for price in prices]
    df = spark.createDataFrame(rows, "key string, price_double double")
    assert_rows_equal(
        exact_quantiles(price_histogram(df, ["key"]), ["key"], probabilities),
        expected_quantiles,
    )
    assert_rows_equal(exact_statistics(df, ["key"]), expected_stats)


def test_price_at_exactly_three_stddevs_is_not_an_outlier(spark):
    # With 17 prices at the mean, the price on each side is exactly three standard deviations away.
    offers = [
        (f"brand {n}", 1000 * n + 37 + sign * 7 * n)
        for n in range(1, 40)
        for sign in (-1, *[0] * 17, 1)
    ]
    rows = [
        make_listing(id, brand=brand, price=str(price))
        for id, (brand, price) in enumerate(offers)
    ]
    listings = clean_listings(create_dataframe(spark, rows))
    assert_rows_equal(flag_outliers(listings), [])
    assert_rows_equal(
        clipped_statistics(listings).select("rounds", "kept_count"), [(0, 19)] * 39
    )
