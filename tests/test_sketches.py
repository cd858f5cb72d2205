"""Tests for the error bounds of approximate aggregates on groups far larger than a sketch."""

import math

import pytest
from pyspark.sql import functions as F

from priceloupe.operators.sketches import (
    approximate_quantiles,
    distinct_estimates,
    trailing_median,
)
from priceloupe.operators.statistics import price_statistics
from priceloupe.streaming.runner import StreamSettings, await_all, start_query

ROW_COUNT = 700_001


@pytest.fixture
def ranks_as_prices(spark):
    """Return prices 1 to ROW_COUNT permuted across 40 partitions, so each price equals its rank."""
    return spark.range(ROW_COUNT, numPartitions=40).select(
        "id",
        F.lit("a").alias("brand"),
        (F.col("id") * 48_271 % ROW_COUNT + 1.0).alias("price_double"),
    )


def test_median_is_within_rank_error_bound(ranks_as_prices):
    median = price_statistics(ranks_as_prices).first().median_price
    assert abs(median - math.ceil(ROW_COUNT / 2)) <= 1 + ROW_COUNT / 10_000


def test_streaming_median_state_size_is_bounded(spark, tmp_path):
    batch_count = 30
    row_count = 30 * 400_000
    medians = []
    prices = spark.range(row_count, numPartitions=4 * batch_count).selectExpr(
        "'a' AS brand", f"id * 48271 % {row_count} + 1D AS price_double"
    )
    prices.write.parquet(str(tmp_path / "inbox"))
    reader = spark.readStream.schema(prices.schema).option("maxFilesPerTrigger", 4)
    query = start_query(
        price_statistics(
            reader.parquet(str(tmp_path / "inbox")), names=["median_price"]
        ),
        "median",
        "complete",
        lambda batch, label: medians.extend(
            row.median_price for row in batch.collect()
        ),
        StreamSettings(str(tmp_path / "progress"), catch_up=True),
    )
    await_all([query])
    state_metrics = [
        progress.stateOperators[0].customMetrics for progress in query.recentProgress
    ]
    assert len(medians) == len(state_metrics) == batch_count
    assert (
        max(metrics["stateOnCurrentVersionSizeBytes"] for metrics in state_metrics)
        < 2_000_000
    )
    assert abs(medians[-1] - row_count / 2) <= 1 + row_count / 10_000


def test_median_is_exact_for_small_groups(ranks_as_prices):
    for count in (4998, 4999):
        small_df = ranks_as_prices.filter(F.col("price_double") <= count)
        assert price_statistics(small_df).first().median_price == math.ceil(count / 2)


def test_quantiles_are_within_rank_error_bound(ranks_as_prices):
    probabilities = {"low": 0.05, "high": 0.95}
    row = approximate_quantiles(ranks_as_prices, ["brand"], probabilities).first()
    for name, probability in probabilities.items():
        assert (
            abs(row[name] - math.ceil(probability * ROW_COUNT))
            <= 1 + ROW_COUNT / 10_000
        )


def test_trailing_median_is_within_rank_error_bound(ranks_as_prices):
    week_df = ranks_as_prices.withColumn(
        "day", F.expr("date_add(DATE '2024-03-04', int(id % 7))")
    )
    last_day = trailing_median(week_df, ["brand"], "day").orderBy(F.desc("day")).first()
    assert last_day.priced_count == ROW_COUNT
    assert (
        abs(last_day.median_price - math.ceil(ROW_COUNT / 2)) <= 1 + ROW_COUNT / 1_000
    )


def test_distinct_estimates_are_within_five_percent_with_duplicates(ranks_as_prices):
    duplicates_df = ranks_as_prices.selectExpr(
        "brand", "id % 200000 AS id", "string(id % 9000) AS ref"
    )
    row = distinct_estimates(duplicates_df).first()
    assert row.row_count == ROW_COUNT
    assert row.listing_estimate == pytest.approx(200_000, rel=0.05)
    assert row.ref_estimate == pytest.approx(9_000, rel=0.05)
