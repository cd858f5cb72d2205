"""Tests for the helpers shared by the corpus operators."""

import numpy as np

from priceloupe.llm.support.counters import count_buckets
from priceloupe.llm.support.fitting import minimise
from priceloupe.llm.support.steps import (
    bounded_sample,
    prepare_for_skew_join,
    stored_steps,
)
from priceloupe.session import overridden
from tests.llm.corpora import get_physical_plan


def test_join_with_own_aggregate_splits_skewed_partition(spark, no_broadcast):
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with overridden(spark, skew_conf), stored_steps(spark, "test"):
        totals_df = (
            df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
            .groupBy()
            .sum()
        )
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_buckets_are_counted_once_per_row_across_tasks(spark):
    counts = count_buckets(
        spark.range(70_000), lambda id: np.array([0, 0, 1 + id % 7, 4999]), 5000
    )
    assert counts.tolist() == [70_000, *[10_000] * 7, *[0] * 4991, 70_000]


def test_bounded_sample_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(9999, numPartitions=n), 50) for n in (2, 7)
    )
    assert first_df.collect() == second_df.collect() and first_df.count() == 50


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert np.allclose(minimise(rosenbrock, np.zeros(2)), 1, atol=1e-2)
