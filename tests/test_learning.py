"""Tests for the models: holdout accuracy, label leakage and edge-case input."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from priceloupe.learning.brand_model import evaluate_brands, predict_brands
from priceloupe.learning.price_model import estimate_prices, evaluate_prices
from priceloupe.learning.segments import (
    build_segment_features,
    fit_segments,
    profile_segments,
    segment_market,
)
from priceloupe.learning.tiers import find_price_tiers
from priceloupe.operators.cleaning import clean_listings
from priceloupe.plans import models
from priceloupe.session import overridden
from priceloupe.sources.dataset import read_listings
from tests.brute_force import assert_rows_equal, compute_median, price_of
from tests.datasets import create_dataframe, make_listing, read_table


def test_price_model_beats_brand_mean_baseline_on_holdout(spark, sample_dir):
    rows = [
        row
        for row in read_table(sample_dir, "listings")
        if (price_of(row["price"]) or 0) > 0
    ]
    log_prices = {row["id"]: math.log(price_of(row["price"])) for row in rows}
    train_by_brand = defaultdict(list)
    for row in rows:
        if row["id"] % 5:
            for key in {row["brand"], None}:
                train_by_brand[key].append(log_prices[row["id"]])
    holdout = {row["id"]: row["brand"] for row in rows if row["id"] % 5 == 0}
    baseline_mae = fmean(
        abs(fmean(train_by_brand.get(brand, train_by_brand[None])) - log_prices[id])
        for id, brand in holdout.items()
    )

    estimates_df = estimate_prices(read_listings(spark, sample_dir))
    predicted_prices = {row.id: row.predicted_price for row in estimates_df.collect()}
    model_mae = fmean(
        abs(math.log(predicted_prices[id]) - log_prices[id]) for id in holdout
    )
    assert model_mae <= 0.85 * baseline_mae
    assert_rows_equal(
        evaluate_prices(estimates_df), [(len(holdout), model_mae, baseline_mae)]
    )


def test_price_model_learns_each_value_of_high_cardinality_feature(spark):
    rng = random.Random(1)
    prices = [5000 * math.exp(rng.uniform(-1, 1)) for _ in range(1000)]
    rows = [
        make_listing(
            id,
            brand="Alder",
            casem=f"alloy {id // 20}",
            price=f"{prices[id // 20]:.2f}",
        )
        for id in range(20_000)
    ]
    holdout = (
        estimate_prices(create_dataframe(spark, rows)).filter("role = 'test'").collect()
    )
    assert (
        max(abs(math.log(row.predicted_price) - row.log_price) for row in holdout)
        < 0.02
    )


def test_brand_model_meets_accuracy_threshold_on_holdout(spark, larger_dir):
    brands = {row["id"]: row["brand"] for row in read_table(larger_dir, "listings")}
    predictions_df = predict_brands(read_listings(spark, larger_dir))
    holdout = predictions_df.filter("role = 'test'").collect()
    accuracy = fmean(row.predicted_brand == brands[row.id] for row in holdout)
    assert accuracy >= 0.95
    assert_rows_equal(evaluate_brands(predictions_df), [(len(holdout), accuracy)])


@pytest.mark.parametrize(
    "learn, label, output",
    [
        (estimate_prices, "price", "predicted_price"),
        (predict_brands, "brand", "predicted_brand"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_dir, learn, label, output
):
    listings_df = read_listings(spark, sample_dir)
    altered_df = listings_df.withColumn(
        label, F.expr(f"if(id % 5 = 0, '123', {label})")
    )
    assert_rows_equal(
        learn(altered_df).select("id", output),
        learn(listings_df).select("id", output).collect(),
    )


def get_expected_splits(rows, is_labelled, unlabelled_split):
    return {
        row["id"]: (
            ("train" if row["id"] % 5 else "test")
            if is_labelled(row)
            else unlabelled_split
        )
        for row in rows
    }


def test_predicts_finite_positive_price_for_every_listing(spark, data_dir):
    rows = read_table(data_dir, "listings")
    result_df = models.learn_listing_price(spark, data_dir)
    splits = get_expected_splits(
        rows, lambda row: (price_of(row["price"]) or 0) > 0, "unpriced"
    )
    assert_rows_equal(result_df.select("id", "role"), splits.items())
    assert all(0 < row.predicted_price < math.inf for row in result_df.collect())


def test_predicts_brand_from_training_set_for_every_listing(spark, data_dir):
    rows = read_table(data_dir, "listings")
    result_df = models.learn_missing_brand(spark, data_dir)
    splits = get_expected_splits(
        rows, lambda row: row["brand"] not in (None, "", "N/A"), "unlabelled"
    )
    assert_rows_equal(result_df.select("id", "role"), splits.items())
    train_brands = {row["brand"] for row in rows if splits[row["id"]] == "train"}
    assert {row.predicted_brand for row in result_df.collect()} <= train_brands


def test_every_listing_is_segmented_and_profile_counts_match(spark, data_dir):
    segmented_df = models.learn_market_segments(spark, data_dir)
    assert_rows_equal(
        segmented_df.select("id"),
        [[row["id"]] for row in read_table(data_dir, "listings")],
    )
    segment_sizes = Counter(row.segment for row in segmented_df.collect())
    assert set(segment_sizes) <= set(range(1, 9))
    profiles_df = models.market_segment_profiles(spark, data_dir)
    assert_rows_equal(
        profiles_df.select("segment", "listing_count"), segment_sizes.items()
    )


@pytest.mark.parametrize(
    "rows",
    [[make_listing(5)], [make_listing(1, price="$8", brand="Alder"), make_listing(2)]],
)
def test_models_handle_empty_or_single_row_training_set(spark, rows):
    listings_df = create_dataframe(spark, rows)
    expected_price = price_of(rows[0]["price"]) or 1.0
    expected_brand = rows[0]["brand"]
    assert_rows_equal(
        estimate_prices(listings_df).select("predicted_price"),
        [[expected_price]] * len(rows),
    )
    assert_rows_equal(
        predict_brands(listings_df).select("predicted_brand"),
        [[expected_brand]] * len(rows),
    )
    assert_rows_equal(segment_market(listings_df).select("segment"), [[1]] * len(rows))


def test_segmentation_recovers_synthetic_clusters_in_ascending_price_order(spark):
    rng = random.Random(3)
    clusters = [
        (100, 28, 2020, "Quartz"),
        (3000, 36, 1960, "Manual"),
        (90_000, 44, 2020, "Automatic"),
    ]
    rows = []
    for id in range(300):
        price, size, year, movement = clusters[id % 3]
        fields = {
            "price": f"${price * rng.uniform(0.8, 1.2):.0f}",
            "yop": str(year + id % 4),
        }
        size_text = "400 mm" if id % 50 == 0 else f"{size + id % 2} mm"
        rows.append(
            make_listing(
                id, brand=f"brand {id % 7}", mvmt=movement, size=size_text, **fields
            )
        )
    segmented_df = segment_market(create_dataframe(spark, rows), segments=3)
    assert_rows_equal(
        segmented_df.select("id", "segment"), [(id, id % 3 + 1) for id in range(300)]
    )
    profiles_df = profile_segments(segmented_df).select(
        "segment", "brand_count", "top_mvmt"
    )
    assert_rows_equal(
        profiles_df, [(1, 7, "Quartz"), (2, 7, "Manual"), (3, 7, "Automatic")]
    )


def test_segments_and_profiles_are_independent_of_partitioning(spark, larger_dir):
    def run_with_partitions(num_partitions, query):
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return query(spark, larger_dir)

    assignments = sorted(run_with_partitions(4, models.learn_market_segments).collect())
    with overridden(spark, {"spark.sql.shuffle.partitions": "13"}):
        rerun_df = segment_market(read_listings(spark, larger_dir).repartition(13))
    assert sorted(rerun_df.collect()) == assignments

    rows_by_segment = defaultdict(list)
    for row in assignments:
        rows_by_segment[row.segment].append(
            (row.price_double, row.size_mm, row.production_year)
        )
    expected = [
        (
            segment,
            len(rows),
            *(
                compute_median([value for value in values if value])
                for values in zip(*rows)
            ),
        )
        for segment, rows in rows_by_segment.items()
    ]
    profiles_df = run_with_partitions(13, models.market_segment_profiles)
    assert_rows_equal(profiles_df.select(profiles_df.columns[:5]), expected)


def test_rare_category_values_affect_segment_assignment(spark):
    def make_watch(id, price, material):
        return make_listing(id, price=price, casem=material)

    rows = [
        make_watch(id, ("$100", "$10,000")[id % 2], f"alloy {id // 6}")
        for id in range(600)
    ]
    rows += [make_watch(600, "$100", "tin"), make_watch(601, "$10,000", "osmium")]
    model = fit_segments(
        build_segment_features(create_dataframe(spark, rows)), segments=2
    )
    same_price_df = create_dataframe(
        spark, [make_watch(1, "$1,000", "tin"), make_watch(2, "$1,000", "osmium")]
    )
    assert_rows_equal(
        model.transform(build_segment_features(same_price_df)).select("id", "segment"),
        [(1, 1), (2, 2)],
    )


def test_segment_assignment_uses_unrounded_values(spark):
    rows = [make_listing(id, price=("$100", "$10,000")[id % 2]) for id in range(40)]
    model = fit_segments(
        build_segment_features(create_dataframe(spark, rows)), segments=2
    )
    boundary_df = create_dataframe(
        spark, [make_listing(1, price="$999"), make_listing(2, price="$1,001")]
    )
    assert_rows_equal(
        model.transform(build_segment_features(boundary_df)).select("id", "segment"),
        [(1, 1), (2, 2)],
    )


def test_identical_initial_centroids_assign_prices_to_lowest_tier(spark):
    listings_df = clean_listings(
        create_dataframe(
            spark, [make_listing(id, price="$1,234.56") for id in range(49)]
        )
    )
    assert_rows_equal(
        find_price_tiers(listings_df), [(1, 49, 1234.56, 1234.56, 1234.56)]
    )


@pytest.mark.parametrize("low", [3, 50, 700, 1100])
def test_price_equidistant_from_two_centroids_is_assigned_to_lower_tier(spark, low):
    prices = [low, low, 2 * low, 4 * low, 4 * low]
    rows = [make_listing(id, price=str(price)) for id, price in enumerate(prices)]
    tiers_df = find_price_tiers(clean_listings(create_dataframe(spark, rows)), tiers=2)
    assert_rows_equal(tiers_df.select("tier", "listing_count"), [(1, 3), (2, 2)])
