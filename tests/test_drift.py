"""Tests that the price index tracks matched listings and drift tracks changes in the listing mix."""

import pytest

from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.drift import matched_price_index, price_drift
from priceloupe.schema import FEED_SCHEMA
from tests.datasets import create_dataframe, make_listing, make_sighting

CHEAP, DEAR = range(50), range(50, 100)
PRICES = {**dict.fromkeys(CHEAP, 600), **dict.fromkeys(DEAR, 20_000)}


@pytest.fixture
def compare(spark):
    def compute_index_and_drift(offers):
        listings = [make_listing(id, price=str(price)) for id, price in PRICES.items()]
        sightings = [
            make_sighting(1, n, id, 1, price=str(price))
            for n, (id, price) in enumerate(offers)
        ]
        dfs = [
            *map(
                clean_listings,
                [
                    create_dataframe(spark, listings),
                    create_dataframe(spark, sightings, FEED_SCHEMA),
                ],
            )
        ]
        return matched_price_index(*dfs).first(), price_drift(*dfs).first()

    return compute_index_and_drift


def test_index_tracks_uniform_price_increase_and_excludes_outlier(compare):
    increased_prices = [(id, price * 1.1) for id, price in PRICES.items()]
    index, drift = compare([*increased_prices, (0, 60_000)])
    assert (index.matched_count, index.implausible_count) == (99, 1)
    assert index.price_index == pytest.approx(110)
    assert drift.stability_index < 0.1


def test_shift_to_expensive_listings_causes_drift_without_changing_index(compare):
    index, drift = compare([(id, PRICES[id]) for id in DEAR])
    assert index.price_index == pytest.approx(100)
    assert drift.stability_index > 0.25
