"""Tests for price and delivery audits, using cases small enough to verify by hand."""

from datetime import timedelta

from priceloupe.operators.arrivals import audit_drops, profile_lateness
from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.comparables import find_suspected_typos
from priceloupe.operators.history import price_changes
from priceloupe.schema import FEED_SCHEMA, FILE_DROP_SCHEMA, RAW_FILE_SCHEMA
from tests.brute_force import assert_rows_equal
from tests.datasets import START_TIME, create_dataframe, make_listing, make_sighting


def test_flags_decimal_shift_typos_but_not_expensive_listings(spark):
    prices_by_model = {
        "Diver": [
            "$4,800",
            "$5,000",
            "$5,200",
            "$60,000",
            "$510,000",
            "4.900,00",
            "$0",
        ],
        "Too rare to judge": ["$100", "$100", "$100,000"],
    }
    offers = [
        (model, price) for model, prices in prices_by_model.items() for price in prices
    ]
    rows = [
        make_listing(n, brand="Alder", model=m, price=price)
        for n, (m, price) in enumerate(offers)
    ]
    typos_df = find_suspected_typos(clean_listings(create_dataframe(spark, rows)))
    expected = [("$510,000", 5000.0, 5100.0), ("4.900,00", 5000.0, 4900.0)]
    assert_rows_equal(
        typos_df.select("price", "model_median", "suggested_price"), expected
    )


def test_price_changes_follow_event_time_order(spark):
    prices_by_id = {
        1: ["$100", "$100", "Price on request", "$80", "$36"],
        2: ["$10", "$15"],
        3: ["$7"],
    }
    rows = [
        make_sighting(
            -hour, id, id, seen=hour, arrived=99 - hour, brand="Alder", price=price
        )
        for id, prices in prices_by_id.items()
        for hour, price in enumerate(prices)
    ]
    # Price ratios of 0.8 and 0.45 have a geometric mean of 0.6, an average cut of 40%.
    expected = [("Alder", 3, 2, 2, 1, 0.4, 0.5)]
    assert_rows_equal(
        price_changes(clean_listings(create_dataframe(spark, rows, FEED_SCHEMA))),
        expected,
    )


def test_flags_files_skipped_at_reused_path_or_reprocessed_at_new_path(spark):
    contents = {1: "id\n1\n2\n", 2: 'id\n"a\nb"\n', 3: "id\n", 4: ""}
    drop_log = [(1, "a", 0), (1, "a", 0), (2, "a", 1), (3, "b", 0), (3, "c", 5)]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in contents.items()
    ]
    drops = [
        {
            "file_id": file_id,
            "path": path,
            "dropped_at": START_TIME + timedelta(hours=hour),
        }
        for file_id, path, hour in drop_log
    ]
    audit_df = audit_drops(
        create_dataframe(spark, drops, FILE_DROP_SCHEMA),
        create_dataframe(spark, files, RAW_FILE_SCHEMA),
    )
    expected = [
        (1, 2, 1, 1, "read_once"),
        (2, 1, 1, 0, "lost"),
        (3, 0, 2, 2, "read_repeatedly"),
        (4, 0, 0, 0, "never_dropped"),
    ]
    assert_rows_equal(audit_df, expected)


def test_lateness_profile_reports_fraction_of_late_rows(spark):
    event_hours = [None, 101, 99.5, 99, 97, 50]
    rows = [
        make_sighting(1, line, line, seen=hour, arrived=100)
        for line, hour in enumerate(event_hours)
    ]
    expected = [(0.0, 2, 1.0), (1.0, 1, 0.6), (2.0, 1, 0.4), (32.0, 1, 0.2)]
    assert_rows_equal(
        profile_lateness(create_dataframe(spark, rows, FEED_SCHEMA)), expected
    )
