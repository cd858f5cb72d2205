"""Compare queries that have no SQL equivalent with Python reference implementations.

Sketches are exact on groups this small; their error bounds are tested in ``test_sketches``.
"""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter
from statistics import geometric_mean, mean

from priceloupe.plans import chunks, cleaning, models, prices, quality, reports, streams
from priceloupe.plans.sql import get_equivalent_sql
from tests.brute_force import (
    format_price,
    assert_rows_equal,
    compute_brand_statistics,
    parse_id,
    listing_of,
    compute_median,
    parse_offers,
    price_of,
    group_prices_by,
    compute_rank_error,
    parse_csv_records,
    run_sql,
)
from tests.datasets import read_table


def parse_nonzero_prices(rows):
    return [price for price in (price_of(row["price"]) for row in rows) if price]


def test_brand_price_statistics(spark, data_dir):
    expected = compute_brand_statistics(read_table(data_dir, "listings"), running=False)
    assert_rows_equal(reports.brand_price_statistics(spark, data_dir), expected)


def test_brand_statistics_without_reposts(spark, data_dir):
    _, clusters = run_sql(get_equivalent_sql("repost_clusters"), data_dir)
    _, spellings = run_sql(get_equivalent_sql("merge_brand_spellings"), data_dir)
    original_ids = {cluster_id for _, cluster_id, _ in clusters}
    canonical_brands = {brand: canonical for brand, canonical, *_ in spellings}
    deduplicated = [
        {"brand": canonical_brands[row["brand"] or "N/A"], "price": row["price"]}
        for row in read_table(data_dir, "listings")
        if row["id"] in original_ids
    ]
    priced_counts = Counter(
        listing["brand"] for listing in deduplicated if price_of(listing["price"])
    )
    expected = [
        (brand, count, priced_counts[brand], average, *spread)
        for brand, count, average, _, *spread in compute_brand_statistics(
            deduplicated, running=False
        )
    ]
    assert_rows_equal(
        quality.brand_statistics_without_reposts(spark, data_dir), expected
    )


def test_overall_median_price(spark, data_dir):
    nonzero_prices = parse_nonzero_prices(read_table(data_dir, "listings"))
    assert_rows_equal(
        reports.overall_median_price(spark, data_dir),
        [(len(nonzero_prices), compute_median(nonzero_prices))],
    )


def test_median_price_report(spark, data_dir):
    statistics = compute_brand_statistics(
        read_table(data_dir, "listings"), running=False
    )
    expected = [
        (brand, median, format_price(median))
        for brand, _, _, median, *_ in statistics
        if median
    ]
    assert_rows_equal(reports.median_price_report(spark, data_dir), expected)


def test_raw_files_to_brand_reports(spark, data_dir):
    files = read_table(data_dir, "listing_files")
    offers = [offer for file in files for offer in parse_offers(file["content"])]
    expected = compute_brand_statistics(offers, running=False)
    assert_rows_equal(reports.raw_files_to_brand_reports(spark, data_dir), expected)


def test_scan_listing_csv(spark, data_dir):
    expected = [
        (file["file_id"], *listing_of(record))
        for file in read_table(data_dir, "listing_files")
        for record in parse_csv_records(file["content"])[1:]
    ]
    assert_rows_equal(cleaning.scan_listing_csv(spark, data_dir), expected)


def inspect_expected_records(data_dir):
    for file in read_table(data_dir, "listing_files"):
        records = parse_csv_records(file["content"])
        for record_no, record in enumerate(records[1:], start=1):
            errors = {
                "repeated_header": record == records[0],
                "too_few_fields": len(record) < 14,
                "too_many_fields": len(record) > 14,
                "bad_id": parse_id(record[0]) is None,
            }
            yield file["file_id"], record_no, next(
                filter(errors.get, errors), None
            ), record


def test_quarantine_bad_csv_records(spark, data_dir):
    expected = [
        (file_id, record_no, error, len(record), record[0] or None)
        for file_id, record_no, error, record in inspect_expected_records(data_dir)
        if error
    ]
    assert_rows_equal(cleaning.quarantine_bad_csv_records(spark, data_dir), expected)


def test_salvage_broken_csv_rejoins_split_prices_and_preserves_other_records(
    spark, data_dir
):
    expected = []
    for file_id, record_no, error, record in inspect_expected_records(data_dir):
        status, repairs = error or "sound", None
        if len(record) == 15 and record[3][:3].isdigit():
            status, repairs = "repaired", "rejoined_price"
            record = [*record[:2], ",".join(record[2:4]), *record[4:]]
        listing = listing_of(record)
        expected.append(
            (file_id, record_no, status, repairs, *listing, price_of(listing[2]))
        )
    assert_rows_equal(cleaning.salvage_broken_csv(spark, data_dir), expected)


def test_split_catalog_into_chunks_preserves_all_rows(spark, data_dir):
    rows = read_table(data_dir, "listings")
    expected = [
        (0, *(None if value == "" else value for value in row.values())) for row in rows
    ]
    assert_rows_equal(chunks.split_catalog_into_chunks(spark, data_dir), expected)


def test_small_catalog_is_fully_sampled_and_forms_one_group(spark, data_dir):
    expected = [row.values() for row in read_table(data_dir, "listings")]
    assert_rows_equal(chunks.random_listing_sample(spark, data_dir), expected)
    shuffled_df = chunks.shuffle_and_rebalance(spark, data_dir)
    assert_rows_equal(shuffled_df.drop("shuffle_rank"), [(0, *row) for row in expected])


def test_approx_price_quantiles_by_model(spark, data_dir):
    groups = group_prices_by(read_table(data_dir, "listings"), "brand", "model")
    prices_by_model = {
        key: sorted(filter(None, group)) for key, group in groups.items() if any(group)
    }
    result = prices.approx_price_quantiles_by_model(spark, data_dir).collect()
    assert len(result) == len(prices_by_model)
    for brand, model, count, *quantiles in result:
        assert count == len(prices_by_model[brand, model])
        assert quantiles == sorted(quantiles)
        for percentile, price in zip((5, 25, 50, 75, 95), quantiles):
            assert (
                compute_rank_error(
                    price, prices_by_model[brand, model], -(-percentile * count // 100)
                )
                <= 1
            )


def test_approx_trailing_week_median(spark, data_dir):
    daily_prices = defaultdict(list)
    for row in read_table(data_dir, "listing_feed"):
        if price := price_of(row["price"]):
            daily_prices[
                row["brand"] or "N/A", (row["seen_at"] or row["arrived_at"]).date()
            ].append(price)
    expected = []
    for brand, day in daily_prices:
        window_prices = [
            p
            for lag in range(7)
            for p in daily_prices.get((brand, day - timedelta(lag)), [])
        ]
        expected.append((brand, day, len(window_prices), compute_median(window_prices)))
    assert_rows_equal(prices.approx_trailing_week_median(spark, data_dir), expected)


def test_price_tiers(spark, data_dir):
    values = sorted(
        price
        for price in parse_nonzero_prices(read_table(data_dir, "listings"))
        if price > 0
    )
    ranks = [-(-decile * len(values) // 10) for decile in (1, 3, 5, 7, 9)]
    centroids = [math.log(values[rank - 1]) for rank in ranks if rank]
    for _ in range(20):
        tiers = defaultdict(list)
        for value in values:
            distances = [abs(math.log(value) - centroid) for centroid in centroids]
            tiers[distances.index(min(distances))].append(value)
        for tier, members in tiers.items():
            centroids[tier] = mean(map(math.log, members))
    expected = [
        (tier + 1, len(m), min(m), max(m), geometric_mean(m))
        for tier, m in tiers.items()
    ]
    assert_rows_equal(models.price_tiers(spark, data_dir), expected)


def test_stream_price_monitor(spark, data_dir):
    expected = compute_brand_statistics(
        read_table(data_dir, "listing_feed"), running=True
    )
    assert_rows_equal(streams.stream_price_monitor(spark, data_dir), expected)


def test_stream_median_by_brand(spark, data_dir):
    statistics = compute_brand_statistics(
        read_table(data_dir, "listing_feed"), running=True
    )
    expected = [
        (brand, median, format_price(median)) for brand, _, _, median, *_ in statistics
    ]
    assert_rows_equal(streams.stream_median_by_brand(spark, data_dir), expected)


def test_split_then_stream_statistics(spark, data_dir):
    expected = compute_brand_statistics(read_table(data_dir, "listings"), running=True)
    assert_rows_equal(streams.split_then_stream_statistics(spark, data_dir), expected)


def test_stream_saved_reports(spark, data_dir):
    statistics = compute_brand_statistics(
        read_table(data_dir, "listing_feed"), running=False
    )
    expected = [
        (
            brand,
            format_price(average),
            format_price(median),
            format_price(stddev),
            min_price and max_price,
            min_price,
        )
        for brand, _, average, median, stddev, max_price, min_price in statistics
    ]
    assert_rows_equal(streams.stream_saved_reports(spark, data_dir), expected)


def test_stream_watched_folder(spark, data_dir):
    contents = {
        file["file_id"]: file["content"]
        for file in read_table(data_dir, "listing_files")
    }
    drops = sorted(
        read_table(data_dir, "file_drops"), key=itemgetter("dropped_at", "file_id")
    )
    first_content_by_path = {}
    for drop in drops:
        first_content_by_path.setdefault(
            drop["path"], contents.get(drop["file_id"], "")
        )
    offers = [
        offer
        for content in first_content_by_path.values()
        for offer in parse_offers(content)
    ]
    expected = [
        (brand, count, average, max_price, min_price)
        for brand, count, average, _, _, max_price, min_price in compute_brand_statistics(
            offers, running=True
        )
    ]
    assert_rows_equal(streams.stream_watched_folder(spark, data_dir), expected)


def test_approx_distinct_listings(spark, data_dir):
    counts = Counter()
    ids = defaultdict(set)
    refs = defaultdict(set)
    for row in read_table(data_dir, "listing_feed"):
        brand = row["brand"] or "N/A"
        counts[brand] += 1
        ids[brand] |= {row["id"]} - {None}
        refs[brand] |= {row["ref"]} - {None, "", "N/A"}
    expected = [
        (brand, counts[brand], len(ids[brand]), len(refs[brand])) for brand in counts
    ]
    assert_rows_equal(streams.approx_distinct_listings(spark, data_dir), expected)
