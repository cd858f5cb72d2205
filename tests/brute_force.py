"""Pure Python reference implementations of the library's rules, and result comparison helpers."""

import csv
import io
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, stdev

import duckdb
import pytest


def price_of(text):
    if text is None:
        return None
    if text == "Price on request":
        return 0.0
    cleaned = text.replace("$", "").replace(",", "").strip(" \t\n\r\f\v")
    if not cleaned or set(cleaned) - set("0123456789+-.eE"):
        return None
    try:
        price = float(cleaned)
    except ValueError:
        return None
    return price if math.isfinite(price) else None


def parse_id(field):
    is_integer = re.fullmatch(r"[+-]?[0-9]+", field)
    return int(field) if is_integer and -(2**63) <= int(field) < 2**63 else None


def parse_csv_records(content):
    """Parse CSV text into a list of fields per record, including the header."""
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def listing_of(record):
    """Convert a CSV record to the 14 listing column values, padding or truncating as needed."""
    padded = [*record, *[""] * 14][:14]
    return (parse_id(padded[0]), *(field or None for field in padded[1:]))


def parse_offers(content):
    listings = map(listing_of, parse_csv_records(content)[1:])
    return [{"price": listing[2], "brand": listing[3]} for listing in listings]


def group_prices_by(rows, *keys):
    """Group parsed prices, including nulls, by key. Null or empty key values become ``N/A``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] or "N/A" for key in keys)].append(price_of(row["price"]))
    return groups


def compute_median(prices):
    return sorted(prices)[(len(prices) - 1) // 2] if prices else None


def compute_brand_statistics(rows, running):
    """Return (brand, count, mean, median, stddev, max, min) rows under running or report rules."""
    results = []
    for (brand,), prices in group_prices_by(rows, "brand").items():
        non_null = [price for price in prices if price is not None]
        non_zero = [price for price in non_null if price != 0]
        included = non_null if running else non_zero
        stddev = stdev(non_null) if len(non_null) > 1 else None if running else 0.0
        mean = fmean(included) if included else None
        extremes = max(non_null, default=None), min(non_zero, default=None)
        results.append(
            (brand, len(prices), mean, compute_median(included), stddev, *extremes)
        )
    return results


def format_price(price):
    return None if price is None else f"{price:,.2f}"


def compute_rank_error(price, sorted_prices, rank):
    """Return the distance from ``rank`` to the nearest rank of ``price`` in ``sorted_prices``."""
    min_rank = bisect_left(sorted_prices, price) + 1
    max_rank = bisect_right(sorted_prices, price)
    assert min_rank <= max_rank, f"{price} is not one of the prices"
    return max(min_rank - rank, rank - max_rank, 0)


def run_sql(query, data_dir):
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in ("listings", "listing_feed", "listing_files", "file_drops"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame has the expected rows, in any order and within float tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
