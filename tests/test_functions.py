"""Example-based and property-based tests for column expressions."""

import csv
import io
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from priceloupe.functions.attributes import production_year, size_mm
from priceloupe.functions.csv_text import parse_id, split_fields, split_records
from priceloupe.functions.numbers import ceil_div, doubling_band
from priceloupe.functions.prices import format_price, parse_price
from priceloupe.functions.text import fingerprint, spelling_key
from priceloupe.session import overridden
from tests.brute_force import price_of

few_large_examples = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type="string"):
    column = F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    result_df = spark.range(1).select(column).select(column_fn(F.col("value")))
    return [row[0] for row in result_df.collect()]


def assert_maps_values(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_price_parsing_is_independent_of_ansi_mode(spark):
    valid_prices = {
        "$1,234": 1234.0,
        " $12\t": 12.0,
        "-$5": -5.0,
        "1e3": 1000.0,
        "1.234,56": 1.23456,
        ".5": 0.5,
        "5.": 5.0,
        "$007,": 7.0,
        "$999999999999999": 999999999999999.0,
        "$99,999,999,999,999,999,999": 1e20,
        "Price on request": 0.0,
    }
    invalid_prices = [
        None,
        "",
        "$",
        "N/A",
        "€99",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1_000",
    ]
    near_misses = ["price on request", "Price on request ", "$5 ", "5 ", "١٢"]
    for ansi_enabled in ("true", "false"):
        with overridden(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert_maps_values(
                spark,
                parse_price,
                valid_prices | dict.fromkeys(invalid_prices + near_misses),
            )


@few_large_examples
@given(st.lists(st.text("$,.+-eE0159 \tdx", max_size=6), min_size=50, max_size=100))
def test_price_parsing_matches_python_reference(spark, texts):
    assert evaluate(spark, parse_price, texts) == [price_of(text) for text in texts]


def test_format_price_rounds_exact_value_half_to_even(spark):
    expected = {
        4000.0: "4,000.00",
        -1250.0: "-1,250.00",
        0.125: "0.12",
        1.005: "1.00",
        None: None,
    }
    assert_maps_values(spark, format_price, expected, "double")
    assert_maps_values(
        spark, lambda text: format_price(parse_price(text)), {"-$0": "0.00"}
    )


def test_doubling_bands_are_exact_at_boundaries(spark):
    expected = {0.25: 0.0, 1.0: 1.0, 1.7e308: 2.0**1023}
    for exponent in (1, 3, 12, 29, 31, 47, 53, 62, 1023):
        bound = 2.0**exponent
        expected |= {bound: bound, math.nextafter(bound, 0): bound / 2}
    assert_maps_values(spark, doubling_band, expected, "double")


def test_production_year(spark):
    years = {"ca. 2019": 2019, "1990s": 1990, "2018/2019": 2018, "0000 or 1800": 1800}
    invalid_years = dict.fromkeys([None, "", "20190", "'19", "2100", "٢٠١٩"])
    assert_maps_values(spark, production_year, years | invalid_years)


def test_size_in_millimetres(spark):
    sizes = {
        "38,5 mm": 38.5,
        "28 x 35 mm": 28.0,
        "4 CM": 40.0,
        '2"': 50.8,
        "3 x 4 cm": 3.0,
    }
    assert_maps_values(spark, size_mm, sizes | dict.fromkeys([None, "", "large"]))


def test_parse_id_accepts_only_64_bit_integers(spark):
    ids = {"+5": 5, "007": 7, str(-(2**63)): -(2**63)}
    assert_maps_values(
        spark, parse_id, ids | dict.fromkeys(["", " 5", "5\n", "5.0", str(2**63)])
    )


def test_ceil_div_is_exact_beyond_double_precision(spark):
    expected = {
        count: -(-count // 5000) for count in (0, 15_000, 15_001, 5000 * 2**50 + 1)
    }
    assert_maps_values(spark, lambda count: ceil_div(count, 5000), expected, "long")


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\n\r\\ é', max_size=5), min_size=1, max_size=4),
        min_size=20,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_splitting_round_trips_records(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    fields = F.transform(split_records(F.lit(buffer.getvalue())), split_fields)
    assert spark.range(1).select(fields).first()[0] == records


def test_csv_splitting_preserves_large_quoted_field(spark):
    field = 'a"\n,' * 100_000
    record = '1,"{}",'.format(field.replace('"', '""'))
    fields = evaluate(
        spark, lambda text: split_fields(split_records(text)[0]), [record]
    )
    assert fields == [["1", field, ""]]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("null", "a")]
    pairs += [('a","', ""), ("a", '","')]
    df = spark.createDataFrame(pairs * 2, "left string, right string")
    assert df.select(fingerprint("left", "right")).distinct().count() == len(pairs)


def test_fingerprint_has_microsecond_precision(spark):
    timestamps = ["2024-03-04 10:00:00.000001", "2024-03-04 10:00:00.000002"]
    first, second = evaluate(spark, fingerprint, timestamps, "timestamp_ntz")
    assert first != second


def test_spelling_key_normalizes_only_case_spaces_and_unicode_composition(spark):
    expected = {
        "  NÉ  & Co ": "né & co",
        "Ne & Co": "ne & co",
        "a\tb": "a\tb",
        None: None,
    }
    assert_maps_values(spark, spelling_key, expected)
