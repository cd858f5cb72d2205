"""Tests for file-level CSV repair. The faulty exporter and the malformed records are synthetic."""

import random

import pytest

from priceloupe.operators.repair import repair_files
from priceloupe.plans.cleaning import salvage_misquoted_files
from priceloupe.schema import LISTING_COLUMNS, RAW_FILE_SCHEMA
from tests.datasets import HEADER, create_dataframe, make_listing, read_table


def format_csv_export(rows, backslashed, keeps_quotes=lambda: True):
    def format_field(value):
        text = "" if value is None else str(value)
        if not (set(text) & set('"\r\n') or keeps_quotes()):
            return text
        if backslashed:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return '"' + text.replace('"', '""') + '"'

    return "\r\n".join(
        [HEADER, *(",".join(map(format_field, row.values())) for row in rows)]
    )


def run_repair(spark, contents):
    files = [
        {"file_id": file_id, "content": text} for file_id, text in enumerate(contents)
    ]
    repaired_rows = repair_files(
        create_dataframe(spark, files, RAW_FILE_SCHEMA)
    ).collect()
    return sorted(repaired_rows, key=lambda row: (row.file_id, row.record_no))


def select_listing_fields(row):
    return {name: row[name] for name in LISTING_COLUMNS}


@pytest.mark.parametrize("backslashed", [True, False])
def test_backslash_and_doubled_quote_escaping_round_trip(spark, backslashed):
    titles = [
        'the "Sunday"\none, boxed',
        "box\\papers",
        "ends in \\",
        '"',
        '\\",',
        "x" * 100_000,
    ]
    rows = [
        make_listing(n, name=title, price="$1,200", size='1.6"')
        for n, title in enumerate(titles)
    ]
    standalone_rows = [make_listing(n, name=title) for n, title in enumerate(titles)]
    contents = [
        format_csv_export(file_rows, backslashed)
        for file_rows in [rows, *([row] for row in standalone_rows)]
    ]
    repaired_rows = run_repair(spark, [*contents, "", HEADER, None])
    assert [
        select_listing_fields(row) for row in repaired_rows
    ] == rows + standalone_rows
    assert {row.status for row in repaired_rows[: len(rows)]} == {
        "repaired" if backslashed else "sound"
    }


def test_backslashes_outside_quotes_are_literal(spark):
    rows = [make_listing(1, name="a\\\\b\\", size='1.6"')]
    repaired_rows = run_repair(
        spark, [format_csv_export(rows, True, keeps_quotes=lambda: False)]
    )
    assert [select_listing_fields(row) for row in repaired_rows] == rows


def test_repair_rejoins_split_title_without_price_marker(spark):
    offers = [
        ("Box, Papers, Tags", "ask dealer"),
        ("Diver 42,0 mm", None),
        ("New, boxed", "12500"),
    ]
    rows = [
        make_listing(n, name=name, price=price)
        for n, (name, price) in enumerate(offers)
    ]
    repaired_rows = run_repair(
        spark, [format_csv_export(rows, False, keeps_quotes=lambda: False)]
    )
    assert [select_listing_fields(row) for row in repaired_rows] == rows


def test_repair_recovers_catalog_from_malformed_export(spark, larger_dir):
    rows = read_table(larger_dir, "listings")
    rng = random.Random(0)
    contents = [
        format_csv_export(
            rows[start : start + 40], rng.random() < 0.5, lambda: rng.random() < 0.5
        )
        for start in range(0, len(rows), 40)
    ]
    repaired_rows = run_repair(spark, contents)
    assert [row.id for row in repaired_rows] == [row["id"] for row in rows]
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert sum(
        select_listing_fields(a) == b for a, b in zip(repaired_rows, expected)
    ) >= 0.995 * len(rows)


def test_salvage_query_meets_valid_record_threshold(spark, larger_dir, empty_dir):
    statuses = [
        row.status for row in salvage_misquoted_files(spark, larger_dir).collect()
    ]
    assert (
        statuses.count("sound") + statuses.count("repaired") >= 0.96 * len(statuses) > 0
    )
    assert salvage_misquoted_files(spark, empty_dir).collect() == []
