"""Tests for reading, writing, validating and repairing CSV files. All malformed records are synthetic."""

import pytest
from pyspark.sql import functions as F

from priceloupe.jobs.intake import load_with_quarantine
from priceloupe.jobs.reports import run_reports
from priceloupe.operators.cleaning import drop_index_column
from priceloupe.operators.repair import repair_records
from priceloupe.operators.validation import inspect_records
from priceloupe.schema import LISTING_SCHEMA, RAW_FILE_SCHEMA
from priceloupe.session import overridden
from priceloupe.sources.csv_files import (
    csv_writer,
    read_by_header,
    read_csv,
    read_saved_csv,
)
from priceloupe.sources.dataset import read_raw_files
from priceloupe.sources.raw_files import write_files, read_whole_files
from tests.brute_force import assert_rows_equal, listing_of, parse_csv_records
from tests.datasets import (
    HEADER,
    make_edge_case_listings,
    create_dataframe,
    make_listing,
    read_table,
)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        'say "hi", ok',
        "a\nb",
        "a\r\nb",
        "\r",
        " padded ",
        "\t",
        "w\\",
        '\\"',
        '"',
        "#",
        "時計",
    ]
    rows = [make_listing(n, name=text, condition=text) for n, text in enumerate(texts)]
    csv_writer(create_dataframe(spark, [*rows, make_listing(None, name="")])).save(
        str(tmp_path / "out")
    )
    expected = [row.values() for row in [*rows, make_listing(None)]]
    assert_rows_equal(read_csv(spark, str(tmp_path / "out")), expected)
    assert_rows_equal(
        read_saved_csv(spark, str(tmp_path / "out"), LISTING_SCHEMA), expected
    )


@pytest.mark.parametrize("first_header, kept", [("", ["name"]), ("id", ["id", "name"])])
def test_drops_first_column_only_if_unnamed(spark, tmp_path, first_header, kept):
    (tmp_path / "export.csv").write_text(f"{first_header},name\n0,007\n")
    export_df = drop_index_column(read_by_header(spark, str(tmp_path)))
    assert export_df.columns == kept
    assert export_df.first().name == "007"


def test_write_files_writes_exact_content_and_overwrites(spark, tmp_path):
    output_dir = tmp_path / "in box é"
    for content in ("old", 'a,"b\r\n"\r\n'):
        files_df = spark.createDataFrame(
            [("a.csv", content), ("b.csv", "")], ["name", "content"]
        )
        assert write_files(files_df, str(output_dir)) == 2
    written = {file.name: file.read_bytes() for file in output_dir.iterdir()}
    assert written == {"a.csv": b'a,"b\r\n"\r\n', "b.csv": b""}


def run_reports_on_rows(spark, tmp_path, rows):
    csv_writer(create_dataframe(spark, rows)).mode("overwrite").save(
        str(tmp_path / "in")
    )
    return run_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_report_job_writes_four_csvs_with_headers_and_returns_overall_stats(
    spark, tmp_path
):
    overall = run_reports_on_rows(
        spark, tmp_path, make_edge_case_listings()
    ).overall.first()
    assert (overall.mean_price, overall.median_price) == (
        pytest.approx(1251107.5 / 7),
        2000.0,
    )
    expected = {
        "average_prices_by_brand": ("brand,Prix moyen", 'Alder,"4,000.00"'),
        "median_prices_by_brand": ("brand,Prix médian", "Björk & Co,545.00"),
        "standard_deviation_by_brand": ("brand,Ecart-type", "N/A,0.00"),
        "max_min_prices_by_brand": (
            "brand,Max of the price,Min of the price",
            "Dune,1234567.5,-5.0",
        ),
    }
    for report_name, (header, line) in expected.items():
        (file,) = (tmp_path / "out" / report_name).glob("*.csv")
        lines = file.read_text(encoding="utf-8").splitlines()
        assert lines[0] == header
        assert line in lines


def test_every_record_is_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    load_with_quarantine(
        read_raw_files(spark, awkward_dir), table_path, quarantine_path
    )
    files = read_table(awkward_dir, "listing_files")
    remaining = [
        record for file in files for record in parse_csv_records(file["content"])[1:]
    ]
    for quarantined_row in spark.read.parquet(quarantine_path).collect():
        remaining.remove(quarantined_row.fields)
    assert remaining
    assert_rows_equal(spark.read.parquet(table_path), map(listing_of, remaining))


def test_large_file_records_are_distributed_across_partitions_unchanged(spark):
    content = "\n".join(["header", *(f"{record_no},x" for record_no in range(1, 9000))])
    files_df = create_dataframe(
        spark, [{"file_id": 1, "content": content}], RAW_FILE_SCHEMA
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = (
            inspect_records(files_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.record_no for row in records) == list(range(1, 9000))
    assert all(row.fields == [str(row.record_no), "x"] for row in records)
    assert len({row.task for row in records}) > 3


def test_unclosed_quote_affects_only_its_own_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text('header\n1,"open\n2,fine\n')
    records_df = inspect_records(read_whole_files(spark, str(tmp_path)))
    assert_rows_equal(
        records_df.select("record_no", "fields"),
        [(1, ["1", '"open']), (2, ["2", "fine"])],
    )


def test_repair_realigns_shifted_columns(spark):
    def make_record(name="Diver", price="$950", brand="Alder", size="40 mm", extra=""):
        middle_fields = "Diver,012,Quartz,Steel,Steel,2019,New,Men"
        return f"1,{name},{price},{brand},{middle_fields},{size},Good{extra}"

    defaults = {
        "name": "Diver",
        "price_double": 950.0,
        "brand": "Alder",
        "size": "40 mm",
    }
    cases = [
        (make_record(), "sound", {}),
        (make_record(brand="300"), "sound", {"brand": "300"}),
        (make_record(name='"ends in \\"'), "sound", {"name": "ends in \\"}),
        (make_record(extra=",promo"), "too_many_fields", {}),
        (make_record(price="$62,500"), "repaired", {"price_double": 62_500.0}),
        (make_record(price="$1,234,567.50"), "repaired", {"price_double": 1_234_567.5}),
        (make_record(price="  -$3,100 "), "repaired", {"price_double": -3100.0}),
        (make_record(price="$3,100 + VAT"), "repaired", {"price_double": None}),
        (make_record(price="12.500,00"), "repaired", {"price_double": 12.5}),
        (
            make_record(price="$1,000", brand="300"),
            "repaired",
            {"price_double": 1e3, "brand": "300"},
        ),
        (
            make_record(name="Box, Papers, Tags"),
            "repaired",
            {"name": "Box, Papers, Tags"},
        ),
        (make_record(name='"say \\"hi\\", ok"'), "repaired", {"name": 'say "hi", ok'}),
        (make_record(brand="Fir, Elm & Co."), "repaired", {"brand": "Fir, Elm & Co."}),
        (make_record(size="38,5 mm"), "repaired", {"size": "38,5 mm"}),
        (
            make_record(name="a, b", price="$2,000", brand="c, d"),
            "repaired",
            {"name": "a, b", "price_double": 2000.0, "brand": "c, d"},
        ),
    ]
    content = "\n".join([HEADER, *(text for text, _, _ in cases)])
    files_df = create_dataframe(
        spark, [{"file_id": 1, "content": content}], RAW_FILE_SCHEMA
    )
    repaired_df = repair_records(inspect_records(files_df))
    expected = [
        (record_no, status, *(defaults | overrides).values(), "Good")
        for record_no, (_, status, overrides) in enumerate(cases, start=1)
    ]
    assert_rows_equal(
        repaired_df.select("record_no", "status", *defaults, "condition"), expected
    )
