"""End-to-end tests for each CLI subcommand."""

import pytest

from priceloupe.cli import main
from priceloupe.cli.streams import VIEWS
from priceloupe.learning.brand_model import predict_brands
from priceloupe.learning.price_model import estimate_prices
from priceloupe.learning.segments import segment_market
from priceloupe.plans.registry import discover_queries
from priceloupe.schema import FEED_SCHEMA
from priceloupe.sources.csv_files import csv_writer
from priceloupe.tables.catalog import StoredCatalog
from tests.brute_force import assert_rows_equal
from tests.datasets import (
    make_edge_case_listings,
    create_dataframe,
    make_listing,
    read_table,
    make_sighting,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("cli") / "export"
    csv_writer(create_dataframe(spark, make_edge_case_listings())).save(str(export_dir))
    return export_dir


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("cli") / "feed"
    row = make_sighting(1, 1, 7, seen=1, brand="Alder", ref="1", price="$9")
    create_dataframe(spark, [row], FEED_SCHEMA).write.parquet(str(feed_dir))
    return feed_dir


def test_split_then_monitor(run, export, tmp_path):
    assert "3 chunks" in run(
        "split", export, tmp_path / "chunks", "--rows-per-chunk", 5
    )
    stdout = run("monitor", tmp_path / "chunks", tmp_path / "progress", "--catch-up")
    assert "price_double" in stdout
    assert "Prix médian" in stdout
    assert "2,666.67" in stdout


def test_monitor_writes_to_output_directories(spark, run, export, tmp_path):
    output_args = ["--rows-to", tmp_path / "rows", "--board-to", tmp_path / "board"]
    run(
        "monitor",
        export,
        tmp_path / "progress",
        "--catch-up",
        "--files-per-batch",
        5,
        *output_args,
    )
    assert spark.read.parquet(str(tmp_path / "rows" / "*")).count() == 14
    run("board", tmp_path / "board", "--output", tmp_path / "copy")
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 5


def test_split_and_stream_is_idempotent(run, export, tmp_path):
    for _ in range(2):
        stdout = run(
            "split-and-stream", export, tmp_path / "chunks", "--rows-per-chunk", 5
        )
    assert stdout.count("Batch ") == 3
    assert "3,444.80" in stdout.split("Batch ")[-1]


def test_batch_and_streaming_reports_match(run, export, tmp_path):
    assert "2,000.00" in run("report", export, tmp_path / "batch")
    run(
        "stream-reports",
        export,
        tmp_path / "stream",
        tmp_path / "progress",
        "--catch-up",
    )

    def read_reports(report_dir):
        return {
            f.parent.name: sorted(f.read_bytes().splitlines())
            for f in report_dir.glob("*/*.csv")
        }

    assert len(read_reports(tmp_path / "batch")) == 4
    assert read_reports(tmp_path / "stream") == read_reports(tmp_path / "batch")


@pytest.mark.parametrize("command", ["validate", "repair", "publish"])
def test_csv_to_table(spark, run, export, tmp_path, command):
    quarantine_args = [tmp_path / "quarantine"] if command == "validate" else []
    run(command, export, tmp_path / "table", *quarantine_args)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 14


@pytest.mark.parametrize("view", VIEWS)
def test_show_view_before_and_after_follow(run, arrivals, tmp_path, view):
    assert "Alder" not in run("show", view, tmp_path / "view")
    run(
        "follow", arrivals, view, tmp_path / "view", tmp_path / "progress", "--catch-up"
    )
    assert "Alder" in run("show", view, tmp_path / "view")


def test_alerts_are_saved(spark, run, arrivals, tmp_path):
    catalog_dir = tmp_path / "catalog"
    alerts_dir = tmp_path / "alerts"
    create_dataframe(
        spark, [make_listing(1, brand="Alder", ref="1", price="$5")]
    ).write.parquet(str(catalog_dir))
    run(
        "alerts", arrivals, catalog_dir, alerts_dir, tmp_path / "progress", "--catch-up"
    )
    assert spark.read.parquet(str(alerts_dir / "*")).first().alert == "above"


def test_refresh_reports_already_applied_load(run, export, tmp_path):
    assert "applied monday" in run("refresh", export, tmp_path, "monday")
    assert "nothing changed" in run("refresh", export, tmp_path, "monday")


def test_archive_load_and_merge(spark, run, sample_dir, tmp_path):
    feed_path = f"{sample_dir}/listing_feed.parquet"
    listings_path = f"{sample_dir}/listings.parquet"
    feed_rows = read_table(sample_dir, "listing_feed")
    run("archive", feed_path, tmp_path / "archive")
    assert spark.read.parquet(str(tmp_path / "archive")).count() == len(feed_rows)

    run("load", listings_path, tmp_path / "catalog", "start")
    assert "updated" in run("merge", feed_path, tmp_path / "catalog", "march")
    ids = {row["id"] for row in [*feed_rows, *read_table(sample_dir, "listings")]} - {
        None
    }
    assert StoredCatalog(spark, str(tmp_path / "catalog")).read().count() == len(ids)


def test_query_prints_or_saves(spark, run, sample_dir, tmp_path):
    assert "chunk_count" in run("query", "count_rows_and_chunks", sample_dir)
    run("query", "overall_mean_price", sample_dir, "--output", tmp_path / "mean")
    assert spark.read.parquet(str(tmp_path / "mean")).columns == [
        "priced_count",
        "mean_price",
    ]


def test_shard_then_report(run, export, tmp_path):
    assert "pieces" in run("shard", export, tmp_path / "pieces", "--piece-bytes", 100)
    assert "2,000.00" in run("report", tmp_path / "pieces", tmp_path / "reports")


@pytest.mark.parametrize(
    "kind, learn",
    [
        ("prices", estimate_prices),
        ("brands", predict_brands),
        ("segments", segment_market),
    ],
)
def test_saved_model_predictions_match_freshly_trained_model(
    spark, run, sample_dir, tmp_path, kind, learn
):
    listings_path = f"{sample_dir}/listings.parquet"
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "out"
    expected_column = "listing_count" if kind == "segments" else "test_count"
    assert expected_column in run(f"train-{kind}", listings_path, model_dir)
    run(f"predict-{kind}", listings_path, model_dir, "--output", output_dir)
    saved_df = spark.read.parquet(str(output_dir))
    assert_rows_equal(
        saved_df,
        learn(spark.read.parquet(listings_path)).select(*saved_df.columns).collect(),
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(query.__doc__ in stdout for query in discover_queries().values())
