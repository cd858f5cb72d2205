"""Tests for streaming queries: micro-batch output, shutdown, failure handling and recovery."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from priceloupe.jobs.monitor import start_monitor
from priceloupe.schema import FEED_SCHEMA, LISTING_SCHEMA
from priceloupe.sources.watched_folder import watch_feed, watch_listing_csv
from priceloupe.streaming.alerts import PriceAlerts
from priceloupe.streaming.current import CurrentPrices, LatestListings
from priceloupe.streaming.repeats import SightingStatistics
from priceloupe.streaming.replay import Replay
from priceloupe.streaming.runner import StreamSettings, await_all, start_query
from priceloupe.streaming.sinks import (
    parquet_sink,
    latest_batch_sink,
    read_batches,
    read_latest_batch,
)
from priceloupe.streaming.views import ReferencePrices
from priceloupe.tables.summary import SummaryTable
from priceloupe.tables.versioned import KeyedTable
from tests.brute_force import assert_rows_equal
from tests.datasets import HEADER, create_dataframe, make_listing, make_sighting


class RecordingSink:
    """A sink that records the given columns of each micro-batch."""

    def __init__(self, *columns):
        self.columns = columns
        self.batches = []

    def __call__(self, batch, label):
        self.batches.append(
            sorted(tuple(row[c] for c in self.columns) for row in batch.collect())
        )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(
        str(tmp_path / "checkpoint"), catch_up=True, state_partitions=2
    )


def write_offers_csv(path, *offers):
    path.write_text(
        "\n".join([HEADER, *(f'1,,"{price}",{brand}' for brand, price in offers)])
    )


def append_feed_rows(spark, inbox, *rows):
    create_dataframe(spark, list(rows), FEED_SCHEMA).write.mode("append").parquet(
        str(inbox)
    )


def replay_feed(spark, rows, start_stream):
    with Replay(spark, waves=2) as replay:
        replay.record_parquet(create_dataframe(spark, rows, FEED_SCHEMA))
        replay.play(start_stream(watch_feed(spark, replay.inbox), replay.settings))


def inject_failure_after(func):
    """The action, followed by a made-up crash before Spark can record the batch as done."""

    def wrapper(*args):
        func(*args)
        raise RuntimeError("made-up crash")

    return wrapper


def test_monitor_resumes_from_checkpoint_and_reads_each_path_once(
    spark, inbox, settings
):
    row_sink = RecordingSink("name", "price_double")
    stats_sink = RecordingSink("brand", "row_count", "Prix moyen")

    def run_monitor():
        await_all(start_monitor(spark, str(inbox), row_sink, stats_sink, settings))

    write_offers_csv(inbox / "a.csv", ("Alder", "$3,000"), ("Birch", "$7"))
    run_monitor()
    write_offers_csv(inbox / "a.csv", ("Alder", "$999"))
    write_offers_csv(inbox / "_unfinished.csv", ("Alder", "$999"))
    write_offers_csv(inbox / "made-years-ago.csv", ("Alder", "Price on request"))
    os.utime(inbox / "made-years-ago.csv", (1e9, 1e9))
    run_monitor()

    assert row_sink.batches == [[("N/A", 7.0), ("N/A", 3000.0)], [("N/A", 0.0)]]
    assert stats_sink.batches == [
        [("Alder", 1, "3,000.00"), ("Birch", 1, "7.00")],
        [("Alder", 2, "1,500.00"), ("Birch", 1, "7.00")],
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sink_failure_stops_all_monitor_queries(spark, inbox, settings):
    write_offers_csv(inbox / "a.csv", ("Alder", "$1"))
    interval_settings = replace(settings, catch_up=False, interval="1 second")
    queries = start_monitor(
        spark,
        str(inbox),
        RecordingSink(),
        inject_failure_after(RecordingSink()),
        interval_settings,
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_parquet_sink_is_idempotent_on_batch_retry(spark, inbox, settings, tmp_path):
    write_offers_csv(inbox / "a.csv", ("Alder", "$1"))
    listings = watch_listing_csv(spark, str(inbox))
    sink = parquet_sink(str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException):
        await_all(
            [
                start_query(
                    listings, "rows", "append", inject_failure_after(sink), settings
                )
            ]
        )
    await_all([start_query(listings, "rows", "append", sink, settings)])
    assert read_batches(spark, str(tmp_path / "out"), LISTING_SCHEMA).count() == 1


def test_sightings_are_deduplicated_across_crashes(
    spark, inbox, settings, tmp_path, monkeypatch
):
    def refresh_view():
        view = SightingStatistics(spark, str(tmp_path / "view"))
        await_all([view.follow(watch_feed(spark, str(inbox)), settings)])
        return view.read()

    append_feed_rows(
        spark,
        inbox,
        make_sighting(1, 1, 7, seen=1, price="$1"),
        make_sighting(1, 2, 7, 1, price="$1"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SummaryTable, "add", inject_failure_after(SummaryTable.add))
        refresh_view()
    append_feed_rows(
        spark,
        inbox,
        make_sighting(2, 1, 7, seen=1, price="$1"),
        make_sighting(2, 2, 7, 2, price="$5"),
    )
    assert_rows_equal(refresh_view().select("sighting_count", "mean_price"), [(2, 3.0)])


def test_late_arriving_sighting_does_not_overwrite_newer_record(
    spark, inbox, settings, tmp_path
):
    steps = [(5, "$1", 1.0), (2, "$2", 1.0), (None, "$3", 1.0), (5, "$4", 4.0)]
    for chunk, (seen, price, expected) in enumerate(steps):
        append_feed_rows(spark, inbox, make_sighting(chunk, 1, 7, seen, price=price))
        table = LatestListings(spark, str(tmp_path / "latest"))
        await_all([table.follow(watch_feed(spark, str(inbox)), settings)])
        assert_rows_equal(table.read().select("id", "price_double"), [(7, expected)])


def test_current_prices_retract_superseded_offers(spark, inbox, settings, tmp_path):
    prices = CurrentPrices(spark, str(tmp_path / "view"))

    def ingest_and_read_stats(*rows):
        append_feed_rows(spark, inbox, *rows)
        await_all([prices.follow(watch_feed(spark, str(inbox)), settings)])
        return prices.read().select("brand", "listing_count", "max_price")

    initial_stats = ingest_and_read_stats(
        make_sighting(1, 1, 7, seen=1, brand="Alder", price="$900"),
        make_sighting(1, 2, 8, seen=1, brand="Alder", price="$5"),
        make_sighting(1, 3, 9, seen=1, brand="Birch", price="$6"),
    )
    assert_rows_equal(initial_stats, [("Alder", 2, 900.0), ("Birch", 1, 6.0)])
    updated_stats = ingest_and_read_stats(
        make_sighting(2, 1, 7, seen=2, arrived=9, brand="Alder", price=None),
        make_sighting(2, 2, 9, seen=2, arrived=9, brand="Cedar", price="$6"),
    )
    assert_rows_equal(updated_stats, [("Alder", 2, 5.0), ("Cedar", 1, 6.0)])


def test_current_prices_recover_from_crash_between_table_commits(
    spark, tmp_path, monkeypatch
):
    def apply_batch(chunk, price):
        df = create_dataframe(
            spark, [make_sighting(chunk, 1, 7, seen=chunk, price=price)], FEED_SCHEMA
        )
        CurrentPrices(spark, str(tmp_path)).apply(df, f"batch {chunk}")

    apply_batch(1, "$1")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(KeyedTable, "upsert", inject_failure_after(lambda *args: None))
        apply_batch(2, "$2")
    apply_batch(2, "$2")
    apply_batch(3, "$3")
    assert_rows_equal(
        CurrentPrices(spark, str(tmp_path)).read(), [("N/A", 1, 1, 3.0, 3.0, 3.0)]
    )


def test_batch_upserts_only_affected_references(spark, tmp_path, monkeypatch):
    sink = RecordingSink("ref", "row_count")
    monkeypatch.setattr(KeyedTable, "upsert", lambda table, *args: sink(*args) or True)
    rows = [
        make_sighting(1, 1, 7, ref="a"),
        make_sighting(1, 2, 8, ref="b"),
        make_sighting(2, 1, 9, ref="a"),
    ]
    replay_feed(spark, rows, ReferencePrices(spark, str(tmp_path)).follow)
    assert sink.batches == [[("a", 1), ("b", 1)], [("a", 2)]]


@pytest.mark.parametrize("chunks_per_wave, waves", [(1000, 3), (30, 4)])
def test_chunks_with_same_arrival_time_are_split_across_batches(
    spark, chunks_per_wave, waves
):
    sink = RecordingSink("chunk_id")
    with Replay(spark, chunks_per_wave=chunks_per_wave) as replay:
        replay.record_parquet(
            create_dataframe(
                spark, [make_sighting(n, 1, n) for n in range(120)], FEED_SCHEMA
            )
        )
        feed = watch_feed(spark, replay.inbox)
        replay.play(start_query(feed, "chunks", "append", sink, replay.settings))
    assert [len(batch) for batch in sink.batches] == [120 // waves] * waves
    assert [chunk for batch in sink.batches for (chunk,) in batch] == list(range(120))


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    sink = latest_batch_sink(str(tmp_path))
    snapshot = spark.range(3)
    sink(snapshot, "batch 1")
    with pytest.raises(PySparkException):
        sink(snapshot.filter("raise_error('made-up crash') IS NULL"), "batch 2")
    assert_rows_equal(
        read_latest_batch(spark, str(tmp_path), snapshot.schema), snapshot.collect()
    )


def test_alert_is_emitted_once_in_same_batch_as_source_row(spark, tmp_path):
    reference_key = {"brand": "Alder", "ref": "1"}
    catalog = create_dataframe(
        spark,
        [
            make_listing(1, price="$10", **reference_key),
            make_listing(2, price="$20", **reference_key),
        ],
    )
    rows = [
        make_sighting(1, 1, 7, price="$9", **reference_key),
        make_sighting(1, 2, 7, price="$10", **reference_key),
        make_sighting(2, 1, None, arrived=5, price="$21", **reference_key),
    ]
    replay_feed(spark, rows, PriceAlerts(spark, str(tmp_path), catalog).follow)
    sink = RecordingSink("price_double", "alert")
    for batch_dir in sorted(tmp_path.iterdir()):
        sink(spark.read.parquet(str(batch_dir)), batch_dir.name)
    assert sink.batches == [[(9.0, "below")], [(21.0, "above")]]
