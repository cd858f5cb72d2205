"""Tests for ingestion, reshuffling, appraisals, time on market and title parsing. All files are synthetic."""

import math
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from priceloupe.cli import main
from priceloupe.operators.titles import recover_from_titles
from priceloupe.plans import chunks, streams
from priceloupe.session import overridden
from priceloupe.sources.dataset import read_feed, read_listings
from priceloupe.sources.watched_folder import watch_feed
from priceloupe.streaming.appraisals import Appraisals
from priceloupe.streaming.intake import FileDropCatalog
from priceloupe.streaming.runner import StreamSettings, await_all
from priceloupe.streaming.spells import TimeOnMarket
from priceloupe.tables.versioned import KeyedTable
from tests.brute_force import (
    assert_rows_equal,
    parse_id,
    listing_of,
    price_of,
    parse_csv_records,
)
from tests.datasets import (
    HEADER,
    create_dataframe,
    make_listing,
    read_table,
    make_sighting,
)
from tests.test_streaming import append_feed_rows, inject_failure_after


@pytest.fixture
def once(tmp_path):
    return StreamSettings(str(tmp_path / "progress"), catch_up=True, state_partitions=2)


def test_file_drops_are_upserted_into_catalog(spark, data_dir):
    contents = {
        row["file_id"]: row["content"] for row in read_table(data_dir, "listing_files")
    }
    expected = {
        row["id"]: (*row.values(), None, None)
        for row in read_table(data_dir, "listings")
    }
    file_drops = [
        (d["dropped_at"], d["file_id"], d["path"])
        for d in read_table(data_dir, "file_drops")
    ]
    earliest_by_path = {
        path: (dropped_at, file_id)
        for dropped_at, file_id, path in sorted(file_drops, reverse=True)
    }
    for dropped_at, file_id in sorted(earliest_by_path.values()):
        for record in parse_csv_records(contents.get(file_id, ""))[1:]:
            if len(record) == 14 and parse_id(record[0]) is not None:
                expected[parse_id(record[0])] = (
                    *listing_of(record),
                    file_id,
                    dropped_at,
                )
    assert_rows_equal(
        streams.stream_drops_to_catalog(spark, data_dir), expected.values()
    )


def test_ingestion_is_exactly_once_after_failure(spark, tmp_path, once, capsys):
    input_dir, table_dir, quarantine_dir = (
        tmp_path / name for name in ("inbox", "catalog", "quarantine")
    )
    input_dir.mkdir()

    def write_input_file(name, mtime, *lines):
        (input_dir / name).write_text("\n".join([HEADER, *lines]))
        os.utime(input_dir / name, (mtime, mtime))

    empty_fields = "," * 12
    write_input_file(
        "a.csv", 20, f"1,first{empty_fields}", f"1,last{empty_fields}", "2,short"
    )
    catalog = FileDropCatalog(spark, str(table_dir))
    small_partitions = overridden(spark, {"spark.sql.files.maxPartitionBytes": "20"})
    with small_partitions, pytest.raises(StreamingQueryException):
        await_all(
            [
                catalog.watch(
                    str(input_dir),
                    str(quarantine_dir),
                    once,
                    report=inject_failure_after(str),
                )
            ]
        )
    write_input_file(
        "late.csv",
        10,
        f"1,older{empty_fields}",
        f"3,new{empty_fields}",
        f"x,bad{empty_fields}",
    )
    (input_dir / "empty.csv").touch()
    main(
        [
            "intake",
            str(input_dir),
            str(table_dir),
            str(quarantine_dir),
            once.checkpoint,
            "--catch-up",
        ]
    )

    assert (
        capsys.readouterr().out.count("files=1, sound_records=2, unsound_records=1")
        == 2
    )
    main(["show-intake", str(table_dir), "--output", str(tmp_path / "copy")])
    listings_df = spark.read.parquet(str(tmp_path / "copy")).select(
        "id", "name", "dropped_at"
    )
    timestamps = [datetime(1970, 1, 1, second=second) for second in (20, 10)]
    assert_rows_equal(listings_df, zip([1, 3], ["last", "new"], timestamps))
    quarantined_df = spark.read.parquet(f"{quarantine_dir}/*")
    quarantined_df = quarantined_df.selectExpr("right(path, 5)", "reason", "fields[1]")
    assert_rows_equal(
        quarantined_df,
        [("a.csv", "too_few_fields", "short"), ("e.csv", "bad_id", "bad")],
    )


def test_reshuffle_preserves_raw_records_and_assigns_contiguous_ranks(spark, data_dir):
    expected = [
        (file["file_id"], *listing_of(record))
        for file in read_table(data_dir, "listing_files")
        for record in parse_csv_records(file["content"])[1:]
    ]
    shuffled_df = chunks.reshuffle_raw_files(spark, data_dir)
    assert_rows_equal(shuffled_df.drop("shuffle_rank", "group_no"), expected)
    assert sorted(row.shuffle_rank for row in shuffled_df.collect()) == list(
        range(1, len(expected) + 1)
    )


def test_rebalance_overwrites_output_with_evenly_sized_files_with_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("header\n" + "7,copy\n" * 101)
    paths = str(tmp_path / "a.csv"), str(tmp_path / "out")
    for rows_per_chunk in ("10", "50"):
        main(["rebalance", *paths, "--rows-per-chunk", rows_per_chunk])
    files = [
        parse_csv_records(file.read_text()) for file in tmp_path.glob("out/*/*.csv")
    ]
    assert Counter(len(records) - 1 for records in files) == {34: 2, 33: 1}
    assert all(records[0] == HEADER.split(",") for records in files)


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_every_feed_row_is_appraised(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    known_ids = {None, *(row["id"] for row in read_table(data_dir, "listings"))}
    expected = [
        (
            row["chunk_id"],
            row["line_no"],
            row["id"],
            row["id"] not in known_ids,
            price_of(row["price"]),
        )
        for row in read_table(data_dir, "listing_feed")
    ]
    appraised_df = streams.stream_appraise_listings(spark, data_dir)
    assert_rows_equal(appraised_df.drop("predicted_price"), expected)
    assert all(0 < row.predicted_price < math.inf for row in appraised_df.collect())


def test_saved_appraiser_resumes_from_checkpoint_and_beats_baseline(
    spark, larger_dir, tmp_path, once
):
    catalog_dir, model_dir, input_dir, output_dir = (
        str(tmp_path / name) for name in ("c", "m", "in", "out")
    )
    read_listings(spark, larger_dir).write.parquet(catalog_dir)
    main(["train-appraiser", catalog_dir, model_dir])
    spark.range(0).write.parquet(catalog_dir, mode="overwrite")
    feed_df = read_feed(spark, larger_dir)
    for predicate in ("line_no % 2 = 0", "line_no % 2 = 1"):
        feed_df.filter(predicate).write.parquet(input_dir, mode="append")
        main(
            [
                "appraise",
                input_dir,
                model_dir,
                output_dir,
                once.checkpoint,
                "--catch-up",
            ]
        )
    appraisals = Appraisals(spark, output_dir, model_dir)
    assert appraisals.read().count() == feed_df.count()
    metrics = appraisals.errors().first()
    assert (
        metrics.new_count > 500 and metrics.model_error <= 0.85 * metrics.baseline_error
    )


def test_late_sighting_merges_two_listing_periods_after_failure(
    spark, tmp_path, once, monkeypatch
):
    def ingest_and_read_periods(*rows):
        append_feed_rows(spark, tmp_path / "inbox", *rows)
        view = TimeOnMarket(spark, str(tmp_path / "view"))
        await_all([view.follow(watch_feed(spark, str(tmp_path / "inbox")), once)])
        return view.read().select("sighting_count", "brand", "status")

    rows_with_gap = make_sighting(1, 1, 7, seen=0, brand="Alder"), make_sighting(
        1, 2, 7, seen=168, arrived=335
    )
    assert_rows_equal(
        ingest_and_read_periods(*rows_with_gap),
        [(1, "Alder", "relisted"), (1, "N/A", "active")],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", inject_failure_after(KeyedTable.upsert))
        ingest_and_read_periods(
            make_sighting(2, 1, 7, seen=80),
            make_sighting(2, 2, 7, seen=168, brand="Birch"),
        )
    assert_rows_equal(
        ingest_and_read_periods(make_sighting(3, 1, None, arrived=336)),
        [(3, "Birch", "gone")],
    )


def test_title_recovery_uses_longest_whole_word_match_and_most_frequent_spelling(spark):
    known_models = ["Diver", "diver GMT", "diver GMT", "Diver GMT", "Élan"]
    expected_by_title = {
        "Alder DIVER gmt": "diver GMT",
        "diver  GMT": "Diver",
        "Divers": None,
        "élan": None,
    }
    rows = [
        make_listing(n, brand="Alder", model=model)
        for n, model in enumerate(known_models, 10)
    ]
    rows += [
        make_listing(n, brand="Alder", name=title, model="-")
        for n, title in enumerate(expected_by_title)
    ]
    rows.append(make_listing(9, brand="alder", name="Diver"))
    recovered_df = (
        recover_from_titles(create_dataframe(spark, rows))
        .filter("id < 10")
        .select("id", "model")
    )
    assert_rows_equal(recovered_df, [*enumerate(expected_by_title.values()), (9, None)])
