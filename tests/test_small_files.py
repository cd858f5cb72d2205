"""Tests that ingesting many small files needs few tasks and restarts. All data is synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from priceloupe.functions.csv_text import parse_id, split_fields
from priceloupe.operators import validation
from priceloupe.schema import FILE_DROP_SCHEMA, RAW_FILE_SCHEMA
from priceloupe.session import get_parallelism
from priceloupe.sources.csv_files import read_csv
from priceloupe.sources.large_files import read_records
from priceloupe.sources.watched_folder import watch_listing_csv
from priceloupe.streaming.intake import FileDropCatalog
from priceloupe.streaming.replay import Replay
from priceloupe.streaming.runner import StreamSettings, await_all, start_query
from tests.brute_force import assert_rows_equal
from tests.datasets import HEADER, START_TIME, create_dataframe


def make_listing_csv(listing_id):
    return f"{HEADER}\n{listing_id},watch {listing_id}{',' * 12}\n"


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def replay_files(spark, file_count, sink, **waves):
    drops = [
        {
            "file_id": id,
            "path": f"{id}.csv",
            "dropped_at": START_TIME + timedelta(hours=id),
        }
        for id in range(file_count)
    ]
    files = [
        {"file_id": id, "content": make_listing_csv(id)} for id in range(file_count)
    ]
    with Replay(spark, **waves) as replay:
        listings = watch_listing_csv(spark, replay.inbox, columns=["id"])
        replay.play_drops(
            create_dataframe(spark, drops, FILE_DROP_SCHEMA),
            create_dataframe(spark, files, RAW_FILE_SCHEMA),
            lambda settings: start_query(listings, "ids", "append", sink, settings),
        )


@pytest.fixture
def many(spark):
    return 200 * get_parallelism(spark)


@pytest.fixture
def inbox(tmp_path_factory, many):
    input_dir = tmp_path_factory.mktemp("inbox")
    for id in range(many):
        (input_dir / f"{id}.csv").write_text(make_listing_csv(id))
    return str(input_dir)


def test_ingestion_reads_small_files_in_one_task_per_core(
    spark, inbox, many, tmp_path, monkeypatch
):
    task_counts, reports = [], []

    def read_records_spy(blocks):
        task_counts.append(count_nonempty_partitions(blocks))
        return read_records(blocks)

    monkeypatch.setattr("priceloupe.streaming.intake.read_records", read_records_spy)
    catalog = FileDropCatalog(spark, str(tmp_path / "catalog"))
    settings = StreamSettings(str(tmp_path / "progress"), catch_up=True)
    await_all(
        [
            catalog.watch(
                inbox, str(tmp_path / "quarantine"), settings, report=reports.append
            )
        ]
    )
    assert_rows_equal(
        catalog.read().select("id", "name"), [(id, f"watch {id}") for id in range(many)]
    )
    assert [report[1:] for report in reports] == [(many, many, 0)]
    assert task_counts == [get_parallelism(spark)]


def test_read_csv_reads_small_files_in_one_task_per_core(spark, inbox, many):
    listings = read_csv(spark, inbox, ["id"])
    assert_rows_equal(listings, [(id,) for id in range(many)])
    assert count_nonempty_partitions(listings) == get_parallelism(spark)


def test_stream_reads_small_files_in_one_task_per_core(spark, many):
    batches = []
    replay_files(
        spark,
        many,
        lambda df, _: batches.append((df.count(), count_nonempty_partitions(df))),
        waves=1,
    )
    assert batches == [(many, get_parallelism(spark))]


def test_long_replay_doubles_size_of_later_batches(spark):
    batches = []
    replay_files(
        spark, 60, lambda df, _: batches.append(sorted(df.collect())), chunks_per_wave=5
    )
    assert [id for batch in batches for (id,) in batch] == list(range(60))
    assert [len(batch) for batch in batches] == [5, 5, 5, 15, 30]


def test_raw_record_validation_matches_field_validation(spark):
    rng = random.Random(3)
    ids = [
        "7",
        "-7",
        "+07",
        '"7"',
        '"7"7',
        '"7',
        "",
        '""',
        " 7",
        '"7\n"',
        "x",
        str(2**63),
    ]
    texts = [
        "",
        "plain",
        '"a,b"',
        '"say ""hi"", ok"',
        '"two\nlines"',
        '"open',
        '5"',
        '"a"b',
        "\r",
    ]
    records = [
        (",".join([rng.choice(ids), *rng.choices(texts, k=rng.randint(11, 15))]),)
        for _ in range(5000)
    ]
    fields = split_fields(F.col("record"))
    parsed_ids = spark.createDataFrame(records, "record string").select(
        validation.parse_valid_id(F.col("record")),
        F.when(validation.schema_error(fields).isNull(), parse_id(F.get(fields, 0))),
    )
    assert {tuple(row) for row in parsed_ids.collect()} == {
        (7, 7),
        (-7, -7),
        (None, None),
    }
