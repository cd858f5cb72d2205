"""Tests for stored tables: idempotent writes, atomic commits and partition pruning."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloupe.operators.cleaning import clean_listings
from priceloupe.schema import FEED_SCHEMA
from priceloupe.session import overridden
from priceloupe.sources.dataset import read_feed, read_listings
from priceloupe.storage import (
    Folder,
    WorkFolder,
    materialize,
    shared_root,
    temporary_results,
)
from priceloupe.tables.archive import read_daily_archive, write_daily_archive
from priceloupe.tables.catalog import (
    StoredCatalog,
    read_clean_catalog,
    write_clean_catalog,
)
from priceloupe.tables.summary import SummaryTable
from priceloupe.tables.versioned import (
    BatchLabel,
    ConcurrentWriteError,
    CountTable,
    KeyedTable,
    VersionedTable,
)
from tests.brute_force import assert_rows_equal
from tests.datasets import create_dataframe, make_listing, make_sighting


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key long, value long")


@pytest.fixture
def pair_schema(spark):
    return StructType.fromDDL("key long, value long")


def test_work_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with WorkFolder(spark, "test") as work_dir:
        assert work_dir.path.startswith(shared_root(spark))
        assert materialize(spark.range(3), work_dir).count() == 3
        assert len(work_dir.names()) == 1
    assert work_dir.name not in Folder(spark, shared_root(spark)).names()


def test_temporary_results_are_deleted_on_exit(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    outer_df = materialize(spark.range(2))
    entries_before = Folder(spark, shared_root(spark)).names()
    with temporary_results(spark):
        assert materialize(outer_df).count() == 2
    assert Folder(spark, shared_root(spark)).names() == entries_before
    assert (
        outer_df.count() == 2
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )


def test_overridden_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.priceloupe.test": "on"}
    with pytest.raises(KeyError), overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_commit_is_idempotent_per_label_after_reopening(
    spark, tmp_path, pairs, pair_schema
):
    label = "loads/2024-03-04 10:00.é"
    assert VersionedTable(spark, str(tmp_path), pair_schema).replace(
        pairs((1, 1)), label
    )
    reopened = VersionedTable(spark, str(tmp_path), pair_schema)
    assert not reopened.replace(pairs((2, 2)), label)
    assert_rows_equal(reopened.read(), [(1, 1)])


def test_failed_commit_changes_nothing_and_can_be_retried(
    spark, tmp_path, pairs, pair_schema
):
    table = VersionedTable(spark, str(tmp_path), pair_schema)
    table.replace(pairs((1, 1)), "first")
    with pytest.raises(PySparkException):
        table.replace(pairs((2, 2)).filter(F.raise_error("lost").isNull()), "second")
    reopened = VersionedTable(spark, str(tmp_path), pair_schema)
    assert_rows_equal(reopened.read(), [(1, 1)])
    assert reopened.replace(pairs((2, 2)), "second")
    assert_rows_equal(reopened.read(), [(2, 2)])


def test_stale_writer_raises_concurrent_write_error(
    spark, tmp_path, pairs, pair_schema
):
    writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), pair_schema) for _ in range(2)
    )
    writer.replace(pairs((1, 1)), "first")
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(pairs((2, 2)), "second")
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path), pair_schema).read(), [(1, 1)]
    )


@pytest.mark.parametrize("newest_by, winner", [([], -19), (["value"], -1)])
def test_compaction_preserves_upserts(
    spark, tmp_path, pairs, pair_schema, newest_by, winner
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), pair_schema, ["key"], newest_by, compact_after=1
        )

    open_table().upsert(pairs((0, -1), (1, 1)), "batch 1")
    previous_run_paths = set(tmp_path.iterdir())
    table = open_table()
    for n in range(2, 20):
        table.upsert(pairs((0, -n), (n, n)), f"batch {n}")
    assert_rows_equal(
        open_table().read(), [(0, winner), *((n, n) for n in range(1, 20))]
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) < 8
    assert len(list(tmp_path.glob("*-*"))) < len(list(tmp_path.glob("commits/0*")))
    assert previous_run_paths <= set(tmp_path.iterdir())


def test_counts_accumulate_across_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key long, weight long")
    table = CountTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    batches = [[(None, 1), (1, 2), (2, 5)], [(1, -1)], [(None, 3)], [(1, -1)], [(3, 1)]]
    for batch_id, batch in enumerate(batches):
        table.upsert(spark.createDataFrame(batch, schema), f"batch {batch_id}")
    assert_rows_equal(table.read(), [(None, 4), (2, 5), (3, 1)])


def test_pruning_batch_commit_markers_preserves_idempotency(
    spark, tmp_path, pair_schema
):
    def make_df(n):
        return spark.range(n, n + 1, numPartitions=1).selectExpr(
            "id AS key", "id AS value"
        )

    VersionedTable(spark, str(tmp_path), pair_schema).replace(make_df(0), "earlier run")
    (previous_run_snapshot,) = tmp_path.glob("snapshot-*")
    table = VersionedTable(spark, str(tmp_path), pair_schema)
    load_labels = [f"load {n}" for n in range(10)]
    batch_labels = [
        BatchLabel.of("old", 0),
        *(BatchLabel.of("new", n) for n in range(30)),
    ]
    for n, label in enumerate(load_labels + batch_labels):
        assert table.replace(make_df(n), label)

    reopened = VersionedTable(spark, str(tmp_path), pair_schema)
    assert len(list(tmp_path.glob("commits/0*"))) == 1 + len(load_labels) + 1 + 3
    assert not any(
        reopened.replace(make_df(-1), label)
        for label in ["earlier run", *load_labels, *batch_labels]
    )
    assert reopened.obsolete_folders() == [str(previous_run_snapshot)]
    assert reopened.replace(make_df(99), BatchLabel.of("old", 1))
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path), pair_schema).read(), [(99, 99)]
    )


def test_summary_table_ignores_duplicate_load(spark, tmp_path):
    for label, price in [("monday", "$1"), ("tuesday", "$3"), ("monday", "$1")]:
        listings = clean_listings(
            create_dataframe(spark, [make_listing(1, brand="Alder", price=price)])
        )
        SummaryTable(spark, str(tmp_path)).add(listings, label)
    expected = [("Alder", 2, 2.0, 2**0.5, 3.0, 1.0)]
    assert_rows_equal(SummaryTable(spark, str(tmp_path)).statistics(), expected)


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.load(read_listings(spark, awkward_dir), "catalog")
    catalog.merge(read_feed(spark, awkward_dir), "feed")
    merged = catalog.read().collect()
    assert {row.outcome for row in merged} == {
        "kept",
        "inserted",
        "unchanged",
        "updated",
    }
    assert catalog.merge(read_feed(spark, awkward_dir), "feed again")
    assert {row.outcome for row in catalog.read().collect()} == {"kept", "unchanged"}
    assert_rows_equal(catalog.read().drop("outcome"), [row[:-1] for row in merged])


def test_brand_filter_prunes_other_partitions(spark, awkward_dir, tmp_path):
    cleaned = clean_listings(read_listings(spark, awkward_dir))
    for _ in range(2):
        write_clean_catalog(cleaned, str(tmp_path))
    assert_rows_equal(read_clean_catalog(spark, str(tmp_path)), cleaned.collect())

    brand_df = read_clean_catalog(spark, str(tmp_path), "007")
    brand_file = brand_df.select(F.input_file_name()).first()[0]
    for file in tmp_path.glob("*/*.parquet"):
        if f"/{file.parent.name}/" not in brand_file:
            file.write_text("spoilt on purpose, so that reading it would fail")
    expected = cleaned.filter("brand = '007'").collect()
    assert_rows_equal(read_clean_catalog(spark, str(tmp_path), "007"), expected)


def test_daily_archive_overwrites_only_affected_partition(spark, tmp_path):
    monday_rows = [make_sighting(chunk, 1, chunk, arrived=chunk) for chunk in range(20)]
    for rows in (
        [*monday_rows, make_sighting(20, 1, 20, arrived=30)],
        [make_sighting(21, 1, 21, arrived=31)],
    ):
        write_daily_archive(
            create_dataframe(spark, rows, FEED_SCHEMA).repartition(4), str(tmp_path)
        )
    archived = read_daily_archive(spark, str(tmp_path))
    assert {row.id for row in archived.collect()} == {*range(20), 21}
    assert len(archived.inputFiles()) == 2
