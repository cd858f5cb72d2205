"""Check that chunks, groups and samples are complete, shuffled and independent of partitioning."""

from collections import Counter
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F

from priceloupe.jobs.split import read_chunks, split_catalog
from priceloupe.operators.chunking import (
    assign_chunks,
    count_chunks,
    assign_round_robin_groups,
    sample_exactly,
)
from priceloupe.operators.shuffling import rank_by_permutation
from priceloupe.session import overridden
from priceloupe.sources.csv_files import csv_writer, read_csv
from priceloupe.storage import materialize
from tests.brute_force import assert_rows_equal, parse_csv_records
from tests.datasets import HEADER, create_dataframe, make_listing


@pytest.mark.parametrize(
    "rows, sizes", [(0, []), (800, [400, 400]), (801, [400, 400, 1])]
)
def test_every_chunk_but_the_last_is_full(spark, rows, sizes):
    assigned = assign_chunks(spark.range(rows), 400).collect()
    assert sorted(row.shuffle_rank for row in assigned) == list(range(1, rows + 1))
    assert Counter(row.chunk_no for row in assigned) == dict(enumerate(sizes))
    assert count_chunks(spark.range(rows), 400).first() == (rows, len(sizes))


def test_chunk_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    baseline = set(assign_chunks(df, 100).collect())
    assert set(assign_chunks(df.repartition(5), 100).collect()) == baseline
    assert set(assign_chunks(df, 100, seed=1).collect()) != baseline


def test_groups_are_balanced_and_rank_is_uncorrelated_with_id(spark):
    assigned = assign_round_robin_groups(materialize(spark.range(10_001))).collect()
    assert Counter(row.group_no for row in assigned) == {0: 3334, 1: 3334, 2: 3333}
    assert all(row.group_no == (row.shuffle_rank - 1) % 3 for row in assigned)
    assert (
        abs(
            correlation(
                [row.id for row in assigned], [row.shuffle_rank for row in assigned]
            )
        )
        < 0.04
    )


@pytest.mark.parametrize("rows", [1, 2, 3, 12, 99, 100, 101])
def test_permutation_assigns_each_rank_once_for_any_grid_shape(spark, rows):
    ranked_df, count = rank_by_permutation(spark.range(rows, numPartitions=3))
    assert count == rows
    assert sorted(row.shuffle_rank for row in ranked_df.collect()) == list(
        range(1, rows + 1)
    )


def test_groups_are_balanced_for_filtered_joined_and_csv_inputs(spark, tmp_path):
    listings_df = materialize(
        create_dataframe(
            spark, [make_listing(n, brand="ab"[n % 2]) for n in range(200)]
        )
    )
    csv_writer(listings_df).save(str(tmp_path), mode="append")
    duplicate_ids_df = spark.range(400).selectExpr("id % 200 AS id")
    csv_dfs = read_csv(spark, str(tmp_path)), spark.read.csv(str(tmp_path), header=True)
    for df in (
        listings_df.filter("brand = 'a'"),
        listings_df.join(duplicate_ids_df, "id"),
        *csv_dfs,
    ):
        assigned = assign_round_robin_groups(df, 25).collect()
        assert sorted(row.shuffle_rank for row in assigned) == list(
            range(1, df.count() + 1)
        )
        assert set(Counter(row.group_no for row in assigned).values()) == {25}


def test_permutation_distributes_contiguous_and_strided_rows_randomly(spark):
    num_rows, num_buckets = 90_000, 30
    ranked = rank_by_permutation(spark.range(num_rows))[0].collect()
    for get_group in (
        lambda id: id * num_buckets // num_rows,
        lambda id: id % num_buckets,
    ):
        observed_counts = Counter(
            (get_group(id), (rank - 1) * num_buckets // num_rows) for id, rank in ranked
        )
        chi_squared = sum(
            (count - 100) ** 2 / 100 for count in observed_counts.values()
        )
        assert chi_squared == pytest.approx((num_buckets - 1) ** 2, rel=0.2)


def test_permutation_is_independent_of_input_splits(spark, tmp_path, no_broadcast):
    df = spark.range(20_000, numPartitions=2).withColumn("text", F.lit("copy"))
    df.write.option("parquet.block.size", 4096).parquet(str(tmp_path), mode="append")
    expected = set(rank_by_permutation(spark.read.parquet(str(tmp_path)))[0].collect())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        actual = set(
            rank_by_permutation(spark.read.parquet(str(tmp_path)))[0].collect()
        )
    assert actual == expected


def test_sample_has_exact_size_and_is_uniform(spark):
    ids = [row.id for row in sample_exactly(spark.range(1_000_000)).collect()]
    assert len(set(ids)) == len(ids) == 5000
    assert all(
        400 < count < 600 for count in Counter(id // 100_000 for id in ids).values()
    )


def test_sample_has_exact_size_when_all_hashes_are_high(spark):
    high_hash_df = spark.range(20_000).filter("xxhash64(42, id) > 0")
    assert sample_exactly(high_hash_df, 10).count() == 10


def test_chunk_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        assign_chunks(spark.range(3), 0)


def test_split_job_overwrites_output_with_one_shuffled_file_per_chunk(spark, tmp_path):
    export = str(tmp_path / "export")
    output = tmp_path / "chunks"
    rows = [make_listing(n, name='a "b",\nc\\') for n in range(1000)]
    rows += [make_listing(None, name="copy")] * 500
    csv_writer(create_dataframe(spark, rows)).save(export)

    assert split_catalog(spark, export, str(output), 7) == 215
    assert len(list(output.glob("*/*.csv"))) == 215
    assert split_catalog(spark, export, str(output), 400) == 4

    files = [
        parse_csv_records(file.read_text()) for file in sorted(output.glob("*/*.csv"))
    ]
    assert [len(records) - 1 for records in files] == [400, 400, 400, 300]
    for header, *records in files:
        assert header == HEADER.split(",")
        assert 420 < fmean(int(record[0]) for record in records if record[0]) < 580
        assert 0.2 < fmean(record[1] == "copy" for record in records) < 0.45
    assert_rows_equal(
        read_chunks(spark, str(output)).drop("chunk_no"), [row.values() for row in rows]
    )


def test_split_job_does_not_overwrite_unrelated_files(spark, tmp_path):
    export = tmp_path / "catalog.csv"
    export.write_text(f"{HEADER}\n1")
    for output in (tmp_path, export):
        with pytest.raises(FileExistsError):
            split_catalog(spark, str(export), str(output))
    assert export.is_file()
