"""Tests that CSV parsing matches Python's regardless of split boundaries. All files are synthetic."""

import csv
import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from priceloupe.jobs.intake import publish_catalog
from priceloupe.jobs.reports import run_reports
from priceloupe.jobs.split import read_chunks, split_catalog
from priceloupe.session import overridden
from priceloupe.sources.csv_files import read_csv
from priceloupe.sources.csv_records import Block, BlockReader, split_columns
from priceloupe.sources.large_files import shard_csv
from priceloupe.tables.catalog import read_clean_catalog
from tests.brute_force import (
    assert_rows_equal,
    compute_brand_statistics,
    listing_of,
    parse_offers,
    parse_csv_records,
)
from tests.datasets import HEADER

TEXTS = [
    "plain",
    "",
    '"',
    "a,b",
    "two\nlines",
    '\n7,"like a record",$5\n',
    "時計",
    "w\\",
    "\n" * 300,
]


def write_listings(path, num_rows, start="", **dialect):
    rng = random.Random(num_rows)
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(start)
        records = ([id, *rng.choices(TEXTS, k=13)] for id in range(num_rows))
        csv.writer(file, **dialect).writerows([HEADER.split(","), *records])


@pytest.mark.parametrize("piece_bytes", [7, 2000, 10**6])
def test_sharding_preserves_listings(spark, tmp_path, piece_bytes):
    export_dir = tmp_path / "an export é"
    shard_dir = tmp_path / "pieces"
    export_dir.mkdir()
    write_listings(export_dir / "lf.csv", 40, lineterminator="\n")
    write_listings(export_dir / "crlf.csv", 30, start="\r\n\r\n")
    write_listings(export_dir / "marked.csv", 20, start="\ufeff", quoting=csv.QUOTE_ALL)
    (export_dir / "empty.csv").write_text("")
    (export_dir / "header.csv").write_text(HEADER)
    (export_dir / "unended.csv").write_text(f'{HEADER}\n\n1,"last\nrecord"')

    shard_count = shard_csv(spark, str(export_dir), str(shard_dir), piece_bytes)

    assert shard_count == len(list(shard_dir.iterdir()))
    assert (
        max(shard.stat().st_size for shard in shard_dir.iterdir()) < piece_bytes + 2000
    )
    assert_rows_equal(
        read_csv(spark, str(shard_dir)), read_csv(spark, str(export_dir)).collect()
    )


def make_malformed_csv(num_rows=300):
    """Return CSV text with mixed line endings, blank lines, stray quotes, long quoted fields and a very wide record."""
    rng = random.Random(num_rows)
    names = [
        "plain",
        '1.6"',
        '"two\r\nlines"',
        '"\n7,""a"",$5,b\n"',
        '"' + "x\n" * 400 + '"',
    ]
    brands = ["Alder", '"Fir, Elm"', "", f"Birch{',' * 20}"]
    lines = [
        f"{n},{rng.choice(names)},${n},{rng.choice(brands)}" for n in range(num_rows)
    ]
    lines.insert(num_rows // 2, f"x,wide,$7,Alder{',y' * 21_000}")
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r\n\r\n"]) for line in [HEADER, *lines]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", ",", "\n", "\r\n", 'b"', ',"",', ',"""\n",', '\n"c,\r\n"""\n']
        )
    ),
    st.integers(1, 40),
)
def test_each_record_is_read_once_for_any_block_size(fragments, block_size):
    content = "".join(fragments)
    in_quotes = False
    actual = []
    for start in range(0, len(content), block_size):
        block = Block("a.csv", start, start + block_size, in_quotes)
        for records in BlockReader(pa.BufferReader(content.encode()), block).records():
            actual += zip(
                *(column.to_pylist() for column in split_columns(records, range(3)))
            )
        in_quotes = BlockReader(pa.BufferReader(content.encode()), block).ends_quoted()[
            in_quotes
        ]
    padded_records = (
        [*record, "", ""][:3] for record in parse_csv_records(content)[1:]
    )
    assert actual == [
        tuple(field.encode() or None for field in record) for record in padded_records
    ]


def test_jobs_process_single_malformed_file_across_partitions(spark, tmp_path):
    content = make_malformed_csv()
    export_path = str(tmp_path / "export.csv")
    (tmp_path / "export.csv").write_bytes(content.encode())
    listings = [listing_of(record) for record in parse_csv_records(content)[1:]]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            read_csv(spark, export_path)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == 8
        )
        report_df = run_reports(spark, export_path, str(tmp_path / "reports")).by_brand
        split_catalog(spark, export_path, str(tmp_path / "chunks"), 100)
        publish_catalog(spark, export_path, str(tmp_path / "table"))
    assert_rows_equal(
        report_df.drop("priced_count"),
        compute_brand_statistics(parse_offers(content), running=False),
    )
    assert_rows_equal(
        read_chunks(spark, str(tmp_path / "chunks")).drop("chunk_no"), listings
    )
    published_df = read_clean_catalog(spark, str(tmp_path / "table"))
    assert_rows_equal(
        published_df.select("id", "name"), [listing[:2] for listing in listings]
    )


def test_reads_compressed_files_corrupt_files_and_fields_spanning_blocks(
    spark, tmp_path
):
    long_field = "line\n" * 600_000
    (tmp_path / "long.csv").write_text(f'{HEADER}\n1,"{long_field}"\n2,after\n')
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,packed".encode())
    )
    (tmp_path / "damaged.csv").write_bytes(b'id\n4,caf\xe9\n5,"never closed\n')
    expected = [
        (1, long_field),
        (2, "after"),
        (3, "packed"),
        (4, "caf\ufffd"),
        (5, "never closed"),
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        assert_rows_equal(read_csv(spark, str(tmp_path)).select("id", "name"), expected)


def test_sharding_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER)
    with pytest.raises(FileExistsError):
        shard_csv(spark, str(tmp_path / "a.csv"), str(tmp_path))
