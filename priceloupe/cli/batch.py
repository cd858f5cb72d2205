"""Subcommands for batch jobs."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from priceloupe.cli.commands import Commands, add_output_option, print_or_save
from priceloupe.jobs.intake import (
    load_with_quarantine,
    load_with_repairs,
    publish_catalog,
)
from priceloupe.jobs.monitor import split_and_stream
from priceloupe.jobs.reports import run_reports
from priceloupe.jobs.split import rebalance_files, split_catalog
from priceloupe.operators.chunking import ROWS_PER_CHUNK
from priceloupe.operators.cleaning import clean_listings
from priceloupe.operators.shuffling import DEFAULT_SEED
from priceloupe.plans.registry import discover_queries
from priceloupe.schema import FEED_SCHEMA, LISTING_SCHEMA, OFFER_COLUMNS
from priceloupe.sources.csv_files import read_csv
from priceloupe.sources.large_files import SHARD_BYTES, shard_csv
from priceloupe.sources.raw_files import read_whole_files
from priceloupe.streaming.sinks import console_sink
from priceloupe.tables.archive import write_daily_archive
from priceloupe.tables.catalog import StoredCatalog
from priceloupe.tables.summary import SummaryTable

_CSV_HELP = "a listing CSV file, or a folder of them"
_FEED_HELP = "Parquet feed rows"
_CHUNKS_HELP = "folder for the chunk files; its content is replaced"
_TABLE_HELP = "folder for the Parquet table; its content is replaced"
_CATALOG_HELP = "folder of the stored catalog"
_LABEL_HELP = "a name for this load; a name that was used before changes nothing"


def register(commands: Commands) -> None:
    """Register the batch subcommands."""
    _register_csv_jobs(commands)
    commands.add("archive", _archive, feed=_FEED_HELP, archive="folder of the archive")
    commands.add(
        "load",
        _load,
        listings="Parquet listings",
        catalog=_CATALOG_HELP,
        label=_LABEL_HELP,
    )
    commands.add(
        "merge", _merge, feed=_FEED_HELP, catalog=_CATALOG_HELP, label=_LABEL_HELP
    )
    _register_query(commands)


def _register_query(commands: Commands) -> None:
    queries = discover_queries()
    parser = commands.add("query", _query)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder with the dataset's Parquet tables")
    add_output_option(parser)


def _register_csv_jobs(commands: Commands) -> None:
    split_parser = commands.add("split", _split, input=_CSV_HELP, chunks=_CHUNKS_HELP)
    rebalance_parser = commands.add(
        "rebalance", _rebalance, input=_CSV_HELP, chunks=_CHUNKS_HELP
    )
    for parser in (split_parser, rebalance_parser):
        parser.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="chooses the order"
        )
    split_stream_parser = commands.add(
        "split-and-stream", _split_and_stream, input=_CSV_HELP, chunks=_CHUNKS_HELP
    )
    for parser in (split_parser, rebalance_parser, split_stream_parser):
        parser.add_argument("--rows-per-chunk", type=int, default=ROWS_PER_CHUNK)

    commands.add(
        "report", _report, input=_CSV_HELP, reports="folder for the four reports"
    )
    commands.add("publish", _publish, input=_CSV_HELP, table=_TABLE_HELP)
    refresh_parser = commands.add(
        "refresh", _refresh, input=_CSV_HELP, summary="its folder", label=_LABEL_HELP
    )
    add_output_option(refresh_parser)

    commands.add(
        "validate",
        _validate,
        input=_CSV_HELP,
        table=_TABLE_HELP,
        quarantine=_TABLE_HELP,
    )
    commands.add("repair", _repair, input=_CSV_HELP, table=_TABLE_HELP)
    shard_parser = commands.add(
        "shard", _shard, input=_CSV_HELP, pieces="new folder for the pieces"
    )
    shard_parser.add_argument("--piece-bytes", type=int, default=SHARD_BYTES)


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Shard large CSV files at record boundaries, for jobs that read whole files."""
    print(
        f"{shard_csv(spark, args.input, args.pieces, args.piece_bytes)} pieces in {args.pieces}"
    )


def _split(spark: SparkSession, args: Namespace) -> None:
    """Randomly split a catalog CSV into chunk files."""
    chunk_count = split_catalog(
        spark, args.input, args.chunks, args.rows_per_chunk, args.seed
    )
    print(f"{chunk_count} chunks in {args.chunks}")


def _rebalance(spark: SparkSession, args: Namespace) -> None:
    """Randomly redistribute CSV records into evenly sized files."""
    rebalanced_df = rebalance_files(
        spark, args.input, args.chunks, args.rows_per_chunk, args.seed
    )
    print(f"{rebalanced_df.count()} records in {args.chunks}")


def _split_and_stream(spark: SparkSession, args: Namespace) -> None:
    """Split a catalog CSV, then stream its chunks and print the brand statistics."""
    split_and_stream(
        spark, args.input, args.chunks, console_sink(), args.rows_per_chunk
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the four brand reports from listing CSV files and print the overall statistics."""
    print(run_reports(spark, args.input, args.reports).describe())


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Convert a catalog CSV into a cleaned table optimized for reads by brand."""
    publish_catalog(spark, args.input, args.table)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of listing CSV files to the brand summary table and output its statistics."""
    summary = SummaryTable(spark, args.summary)
    batch_df = clean_listings(read_csv(spark, args.input, OFFER_COLUMNS))
    _print_load_status(summary.add(batch_df, args.label), args.label)
    print_or_save(
        summary.statistics().orderBy("row_count", ascending=False), args.output
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Load valid CSV records into a table and quarantine the invalid ones."""
    load_with_quarantine(
        read_whole_files(spark, args.input), args.table, args.quarantine
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a table, realigning shifted columns."""
    load_with_repairs(read_whole_files(spark, args.input), args.table)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive feed rows by arrival date, overwriting the dates present in the input."""
    write_daily_archive(spark.read.schema(FEED_SCHEMA).parquet(args.feed), args.archive)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Initialize a stored catalog from a table of listings."""
    listings_df = spark.read.schema(LISTING_SCHEMA).parquet(args.listings)
    _print_load_status(
        StoredCatalog(spark, args.catalog).load(listings_df, args.label), args.label
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest feed row per listing into a stored catalog and print change counts."""
    catalog = StoredCatalog(spark, args.catalog)
    applied = catalog.merge(
        spark.read.schema(FEED_SCHEMA).parquet(args.feed), args.label
    )
    _print_load_status(applied, args.label)
    if applied:
        catalog.read().groupBy("outcome").count().show()
    for folder in catalog.obsolete_folders():
        print(f"no longer needed: {folder}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    print_or_save(discover_queries()[args.name](spark, args.data_dir), args.output)


def _print_load_status(applied: bool, label: str) -> None:
    print(
        f"applied {label}"
        if applied
        else f"{label} was applied before; nothing changed"
    )
