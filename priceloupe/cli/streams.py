"""Subcommands that run file streaming jobs and read their stored output."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from priceloupe.cli.commands import (
    PREVIEW_ROWS,
    Commands,
    add_output_option,
    print_or_save,
)
from priceloupe.jobs.monitor import start_monitor
from priceloupe.jobs.reports import start_reports
from priceloupe.schema import LISTING_SCHEMA
from priceloupe.sources.watched_folder import watch_feed
from priceloupe.streaming.alerts import PriceAlerts
from priceloupe.streaming.appraisals import Appraisals
from priceloupe.streaming.current import CurrentPrices, LatestListings
from priceloupe.streaming.intake import FileDropCatalog
from priceloupe.streaming.repeats import SightingStatistics
from priceloupe.streaming.runner import StreamSettings, await_all
from priceloupe.streaming.running import read_board
from priceloupe.streaming.sinks import console_sink, parquet_sink, latest_batch_sink
from priceloupe.streaming.spells import TimeOnMarket
from priceloupe.streaming.views import (
    DailyPrices,
    DistinctListings,
    FeedView,
    ReferencePrices,
)

VIEWS: dict[str, Callable[[SparkSession, str], FeedView]] = {
    "latest-listings": LatestListings,
    "current-prices": CurrentPrices,
    "without-repeats": SightingStatistics,
    "daily-prices": DailyPrices,
    "reference-prices": ReferencePrices,
    "distinct-listings": DistinctListings,
    "time-on-market": TimeOnMarket,
}

_CSV_FOLDER_HELP = "folder in which listing CSV files arrive"
_FEED_FOLDER_HELP = "folder in which Parquet files of feed rows arrive"
_INTAKE_HELP = "folder of the catalog that the intake keeps"


def register(commands: Commands) -> None:
    """Register the streaming subcommands."""
    monitor_parser = commands.add("monitor", _monitor, folder=_CSV_FOLDER_HELP)
    monitor_parser.add_argument(
        "--rows-to", help="keep the cleaned listings here instead of printing"
    )
    monitor_parser.add_argument(
        "--board-to", help="keep the latest statistics here instead of printing"
    )
    reports_parser = commands.add(
        "stream-reports",
        _stream_reports,
        folder=_CSV_FOLDER_HELP,
        reports="folder for the four reports",
    )
    alerts_parser = commands.add(
        "alerts",
        _stream_alerts,
        folder=_FEED_FOLDER_HELP,
        catalog="Parquet listings",
        path="folder for alerts",
    )
    appraise_parser = commands.add(
        "appraise",
        _appraise,
        folder=_FEED_FOLDER_HELP,
        model="a trained appraiser",
        path="for results",
    )
    intake_parser = commands.add(
        "intake",
        _run_intake,
        folder=_CSV_FOLDER_HELP,
        catalog=_INTAKE_HELP,
        quarantine="for unsound records",
    )
    intake_parser.add_argument(
        "--start-from", help="Parquet listings that the catalog holds at first"
    )
    add_output_option(commands.add("show-intake", _show_intake, catalog=_INTAKE_HELP))
    follow_parser = commands.add("follow", _follow_view, folder=_FEED_FOLDER_HELP)
    show_parser = commands.add("show", _show_view)
    add_output_option(show_parser)
    add_output_option(
        commands.add(
            "board", _show_brand_statistics, path="the monitor's --board-to folder"
        )
    )
    for parser in (follow_parser, show_parser):
        parser.add_argument("view", choices=VIEWS, metavar="view", help="%(choices)s")
        parser.add_argument("path", help="folder in which the view is stored")
    for parser in (
        monitor_parser,
        reports_parser,
        alerts_parser,
        appraise_parser,
        intake_parser,
        follow_parser,
    ):
        _add_stream_options(parser)


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "checkpoint", help="durable folder for progress; reuse it to resume"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", help="time between batches, such as '15 seconds'"
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="stop after the present files"
    )
    parser.add_argument("--files-per-batch", type=int, help="default: all that are new")
    parser.add_argument("--state-partitions", type=int, help="fixed by the first run")


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.checkpoint, args.interval, args.catch_up, args.state_partitions
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV files from a folder and emit cleaned listings and running brand statistics."""
    queries = start_monitor(
        spark,
        args.folder,
        row_sink=(
            parquet_sink(args.rows_to) if args.rows_to else console_sink(PREVIEW_ROWS)
        ),
        board_sink=(
            latest_batch_sink(args.board_to) if args.board_to else console_sink()
        ),
        settings=_build_stream_settings(args),
        files_per_batch=args.files_per_batch,
        keep_numbers=bool(args.board_to),
    )
    await_all(queries)


def _show_brand_statistics(spark: SparkSession, args: Namespace) -> None:
    """Read the monitor's latest saved statistics, even while it is running."""
    print_or_save(read_board(spark, args.path), args.output)


def _stream_reports(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV files from a folder and keep the four saved reports up to date."""
    query = start_reports(
        spark,
        args.folder,
        args.reports,
        _build_stream_settings(args),
        args.files_per_batch,
    )
    await_all([query])


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed and save rows priced outside the catalog range for their reference number."""
    catalog_df = spark.read.schema(LISTING_SCHEMA).parquet(args.catalog)
    _run_view_stream(spark, PriceAlerts(spark, args.path, catalog_df), args)


def _appraise(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed, save a predicted price per row, and print error metrics on completion."""
    appraisals = Appraisals(spark, args.path, args.model)
    _run_view_stream(spark, appraisals, args)
    appraisals.errors().show()


def _run_intake(spark: SparkSession, args: Namespace) -> None:
    """Stream a CSV folder, upserting valid records into a catalog and quarantining the rest."""
    catalog = FileDropCatalog(spark, args.catalog)
    if args.start_from:
        catalog.start_from(spark.read.schema(LISTING_SCHEMA).parquet(args.start_from))
    options = {"files_per_batch": args.files_per_batch, "report": print}
    await_all(
        [
            catalog.watch(
                args.folder, args.quarantine, _build_stream_settings(args), **options
            )
        ]
    )


def _show_intake(spark: SparkSession, args: Namespace) -> None:
    """Read the catalog maintained by the intake job, as of its latest micro-batch."""
    print_or_save(FileDropCatalog(spark, args.catalog).read(), args.output)


def _follow_view(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed and keep a materialized view up to date."""
    _run_view_stream(spark, VIEWS[args.view](spark, args.path), args)


def _show_view(spark: SparkSession, args: Namespace) -> None:
    """Read a materialized view as of its latest micro-batch, even while its stream is running."""
    print_or_save(VIEWS[args.view](spark, args.path).read(), args.output)


def _run_view_stream(spark: SparkSession, view: FeedView, args: Namespace) -> None:
    feed_df = watch_feed(spark, args.folder, args.files_per_batch)
    await_all([view.follow(feed_df, _build_stream_settings(args))])
