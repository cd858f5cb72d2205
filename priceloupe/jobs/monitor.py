"""Streaming price monitor that cleans incoming listings and maintains running brand statistics."""

import math

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloupe.jobs.split import split_catalog
from priceloupe.operators.chunking import ROWS_PER_CHUNK
from priceloupe.operators.cleaning import clean_listings
from priceloupe.schema import OFFER_COLUMNS
from priceloupe.sources.watched_folder import watch_listing_csv
from priceloupe.storage import WorkFolder
from priceloupe.streaming.runner import Sink, StreamSettings, await_all, start_query
from priceloupe.streaming.running import brand_board


def start_monitor(
    spark: SparkSession,
    input_folder: str,
    row_sink: Sink,
    board_sink: Sink,
    settings: StreamSettings,
    files_per_batch: int | None = None,
    keep_numbers: bool = False,
) -> list[StreamingQuery]:
    """Start the monitor's two streaming queries on a folder of listing CSV files.

    ``row_sink`` receives each cleaned listing once. After each micro-batch, ``board_sink`` receives
    the five labelled statistics for all brands, plus unrounded values if ``keep_numbers`` is set.
    """
    listings_df = watch_listing_csv(spark, input_folder, files_per_batch)
    offers_df = watch_listing_csv(spark, input_folder, files_per_batch, OFFER_COLUMNS)
    brand_stats_df = brand_board(offers_df, keep_numbers=keep_numbers)
    listings_query = start_query(
        clean_listings(listings_df), "listings", "append", row_sink, settings
    )
    try:
        return [
            listings_query,
            start_query(brand_stats_df, "board", "complete", board_sink, settings),
        ]
    except Exception:
        listings_query.stop()
        raise


def split_and_stream(
    spark: SparkSession,
    input_path: str,
    chunk_folder: str,
    board_sink: Sink,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    max_batches: int = 3,
    keep_numbers: bool = False,
) -> None:
    """Split a catalog export, then stream all chunk files to compute brand statistics.

    The stream starts only after the split has committed its files. It uses a fresh checkpoint,
    since state from an earlier run would count both the new files and those they replace.
    """
    chunk_count = split_catalog(spark, input_path, chunk_folder, rows_per_chunk)
    offers_df = watch_listing_csv(
        spark, chunk_folder, math.ceil(chunk_count / max_batches), OFFER_COLUMNS
    )
    brand_stats_df = brand_board(offers_df, keep_numbers=keep_numbers)
    with WorkFolder(spark, "checkpoint") as checkpoint:
        settings = StreamSettings(checkpoint.path, catch_up=True)
        await_all(
            [start_query(brand_stats_df, "board", "complete", board_sink, settings)]
        )
