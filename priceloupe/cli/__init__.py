"""CLI with one subcommand per job. Master and memory settings come from spark-submit."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from priceloupe.cli import batch, models, streams
from priceloupe.cli.commands import Commands
from priceloupe.session import get_job_settings, overridden


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``, or on the command line."""
    parser = ArgumentParser(
        prog="priceloupe", description="Price analytics for watch listings."
    )
    commands = Commands(parser)
    batch.register(commands)
    streams.register(commands)
    models.register(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("priceloupe").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"priceloupe {args.command}").getOrCreate()
    with overridden(spark, get_job_settings(spark)):
        args.run(spark, args)
