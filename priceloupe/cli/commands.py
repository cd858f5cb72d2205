"""Shared helpers for CLI subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PREVIEW_ROWS = 20


class Commands:
    """Subcommand registry that uses each handler's docstring as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self,
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        /,
        **arguments: str,
    ) -> ArgumentParser:
        """Add a subcommand. ``arguments`` maps its positional argument names to their help text."""
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for argument, help_text in arguments.items():
            parser.add_argument(argument, help=help_text)
        return parser


def add_output_option(parser: ArgumentParser) -> None:
    """Add the ``--output`` option used with :func:`print_or_save`."""
    parser.add_argument("--output", help="save all rows to this new Parquet folder")


def print_or_save(df: DataFrame, output_path: str | None) -> None:
    """Write Parquet to ``output_path``, which must not exist yet, or print a preview if unset."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS)
