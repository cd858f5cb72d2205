"""Apply one corpus operator to a whole dataset, and save its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from priceloupe.llm import queries

QUERIES = (
    queries.warc_round_trip,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.boilerplate_lines,
    queries.jaccard_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        "python -m priceloupe.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder with the dataset's Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        SparkSession.builder.getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
