"""Command-line entry point for corpus queries: ``python -m wikisift.llm QUERY DATA_DIR OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wikisift.llm.queries import ALL_QUERIES, token_file_contents
from wikisift.session import build_session
from wikisift.sources.scratch import store


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="wikisift.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir",
            help="holds documents.parquet, and labels or benchmark if needed",
        )
        subparser.add_argument("output", help="folder for the result, as Parquet")
        if query is token_file_contents:
            subparser.add_argument(
                "--keep-in", dest="output_dir", help="a new folder for the token files"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    store(query(spark or build_session(), **options), output_path)


if __name__ == "__main__":
    main()
