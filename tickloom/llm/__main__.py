"""Apply a corpus operator to a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.texts_without_boilerplate,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.license_scan,
    queries.url_verdicts,
    queries.predicted_languages,
    queries.archived_pages,
    queries.packed_sequences,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing its folder parameters as options."""
    parser = argparse.ArgumentParser(prog="tickloom.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        help_text = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=help_text, description=help_text
        )
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument(
            "--output", help="new Parquet folder; default: print the first rows"
        )
        _, _, *options = inspect.signature(query).parameters
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", metavar="FOLDER")
        subparser.set_defaults(query=query, options=options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    options = {option: getattr(args, option) for option in args.options}
    result_df = args.query(spark or build_session(args.local), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
