"""Run one of the ready-made corpus queries: ``python -m tripmart.llm QUERY DATA_DIR [--output FOLDER]``."""

import argparse
import inspect

from tripmart.cli.common import OUTPUT_ARG, write_or_show, pair
from tripmart.llm import queries
from tripmart.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main() -> None:
    """Parse command-line arguments, create a Spark session and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="tripmart.llm", description="Operators for training corpora on Spark."
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--conf",
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    OUTPUT_ARG(parser)
    args = parser.parse_args()
    spark = build_session(settings=dict(args.conf))
    write_or_show(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
