"""Command-line interface. Exits with 1 if a blocking data quality check fails, or 2 if the job raises an error."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmart import __version__
from tripmart.cli import lake, lineage, marts, quality, serving, streams
from tripmart.cli.common import Command
from tripmart.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, build a Spark session and run the requested command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tripmart")
    logger.setLevel(logging.INFO)
    try:
        return run(build_session(settings=dict(args.conf)), args)
    except Exception:
        logger.exception("%s did not finish", args.command.name)
        return 2


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given session and return its exit code."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name not in ("command", "conf")
    }
    return 1 if args.command.run(spark, **options) is False else 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tripmart", description="A warehouse of taxi trips on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (lake, marts, quality, lineage, serving, streams):
        for command in vars(module).values():
            if isinstance(command, Command):
                command.declare(
                    subparsers.add_parser(
                        command.name, help=command.help, description=command.help
                    )
                )
    return parser
