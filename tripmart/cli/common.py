"""The ``@command`` decorator, shared CLI arguments and I/O helpers."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.models import stage_zones
from tripmart.plans.lake.deliveries import Deliveries
from tripmart.plans.lake.ingest import LAKE, ZONE_LOOKUP
from tripmart.sources.inputs import read_lake_trips
from tripmart.sources.warehouse import Table, Warehouse
from tripmart.streaming.jobs import LIVE_TABLES

ArgumentAdder = Callable[[argparse.ArgumentParser], object]

MAX_DISPLAY_ROWS = 100


class Command:
    """A CLI subcommand. Its handler takes a Warehouse or a SparkSession and returns False if a data check fails."""

    def __init__(
        self,
        function: Callable[..., bool | None],
        arguments: Sequence[ArgumentAdder],
        on_warehouse: bool,
    ):
        self.function = function
        self.arguments = arguments
        self.on_warehouse = on_warehouse
        self.name = function.__name__.replace("_", "-")
        self.help = function.__doc__

    def declare(self, parser: argparse.ArgumentParser) -> None:
        """Add the command's arguments to its parser."""
        parser.set_defaults(command=self)
        for add_argument in self.arguments:
            add_argument(parser)
        if self.on_warehouse:
            parser.add_argument(
                "--warehouse",
                required=True,
                metavar="FOLDER",
                help="where the tables are stored",
            )
            parser.add_argument(
                "--database",
                default="tripmart",
                help="the catalog database to register tables in",
            )
        parser.add_argument(
            "--conf",
            type=pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )

    def run(self, spark: SparkSession, **options) -> bool | None:
        """Call the handler with the parsed options."""
        if deliveries in self.arguments:
            options["source"] = Deliveries(
                tuple(options["source"]),
                options.pop("own_layouts"),
                options.pop("format"),
            )
        if self.on_warehouse:
            return self.function(
                Warehouse(spark, options.pop("warehouse"), options.pop("database")),
                **options,
            )
        return self.function(spark, **options)


def command(
    *arguments: ArgumentAdder, on_warehouse: bool = True
) -> Callable[[Callable], Command]:
    """Return a decorator that wraps a function in a Command, using its docstring as the help text."""
    return lambda function: Command(function, arguments, on_warehouse)


def argument(name: str, **options) -> ArgumentAdder:
    """Return a function that adds one argument to a parser. Options are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(name, **options)


def deliveries(parser: argparse.ArgumentParser) -> None:
    """Add the raw trip input arguments, which the handler receives as a single ``source`` parameter."""
    parser.add_argument("source", nargs="+", help="a file, folder or glob of raw trips")
    parser.add_argument(
        "--own-layouts",
        action="store_true",
        help="read each source with the schema of its files",
    )
    parser.add_argument(
        "--format", default="parquet", help="the Spark data source to read them with"
    )


LAKE_ARG = argument(
    "--lake",
    default=LAKE.name,
    help="the models' trips: a table of the warehouse, DATABASE.TABLE, or a Parquet path",
)
OUTPUT_ARG = argument(
    "--output",
    help="write the whole result to this new folder, as CSV if it ends in .csv, else Parquet",
)
RUN_AT_ARG = argument(
    "--run-at",
    type=datetime.fromisoformat,
    help="the UTC time to log test results under (default: now)",
)


def pair(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a (key, value) tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table by name, merging its partial rows if it is maintained by a streaming job."""
    return (
        LIVE_TABLES[name].read(warehouse)
        if name in LIVE_TABLES
        else warehouse.read(Table(name))
    )


def read_lake(warehouse: Warehouse, lake: str) -> DataFrame:
    """Read trips from the table or path given by ``--lake``, which may be externally managed."""
    spark = warehouse.spark
    if "/" in lake:
        return read_lake_trips(spark, lake)
    return spark.table(lake) if "." in lake else warehouse.read(Table(lake))


def read_stored_zones(warehouse: Warehouse) -> DataFrame:
    """Read and stage the zone lookup used to enrich trips."""
    return stage_zones(warehouse.read(ZONE_LOOKUP))


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows without truncating values."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write the full result to the ``--output`` path as CSV or Parquet, or print a preview if no path is given."""
    if not output_path:
        show(df)
    elif output_path.endswith(".csv"):
        df.write.csv(output_path, header=True, escape='"')
    else:
        df.write.parquet(output_path)
