"""CLI commands that update tables from streaming sources."""

import argparse
from collections.abc import Sequence

from tripmart.cli.common import argument, command, deliveries, pair, read_stored_zones
from tripmart.plans.lake.deliveries import Deliveries
from tripmart.plans.lake.ingest import ZONE_LOOKUP
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import jobs
from tripmart.streaming.feeds import read_kafka_stream, read_file_stream
from tripmart.streaming.merged_fact import ingest_new_files, build_merged_fact_job

FEED_TABLE_NAMES = [live_table.table.name for live_table in jobs.FEED_TABLES]

LANDING_DIR_HELP = "the folder that Parquet files land in"
FILES_PER_BATCH_ARG = argument(
    "--files-per-batch",
    type=int,
    help="take a backlog of files in batches of this many",
)
TRIGGER_INTERVAL_ARG = argument(
    "--every",
    help='keep polling at an interval such as "1 minute" (default: end once caught up)',
)


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help=LANDING_DIR_HELP)
    source.add_argument(
        "--broker",
        type=pair,
        nargs="+",
        metavar="KEY=VALUE",
        help="options of Spark's Kafka source",
    )


@command(
    _add_source_arguments,
    argument(
        "--tables",
        nargs="+",
        choices=FEED_TABLE_NAMES,
        default=FEED_TABLE_NAMES,
        help="default: all",
    ),
    FILES_PER_BATCH_ARG,
    TRIGGER_INTERVAL_ARG,
)
def stream_feed(
    warehouse: Warehouse,
    folder: str | None,
    broker: Sequence[tuple[str, str]] | None,
    tables: Sequence[str],
    files_per_batch: int | None,
    every: str | None,
) -> None:
    """Stream trip messages from a landing directory or Kafka into the live feed tables."""
    spark = warehouse.spark
    zones = read_stored_zones(warehouse) if warehouse.has(ZONE_LOOKUP) else None
    job = jobs.build_feed_job(*(jobs.LIVE_TABLES[name] for name in tables), zones=zones)
    source = (
        read_kafka_stream(spark, dict(broker))
        if broker
        else read_file_stream(spark, folder, job.reads, files_per_batch)
    )
    job.start(warehouse, source, every).awaitTermination()


@command(
    argument("folder", help=LANDING_DIR_HELP), FILES_PER_BATCH_ARG, TRIGGER_INTERVAL_ARG
)
def stream_revenue(
    warehouse: Warehouse, folder: str, files_per_batch: int | None, every: str | None
) -> None:
    """Incrementally update the daily revenue rollup from raw trip files."""
    job = jobs.build_revenue_rollup_job()
    job.start(
        warehouse,
        read_file_stream(warehouse.spark, folder, job.reads, files_per_batch),
        every,
    ).awaitTermination()


@command(
    argument("folder", help=LANDING_DIR_HELP), FILES_PER_BATCH_ARG, TRIGGER_INTERVAL_ARG
)
def stream_runs(
    warehouse: Warehouse, folder: str, files_per_batch: int | None, every: str | None
) -> None:
    """Incrementally update the state of each job run from lineage event files."""
    job = jobs.build_run_progress_job()
    job.start(
        warehouse,
        read_file_stream(warehouse.spark, folder, job.reads, files_per_batch),
        every,
    ).awaitTermination()


@command(
    argument("folder", help=LANDING_DIR_HELP),
    deliveries,
    FILES_PER_BATCH_ARG,
    TRIGGER_INTERVAL_ARG,
)
def stream_merged(
    warehouse: Warehouse,
    folder: str,
    source: Deliveries,
    files_per_batch: int | None,
    every: str | None,
) -> None:
    """Merge trip messages and batch files into one fact table, where batch records supersede streamed ones."""
    spark = warehouse.spark
    zones = read_stored_zones(warehouse)
    job = build_merged_fact_job(zones, lambda _: source.read(spark))
    ingest_new_files(warehouse, source.read(spark), zones)
    job.start(
        warehouse, read_file_stream(spark, folder, job.reads, files_per_batch), every
    ).awaitTermination()


@command(argument("table", choices=jobs.LIVE_TABLES))
def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a streaming table into a few files with one row per key. Run only while the stream is not writing."""
    jobs.LIVE_TABLES[table].compact(warehouse)
