"""Commands for recording and querying data lineage."""

from tripmart.cli.common import (
    OUTPUT_ARG,
    argument,
    command,
    write_or_show,
    deliveries,
    show,
    read_stored_zones,
)
from tripmart.operators import lineage, runs
from tripmart.plans.lake.deliveries import Deliveries
from tripmart.plans.lineage import events as reported
from tripmart.plans.lineage.column_links import COLUMN_LINEAGE_EDGES
from tripmart.plans.lineage.links import LINEAGE_EDGES, merge_events
from tripmart.plans.lineage.tracing import trace_to_files
from tripmart.schemas import RUN_EVENTS
from tripmart.sources.inputs import create_dataframe, read_with_schema
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Warehouse


@command(OUTPUT_ARG)
def history(warehouse: Warehouse, output: str | None) -> None:
    """List the jobs that have run in this warehouse, with their latest state."""
    write_or_show(
        runs.job_runs(RunLog(warehouse).events()).orderBy("latest_time"), output
    )


@command(
    argument("dataset"),
    argument("--column", help="trace this column of a model to its raw columns"),
    OUTPUT_ARG,
)
def upstream(
    warehouse: Warehouse, dataset: str, column: str | None, output: str | None
) -> None:
    """Show the recorded lineage path from each raw source to a dataset."""
    target_df = create_dataframe(
        warehouse.spark,
        [(dataset, column)],
        {"model_name": "string", "column_name": "string"},
    )
    if column:
        write_or_show(
            lineage.trace_columns(
                target_df,
                lineage.build_column_edges(warehouse.read(COLUMN_LINEAGE_EDGES)),
            ),
            output,
        )
    else:
        edges_df = lineage.build_dataset_edges(RunLog(warehouse).events())
        write_or_show(
            lineage.trace_to_sources(target_df.select("model_name"), edges_df), output
        )


@command(
    argument(
        "--events", help="a Parquet table of run events (default: this warehouse's own)"
    )
)
def links(warehouse: Warehouse, events: str | None) -> None:
    """Merge a batch of run events into the lineage edge table, and list the current edges."""
    merge_events(
        warehouse,
        (
            read_with_schema(warehouse.spark, events, RUN_EVENTS)
            if events
            else RunLog(warehouse).events()
        ),
    )
    show(
        warehouse.read(LINEAGE_EDGES)
        .filter("is_current")
        .orderBy("dst_dataset", "src_dataset")
    )


@command(deliveries)
def trace(warehouse: Warehouse, source: Deliveries) -> None:
    """Store all rejected or failing rows, and list the source files with the most bad rows."""
    files_df = trace_to_files(
        warehouse, source.read(warehouse.spark), read_stored_zones(warehouse)
    )
    show(files_df.orderBy("bad_rows", ascending=False))


@command(
    argument("folder", help="text files with one JSON event to a line"), OUTPUT_ARG
)
def ingest_events(warehouse: Warehouse, folder: str, output: str | None) -> None:
    """Parse lineage events into run event, column edge and test result tables, and build a dataset catalog."""
    reported.ingest_events(warehouse, folder)
    print(
        f"{reported.MALFORMED_EVENTS.name}: {warehouse.read(reported.MALFORMED_EVENTS).count()} lines"
    )
    tables = (
        reported.REPORTED_RUN_EVENTS,
        reported.REPORTED_COLUMN_EDGES,
        reported.REPORTED_TEST_LOG,
    )
    write_or_show(lineage.build_dataset_catalog(*map(warehouse.read, tables)), output)
