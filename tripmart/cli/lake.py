"""Commands for ingesting source files and correcting loaded data."""

from pyspark.sql import functions as F

from tripmart.cli.common import argument, command, deliveries, show
from tripmart.plans.lake import drift, edits, reissues, snapshots
from tripmart.plans.lake.deliveries import Deliveries, with_file_metadata
from tripmart.plans.lake.ingest import LAKE, ZONE_LOOKUP, reload_lake, seed_lookup
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Warehouse


@command(
    deliveries,
    argument(
        "--recreate",
        action="store_true",
        help="redefine the table if it has other columns",
    ),
)
def ingest(warehouse: Warehouse, source: Deliveries, recreate: bool) -> None:
    """Overwrite the lake table with the raw trip files."""
    with RunLog(warehouse).run("ingest", source.paths, LAKE.name) as run:
        run.row_count = reload_lake(warehouse, source, recreate).count()
    print(f"{LAKE.name}: {run.row_count} rows")


@command(argument("path", help="a .csv file with a header, or a Parquet table"))
def seed(warehouse: Warehouse, path: str) -> None:
    """Overwrite the zone lookup from a CSV file or a Parquet table."""
    print(f"{ZONE_LOOKUP.name}: {seed_lookup(warehouse, path).count()} zones")


@command(argument("path", help="Parquet files that share a layout"))
def evolve(warehouse: Warehouse, path: str) -> None:
    """Append files to a lake table with schema evolution, and list the schema change history."""
    drift.append_with_schema_evolution(
        warehouse, path, with_file_metadata(warehouse.spark.read.parquet(path))
    )
    if warehouse.has(drift.SCHEMA_CHANGES):
        show(warehouse.read(drift.SCHEMA_CHANGES).orderBy("delivery", "column_name"))


@command(
    deliveries,
    argument(
        "--first",
        action="store_true",
        help="start the table over from first deliveries",
    ),
)
def reissue(warehouse: Warehouse, source: Deliveries, first: bool) -> None:
    """Upsert corrected files into a lake table by source file, replacing their earlier versions."""
    raw_df = source.read(warehouse.spark)
    if first:
        print(
            f"{reissues.DELIVERED.name}: {reissues.initialize_delivered_table(warehouse, raw_df).count()} rows"
        )
        return
    report_df = reissues.upsert_and_report(warehouse, raw_df)
    show(report_df.filter("outcome <> 'kept'").orderBy("source_file"))


@command(deliveries)
def snapshot(warehouse: Warehouse, source: Deliveries) -> None:
    """Commit each new load as a snapshot of a versioned lake table, and list the snapshots."""
    warehouse = snapshots.commit_loads(warehouse, source.read(warehouse.spark))
    show(warehouse.read(snapshots.SNAPSHOTS).orderBy("snapshot_no", ascending=False))


@command(
    argument("table"),
    argument(
        "statement", help='a query such as "SELECT 1 AS vendor_id, 9.5 AS fare_amount"'
    ),
)
def insert(warehouse: Warehouse, table: str, statement: str) -> None:
    """Insert rows into a table by column name. Omitted columns are set to null."""
    draft = warehouse.draft()
    edits.append_rows(draft, warehouse.table(table), warehouse.spark.sql(statement))
    draft.publish()


@command(
    argument("table"), argument("predicate", help='such as "fare_amount = -99999"')
)
def delete_from(warehouse: Warehouse, table: str, predicate: str) -> None:
    """Delete rows matching a SQL predicate from one table. Downstream tables are updated on the next build."""
    draft = warehouse.draft()
    deleted_count = edits.delete_where(
        draft, warehouse.table(table), F.expr(predicate)
    ).count()
    draft.publish()
    print(f"deleted {deleted_count} rows")
