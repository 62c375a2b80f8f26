"""Commands for building and maintaining the star schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import functions as F

from tripmart.cli.common import (
    LAKE_ARG,
    RUN_AT_ARG,
    argument,
    command,
    deliveries,
    read_lake,
    show,
    read_stored_zones,
)
from tripmart.operators.models import stage_zones
from tripmart.operators.zones import parse_zone_lines
from tripmart.plans.lake.deliveries import Deliveries, get_source_files
from tripmart.plans.lake.ingest import LAKE, LAKE_FILES, ZONE_LOOKUP, seed_lookup
from tripmart.plans.lake.reissues import FileUpsert
from tripmart.plans.marts import gate, maintenance, staleness
from tripmart.plans.marts.build import (
    FACT,
    MODEL_NAMES,
    attach_rollup,
    build_models,
    compute_control_totals,
)
from tripmart.plans.marts.refresh import RefreshJob, build_refresh_report
from tripmart.plans.quality.checkpoints import run_zone_lookup_checkpoint
from tripmart.sources.inputs import read_lookup_lines
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Warehouse


@command(
    deliveries,
    argument(
        "--zones", help="seed the lookup from here first (default: use the stored one)"
    ),
    argument("--run-id", help="the id of a stopped run to resume"),
    RUN_AT_ARG,
)
def refresh(
    warehouse: Warehouse,
    source: Deliveries,
    zones: str | None,
    run_id: str | None,
    run_at: datetime | None,
) -> bool:
    """Reload the lake, then build and test every model, recording lineage. Fails if an error-severity test fails."""
    if zones:
        seed_lookup(warehouse, zones)
    job = RefreshJob(warehouse, run_id, run_at)
    print(f"run id: {job.run_id}", flush=True)
    outcomes = job.run(source, warehouse.read(ZONE_LOOKUP))
    show(build_refresh_report(warehouse.spark, outcomes))
    return all(outcome.status == "ok" for outcome in outcomes.values())


@command(
    argument(
        "--select",
        nargs="+",
        choices=MODEL_NAMES,
        metavar="MODEL",
        help="from: %(choices)s",
    ),
    LAKE_ARG,
)
def build(warehouse: Warehouse, select: Sequence[str] | None, lake: str) -> None:
    """Rebuild all models, or the selected ones, without running tests."""
    trips_df = read_lake(warehouse, lake)
    lookup_df = warehouse.read(ZONE_LOOKUP)
    files_df = warehouse.read(LAKE_FILES) if lake == LAKE.name else None
    show(
        compute_control_totals(
            build_models(
                warehouse,
                trips_df,
                lookup_df,
                select or MODEL_NAMES,
                RunLog(warehouse),
                files_df,
            )
        )
    )


@command(
    deliveries,
    argument(
        "--reissued", help="Parquet files that replace those of the same source_file"
    ),
)
def republish(warehouse: Warehouse, source: Deliveries, reissued: str | None) -> bool:
    """Rebuild the fact table and daily mart with any corrected files, and publish unless a blocking test fails."""
    raw_df = source.read(warehouse.spark)
    files_df = get_source_files(raw_df)
    if reissued:
        corrections_df = Deliveries((reissued,), own_layouts=True).read(warehouse.spark)
        # Mark superseded files as processed too, or the next incremental load would ingest them again.
        raw_df = FileUpsert(corrections_df).applied_to(raw_df)
        files_df = files_df.unionByName(get_source_files(corrections_df))
    published = gate.write_audit_publish(
        warehouse, raw_df, read_stored_zones(warehouse), files_df
    )
    show(warehouse.read(gate.PUBLISH_ATTEMPTS).orderBy(F.desc("attempt")).limit(1))
    return published


@command(deliveries)
def load(warehouse: Warehouse, source: Deliveries) -> None:
    """Incrementally load unprocessed files into the fact table."""
    new_loads = maintenance.load_new_trips(
        warehouse, source.read(warehouse.spark), read_stored_zones(warehouse)
    )
    print(f"new loads: {', '.join(map(str, new_loads)) or 'none'}")


@command(argument("predicate", help='such as "fare_amount < 0"'))
def delete(warehouse: Warehouse, predicate: str) -> None:
    """Delete trips matching a SQL predicate from the fact table, and recompute the affected daily aggregates."""
    print(f"deleted {maintenance.delete_trips(warehouse, F.expr(predicate))} trips")


@command()
def repair(warehouse: Warehouse) -> None:
    """Show how far each mart lags behind the lake table, and rebuild the stale ones."""
    show(staleness.rebuild_stale_marts(warehouse))


@command()
def rollup(warehouse: Warehouse) -> None:
    """Backfill the daily revenue rollup from the fact table, and keep it in sync with later fact table changes."""
    attach_rollup(warehouse)


@command()
def compact_fact(warehouse: Warehouse) -> None:
    """Compact monthly fact table partitions fragmented into small files by late-arriving or out-of-period trips."""
    print(
        f"compacted months: {', '.join(map(str, maintenance.compact_fact(warehouse))) or 'none'}"
    )


@command(argument("path", help="a CSV file with a header"))
def merge_zones(warehouse: Warehouse, path: str) -> None:
    """Report issues in a zone lookup CSV, upsert it into the dimension, and update the fact table's zone labels."""
    updates_df = stage_zones(
        parse_zone_lines(read_lookup_lines(warehouse.spark, path)), keep=["line_no"]
    )
    show(run_zone_lookup_checkpoint(warehouse, updates_df, warehouse.read(FACT)))
    show(
        maintenance.upsert_zone_dimension(warehouse, updates_df)
        .groupBy("outcome")
        .count()
    )
