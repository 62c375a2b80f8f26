"""Incremental maintenance of the fact table between full refreshes.

Each job touches only the affected monthly partitions. Any existing marts derived from the fact table
are updated and published in the same transaction.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import month_of, in_dates
from tripmart.operators import models, rollups
from tripmart.operators.relational import collect_distinct_values
from tripmart.operators.zones import merge_zones, require_unique_ids
from tripmart.plans.lake.deliveries import register_new_files
from tripmart.plans.lake.edits import delete_where
from tripmart.plans.lake.ingest import ZONE_LOOKUP
from tripmart.plans.marts.build import (
    DAILY_REVENUE,
    DIM_ZONES,
    FACT,
    FACT_FILES,
    FACT_FILES_KNOWN,
    REVENUE_ROLLUP,
    replace_daily_mart,
    is_rollup_attached,
)
from tripmart.schemas import TAXI_ZONES
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Transaction, Warehouse


def load_new_trips(
    warehouse: Warehouse, raw_trips: DataFrame, zones: DataFrame
) -> list[date]:
    """Append trips from unprocessed files to the fact table's pickup month partitions, and return their load dates.

    Files loaded by a full refresh count as processed. Rows and the file manifest are published atomically, so a crash
    cannot lose or duplicate rows. Raises ``LookupError`` if the existing fact table's source files are unknown.
    """
    txn = warehouse.draft()
    if warehouse.has(FACT) and not warehouse.note(FACT_FILES_KNOWN):
        raise LookupError(
            f"nothing says which files are in {FACT.name}; first rebuild it from delivered files"
        )
    require_unique_ids(zones)
    new_trips, load_dates = register_new_files(txn, FACT_FILES, raw_trips)
    if not load_dates and warehouse.has(FACT):
        txn.discard()
        return []

    enriched_trips = models.enrich_trips(
        models.stage_trips(new_trips, ["load_date"]), zones
    )
    appended_trips = txn.append(
        FACT, models.with_pickup_month(models.trip_fact(enriched_trips, ["load_date"]))
    )
    _recompute_daily_aggregates(txn, appended_trips, in_rollup=False)
    if is_rollup_attached(warehouse):
        REVENUE_ROLLUP.add(txn, rollups.compute_revenue_partials(appended_trips))
    txn.notes[FACT_FILES_KNOWN] = True
    txn.publish()
    return load_dates


def delete_trips(warehouse: Warehouse, predicate: Column) -> int:
    """Delete matching trips from the fact table, recompute aggregates for their dates, and return the number deleted."""
    txn = warehouse.draft()
    deleted_trips = delete_where(txn, FACT, predicate)
    if deleted_count := deleted_trips.count():
        _recompute_daily_aggregates(txn, deleted_trips, is_rollup_attached(warehouse))
        txn.publish()
    return deleted_count


def upsert_zone_dimension(warehouse: Warehouse, zone_updates: DataFrame) -> DataFrame:
    """Upsert into the zone dimension, refresh the fact table's zone labels, and return each zone with its ``outcome``.

    The zone lookup table, if present, is also updated so that the next rebuild does not restore the old labels.
    """
    txn = warehouse.draft()
    merged_zones = require_unique_ids(
        materialize(merge_zones(txn.read(DIM_ZONES), zone_updates))
    )
    changed_zones = merged_zones.filter(F.col("outcome").isin("inserted", "updated"))
    if not changed_zones.isEmpty():
        txn.replace(DIM_ZONES, models.zone_dimension(merged_zones))
        if txn.warehouse.has(ZONE_LOOKUP):
            column_mapping = {"zone_id": "locationid", "zone_name": "zonename"}
            txn.replace(
                ZONE_LOOKUP,
                merged_zones.withColumnsRenamed(column_mapping).select(*TAXI_ZONES),
            )
        _relabel_fact(txn, changed_zones)
        txn.publish()
    return merged_zones


def compact_fact(warehouse: Warehouse, min_rows_per_file: int = 250_000) -> list[int]:
    """Compact partitions with more files than needed at ``min_rows_per_file`` rows each, and return their months.

    Small files accumulate because each load with a late or out-of-period trip adds a file to that trip's partition.
    """
    txn = warehouse.draft()
    fragmented_months = sorted(
        month
        for month, row_count in txn.read(FACT).groupBy("pickup_month").count().collect()
        if len(txn.read(FACT, [month]).inputFiles())
        > math.ceil(row_count / min_rows_per_file)
    )
    if fragmented_months:
        txn.replace_partitions(
            FACT, txn.read(FACT, fragmented_months), fragmented_months
        )
        txn.publish()
    return fragmented_months


def _recompute_daily_aggregates(
    txn: Transaction, changed_trips: DataFrame, in_rollup: bool
) -> None:
    has_daily_mart = txn.warehouse.has(DAILY_REVENUE)
    if not (has_daily_mart or in_rollup):
        return
    affected_dates = collect_distinct_values(changed_trips, "pickup_date")
    is_affected = in_dates("pickup_date", affected_dates)
    trips = txn.read(FACT, map(month_of, affected_dates)).filter(is_affected)
    if has_daily_mart:
        replace_daily_mart(
            txn,
            txn.read(DAILY_REVENUE)
            .filter(~is_affected)
            .unionByName(models.daily_revenue(trips)),
        )
    if in_rollup:
        unaffected_partials = txn.read(REVENUE_ROLLUP.table).filter(~is_affected)
        txn.replace(
            REVENUE_ROLLUP.table,
            unaffected_partials.unionByName(rollups.compute_revenue_partials(trips)),
        )


def _relabel_fact(txn: Transaction, changed_zones: DataFrame) -> None:
    endpoint_zone_id = F.explode(F.array("pickup_zone_id", "dropoff_zone_id")).alias(
        "zone_id"
    )
    zones_by_month = txn.read(FACT).select("pickup_month", endpoint_zone_id).distinct()
    affected_months = collect_distinct_values(
        zones_by_month.join(changed_zones, "zone_id"), "pickup_month"
    )
    if not affected_months:
        return
    existing_trips = txn.read(FACT, affected_months)
    relabelled_trips = models.with_zone_labels(
        existing_trips.drop(*models.LABEL_COLUMNS), txn.read(DIM_ZONES)
    )
    txn.replace_partitions(
        FACT, relabelled_trips.select(*existing_trips.columns), affected_months
    )
    if txn.read(FACT, affected_months).count() != existing_trips.count():
        raise RuntimeError("relabelling changed the number of trips")
