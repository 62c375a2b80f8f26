"""A single fact table that merges trips from delivered files and the live feed.

A live trip is visible as soon as its message is processed, and is removed when the same trip arrives in a file. Each
month's file-sourced and live trips are in separate partitions, so only the small live partitions are ever rewritten.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import month_of, in_dates
from tripmart.operators import messages, models
from tripmart.operators.checks import TRIP_KEY
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.relational import collect_distinct_values
from tripmart.operators.zones import require_unique_ids
from tripmart.plans.lake.deliveries import register_new_files
from tripmart.plans.marts.build import FACT
from tripmart.schemas import LAKE_TRIPS
from tripmart.sources.merging import MergeOnReadTable
from tripmart.sources.scratch import materialize, materialized
from tripmart.sources.warehouse import Transaction, Table, Warehouse
from tripmart.streaming.jobs import MESSAGE_SCHEMA
from tripmart.streaming.sink import StreamJob

MERGED_FACT = Table(
    "merged_trips", partition_by="origin_month", sort_by=FACT.sort_by, in_catalog=True
)
MERGED_FILES = Table("merged_files")
# The latest message per event in each batch. Retained after a trip is superseded so a stale message cannot restore it.
MERGED_EVENTS = Table("merged_events")


def build_merged_fact_job(
    zones: DataFrame, arrived: Callable[[int], DataFrame]
) -> StreamJob:
    """Build a job that upserts live trips and, after each batch, ingests the raw trips from ``arrived(batch_id)``."""
    zones = require_unique_ids(materialize(zones))
    return StreamJob(
        MESSAGE_SCHEMA,
        {
            _LiveFactSink(
                MERGED_FACT, zones=zones
            ): lambda parsed_df: messages.trip_updates(parsed_df, LAKE_TRIPS)
        },
        messages.parse_messages,
        after_batch=lambda warehouse, batch_id: ingest_new_files(
            warehouse, arrived(batch_id), zones
        ),
    )


def ingest_new_files(warehouse: Warehouse, raw_df: DataFrame, zones: DataFrame) -> None:
    """Append trips from files not yet ingested, and remove the live trips that they supersede."""
    txn = warehouse.draft()
    new_df, loads = register_new_files(txn, MERGED_FILES, raw_df)
    if not loads:
        txn.discard()
        return
    fact_df = _build_merged_fact_rows(
        new_df.withColumn("event_id", F.lit(None).cast("string")), zones, "file"
    )
    live_partitions = _get_partition_values("feed", _get_pickup_dates(new_df))
    if warehouse.has(MERGED_FACT):
        fact_df = fact_df.unionByName(
            _exclude_superseded_trips(
                warehouse.read(MERGED_FACT, live_partitions), models.stage_trips(new_df)
            )
        )
    txn.replace_partitions(MERGED_FACT, fact_df, live_partitions)
    txn.publish()


@dataclass(frozen=True)
class _LiveFactSink(MergeOnReadTable):
    """A streaming sink that upserts event updates into the merged fact table."""

    zones: DataFrame | None = None

    def add(self, txn: Transaction, partials_df: DataFrame) -> None:
        warehouse = txn.warehouse
        versions_df = updates_df = txn.append(MERGED_EVENTS, partials_df)
        updated_ids_df = broadcast_if_small(updates_df.select("event_id"))
        if warehouse.has(MERGED_EVENTS):
            versions_df = updates_df.unionByName(
                warehouse.read(MERGED_EVENTS).join(
                    updated_ids_df, "event_id", "left_semi"
                )
            )
        with materialized(versions_df) as versions_df:
            dates = _get_pickup_dates(versions_df)
            live_df = _build_merged_fact_rows(
                messages.latest_per_event(versions_df, LAKE_TRIPS), self.zones, "feed"
            )
            if warehouse.has(self.table):
                file_trips_df = warehouse.read(
                    self.table, _get_partition_values("file", dates)
                ).filter(in_dates("pickup_date", dates))
                unchanged_df = warehouse.read(
                    self.table, _get_partition_values("feed", dates)
                ).join(updated_ids_df, "event_id", "left_anti")
                live_df = _exclude_superseded_trips(
                    live_df, file_trips_df, among=models.stage_trips(versions_df)
                ).unionByName(unchanged_df)
            txn.replace_partitions(
                self.table, live_df, _get_partition_values("feed", dates)
            )


def _build_merged_fact_rows(
    trips_df: DataFrame, zones: DataFrame, origin: str
) -> DataFrame:
    fact_df = models.trip_fact(
        models.enrich_trips(models.stage_trips(trips_df, ["event_id"]), zones),
        ["event_id"],
    )
    origin_cols = {
        "origin": F.lit(origin),
        "origin_month": F.concat_ws("_", F.lit(origin), "pickup_month"),
    }
    return (
        models.with_pickup_month(fact_df).withColumns(origin_cols).drop("pickup_month")
    )


def _exclude_superseded_trips(
    live_df: DataFrame, file_trips_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the live trips that have no matching file-sourced trip.

    File-sourced trips are prefiltered on read by a semi join with the stored live trips (``among``, or ``live_df`` by
    default). Sorting structs is slow, so the prefilter joins on a hash alone, and the exact anti join uses that hash
    as its first join key.
    """
    trip_key = F.struct(*TRIP_KEY)
    key_hash = F.xxhash64(*TRIP_KEY)
    live_keys_df = broadcast_if_small(
        (live_df if among is None else among).select(*TRIP_KEY)
    )
    prefiltered_df = file_trips_df.withColumn("_hash", key_hash).join(
        live_keys_df.select(key_hash.alias("_hash")), "_hash", "left_semi"
    )
    candidates_df = prefiltered_df.select("_hash", trip_key.alias("_trip")).distinct()
    return live_df.join(
        candidates_df,
        [key_hash == F.col("_hash"), trip_key == F.col("_trip")],
        "left_anti",
    )


def _get_pickup_dates(trips_df: DataFrame) -> list:
    return collect_distinct_values(
        models.with_pickup_date(models.stage_trips(trips_df)), "pickup_date"
    )


def _get_partition_values(origin: str, dates: list) -> set[str]:
    return {f"{origin}_{month_of(day)}" for day in dates}
